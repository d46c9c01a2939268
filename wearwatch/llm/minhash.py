"""Near-duplicate detection using circulant MinHash (Li and Li, 2022), LSH banding and exact Jaccard verification.

Exact duplicates are collapsed into one node up front. Nodes that share a band are first compared only with their
bucket's smallest node, which connects most of a large cluster in linear time. Nodes in a bucket that still belong
to different components are then compared in tiles, giving the same components as all-pairs comparison per bucket.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import batches, graphs
from wearwatch.llm.documents import (
    DOC_ID,
    WORD_PATTERN,
    wrap_rows,
    make_row_key,
    unwrap_rows,
    text_or_empty,
)
from wearwatch.runtime import checkpoint_frame, stored

# Shingle hashes are reduced to 2 ** UNIVERSE_BITS positions for the two permutations. Verification uses all 64 bits.
UNIVERSE_BITS = 20
# Approximate document and shingle limits for each block of a tile. Whichever is reached first applies.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 500_000
_SHINGLES_AT_ONCE = 2048


def _text_key() -> Column:
    return make_row_key(
        F.col(DOC_ID), F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes of the sets indexed by ``left`` and ``right``. Not valid for self-pairs."""
    elements = np.concatenate(sets)
    order = elements.argsort()
    elements = elements[order]
    set_ids = batches.segment_ids(batches.lengths_to_offsets(list(map(len, sets))))[
        order
    ]
    is_duplicate = np.append(False, elements[1:] == elements[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    set_ids = set_ids[is_shared]
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLES_AT_ONCE):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_AT_ONCE]))
        membership = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        membership[set_ids[chunk], columns[chunk] - start] = 1
        sizes += (membership[left] @ membership[right].T).astype(np.int64)
    return sizes


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters documents whose sets of word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are ASCII-lowercased. A text of fewer than ``shingle_words`` words is a single shingle. A text without
    words has no shingles and matches nothing, not even its exact duplicates. With the default bands, the LSH
    false-negative rate is 1 in 50,000 for a pair with similarity 0.75, and 1 in 8 million at 0.8.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 5
    seed: int = 0

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` per row.

        ``kept`` is true when the row's id equals its ``component_id``. Null ids sort last.
        """
        clusters = self._groups(docs).select("content", "n_shingles", "leader")
        joined_df = docs.select(DOC_ID, _text_key()["content"].alias("content")).join(
            clusters, "content"
        )
        component_id = F.when(F.col("n_shingles") > 0, F.col("leader.id")).otherwise(
            F.col(DOC_ID)
        )
        is_kept = component_id.eqNullSafe(F.col(DOC_ID))
        return joined_df.select(
            DOC_ID,
            "n_shingles",
            component_id.alias("component_id"),
            is_kept.alias("kept"),
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate each cluster to the one row with the smallest id. Each document without words is kept once."""
        clusters = self._groups(docs).filter(F.col("first") == F.col("leader"))
        leaders = clusters.select(
            F.col("first").alias("key"), F.lit(True).alias("leads")
        )
        rows = wrap_rows(
            docs, key=_text_key(), wordless=~text_or_empty().rlike(WORD_PATTERN)
        ).dropDuplicates(["key"])
        return unwrap_rows(
            rows.join(leaders, "key", "left").filter(F.col("leads") | F.col("wordless"))
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit hashes of each text's shingles, in ascending order."""
        words = batches.split_words(pc.ascii_lower(texts))
        gap = self.shingle_words - 1
        padded = np.insert(
            batches.hash_values(words.vocabulary)[words.numbers],
            np.repeat(words.bounds[1:], gap),
            0,
        )
        shingles = padded[: len(padded) - gap]
        for shift in range(1, self.shingle_words):
            shingles = batches.combine_hashes(
                shingles, padded[shift : shift + len(shingles)]
            )
        lengths = np.diff(words.bounds)
        starts = words.bounds[:-1] + gap * np.arange(len(lengths))
        ends = starts + np.maximum(lengths - gap, lengths > 0)
        return [
            _deduplicate_sorted(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set.

        The first permutation maps shingles to positions. Entry k is the minimum over those positions of the second
        permutation, circularly shifted by k.
        """
        initial_perm, shifts = self._permutations
        positions = initial_perm[
            (shingles * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - UNIVERSE_BITS)
        ]
        min_hashes = np.full(shifts.shape[1], len(initial_perm), np.int32)
        for start in range(0, len(positions), _SHINGLES_AT_ONCE):
            np.minimum(
                min_hashes,
                shifts[positions[start : start + _SHINGLES_AT_ONCE]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The first permutation, and the second permutation's value at each position under every circular shift."""
        rng = np.random.default_rng(self.seed)
        n_hashes = self.bands * self.band_rows
        initial_perm, hash_perm = (
            rng.permutation(1 << UNIVERSE_BITS).astype(np.int32) for _ in range(2)
        )
        return initial_perm, sliding_window_view(
            np.concatenate([hash_perm, hash_perm[: n_hashes - 1]]), n_hashes
        )

    def _sketch(self, texts: pa.Array) -> pa.StructArray:
        indices, unique_texts = batches.dictionary_encode(texts)
        sets = self.shingle_sets(unique_texts)
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        band_keys = np.tile(np.arange(1, self.bands + 1, dtype=np.uint64), len(sets))
        for band_row in signatures.reshape(-1, self.band_rows).T:
            band_keys = batches.combine_hashes(band_keys, band_row)
        bands = batches.to_list_array(
            band_keys.view(np.int64), self.bands * np.arange(len(sets) + 1)
        )
        return batches.make_struct_array(
            n_shingles=np.array(list(map(len, sets))), bands=bands
        ).take(indices)

    def _similar(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Check which pairs meet the Jaccard threshold, given their intersection sizes and summed set sizes."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )
        return overlaps * denominator >= (size_sums - overlaps) * numerator

    def _verify_pairs(self, pairs: pa.StructArray) -> pa.Array:
        indices, unique_texts = batches.dictionary_encode(
            pa.concat_arrays(pairs.flatten())
        )
        sets = self.shingle_sets(unique_texts)
        pair_indices = indices.reshape(2, -1)
        overlaps = [
            len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            for i, j in pair_indices.T
        ]
        return pa.array(
            self._similar(
                np.array(overlaps),
                np.array(list(map(len, sets)))[pair_indices].sum(axis=0),
            )
        )

    def _verify_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges that merge the components connected by a tile's similar document pairs."""
        left, right, candidate_mask = graphs.tile_sides(tile)
        sets = self.shingle_sets(tile["text"].combine_chunks())
        sizes = np.array(list(map(len, sets)))
        roots = tile["root"].to_numpy()
        is_similar = self._similar(
            intersection_sizes(sets, left, right), sizes[left, None] + sizes[right]
        )
        rows, columns = np.nonzero(candidate_mask & is_similar)
        merged_roots = graphs.local_roots(roots, left[rows], right[columns])
        return pa.table({"node": roots, "root": merged_roots}).filter(
            roots != merged_roots
        )

    def _groups(self, docs: DataFrame) -> DataFrame:
        """Return each distinct text's ``content`` digest, ``n_shingles``, ``first`` row key and cluster ``leader``."""
        sketch = batches.make_batched_udf(
            self._sketch, "n_shingles long, bands array<long>"
        )(text_or_empty())
        distinct_df = (
            docs.select(_text_key().alias("key"), sketch.alias("sketch"))
            .groupBy("key.content", "sketch.n_shingles", "sketch.bands")
            .agg(F.min("key").alias("first"))
        )
        nodes = stored(
            distinct_df.withColumn("node", F.monotonically_increasing_id()),
            "signatures",
        )
        members = _bucket_members(nodes)
        candidates = nodes.join(members, "node", "left_semi").select(
            F.col("first").alias("key"), "node", "n_shingles"
        )
        texts = docs.select(
            _text_key().alias("key"), text_or_empty().alias("text")
        ).join(candidates, "key")
        texts = stored(texts.drop("key").dropDuplicates(["node"]), "candidates")

        roots = graphs.connected_components(self._star_links(members, texts))
        roots = graphs.connected_components(
            roots.union(self._remaining_links(members, texts, roots))
        )
        return graphs.with_component_leaders(nodes.drop("bands"), roots)

    def _star_links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Compare each node with the ``centre`` of each of its buckets and return the similar pairs as edges."""
        is_similar = batches.make_batched_udf(self._verify_pairs, "boolean")(
            F.struct("text", "centre_text")
        )
        return (
            members.filter(F.col("node") != F.col("centre"))
            .select("node", "centre")
            .distinct()
            .join(texts.select("node", "text"), "node")
            .join(
                texts.select(
                    F.col("node").alias("centre"), F.col("text").alias("centre_text")
                ),
                "centre",
            )
            .select("node", "centre", is_similar.alias("similar"))
            .filter("similar")
            .drop("similar")
        )

    def _remaining_links(
        self, members: DataFrame, texts: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Return edges found by comparing non-centre nodes that share a bucket but are in different components."""
        texts = texts.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        candidates = members.filter(F.col("node") != F.col("centre")).drop("centre")
        candidates = checkpoint_frame(candidates.join(texts.drop("text"), "node"))
        unresolved = (
            candidates.groupBy("group", "root")
            .count()
            .groupBy("group")
            .agg(
                F.max_by("root", "count").alias("largest"),
                F.count("*").alias("components"),
            )
            .filter(F.col("components") > 1)
        )
        load = F.greatest(
            F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_DOCUMENTS)
        )
        tiles = graphs.assign_tiles(
            candidates.join(checkpoint_frame(unresolved), "group"),
            load,
            F.col("root") == F.col("largest"),
        )
        return graphs.apply_per_tile(
            tiles.join(texts, "node"), self._verify_tile, "node long, root long"
        )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node LSH bucket (``group``), with its smallest node as ``centre``."""
    bands_df = nodes.filter(F.col("n_shingles") > 0).select(
        "node", F.explode("bands").alias("group")
    )
    buckets = bands_df.groupBy("group").agg(
        F.min("node").alias("centre"), F.count("*").alias("nodes")
    )
    shared_buckets = stored(buckets.filter(F.col("nodes") > 1).drop("nodes"), "buckets")
    return stored(bands_df.join(shared_buckets, "group"), "members")
