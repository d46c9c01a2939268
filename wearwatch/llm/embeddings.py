"""Near-duplicate detection for embeddings using a pivot-permutation index (Tellez, Chavez and Navarro, 2013).

A vector's signature is its nearest pivots in order, and the vector is added to each pivot's inverted list. Vectors
in the same list that share enough pivots are candidate pairs, verified by exact cosine similarity. Each pair is
assigned to exactly one of its shared pivots, so edges are counted locally and never materialized.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import batches, graphs
from wearwatch.llm.documents import make_row_key
from wearwatch.runtime import checkpoint_frame, stored

_SCORES_PER_BATCH = 1 << 21


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so that squared values stay in range."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def shared_pivots(
    left: np.ndarray, right: np.ndarray, pivot: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each signature pair's shared pivots, and flag whether ``pivot`` is the first of them in the left one."""
    pivot_ids, pivot_indices = np.unique(np.vstack([left, right]), return_inverse=True)
    right_membership = np.zeros((len(pivot_ids), len(right)), bool)
    right_membership[pivot_indices[len(left) :], np.arange(len(right))[:, None]] = True
    pivot_position = (left == pivot).argmax(axis=1)
    shared_counts = np.zeros((len(left), len(right)), np.int16)
    has_nearer_shared = np.zeros((len(left), len(right)), bool)
    for position, column in enumerate(pivot_indices[: len(left)].T):
        is_shared = right_membership[column]
        shared_counts += is_shared
        has_nearer_shared |= is_shared & (position < pivot_position)[:, None]
    return shared_counts, ~has_nearer_shared


@dataclass(frozen=True)
class PivotIndex:
    """Approximate index that links vectors with cosine similarity of at least ``threshold``, with no false positives.

    Pivots are seeded random directions, so the chance of finding a pair depends only on its angle, and dense
    clusters of near-duplicates cannot bias the pivots. The pivot count grows with the number of vectors, up to
    ``max_pivots``. Recall at a similarity of exactly 0.9 is over 99% in a small index and about 97% in the largest.
    """

    threshold: float = 0.9
    nearest: int = 12
    min_shared: int = 2
    max_pivots: int = 65_536
    block_vectors: int = 1024
    seed: int = 0

    def components(
        self,
        vectors_df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each row's id, degree (``n_links``), smallest id in its component (``component_id``) and ``kept``.

        A row is kept if its id equals ``component_id``; null ids sort last. Null, empty and zero vectors, and those
        with a null or non-finite element, have no links. Vectors of different dimensions are never linked. Identical
        vectors, including duplicate rows, are all linked to each other.
        """
        vector = F.col(vector_column)
        is_finite = F.forall(
            vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
        )
        digest = F.unhex(F.substring(F.sha2(vector.cast("string"), 256), 1, 32))
        content_hash = F.when(
            is_finite & F.exists(vector, lambda value: value != 0), digest
        )
        keyed_df = vectors_df.select(
            make_row_key(F.col(id_column), content_hash).alias("key"),
            vector.alias("vector"),
        )
        distinct_df = (
            keyed_df.filter(F.isnotnull("key.content"))
            .groupBy("key.content")
            .agg(
                F.min("key").alias("first"),
                F.count("*").alias("copies"),
                F.first("vector").alias("vector"),
            )
        )
        signature_udf = batches.make_batched_udf(
            partial(self.signatures, self.pivot_count(vectors_df.count())),
            "array<long>",
        )
        nodes_df = stored(
            distinct_df.withColumns(
                {
                    "node": F.monotonically_increasing_id(),
                    "pivots": signature_udf("vector"),
                }
            ),
            "vectors",
        )

        postings_df = nodes_df.select("node", F.explode("pivots").alias("group"))
        tiles_df = graphs.assign_tiles(postings_df, F.lit(1 / self.block_vectors)).join(
            nodes_df.drop("content", "first"), "node"
        )
        matches_df = checkpoint_frame(
            graphs.apply_per_tile(
                tiles_df, self._search_tile, "node long, root long, links long"
            )
        )
        degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
        node_stats_df = nodes_df.select("content", "node", "first", "copies").join(
            degrees_df, "node", "left"
        )
        components_df = graphs.with_component_leaders(
            node_stats_df,
            graphs.connected_components(matches_df.select("node", "root")),
        )

        component_id = F.when(F.isnull("leader"), F.col("id")).otherwise(
            F.col("leader.id")
        )
        return (
            keyed_df.select("key.id", "key.content")
            .join(components_df, "content", "left")
            .select(
                F.col("id").alias(id_column),
                (
                    F.coalesce(F.col("copies") - 1, F.lit(0))
                    + F.coalesce("links", F.lit(0))
                ).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("id")).alias("kept"),
            )
        )

    def pivot_count(self, num_vectors: int) -> int:
        """Return the number of pivots for an index of ``num_vectors`` vectors.

        A vector is shuffled once per block of each of its inverted lists, so the count is chosen for a list to fill
        only three quarters of one block.
        """
        single_block_pivots = 4 * self.nearest * num_vectors // (3 * self.block_vectors)
        return max(
            min(max(4 * math.isqrt(num_vectors), single_block_pivots), self.max_pivots),
            4 * self.nearest,
        )

    def signatures(self, num_pivots: int, vectors: pa.ListArray) -> pa.ListArray:
        """Return each vector's nearest pivots, nearest first. Each dimensionality has its own set of pivots."""
        dims = pc.list_value_length(vectors).to_numpy()
        signatures = np.empty((len(vectors), self.nearest), np.int64)
        for dim in np.unique(dims).tolist():
            pivots = np.random.default_rng([self.seed, dim]).standard_normal(
                (dim, num_pivots), np.float32
            )
            pivots /= np.linalg.norm(pivots, axis=0)
            same_dim_rows = np.flatnonzero(dims == dim)
            batch_size = max(_SCORES_PER_BATCH // num_pivots, 1)
            for rows in np.split(
                same_dim_rows, range(batch_size, len(same_dim_rows), batch_size)
            ):
                distances = -(
                    _to_scaled_matrix(vectors.take(rows)).astype(np.float32) @ pivots
                )
                nearest_pivots = distances.argpartition(self.nearest, axis=1)[
                    :, : self.nearest
                ]
                order = np.take_along_axis(distances, nearest_pivots, axis=1).argsort(
                    axis=1
                )
                signatures[rows] = dim << 32 | np.take_along_axis(
                    nearest_pivots, order, axis=1
                )
        return batches.to_list_array(
            signatures.ravel(), self.nearest * np.arange(len(vectors) + 1)
        )

    def _search_tile(self, tile: pa.Table) -> pa.Table:
        """Return each matched vector's number of linked rows and its smallest reachable node within the tile."""
        pivot = tile["group"][0].as_py()
        left, right, pair_mask = graphs.tile_sides(tile)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        pivots = (
            tile["pivots"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, self.nearest)
        )
        shared_counts, is_nearest_to_left = shared_pivots(
            pivots[left], pivots[right], pivot
        )
        is_nearest_to_right = shared_pivots(pivots[right], pivots[left], pivot)[1].T
        # Assign each pair to the shared pivot nearest to its lower-id node, so it is counted only once.
        is_assigned = np.where(
            nodes[left, None] < nodes[right], is_nearest_to_left, is_nearest_to_right
        )
        rows, columns = np.nonzero(
            pair_mask & is_assigned & (shared_counts >= self.min_shared)
        )

        matrix = _to_scaled_matrix(tile["vector"].combine_chunks())
        norms = np.linalg.norm(matrix, axis=1)
        src, dst = left[rows], right[columns]
        is_similar = (matrix[left] @ matrix[right].T)[rows, columns] / (
            norms[src] * norms[dst]
        ) >= self.threshold
        src, dst = src[is_similar], dst[is_similar]
        degrees = np.zeros(len(nodes), np.int64)
        np.add.at(
            degrees, np.concatenate([src, dst]), copies[np.concatenate([dst, src])]
        )
        roots = graphs.local_roots(nodes, src, dst)
        return pa.table({"node": nodes, "root": roots, "links": degrees}).filter(
            degrees > 0
        )
