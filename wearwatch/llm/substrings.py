"""Passage-level deduplication using content-defined chunking with a gear rolling hash.

Cut points are placed at local minima of the gear hash of the preceding bytes. They depend only on the surrounding
bytes, so an insertion affects only nearby cut points. Where a short phrase repeats, the minima tie and each chunk
covers a fixed number of periods. Chunks are matched by digest across the corpus, and a sufficiently long run of
duplicate chunks counts as a repeated passage.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import batches
from wearwatch.llm.documents import (
    DOC_ID,
    TEXT,
    wrap_rows,
    document_key,
    make_row_key,
    unwrap_rows,
    text_or_empty,
)
from wearwatch.runtime import stored

# Each byte shifts the 16-bit hash by one bit, so the hash depends on the last 16 bytes.
GEAR_BYTES = 16
GEAR_TABLE = np.random.default_rng(0).integers(0, 1 << GEAR_BYTES, 256, dtype=np.uint16)

_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BETWEEN_TEXTS = -1
_INSIDE_WORD = 1 << GEAR_BYTES
_INSIDE_CHARACTER = 2 << GEAR_BYTES


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` after each byte, doubling the window size on each pass."""
    hashes, window_size = GEAR_TABLE[data], 1
    while window_size < GEAR_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def local_minima(values: np.ndarray, radius: int) -> np.ndarray:
    """Return the indices that have no lower value within ``radius`` positions on either side."""
    window_min = np.pad(values, radius, constant_values=np.iinfo(values.dtype).max)
    window_size = 1
    while window_size < radius:
        step = min(window_size, radius - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size += step
    return np.flatnonzero(
        values <= np.minimum(window_min[: len(values)], window_min[radius + 1 :])
    )


def _thin_cut_points(cut_points: np.ndarray, radius: int) -> np.ndarray:
    """In each run of cut points at most ``radius`` apart, keep the first, then one about every ``2 * radius`` bytes."""
    index = np.arange(len(cut_points))
    gaps = np.diff(cut_points, prepend=-radius - 1)
    index_in_run = index - np.maximum.accumulate(np.where(gaps > radius, index, 0))
    return cut_points[index_in_run % np.maximum(2 * radius // gaps, 1) == 0]


def _merge_adjacent_chunks(
    starts: np.ndarray, ends: np.ndarray, text_ids: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Merge sorted adjacent chunks per text. Return starts, ends and text IDs of runs of at least ``min_bytes``."""
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (starts[1:] != ends[:-1]) | (text_ids[1:] != text_ids[:-1])
    starts, ends, text_ids = (
        starts[is_run_start],
        ends[np.roll(is_run_start, -1)],
        text_ids[is_run_start],
    )
    return tuple(
        field[ends - starts >= min_bytes] for field in (starts, ends, text_ids)
    )


@dataclass(frozen=True)
class RepeatedPassageDetector:
    """Finds runs of at least ``min_passage_bytes`` whose chunks are all duplicated, within or across documents.

    Cut points are more than ``reach`` bytes apart, about twice that on average, and aligned to the start of a word
    where possible. The first occurrence of a chunk, ordered by ID and position, is kept. About one chunk at each end
    of a repeated passage goes undetected, because its cut points depend on the text surrounding the passage.
    """

    min_passage_bytes: int = 128
    reach: int = 20

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``repeated_bytes``, ``removed_bytes``, ``removed`` spans and cleaned ``text``.

        ``repeated_bytes`` includes first occurrences. Spans use UTF-8 byte offsets with exclusive ends. Null text stays
        null, and null or empty text has no repeats. Rows with the same ID and text are treated as one document, not as
        duplicates of each other.
        """
        edited_df = self._edited(docs.select(DOC_ID, TEXT))
        text = F.when(F.isnotnull(f"row.{TEXT}"), F.col("edit.text")).alias(TEXT)
        return edited_df.select(
            f"row.{DOC_ID}",
            "edit.repeated_bytes",
            "edit.removed_bytes",
            "edit.removed",
            text,
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return all rows, removing passages that occur earlier in the corpus."""
        return unwrap_rows(self._edited(docs), F.col("edit.text"))

    def chunk(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into chunks, returning each chunk's ``digest`` and its ``start`` and ``size`` in bytes."""
        data, offsets = batches.flatten_bytes(texts)
        # Pad between texts with spaces so each text's cut points are independent of its neighbours in the batch.
        pad_width = max(GEAR_BYTES, self.reach)
        padded = np.insert(data, np.repeat(offsets, pad_width), 32)
        padded_starts = offsets[:-1] + pad_width * np.arange(1, len(offsets))
        is_space = _IS_SPACE[padded]
        cost = np.roll(gear_hashes(padded), 1).astype(np.int32)
        cost |= (is_space | ~np.roll(is_space, 1)) * np.int32(_INSIDE_WORD)
        cost[padded & 0xC0 == 0x80] = _INSIDE_CHARACTER
        cost[padded_starts[:, None] - np.arange(pad_width + 1)] = cost[-pad_width:] = (
            _BETWEEN_TEXTS
        )
        cut_points = local_minima(cost, self.reach)
        cut_points = _thin_cut_points(
            cut_points[cost[cut_points] != _BETWEEN_TEXTS], self.reach
        )
        cut_points -= pad_width * np.searchsorted(
            padded_starts, cut_points, side="right"
        )
        chunk_offsets = np.union1d(cut_points, offsets)
        text_offsets = np.searchsorted(chunk_offsets, offsets)
        chunks = batches.make_struct_array(
            digest=batches.hash_values(
                batches.to_binary_array(data, chunk_offsets)
            ).view(np.int64),
            start=(
                chunk_offsets[:-1] - offsets[batches.segment_ids(text_offsets)]
            ).astype(np.int32),
            size=np.diff(chunk_offsets).astype(np.int32),
        )
        return batches.to_list_array(chunks, text_offsets)

    def _repeats(self, docs: DataFrame) -> DataFrame:
        """Return the duplicate chunks as ``repeats`` for each document ``key`` that has any.

        ``later`` flags every occurrence of a chunk after the first.
        """
        chunk_udf = batches.make_batched_udf(
            self.chunk, "array<struct<digest long, start int, size int>>", 1 << 19
        )
        chunks_df = docs.select(
            document_key().alias("key"), chunk_udf(text_or_empty()).alias("chunks")
        )
        chunks_df = stored(chunks_df, "chunks").select(
            "key.id", "key.content", F.inline("chunks")
        )
        dup_digests_df = stored(
            chunks_df.groupBy("digest")
            .count()
            .filter(F.col("count") > 1)
            .select("digest"),
            "digests",
        )
        matched_df = stored(
            chunks_df.join(dup_digests_df.hint("merge"), "digest"), "repeats"
        )
        matched_df = matched_df.withColumn(
            "key", make_row_key(F.col("id"), F.col("content"))
        )

        position = F.struct("key", "start")
        first_last_df = matched_df.groupBy("digest").agg(
            F.min(position).alias("first"), F.max(position).alias("last")
        )
        first_seen_df = stored(
            first_last_df.filter(F.col("first") != F.col("last")).drop("last"),
            "first-places",
        )
        repeat = F.struct("start", "size", (position != F.col("first")).alias("later"))
        repeats_df = (
            matched_df.join(first_seen_df, "digest")
            .groupBy("key")
            .agg(F.sort_array(F.collect_set(repeat)).alias("repeats"))
        )
        return stored(repeats_df, "passages")

    def _edited(self, docs: DataFrame) -> DataFrame:
        joined_df = wrap_rows(docs, key=document_key()).join(
            self._repeats(docs), "key", "left"
        )
        return joined_df.withColumn(TEXT, F.col(f"row.{TEXT}")).withColumn(
            "edit", self._edit()
        )

    def _edit(self) -> Column:
        schema = "repeated_bytes long, removed_bytes long, removed array<struct<start long, end long>>, text string"
        return batches.make_batched_udf(self._cut_out, schema)(
            F.struct(text_or_empty(), "repeats")
        )

    def _cut_out(self, batch: pa.StructArray) -> pa.StructArray:
        texts, repeats = batch.flatten()
        start, size, is_later = (
            field.to_numpy(zero_copy_only=False)
            for field in repeats.flatten().flatten()
        )
        text_ids = np.repeat(
            np.arange(len(texts)), pc.list_value_length(repeats).fill_null(0).to_numpy()
        )
        chunks = (start.astype(np.int64), (start + size).astype(np.int64), text_ids)
        text_id_edges = np.arange(len(texts) + 1)

        starts, ends, text_ids = _merge_adjacent_chunks(*chunks, self.min_passage_bytes)
        repeated_bytes = batches.segment_sums(
            ends - starts, np.searchsorted(text_ids, text_id_edges)
        )
        starts, ends, text_ids = _merge_adjacent_chunks(
            *(field[is_later] for field in chunks), self.min_passage_bytes
        )
        removed_bytes = batches.segment_sums(
            ends - starts, np.searchsorted(text_ids, text_id_edges)
        )

        data, offsets = batches.flatten_bytes(texts)
        boundaries = np.column_stack([starts, ends]).ravel() + offsets[text_ids].repeat(
            2
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(data)),
        )
        return batches.make_struct_array(
            repeated_bytes=repeated_bytes,
            removed_bytes=removed_bytes,
            removed=batches.to_list_array(
                batches.make_struct_array(start=starts, end=ends),
                np.searchsorted(text_ids, text_id_edges),
            ),
            text=batches.to_binary_array(
                data[keep_mask], offsets - batches.lengths_to_offsets(removed_bytes)
            ).cast(pa.string()),
        )
