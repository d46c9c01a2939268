"""One-time feature binning into row blocks, and histogram-based split finding."""

import math
import pickle
from collections.abc import Iterator, Sequence
from functools import partial
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.operators.splits import SEED, lowest_hash_prefilter
from wearwatch.schema import ID

# Failures occur in the tails of the sensor distributions, where MLlib's default of 32 candidate splits is too coarse.
TREE_BINS = 128
# Size of the hash-based sample used to compute candidate splits. Matches MLlib's sample size.
BIN_SAMPLE_ROWS = TREE_BINS**2
ROWS_PER_BLOCK = 400_000
_PIECES_PER_BATCH = 16
# Optional column that holds the values of the ``features`` vector as a plain array.
FEATURE_ARRAY = "feature_array"

# A block of rows: ``bins`` (features x rows), ``failed`` flags (labels x rows), ``folds`` and ``draws`` (row hashes).
Block = SimpleNamespace


class BinnedDataset(NamedTuple):
    """A ``table`` of up to ``count`` blocks keyed by block id, with the bin ``edges`` of each feature."""

    table: DataFrame
    count: int
    edges: list[np.ndarray]

    @property
    def blocks(self) -> RDD:
        """An RDD of (block id, deserialized block) pairs."""
        return self.table.rdd.map(lambda row: (row.number, pickle.loads(row.block)))


def get_num_blocks(num_rows: int, multiple: int) -> int:
    """Return the number of blocks needed for ``num_rows``, rounded up to a ``multiple``."""
    return multiple * max(1, math.ceil(num_rows / (multiple * ROWS_PER_BLOCK)))


def take_block_rows(block: Block, indices: np.ndarray) -> Block:
    """Return a block containing the rows at ``indices``."""
    return Block(
        **{name: values.take(indices, axis=-1) for name, values in vars(block).items()}
    )


def merged(blocks: Sequence[Block]) -> Block:
    """Concatenate the rows of ``blocks`` into a single block."""
    return Block(
        **{
            name: np.hstack([vars(block)[name] for block in blocks])
            for name in vars(blocks[0])
        }
    )


def uniform(row_hashes: np.ndarray, tree_id: int) -> np.ndarray:
    """Return a pseudorandom number in [0, 1) for each row, determined only by its id hash and ``tree_id``."""
    return (
        row_hashes * np.uint64(pow(0x9E3779B97F4A7C15, tree_id + 2, 2**64))
        >> np.uint64(11)
    ).view(np.int64) * 2.0**-53


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def feature_array(df: DataFrame) -> Column:
    """Return ``features`` as an array, reusing the array column if present to avoid a round trip through a vector."""
    return (
        F.col(FEATURE_ARRAY)
        if FEATURE_ARRAY in df.columns
        else vector_to_array("features")
    )


def _compute_bin_edges(df: DataFrame, num_rows: int) -> list[np.ndarray]:
    """Compute approximate equal-frequency bin edges for each feature, using midpoints between adjacent values."""
    sample_df = (
        df.filter(lowest_hash_prefilter(F.col("draw"), BIN_SAMPLE_ROWS, num_rows))
        .orderBy("draw")
        .limit(BIN_SAMPLE_ROWS)
    )
    edges = []
    for column in as_matrix(
        sample_df.select("values").toArrow()["values"].combine_chunks()
    ).T:
        values, counts = np.unique(column, return_counts=True)
        indices = np.arange(len(values) - 1)
        if len(values) > TREE_BINS:
            indices = np.intersect1d(
                indices,
                counts.cumsum().searchsorted(
                    np.arange(1, TREE_BINS) * len(column) / TREE_BINS
                ),
            )
        edges.append((values[indices] + values[indices + 1]) / 2)
    return edges


def _bin_and_split_batches(
    edges: list[np.ndarray], blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin each batch and split its rows round-robin across blocks, so that only binned features are shuffled."""
    for batch in filter(len, batches):
        columns = as_matrix(batch["values"]).T
        bins = np.array(
            [
                feature_edges.searchsorted(column)
                for feature_edges, column in zip(edges, columns)
            ],
            np.uint8,
        )
        folds, row_hashes = (batch[name].to_numpy() for name in ("fold", "draw"))
        block = Block(
            bins=bins,
            failed=as_matrix(batch["labels"]).T > 0,
            folds=folds,
            draws=row_hashes.view(np.uint64),
        )
        num_chunks = min(blocks, _PIECES_PER_BATCH, len(batch))
        block_ids = pa.array(
            [(int(row_hashes[0]) + i) % blocks for i in range(num_chunks)], pa.int32()
        )
        chunks = [
            pickle.dumps(take_block_rows(block, np.arange(i, len(batch), num_chunks)))
            for i in range(num_chunks)
        ]
        yield pa.record_batch({"number": block_ids, "block": chunks})


def _merge_block_chunks(pieces: pa.Table) -> pa.Table:
    block = merged([pickle.loads(chunk.as_buffer()) for chunk in pieces["block"]])
    return pa.table({"number": pieces["number"][:1], "block": [pickle.dumps(block)]})


def bin_rows(
    df: DataFrame, num_rows: int, labels: str | list[str], fold: Column, blocks: int
) -> BinnedDataset:
    """Bin ``features`` and partition the rows, with one or more ``labels``, into the given number of ``blocks``."""
    columns = {
        "labels": F.array(labels),
        "fold": fold.cast("short"),
        "draw": F.xxhash64(ID, F.lit(SEED)),
    }
    df = df.withColumns(columns).select(*columns, feature_array(df).alias("values"))
    edges = _compute_bin_edges(df, num_rows)
    schema = "number int, block binary"
    chunks_df = df.mapInArrow(partial(_bin_and_split_batches, edges, blocks), schema)
    return BinnedDataset(
        chunks_df.groupBy("number").applyInArrow(_merge_block_chunks, schema),
        blocks,
        edges,
    )


class LevelSplits(NamedTuple):
    """The splits of one tree level: each node's ``feature``, last left bin, and child row counts and target sums."""

    feature: np.ndarray
    last_bin: np.ndarray
    rows: np.ndarray
    sums: np.ndarray

    @property
    def means(self) -> np.ndarray:
        """The mean target value of each child, with left and right children interleaved."""
        return (self.sums / np.maximum(self.rows, 1)).ravel()

    @property
    def useful(self) -> np.ndarray:
        """Whether each node has a split with positive gain."""
        return self.rows[:, 1] > 0


def find_best_splits(histograms: np.ndarray, min_leaf: int) -> LevelSplits:
    """Find each node's best split by variance reduction, which is equivalent to Gini gain for binary labels.

    ``histograms`` holds row counts and target sums per feature, node and bin. If no split has positive gain, all rows
    go to the left child.
    """
    counts, sums = (
        histograms.cumsum(axis=3)
        .transpose(0, 2, 1, 3)
        .reshape(2, histograms.shape[2], -1)
    )
    right_counts = counts[:, -1:] - counts
    gains = (sums * counts[:, -1:] - sums[:, -1:] * counts) ** 2 / np.maximum(
        counts * right_counts, 1
    )
    if min_leaf > 1:
        gains *= np.minimum(counts, right_counts) >= min_leaf
    best = np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), TREE_BINS - 1)
    left_stats = [
        np.take_along_axis(cumulative, best[:, None], axis=1)
        for cumulative in (counts, sums)
    ]
    child_stats = [
        np.hstack([left, cumulative[:, -1:] - left])
        for left, cumulative in zip(left_stats, (counts, sums))
    ]
    return LevelSplits(*np.divmod(best, TREE_BINS), *child_stats)
