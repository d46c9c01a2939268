"""Deterministic train/holdout splits.

Rows are assigned by a seeded hash of their ID, so splits do not depend on input order or partitioning
and are stable across task retries.
"""

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.operators.ordering import running_totals_across_blocks
from wearwatch.runtime import checkpoint_frame
from wearwatch.schema import FAILURE, ID

SEED = 42
SPLIT = "split"
TRAIN = "train"
HOLDOUT = "holdout"
CLASS_POSITION = "class_position"

_HASH_BITS = 64
_BLOCKS_PER_TASK = 16
# Number of leading hash bits used to bucket rows in the first pass of the per-class holdout cutoff search.
_BAND_BITS = 14


def _seeded_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), ID)


def _split_name(held_out: Column) -> Column:
    return F.when(held_out, HOLDOUT).otherwise(TRAIN)


def _validate_fraction(fraction: float) -> Fraction:
    if not 0 < fraction < 1:
        raise ValueError(f"The holdout share must lie between 0 and 1, not {fraction}.")
    return Fraction(fraction).limit_denominator(10_000)


def random_split(
    rows: DataFrame, holdout_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Hold out approximately ``holdout_share`` of the rows, without stratification or a shuffle."""
    threshold = int(
        (_validate_fraction(holdout_share) - Fraction(1, 2)) * 2**_HASH_BITS
    )
    return rows.withColumn(SPLIT, _split_name(_seeded_hash(seed) < threshold))


def stratified_split(
    rows: DataFrame, holdout_share: float = 0.2, seed: int = SEED, label: str = FAILURE
) -> DataFrame:
    """Hold out exactly ``holdout_share`` of each class, rounded up.

    Also adds ``class_rows`` and ``class_position``, the row's hash rank within its class, used by :func:`fold_number`.
    Each class is partitioned into evenly sized blocks by hash prefix, so no single task ranks an entire class.
    """
    fraction = _validate_fraction(holdout_share)
    num_blocks = _BLOCKS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_id = F.shiftright(_seeded_hash(seed), _HASH_BITS - num_blocks.bit_length())
    ranked = running_totals_across_blocks(
        rows, [label], block_id, [_seeded_hash(seed), ID], {"rows": F.lit(1)}
    )
    ranked = ranked.withColumnsRenamed(
        {"rows_so_far": CLASS_POSITION, "rows_total": "class_rows"}
    )
    held_out = (F.col(CLASS_POSITION) - 1) * fraction.denominator < F.col(
        "class_rows"
    ) * fraction.numerator
    return ranked.withColumn(SPLIT, _split_name(held_out))


def _find_class_cutoffs(
    rows: DataFrame, label: str, key: Column, target_count: Column
) -> list[tuple]:
    """Find the ``key`` at which each class's cumulative row count reaches ``target_count``.

    Returns (label, key, rows needed at key, total rows at key) tuples. ``target_count`` may reference ``class_rows``.
    """
    by_class = Window.partitionBy(label)
    totals = {
        "so_far": F.sum("count").over(by_class.orderBy("key")),
        "class_rows": F.sum("count").over(by_class),
    }
    counts = rows.groupBy(label, key.alias("key")).count().withColumns(totals)
    rows_needed = target_count - F.col("so_far") + F.col("count")
    return (
        counts.filter(rows_needed.between(1, F.col("count")))
        .select(label, "key", rows_needed, "count")
        .collect()
    )


def stratified_holdout(
    rows: DataFrame, holdout_share: float = 0.2, seed: int = SEED, label: str = FAILURE
) -> DataFrame:
    """Assign the same ``split`` as :func:`stratified_split` without shuffling or ranking the rows.

    Intended for materialized input with few classes. Two aggregations over IDs and labels find each class's cutoff:
    first the hash bucket, then the exact hash. Falls back to ranking all rows if a cutoff splits rows with equal hashes.
    """
    fraction = _validate_fraction(holdout_share)
    row_hash = _seeded_hash(seed)
    bucket = F.shiftright(row_hash, _HASH_BITS - _BAND_BITS)

    def lookup_by_class(cutoffs: list[tuple], field_index: int) -> Column:
        cases = [
            F.when(F.col(label).eqNullSafe(cutoff[0]), cutoff[field_index])
            for cutoff in cutoffs
        ]
        return F.coalesce(*cases, F.lit(None).cast("long"))

    holdout_count = F.expr(
        f"(class_rows * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
    )
    bucket_cutoffs = _find_class_cutoffs(rows, label, bucket, holdout_count)
    hash_cutoffs = _find_class_cutoffs(
        rows.filter(bucket == lookup_by_class(bucket_cutoffs, 1)),
        label,
        row_hash,
        lookup_by_class(bucket_cutoffs, 2),
    )
    if any(rows_needed < tie_count for _, _, rows_needed, tie_count in hash_cutoffs):
        return checkpoint_frame(
            stratified_split(rows, holdout_share, seed, label).drop(
                CLASS_POSITION, "class_rows"
            )
        )
    return rows.withColumn(
        SPLIT, _split_name(row_hash <= lookup_by_class(hash_cutoffs, 1))
    )


def lowest_hash_prefilter(draw: Column, sample_size: int, total_rows: int) -> Column:
    """Build a predicate that keeps the ``sample_size`` lowest of ``total_rows`` 64-bit hashes, plus a wide margin."""
    fraction = Fraction(2 * sample_size + 100, total_rows)
    return draw <= min(
        int((fraction - Fraction(1, 2)) * 2**_HASH_BITS), 2 ** (_HASH_BITS - 1) - 1
    )


def sample_per_class(
    rows: DataFrame, label: str, quotas: Mapping[int, tuple[int, int]], seed: int = SEED
) -> DataFrame:
    """Sample the rows with the lowest hashes in each class. ``quotas`` maps a class to (sample size, total rows).

    Each class is prefiltered to an oversized set of candidates, so only those rows need to be sorted.
    """
    row_hash = F.xxhash64(_seeded_hash(seed))

    def sample_class(class_value: int, sample_size: int, total_rows: int) -> DataFrame:
        candidates = rows.filter(
            (F.col(label) == class_value)
            & lowest_hash_prefilter(row_hash, sample_size, total_rows)
        )
        return candidates.orderBy(row_hash, ID).limit(sample_size)

    return reduce(
        DataFrame.union,
        [sample_class(class_value, *quota) for class_value, quota in quotas.items()],
    )


def fold_number(folds: int) -> Column:
    """Assign the rows of a stratified split to folds 1 to ``folds``, round-robin within each class."""
    return (F.col(CLASS_POSITION) % folds + 1).cast("int")
