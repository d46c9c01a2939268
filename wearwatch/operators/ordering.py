"""Running totals and ranks over groups of any size.

A standard window processes each group in one task, which fails when a group is a machine type, a class or
the whole table. This module splits the sorted rows into blocks and applies windows within each block, so
the group-level window only processes one subtotal per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.runtime import checkpoint_frame

# A block holds at most 2 ** BLOCK_BITS rows.
BLOCK_BITS = 16


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute running totals of non-null ``measures``, grouped by ``by`` and sorted by ``order``.

    Each measure adds ``<name>_so_far``, which includes the current row, and the group's ``<name>_total``.
    Ties in ``order`` are broken in an arbitrary but fixed order.
    """
    df = checkpoint_frame(df)
    if _fits_one_block(df):
        return _window_totals(
            df.coalesce(1), by or [F.spark_partition_id()], order, measures
        )
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    # Checkpoint the row positions so both downstream branches and any retried task see the same blocks.
    indexed_df = checkpoint_frame(
        sorted_df.withColumn("_position", F.monotonically_increasing_id())
    )
    block = F.shiftright("_position", BLOCK_BITS)
    return running_totals_across_blocks(
        indexed_df, by, block, ["_position"], measures
    ).drop("_position")


def _fits_one_block(checkpointed_df: DataFrame) -> bool:
    """Check whether the rows fit in one block, using a single task that stops once the block size is exceeded."""
    return checkpointed_df.coalesce(1).limit(2**BLOCK_BITS + 1).count() <= 2**BLOCK_BITS


def running_totals_across_blocks(
    df: DataFrame,
    by: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute :func:`running_totals` given a ``block`` number that is non-decreasing in ``order``.

    An offset row is prepended to each block of a group, holding the sum of its preceding blocks and the group total.
    The running sum propagates both to the block's other rows, avoiding a join or broadcast.
    """
    blocks_df = df.withColumn("_block", block)
    subtotals_df = blocks_df.groupBy("_block", *by).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    offsets_df = (
        _window_totals(
            subtotals_df, by, ["_block"], {name: F.col(name) for name in measures}
        )
        .withColumns(
            {
                f"{name}_so_far": F.col(f"{name}_so_far") - F.col(name)
                for name in measures
            }
        )
        .drop(*measures)
        .withColumn("_opens", F.lit(True))
    )
    block_window = (
        Window.partitionBy("_block", *by)
        .orderBy(F.desc("_opens"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_cols = [
        f"{name}_{suffix}" for name in measures for suffix in ("so_far", "total")
    ]
    return (
        blocks_df.withColumns(
            {f"{name}_so_far": expr for name, expr in measures.items()}
        )
        .unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(
            {column: F.sum(column).over(block_window) for column in total_cols}
        )
        .filter(F.isnull("_opens"))
        .drop("_block", "_opens")
    )


def _window_totals(
    df: DataFrame,
    by: Sequence[Column | str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    group_window = Window.partitionBy(*by).orderBy(*order)
    windows = {
        "so_far": group_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        "total": group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(expr).over(window)
            for suffix, window in windows.items()
            for name, expr in measures.items()
        }
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a one-based row number within each group, sorted by ``order``."""
    totals_df = running_totals(df, by, order, {name: F.lit(1)})
    return totals_df.withColumnRenamed(f"{name}_so_far", name).drop(f"{name}_total")


def top_n_rows(
    df: DataFrame, order: Sequence[Column | str], count: int, name: str
) -> DataFrame:
    """Return the top ``count`` rows by ``order``, numbered from 1. Each task emits only its local top rows."""
    top_df = df.orderBy(*order).limit(count)
    return top_df.select(F.row_number().over(Window.orderBy(*order)).alias(name), "*")
