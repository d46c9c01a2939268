"""Aggregation helpers shared across reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def aggregate_rows(
    df: DataFrame, agg_structs: Sequence[Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute structs of aggregates in a single pass, returning one row per group and struct."""
    return (
        df.groupBy(*group_cols)
        .agg(F.array(*agg_structs).alias("records"))
        .select(*group_cols, F.inline("records"))
    )


def build_dimension_grid(
    spark: SparkSession, **dimensions: Sequence[str | int]
) -> DataFrame:
    """Build the Cartesian product of small, fixed dimensions so reports can include combinations with no data."""
    grid_df = spark.range(1, numPartitions=1).select()
    for name, values in dimensions.items():
        grid_df = grid_df.withColumn(name, F.explode(F.lit(list(values))))
    return grid_df
