"""Batch and streaming Parquet readers, and writers with quarantine support."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.errors import MissingInputError
from wearwatch.runtime import map_concurrently
from wearwatch.schema import REASON, TABLE_SCHEMAS
from wearwatch.sources import files

ROUTE = "route"


class RoutedFrames(NamedTuple):
    """The accepted and quarantine partitions of a validated table. Quarantined rows include a ``reason``."""

    accepted: DataFrame
    quarantine: DataFrame


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a standard table, raising ``MissingInputError`` if it does not exist."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    if not files.exists(spark, path):
        raise MissingInputError(
            f"The table {name} is missing: nothing found at {path}."
        )
    return path


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_path(spark, data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read one of the standard tables as a file stream with its declared schema.

    A backlog is processed ``files_per_batch`` files at a time, so a restart reprocesses at most one micro-batch.
    """
    path = table_path(spark, data_dir, name)
    if files.is_file(spark, path):
        # The file stream source requires a directory or a glob, so express a single file as a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in ``output_dir`` with ``df`` and return it read back from storage."""
    path = f"{output_dir}/{name}"
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write independent tables concurrently."""
    stored_dfs = map_concurrently(
        lambda name: write_table(tables[name], output_dir, name), tables
    )
    return dict(zip(tables, stored_dfs))


def with_route(validated_df: DataFrame) -> DataFrame:
    """Add the partition column that separates rows with a rejection ``reason`` from valid rows."""
    return validated_df.withColumn(
        ROUTE, F.when(F.isnull(REASON), "accepted").otherwise("quarantine")
    )


def split_routes(routed_df: DataFrame) -> RoutedFrames:
    """Split a table written with :func:`with_route` into accepted and quarantined rows."""
    return RoutedFrames(
        accepted=routed_df.filter(F.col(ROUTE) == "accepted").drop(ROUTE, REASON),
        quarantine=routed_df.filter(F.col(ROUTE) == "quarantine").drop(ROUTE),
    )


def write_routed(validated_df: DataFrame, output_dir: str, name: str) -> RoutedFrames:
    """Write valid rows to ``route=accepted`` and invalid rows to ``route=quarantine``.

    Both partitions are written in one pass and one commit, so the input is parsed once and no row is lost.
    """
    path = f"{output_dir}/{name}"
    routed_df = with_route(validated_df)
    writer = routed_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=ROUTE)
    return split_routes(
        validated_df.sparkSession.read.schema(routed_df.schema).parquet(path)
    )
