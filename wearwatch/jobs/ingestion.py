"""Ingest uploaded CSV files and upsert labelled readings into the training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.schema import ID, LABELLED_SCHEMA
from wearwatch.sources.csv_files import Source, read_source
from wearwatch.sources.keyed_table import KeyedTable
from wearwatch.sources.tables import RoutedFrames, write_routed
from wearwatch.sources.uploads import UploadSource, read_uploads

# Lineage columns of an uploaded row. Deduplication keeps the row per ID that sorts last by these columns.
_ORIGIN_COLUMNS = ("uploaded_at", "file_id", "line_no")


def ingest_uploads(
    spark: SparkSession, uploads: UploadSource, kind: str, output_dir: str
) -> RoutedFrames:
    """Load uploaded files of the given kind into the ``<kind>_lines`` table, quarantining invalid lines."""
    return write_routed(read_uploads(spark, uploads, kind), output_dir, f"{kind}_lines")


def merge_uploads(
    spark: SparkSession, labelled: Source, uploads: UploadSource, output_dir: str
) -> DataFrame:
    """Upsert uploaded labelled rows by ID into the stored ``labelled`` table and return its contents.

    The first run initializes the table from ``labelled``. Each row stores its lineage and is only overwritten
    by a later row, so merges are idempotent and independent of file order and batching. The ``outcome`` column
    records whether a row was ``kept``, ``updated`` or ``inserted``.
    """
    table = KeyedTable(spark, f"{output_dir}/labelled", [ID])
    previous_version = table.latest_version()
    version = (previous_version or 0) + 1
    incoming_df = ingest_uploads(
        spark, uploads, "labelled", f"{output_dir}/uploads/{version}"
    ).accepted
    incoming_df = incoming_df.select(*LABELLED_SCHEMA.names, *_ORIGIN_COLUMNS)
    if previous_version is None:
        initial_df = read_source(spark, labelled, LABELLED_SCHEMA).withColumn(
            "outcome", F.lit("kept")
        )
        table.upsert(
            initial_df.unionByName(incoming_df.limit(0), allowMissingColumns=True),
            version=0,
        )
    table.upsert(_get_changed_rows(table.read(), incoming_df), version)
    return table.read()


def _get_changed_rows(target_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    origin = F.struct(*_ORIGIN_COLUMNS)
    latest_df = (
        incoming_df.groupBy(ID)
        .agg(F.max_by(F.struct(*incoming_df.columns), origin).alias("line"))
        .select("line.*")
    )
    existing_df = target_df.select(
        ID, F.col("outcome").alias("last_outcome"), origin.alias("last_origin")
    )
    outcome = F.when(
        F.col("last_outcome").isin("kept", "updated"), "updated"
    ).otherwise("inserted")
    return (
        latest_df.join(existing_df, ID, "left")
        .filter(F.isnull("last_origin.file_id") | (origin > F.col("last_origin")))
        .select(*incoming_df.columns, outcome.alias("outcome"))
    )
