"""Queries that ingest, merge and score uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.jobs import ingestion, scoring
from wearwatch.runtime import new_scratch_path
from wearwatch.schema import LABELLED_SCHEMA
from wearwatch.sources.tables import load_table
from wearwatch.sources.uploads import UPLOAD_SCHEMAS


def _load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "uploaded_files")


def _ingest_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    result = ingestion.ingest_uploads(
        spark, _load_uploads(spark, data_dir), kind, new_scratch_path(spark, "uploads")
    )
    return result.accepted.select("file_id", "line_no", *UPLOAD_SCHEMAS[kind].names)


def ingest_labelled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines from labelled files as raw readings and quarantine invalid lines."""
    return _ingest_files(spark, data_dir, "labelled")


def ingest_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines from prediction files with typed scores and quarantine invalid lines."""
    return _ingest_files(spark, data_dir, "predictions")


def score_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid lines from scoring files and return the rows read back from the predictions CSV."""
    releases_df = load_table(spark, data_dir, "model_releases")
    return scoring.score_uploads(
        spark,
        _load_uploads(spark, data_dir),
        releases_df,
        new_scratch_path(spark, "scored-uploads"),
    )


def merge_labelled_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table after upserting corrected and new readings from labelled files."""
    labelled_df = load_table(spark, data_dir, "labelled_readings")
    merged_df = ingestion.merge_uploads(
        spark,
        labelled_df,
        _load_uploads(spark, data_dir),
        new_scratch_path(spark, "merged"),
    )
    return merged_df.select(*LABELLED_SCHEMA.names, "outcome", "file_id")
