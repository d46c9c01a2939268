"""Validate readings from tables and files, and score them with the current model release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.functions.numbers import finite
from wearwatch.functions.risk import BANDS, risk_band
from wearwatch.models.releases import VERSION, get_current_release, score_readings
from wearwatch.operators.aggregates import build_dimension_grid
from wearwatch.operators.validation import (
    SERVICE_RULES,
    ValidationRules,
    validate_readings,
)
from wearwatch.runtime import broadcast_if_small
from wearwatch.schema import (
    ID,
    PREDICTED,
    PROBABILITY,
    READING_COLUMNS,
    READINGS_SCHEMA,
    REASON,
    SCORED_AT,
    SENSORS,
    MACHINE_TYPE,
)
from wearwatch.sources import files
from wearwatch.sources.csv_files import Source, read_source, read_written_csv, write_csv
from wearwatch.sources.tables import RoutedFrames, write_routed, write_table
from wearwatch.sources.uploads import UploadSource, read_uploads

NO_BAND = "none"


def validate_table(
    spark: SparkSession,
    readings: Source,
    output_dir: str,
    rules: ValidationRules = SERVICE_RULES,
) -> RoutedFrames:
    """Write raw readings to the ``readings`` table, quarantining rows that fail validation."""
    validated_df = validate_readings(
        read_source(spark, readings, READINGS_SCHEMA), rules
    )
    return write_routed(validated_df, output_dir, "readings")


def score_table(
    spark: SparkSession, readings: Source, releases: DataFrame, output_dir: str
) -> RoutedFrames:
    """Score readings and write them to the ``scores`` table, quarantining invalid rows."""
    scored_df = score_readings(
        read_source(spark, readings, READINGS_SCHEMA), get_current_release(releases)
    )
    return write_routed(scored_df, output_dir, "scores")


def score_uploads(
    spark: SparkSession, uploads: UploadSource, releases: DataFrame, output_dir: str
) -> DataFrame:
    """Incrementally score unprocessed uploads and return the predictions from all runs.

    Run ``n`` writes ``lines/n`` with its quarantine, then the CSV ``predictions/n``, and finally commits its
    file IDs to ``finished/n``. A run interrupted before that commit is retried with the same run ID.
    """
    release = get_current_release(releases)
    run_id = len(files.glob_paths(spark, f"{output_dir}/finished/*/_SUCCESS"))
    lines_df = read_uploads(spark, uploads, "scoring").withColumnRenamed(
        REASON, "unreadable"
    )
    if run_id:
        processed_files_df = spark.read.parquet(
            *[f"{output_dir}/finished/{i}" for i in range(run_id)]
        )
        lines_df = lines_df.join(
            broadcast_if_small(processed_files_df), "file_id", "left_anti"
        )
    scored_df = score_readings(lines_df, release).withColumn(
        REASON, F.coalesce("unreadable", REASON)
    )
    accepted_df, quarantine_df = write_routed(
        scored_df.drop("unreadable"), output_dir, f"lines/{run_id}"
    )

    predictions_df = accepted_df.select(
        "file_id", "line_no", *READING_COLUMNS, VERSION, PREDICTED, PROBABILITY
    )
    write_csv(predictions_df, output_dir, f"predictions/{run_id}")
    file_ids_df = (
        accepted_df.select("file_id").union(quarantine_df.select("file_id")).distinct()
    )
    write_table(file_ids_df, output_dir, f"finished/{run_id}")
    prediction_paths = [f"{output_dir}/predictions/{i}" for i in range(run_id + 1)]
    return read_written_csv(spark, prediction_paths, predictions_df.schema)


def rescore_archive(
    predictions: DataFrame, releases: DataFrame, output_dir: str
) -> DataFrame:
    """Rescore the latest archived row for each reading and count readings by old and new risk band.

    Both scores are written to the ``rescored`` table. Rows are scored before deduplication so that two
    probabilities per reading are shuffled instead of the raw sensor strings.
    """
    release = get_current_release(releases)
    archived_df = predictions.select(
        ID,
        SCORED_AT,
        MACHINE_TYPE,
        *SENSORS,
        finite(F.col(PROBABILITY)).alias("archived"),
    )
    latest_df = (
        score_readings(archived_df, release)
        .groupBy(ID, VERSION)
        .agg(
            F.max_by("archived", SCORED_AT).alias("old_probability"),
            F.max_by(PROBABILITY, SCORED_AT).alias("new_probability"),
        )
    )
    band_columns = {
        f"{prefix}_band": F.coalesce(
            risk_band(F.col(f"{prefix}_probability")), F.lit(NO_BAND)
        )
        for prefix in ("old", "new")
    }
    rescored_df = write_table(
        latest_df.withColumns(band_columns), output_dir, "rescored"
    )
    transition_counts_df = rescored_df.groupBy(*band_columns).agg(
        F.count("*").alias("readings")
    )
    all_transitions_df = build_dimension_grid(
        predictions.sparkSession, **dict.fromkeys(band_columns, (*BANDS, NO_BAND))
    )
    return all_transitions_df.join(
        F.broadcast(transition_counts_df), list(band_columns), "left"
    ).fillna({"readings": 0})
