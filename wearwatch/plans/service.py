"""Scoring service queries: validate API requests and readings, and score them with a model release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.jobs import scoring, serving
from wearwatch.models.releases import VERSION, get_current_release, score_parsed
from wearwatch.operators import features, reports
from wearwatch.operators.validation import filter_valid_readings
from wearwatch.runtime import new_scratch_path
from wearwatch.schema import (
    RECOMMENDATION,
    FEATURES,
    ID,
    MACHINE_ID,
    PREDICTED,
    PROBABILITY,
    REASON,
    RISK_LEVEL,
    MACHINE_TYPE,
)
from wearwatch.sources import calls
from wearwatch.sources.tables import load_table


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "api_requests")


def _load_scoring_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "scoring_readings")


def _load_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "model_releases")


def parse_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse single and batch request bodies into one typed row per machine reading."""
    parsed_requests = calls.parse_requests(
        calls.deduplicate_requests(_load_requests(spark, data_dir))
    )
    return calls.explode_items(parsed_requests).drop("received_at")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation result and error details, quarantining invalid requests."""
    return serving.validate_calls(
        _load_requests(spark, data_dir), new_scratch_path(spark, "verdicts")
    )


def serve_single_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service response for each single-machine request."""
    requests = _load_requests(spark, data_dir)
    releases = _load_releases(spark, data_dir)
    return serving.serve_single_calls(
        requests, releases, new_scratch_path(spark, "single-calls")
    )


def serve_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service response for each batch request."""
    requests = _load_requests(spark, data_dir)
    releases = _load_releases(spark, data_dir)
    return serving.serve_batch_calls(
        requests, releases, new_scratch_path(spark, "batch-calls")
    )


def validate_scoring_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each new reading against the service's rules and list its invalid fields."""
    valid_df, rejected_df = scoring.validate_table(
        spark,
        _load_scoring_readings(spark, data_dir),
        new_scratch_path(spark, "validated"),
    )
    return valid_df.select(ID, F.lit(True).alias("is_valid")).unionByName(
        rejected_df.select(
            ID, F.lit(False).alias("is_valid"), F.col(REASON).alias("bad_fields")
        ),
        allowMissingColumns=True,
    )


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve serving features for each valid new reading."""
    return features.serving_features(
        filter_valid_readings(_load_scoring_readings(spark, data_dir))
    ).select(ID, *FEATURES)


def score_with_current_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new readings with the latest valid model release, quarantining invalid readings."""
    readings = _load_scoring_readings(spark, data_dir)
    releases = _load_releases(spark, data_dir)
    scores = scoring.score_table(
        spark, readings, releases, new_scratch_path(spark, "scores")
    )
    return scores.accepted.select(
        ID, MACHINE_ID, MACHINE_TYPE, VERSION, PREDICTED, PROBABILITY
    )


def quick_risk_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a what-if risk estimate for each valid new reading, holding operating stress at a neutral value."""
    release = get_current_release(_load_releases(spark, data_dir))
    scored_df = score_parsed(
        filter_valid_readings(_load_scoring_readings(spark, data_dir)),
        release,
        constant_stress=True,
    )
    return reports.with_risk_labels(scored_df).select(
        ID, VERSION, PROBABILITY, RISK_LEVEL, RECOMMENDATION
    )


def rescore_risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore archived readings with the current release and count the transitions between risk bands."""
    archive = load_table(spark, data_dir, "past_predictions")
    return scoring.rescore_archive(
        archive, _load_releases(spark, data_dir), new_scratch_path(spark, "rescored")
    )
