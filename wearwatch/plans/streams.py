"""Streaming queries that process all available data in a source table and return the sink's contents."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.models.classifiers import CANDIDATES
from wearwatch.models.releases import VERSION
from wearwatch.models.trained import TrainedModel
from wearwatch.runtime import new_scratch_path
from wearwatch.schema import (
    ID,
    MACHINE_ID,
    PROBABILITY,
    RISK_LEVEL,
    SERVED_CLASS,
    MACHINE_TYPE,
)
from wearwatch.sources.calls import REQUEST_ID
from wearwatch.sources.tables import load_table, stream_table, table_path
from wearwatch.streaming import monitors, scoring


def stream_score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression model, then use it to score the stream of new readings."""
    output_dir = new_scratch_path(spark, "reading-stream")
    model_dir = f"{output_dir}/model"
    model_family = "logistic_regression"
    TrainedModel.train(
        load_table(spark, data_dir, "labelled_readings"),
        model_family,
        CANDIDATES[model_family],
    ).save(model_dir)
    readings = stream_table(spark, data_dir, "scoring_readings")
    scoring.score_readings(
        readings, model_dir, output_dir, interval=None
    ).awaitTermination()
    scores = scoring.read_scores(spark, output_dir).accepted
    return scores.select(
        ID, MACHINE_ID, MACHINE_TYPE, SERVED_CLASS, PROBABILITY, RISK_LEVEL
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid item in the request stream once."""
    output_dir = new_scratch_path(spark, "call-stream")
    requests = stream_table(spark, data_dir, "api_requests")
    releases = load_table(spark, data_dir, "model_releases")
    scoring.score_requests(
        requests, releases, output_dir, interval=None
    ).awaitTermination()
    scores = scoring.read_scores(spark, output_dir).accepted
    return scores.select(
        REQUEST_ID,
        "item_no",
        "machine_id",
        VERSION,
        SERVED_CLASS,
        PROBABILITY,
        RISK_LEVEL,
    )


def stream_score_with_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request's items with the latest valid model release as of the time it was received."""
    output_dir = new_scratch_path(spark, "reloading-stream")
    requests = stream_table(spark, data_dir, "api_requests")
    releases_path = table_path(spark, data_dir, "model_releases")
    scoring.score_requests_with_reload(
        requests, releases_path, output_dir, interval=None
    ).awaitTermination()
    scores = scoring.read_scores(spark, output_dir).accepted
    return scores.select(
        REQUEST_ID, "item_no", "received_at", VERSION, SERVED_CLASS, PROBABILITY
    )


def stream_risk_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fleet risk monitor and return its row count, active alert count and mean risk."""
    output_dir = new_scratch_path(spark, "risk-monitor")
    predictions = stream_table(spark, data_dir, "past_predictions")
    monitors.monitor_fleet_risk(
        predictions, output_dir, interval=None
    ).awaitTermination()
    return (
        monitors.get_metrics_table(spark, output_dir, monitors.FLEET_KEYS)
        .read()
        .drop(*monitors.FLEET_KEYS)
    )


def stream_daily_service_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily predictions, monitored machines and alerts from a stream with late and duplicate rows."""
    output_dir = new_scratch_path(spark, "daily-stats")
    predictions = stream_table(spark, data_dir, "past_predictions")
    monitors.monitor_daily_service(
        predictions, output_dir, interval=None
    ).awaitTermination()
    return monitors.get_metrics_table(spark, output_dir, monitors.DAILY_KEYS).read()


def stream_latest_machine_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the machine risk monitor and return the latest risk for each machine."""
    output_dir = new_scratch_path(spark, "machine-risk")
    predictions = stream_table(spark, data_dir, "past_predictions")
    monitors.monitor_machine_risk(
        predictions, output_dir, interval=None
    ).awaitTermination()
    return monitors.get_metrics_table(spark, output_dir, monitors.MACHINE_KEYS).read()
