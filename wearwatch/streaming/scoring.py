"""Streaming jobs that score readings and service requests.

Each stream appends to the ``scores`` table in its output directory, with rejected rows in the quarantine
partition, and resumes after a restart without losing or duplicating rows.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wearwatch.errors import ModelUnavailableError
from wearwatch.functions.risk import predicted_class, risk_level
from wearwatch.models import releases
from wearwatch.models.releases import VERSION
from wearwatch.models.trained import TrainedModel, list_version_dirs, parse_version
from wearwatch.operators.validation import validate_readings
from wearwatch.schema import (
    PREDICTED,
    PROBABILITY,
    REASON,
    RISK_LEVEL,
    SERVED_CLASS,
    TABLE_SCHEMAS,
)
from wearwatch.sources import calls, files
from wearwatch.sources.calls import REQUEST_ID
from wearwatch.sources.tables import (
    ROUTE,
    RoutedFrames,
    split_routes,
    with_route,
    write_routed,
)
from wearwatch.streaming.runner import DEFAULT_INTERVAL, deduplicate_stream, start

log = logging.getLogger(__name__)


def read_scores(spark: SparkSession, output_dir: str) -> RoutedFrames:
    """Read the accepted and quarantined rows that a scoring stream has written so far."""
    schema = files.read_schema(spark, f"{output_dir}/layout.json")
    path = f"{output_dir}/scores"
    scores_df = spark.read.schema(schema).parquet(
        *([path] if files.exists(spark, path) else [])
    )
    return split_routes(scores_df.select(*schema.names))


def _write_schema(scored_df: DataFrame, output_dir: str) -> None:
    """Save the schema so that the table can be read before any rows are written."""
    files.write_json(
        scored_df.sparkSession,
        f"{output_dir}/layout.json",
        with_route(scored_df).schema.jsonValue(),
    )


def _with_class_and_risk(scored_df: DataFrame) -> DataFrame:
    """Add the predicted class and risk level. Rows with a rejection ``reason`` get no prediction."""
    probability = F.when(F.isnull(REASON), F.col(PROBABILITY))
    return scored_df.withColumns(
        {
            SERVED_CLASS: predicted_class(probability),
            PROBABILITY: probability,
            RISK_LEVEL: risk_level(probability),
        }
    )


def _start_append_stream(
    scored_df: DataFrame, output_dir: str, interval: str | None
) -> StreamingQuery:
    _write_schema(scored_df, output_dir)
    writer = with_route(scored_df).writeStream.format("parquet").partitionBy(ROUTE)
    return start(
        scored_df.sparkSession,
        writer.option("path", f"{output_dir}/scores"),
        output_dir,
        interval,
    )


def score_readings(
    readings_df: DataFrame,
    model_dir: str,
    output_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Score raw readings with a saved model, quarantining invalid rows and machine types unseen in training."""
    model = TrainedModel.load(readings_df.sparkSession, model_dir)
    return _start_append_stream(
        _predict_readings(readings_df, model), output_dir, interval
    )


def _predict_readings(readings_df: DataFrame, model: TrainedModel) -> DataFrame:
    scored_df = model.score(validate_readings(readings_df)).drop(PREDICTED)
    return _with_class_and_risk(scored_df).withColumn(
        "model_id", F.lit(model.manifest["model_id"])
    )


class _ModelReloader:
    """Tracks the latest loadable model version. Each version that fails to load is logged and reported once."""

    def __init__(self, spark: SparkSession, model_dir: str, report_dir: str):
        self._spark = spark
        self._model_dir = model_dir
        self._report_dir = report_dir
        self._version, self._model = 0, None

    def answer(self, readings_df: DataFrame) -> DataFrame:
        """Score readings with the latest model, adding its version."""
        for version_dir in list_version_dirs(self._spark, self._model_dir):
            if parse_version(version_dir) > self._version:
                self._try_loading(version_dir)
        if self._model is None:
            raise ModelUnavailableError(
                f"No saved model in {self._model_dir} can be loaded. Train one first."
            )
        return _predict_readings(readings_df, self._model).withColumn(
            VERSION, F.lit(self._version).cast("bigint")
        )

    def _try_loading(self, version_dir: str) -> None:
        try:
            self._model, self._version = TrainedModel.load_parts(
                self._spark, version_dir
            ), parse_version(version_dir)
        except ModelUnavailableError as error:
            report_path = f"{self._report_dir}/{parse_version(version_dir)}.json"
            if files.read_json(self._spark, report_path) is None:
                log.warning("Passing over a saved model. %s", error)
                files.write_json(
                    self._spark,
                    report_path,
                    {VERSION: parse_version(version_dir), REASON: str(error)},
                )


def score_readings_with_reload(
    readings_df: DataFrame,
    model_dir: str,
    output_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Like :func:`score_readings`, but use the latest loadable model for each micro-batch and add ``model_version``.

    Versions that fail to load are reported under ``broken_models``.
    """
    reloader = _ModelReloader(
        readings_df.sparkSession, model_dir, f"{output_dir}/broken_models"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_routed(reloader.answer(batch_df), output_dir, f"scores/batch={batch_id}")

    _write_schema(reloader.answer(readings_df), output_dir)
    return start(
        readings_df.sparkSession,
        readings_df.writeStream.foreachBatch(write_batch),
        output_dir,
        interval,
    )


def score_requests(
    requests_df: DataFrame,
    catalogue_df: DataFrame,
    output_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Deduplicate requests and score each valid item with the current release.

    Invalid items are quarantined individually. A request with no items is quarantined with its body.
    """
    release = releases.get_current_release(catalogue_df)
    items_df = calls.explode_validated_items(
        calls.validate_requests(deduplicate_stream(requests_df, [REQUEST_ID])),
        whole_calls=False,
    )
    return _start_append_stream(
        _with_class_and_risk(releases.score_parsed(items_df, release)),
        output_dir,
        interval,
    )


def score_requests_with_reload(
    requests_df: DataFrame,
    catalogue_path: str,
    output_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Score each valid request with the release that was active when it was received.

    The catalogue is reloaded for every micro-batch, so a new release needs no restart. A release that fails
    to load is logged, reported under ``broken_releases`` and never replaces a valid one.
    """
    spark = requests_df.sparkSession
    items_df = calls.explode_validated_items(
        calls.validate_requests(deduplicate_stream(requests_df, [REQUEST_ID])),
        whole_calls=True,
    )

    def score_items(df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
        return _with_class_and_risk(
            releases.score_as_of(df, catalogue_df, "received_at")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        catalogue_df = batch_df.sparkSession.read.schema(
            TABLE_SCHEMAS["model_releases"]
        ).parquet(catalogue_path)
        _report_invalid_releases(catalogue_df, output_dir)
        write_routed(
            score_items(batch_df, catalogue_df), output_dir, f"scores/batch={batch_id}"
        )

    _write_schema(
        score_items(
            items_df, spark.read.schema(TABLE_SCHEMAS["model_releases"]).parquet()
        ),
        output_dir,
    )
    return start(
        spark, items_df.writeStream.foreachBatch(write_batch), output_dir, interval
    )


def _report_invalid_releases(catalogue_df: DataFrame, output_dir: str) -> None:
    spark = catalogue_df.sparkSession
    for release in (
        releases.validate_releases(catalogue_df)
        .filter(F.isnotnull(REASON))
        .select(VERSION, REASON)
        .collect()
    ):
        report_path = f"{output_dir}/broken_releases/{release[VERSION]}.json"
        if files.read_json(spark, report_path) is None:
            log.warning("Model release %s cannot be loaded: %s.", *release)
            files.write_json(spark, report_path, release.asDict())
