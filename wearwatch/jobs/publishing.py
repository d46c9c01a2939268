"""Publish a model and its predictions for downstream consumers, building them first if needed."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearwatch.errors import MissingInputError, ModelUnavailableError
from wearwatch.jobs.training import write_predictions
from wearwatch.models.classifiers import Forest, Settings, bounded_candidates
from wearwatch.models.trained import TrainedModel
from wearwatch.schema import LABELLED_SCHEMA, READINGS_SCHEMA, REASON
from wearwatch.sources import files
from wearwatch.sources.csv_files import Source, read_source, read_written_csv, write_csv
from wearwatch.sources.tables import ROUTE, split_routes


class PublishResult(NamedTuple):
    """Result of a publish run: whether training ran, the published predictions and the quarantined readings."""

    trained: bool
    predictions: DataFrame
    quarantine: DataFrame


def _completion_marker_path(work_dir: str, model: TrainedModel) -> str:
    return f"{work_dir}/receipts/{model.manifest['model_id']}.json"


def _load_artifacts(
    spark: SparkSession, work_dir: str
) -> tuple[TrainedModel, DataFrame]:
    """Load the model in ``work_dir`` and the predictions it produced, raising if either is missing or incomplete."""
    model = TrainedModel.load(spark, f"{work_dir}/model")
    predictions_path = f"{work_dir}/predictions"
    marker_path = _completion_marker_path(work_dir, model)
    is_complete = all(
        files.is_complete(spark, path)
        for path in (predictions_path, f"{work_dir}/scores")
    )
    if not (is_complete and files.exists(spark, marker_path)):
        raise MissingInputError(
            f"The saved model's predictions are missing from {predictions_path}."
        )
    return model, read_written_csv(
        spark, [predictions_path], files.read_schema(spark, marker_path)
    )


def _train_and_score(
    labelled: DataFrame,
    readings: DataFrame,
    work_dir: str,
    family: str,
    settings: Settings,
) -> None:
    spark = labelled.sparkSession
    TrainedModel.train(labelled, family, settings).save(f"{work_dir}/model")
    model = TrainedModel.load(spark, f"{work_dir}/model")
    predictions_df = write_predictions(model.score(readings), work_dir)
    files.write_json(
        spark,
        _completion_marker_path(work_dir, model),
        predictions_df.schema.jsonValue(),
    )


def _publish_artifacts(
    model: TrainedModel, predictions: DataFrame, publish_dir: str
) -> DataFrame:
    model.save(f"{publish_dir}/models")
    return write_csv(predictions, publish_dir, "data/predictions")


def publish(spark: SparkSession, work_dir: str, publish_dir: str) -> DataFrame:
    """Publish existing artifacts to ``models`` and ``data/predictions``. Incomplete models are rejected."""
    return _publish_artifacts(*_load_artifacts(spark, work_dir), publish_dir)


def publish_if_missing(
    spark: SparkSession,
    labelled: Source,
    readings: Source,
    work_dir: str,
    publish_dir: str,
    family: str = "gradient_boosting",
    max_fit_rows: int | None = Forest.max_fit_rows,
) -> PublishResult:
    """Publish the artifacts in ``work_dir``, training and scoring first if any are missing or incomplete."""
    try:
        artifacts = _load_artifacts(spark, work_dir)
    except (ModelUnavailableError, MissingInputError):
        artifacts = None
    needs_training = artifacts is None
    if needs_training:
        inputs = read_source(spark, labelled, LABELLED_SCHEMA), read_source(
            spark, readings, READINGS_SCHEMA
        )
        _train_and_score(
            *inputs, work_dir, family, bounded_candidates(max_fit_rows)[family]
        )
        artifacts = _load_artifacts(spark, work_dir)
    published_df = _publish_artifacts(*artifacts, publish_dir)
    scores_schema = (
        StructType([*published_df.schema]).add(REASON, "string").add(ROUTE, "string")
    )
    scores_df = spark.read.schema(scores_schema).parquet(f"{work_dir}/scores")
    return PublishResult(
        needs_training, published_df, split_routes(scores_df).quarantine
    )
