"""A trained model that scores raw readings, bundling classifiers with their fitted preprocessing and scaler."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.errors import ModelUnavailableError
from wearwatch.models.classifiers import (
    Boosting,
    Classifier,
    Forest,
    Logistic,
    Settings,
)
from wearwatch.models.ensembles import Ensemble
from wearwatch.models.linear import Linear
from wearwatch.models.selection import compute_auc_by_model, holdout_scores
from wearwatch.models.training_set import (
    TrainingSet,
    prediction_columns,
    with_feature_vector,
    with_predictions,
)
from wearwatch.operators.preparation import Preparation
from wearwatch.operators.scaling import Scaler, scaler_from_json, scaler_to_json
from wearwatch.operators.splits import SPLIT
from wearwatch.operators.validation import with_raw_struct
from wearwatch.runtime import break_codegen_stage, map_concurrently
from wearwatch.schema import FAILURE, FEATURES, ID, REASON
from wearwatch.sources import files
from wearwatch.sources.tables import write_table

_SETTINGS_BY_KIND = {kind.__name__: kind for kind in (Forest, Boosting, Logistic)}
_VERSION_GLOB = "v" + "[0-9]" * 6


@dataclass(frozen=True)
class TrainedModel:
    """One classifier per label, with the fitted preprocessing needed for scoring.

    ``manifest`` holds the training run's metadata, and ``splits`` returns the train or holdout assignment of each ID.
    """

    preparation: Preparation
    scaler: Scaler
    classifiers: Mapping[str, Classifier]
    manifest: dict[str, Any]
    splits: Callable[[], DataFrame]

    @classmethod
    def of(
        cls,
        data: TrainingSet,
        name: str,
        classifiers: Mapping[str, Classifier],
        auc: float | None = None,
        tuned_params: Mapping[str, Any] | None = None,
    ) -> "TrainedModel":
        """Bundle classifiers fitted on ``data`` with their holdout ROC AUC and any tuned hyperparameters."""
        manifest = {
            "model_id": uuid.uuid4().hex,
            "best_model_name": name,
            "best_params": dict(tuned_params or {}),
            "auc_score": auc,
            "feature_names": list(FEATURES),
            "training_date": datetime.now(UTC).isoformat(),
            "dataset_shape": [data.size, len(FEATURES)],
            "max_fit_rows": getattr(
                next(iter(classifiers.values())).settings, "max_fit_rows", None
            ),
        }
        return cls(
            data.preparation,
            data.scaler,
            classifiers,
            manifest,
            lambda: data.table.select(ID, SPLIT),
        )

    @classmethod
    def train(
        cls, labelled: DataFrame, name: str, settings: Settings
    ) -> "TrainedModel":
        """Train a failure classifier on raw labelled readings and evaluate it on the holdout set."""
        data = TrainingSet.without_folds(labelled)
        classifiers = {FAILURE: data.fit(settings)}
        return cls.of(
            data,
            name,
            classifiers,
            compute_auc_by_model(holdout_scores(data, {name: classifiers}))[name],
        )

    def score(self, readings_df: DataFrame) -> DataFrame:
        """Add each label's predicted class and probability to the raw readings. Supports streaming DataFrames.

        Predictions are null for rows with a ``reason``, either set upstream or due to a missing or unseen machine type.
        """
        upstream_reason = (
            F.col(f"raw.{REASON}") if REASON in readings_df.columns else F.lit(None)
        )
        prepared_df = self.preparation.scoring_table(
            with_raw_struct(break_codegen_stage(readings_df))
        ).select("raw", *FEATURES, F.coalesce(upstream_reason, REASON).alias(REASON))
        scored_df = with_predictions(
            with_feature_vector(break_codegen_stage(prepared_df), self.scaler),
            self.classifiers,
        )
        output_columns = [
            column for label in self.classifiers for column in prediction_columns(label)
        ]
        return scored_df.select(
            *[
                F.col("raw")[column].alias(column)
                for column in readings_df.columns
                if column not in (*output_columns, REASON)
            ],
            *[
                F.when(F.isnull(REASON), F.col(column)).alias(column)
                for column in output_columns
            ],
            REASON,
        )

    def describe(self) -> dict[str, Any]:
        """Return model metadata, including per-label feature importances where available."""
        settings = next(iter(self.classifiers.values())).settings
        importances = {
            label: classifier.importances()
            for label, classifier in self.classifiers.items()
            if classifier.settings.has_importances
        }
        return {
            "model_type": settings.description,
            "scaler_type": "z-score by training mean and population standard deviation",
            "feature_names": list(self.scaler),
            "feature_count": len(self.scaler),
            "feature_importances": importances,
        }

    def save(self, model_dir: str) -> None:
        """Save this model as the latest version in ``model_dir``.

        Artifacts are written to the next version directory, which is marked complete last. Until then, readers
        continue to load the previous complete version.
        """
        spark = self.preparation.types.sparkSession
        existing_versions = [
            parse_version(path)
            for path in files.glob_paths(spark, f"{model_dir}/{_VERSION_GLOB}")
        ]
        version_dir = f"{model_dir}/v{max(existing_versions, default=0) + 1:06}"
        self.preparation.save(version_dir)
        write_table(self.splits(), version_dir, "splits")
        entries = map_concurrently(
            lambda label: _save_classifier(
                self.classifiers[label], f"{version_dir}/classifiers/{label}"
            ),
            self.classifiers,
        )
        documents = {
            "classifiers": dict(zip(self.classifiers, entries)),
            "scaler": scaler_to_json(self.scaler),
            "manifest": self.manifest,
            "description": self.describe(),
        }
        for name, document in documents.items():
            files.write_json(spark, f"{version_dir}/{name}.json", document)
        files.mark_complete(spark, version_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TrainedModel":
        """Load the latest complete model version from ``model_dir``."""
        return cls.load_parts(spark, get_latest_version_dir(spark, model_dir))

    @classmethod
    def load_parts(cls, spark: SparkSession, version_dir: str) -> "TrainedModel":
        """Load a model from one of the directories returned by :func:`list_version_dirs`."""
        scaler = scaler_from_json(read_json_artifact(spark, version_dir, "scaler"))
        classifiers = {
            label: _load_classifier(spark, entry, f"{version_dir}/classifiers/{label}")
            for label, entry in read_json_artifact(
                spark, version_dir, "classifiers"
            ).items()
        }
        preparation = Preparation.load(spark, version_dir)
        manifest = read_json_artifact(spark, version_dir, "manifest")
        return cls(
            preparation,
            scaler,
            classifiers,
            manifest,
            lambda: _load_splits(spark, version_dir),
        )


def list_version_dirs(spark: SparkSession, model_dir: str) -> list[str]:
    """List the directories of all complete model versions, newest first."""
    markers = files.glob_paths(spark, f"{model_dir}/{_VERSION_GLOB}/_SUCCESS")
    return [f"{model_dir}/{marker.split('/')[-2]}" for marker in reversed(markers)]


def get_latest_version_dir(spark: SparkSession, model_dir: str) -> str:
    """Return the directory of the latest complete model version."""
    version_dirs = list_version_dirs(spark, model_dir)
    if not version_dirs:
        raise ModelUnavailableError(
            f"No saved model found in {model_dir}. Train one first."
        )
    return version_dirs[0]


def parse_version(version_dir: str) -> int:
    """Parse the 1-based version number from a version directory path."""
    return int(version_dir.rpartition("/v")[2])


def read_json_artifact(
    spark: SparkSession, version_dir: str, name: str
) -> dict[str, Any]:
    """Read a JSON artifact of a saved model, such as its ``manifest`` or ``description``."""
    document = files.read_json(spark, f"{version_dir}/{name}.json")
    if document is None:
        raise ModelUnavailableError(
            f"The model in {version_dir} lacks its {name}. Train it again."
        )
    return document


def _load_splits(spark: SparkSession, version_dir: str) -> DataFrame:
    if not files.is_complete(spark, f"{version_dir}/splits"):
        raise ModelUnavailableError(
            f"The model in {version_dir} lacks the ids that it was trained on. Train it again."
        )
    return spark.read.parquet(f"{version_dir}/splits")


def _save_classifier(classifier: Classifier, path: str) -> dict[str, Any]:
    entry = {
        "kind": type(classifier.settings).__name__,
        "settings": asdict(classifier.settings),
    }
    if isinstance(classifier.model, float):
        return {**entry, "constant": classifier.model}
    if isinstance(classifier.model, Linear):
        return {**entry, "linear": asdict(classifier.model)}
    classifier.model.save(path)
    return (
        {**entry, "ensemble": True} if isinstance(classifier.model, Ensemble) else entry
    )


def _load_classifier(
    spark: SparkSession, entry: dict[str, Any], path: str
) -> Classifier:
    settings = _SETTINGS_BY_KIND[entry["kind"]](**entry["settings"])
    if "constant" in entry:
        return Classifier(settings, entry["constant"])
    if "linear" in entry:
        return Classifier(settings, Linear(**entry["linear"]))
    model_class, subdirs = (
        (Ensemble, ["data"])
        if "ensemble" in entry
        else (settings.model_class, ["metadata", "data"])
    )
    if not all(files.is_complete(spark, f"{path}/{subdir}") for subdir in subdirs):
        raise ModelUnavailableError(
            f"The classifier is missing from {path}. Train it again."
        )
    try:
        return Classifier(settings, model_class.load(path))
    except (Py4JJavaError, PySparkException) as error:
        raise ModelUnavailableError(
            f"The classifier in {path} cannot be read. Train it again."
        ) from error
