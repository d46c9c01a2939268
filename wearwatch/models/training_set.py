"""Labelled readings that are preprocessed, split and standardized once, then reused across model fits."""

import itertools
from collections import ChainMap
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.numbers import is_finite
from wearwatch.functions.risk import predicted_class
from wearwatch.models.classifiers import (
    MLLIB_BOOSTING_ROWS,
    Classifier,
    Sample,
    Settings,
    fit_boosted_classifiers,
    uses_block_boosting,
    is_large_mllib_forest,
    pinned,
    task_count,
)
from wearwatch.models.histograms import FEATURE_ARRAY
from wearwatch.operators.cleaning import drop_incomplete, label_columns
from wearwatch.operators.preparation import Preparation
from wearwatch.operators.scaling import Scaler, fit_scaler
from wearwatch.operators.splits import (
    HOLDOUT,
    SPLIT,
    TRAIN,
    stratified_holdout,
    stratified_split,
)
from wearwatch.runtime import (
    checkpoint_frame,
    map_concurrently,
    materialize_numeric,
    run_concurrently,
)
from wearwatch.schema import FAILURE, FEATURES, ID, MODE_FLAGS, PREDICTED, PROBABILITY

Splitter = Callable[[DataFrame], DataFrame]
# Model settings paired with the target of the fit, such as a label or a fold.
Task = tuple[Settings, Hashable]

MAX_CONCURRENT_FITS = 20


def with_feature_vector(prepared_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace the twelve feature columns with a standardized ``features`` vector and an equivalent array column.

    Spark prunes whichever column is unused. Null and non-finite values are imputed with the training mean.
    """
    scaled = {name: scaler[name].of(F.col(name)) for name in FEATURES}
    imputed = {
        name: F.when(is_finite(value), value).otherwise(0.0)
        for name, value in scaled.items()
    }
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    features_df = assembler.transform(prepared_df.withColumns(imputed))
    return features_df.withColumn(FEATURE_ARRAY, F.array(*FEATURES)).drop(*FEATURES)


def prediction_columns(label: str) -> tuple[str, str]:
    """Return the predicted class and probability column names for a label."""
    return (
        (PREDICTED, PROBABILITY)
        if label == FAILURE
        else (MODE_FLAGS[label], f"{label}_probability")
    )


def with_predictions(df: DataFrame, classifiers: Mapping[str, Classifier]) -> DataFrame:
    """Add each label's predicted class and probability, and drop the feature vector and array."""
    for label, classifier in classifiers.items():
        prediction_col, probability_col = prediction_columns(label)
        df = classifier.with_probability(df, probability_col)
        df = df.withColumn(prediction_col, predicted_class(F.col(probability_col)))
    return df.drop("features", FEATURE_ARRAY)


def _fit_and_prepare(
    labelled: DataFrame, stress_method: str
) -> tuple[Preparation, DataFrame]:
    """Return the fitted preprocessing and the complete rows, materialized because splitting reads them repeatedly."""
    preparation = Preparation.fit(labelled, stress_method)
    return preparation, materialize_numeric(
        drop_incomplete(preparation.training_table(labelled), FEATURES), "prepared"
    )


def _split_counts(split_df: DataFrame) -> dict[str, dict[str, int]]:
    labels = label_columns(split_df)
    count_exprs = [
        F.count("*").alias("rows"),
        *[F.sum(label).alias(label) for label in labels],
    ]
    count_rows = split_df.groupBy(SPLIT).agg(F.struct(*count_exprs)).collect()
    counts = {split: dict.fromkeys(["rows", *labels], 0) for split in (TRAIN, HOLDOUT)}
    return counts | {split: totals.asDict() for split, totals in count_rows}


@dataclass(frozen=True)
class TrainingSet:
    """Complete labelled rows in shared storage, as feature columns in ``table`` and feature vectors in ``rows``.

    ``counts`` holds each split's row count (``rows``) and the number of positives for each label.
    """

    preparation: Preparation
    scaler: Scaler
    table: DataFrame
    rows: DataFrame
    counts: dict[str, dict[str, int]]

    @classmethod
    def build(
        cls,
        labelled: DataFrame,
        split: Splitter = stratified_split,
        stress_method: str = "zscore",
    ) -> "TrainingSet":
        """Preprocess raw labelled readings and split the rows that have every feature and label."""
        preparation, complete_df = _fit_and_prepare(labelled, stress_method)
        split_df = checkpoint_frame(split(complete_df))
        return cls._laid_out(preparation, split_df, _split_counts(split_df))

    @classmethod
    def without_folds(
        cls, labelled: DataFrame, split: Splitter = stratified_holdout
    ) -> "TrainingSet":
        """Like :meth:`build`, but for a few fits without cross-validation.

        Large datasets are materialized once and never shuffled. They are split and standardized on every read,
        so the DataFrame that ``split`` returns must be cheap to recompute and deterministic.
        """
        preparation, complete_df = _fit_and_prepare(labelled, "zscore")
        split_df = split(complete_df)
        counts = _split_counts(split_df)
        if counts[TRAIN]["rows"] <= MLLIB_BOOSTING_ROWS:
            return cls._laid_out(preparation, split_df, counts)
        scaler = fit_scaler(split_df.filter(F.col(SPLIT) == TRAIN), FEATURES)
        return cls(
            preparation, scaler, split_df, with_feature_vector(split_df, scaler), counts
        )

    def resplit(self, split: Splitter) -> "TrainingSet":
        """Apply a different split to the same rows and refit the scaler on the new training rows."""
        split_df = split(self.table)
        return self._laid_out(self.preparation, split_df, _split_counts(split_df))

    @classmethod
    def _laid_out(
        cls,
        preparation: Preparation,
        split_df: DataFrame,
        counts: dict[str, dict[str, int]],
    ) -> "TrainingSet":
        split_df = checkpoint_frame(pinned(split_df, counts[TRAIN]["rows"]))
        scaler = fit_scaler(split_df.filter(F.col(SPLIT) == TRAIN), FEATURES)
        features_df = checkpoint_frame(
            with_feature_vector(split_df, scaler).drop(FEATURE_ARRAY)
        )
        return cls(preparation, scaler, split_df, features_df, counts)

    @property
    def size(self) -> int:
        """The total row count across both splits."""
        return sum(split["rows"] for split in self.counts.values())

    @property
    def training_rows(self) -> DataFrame:
        """The rows in the training split."""
        return self.rows.filter(F.col(SPLIT) == TRAIN)

    @property
    def holdout_rows(self) -> DataFrame:
        """The rows in the holdout split, which are never used for training."""
        return self.rows.filter(F.col(SPLIT) == HOLDOUT)

    def run_fits(
        self, work: Callable[[Settings, Any], Any], tasks: Sequence[Task]
    ) -> dict[Task, Any]:
        """Call ``work`` on every task, with enough concurrency to keep the cores busy.

        Each running fit caches its own copy of the rows, so concurrency decreases as the data grows.
        """
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        max_concurrency = min(
            MAX_CONCURRENT_FITS, 6 * num_cores // task_count(self.counts[TRAIN]["rows"])
        )

        def run_task_group(num_parts: int) -> dict[Task, Any]:
            group = [task for task in tasks if task[0].parts == num_parts]
            return dict(
                zip(
                    group,
                    map_concurrently(
                        lambda task: work(*task),
                        group,
                        max(2, max_concurrency // num_parts),
                    ),
                )
            )

        return dict(
            ChainMap(
                *map_concurrently(
                    run_task_group, {settings.parts for settings, _ in tasks}
                )
            )
        )

    def fit(self, settings: Settings, label: str = FAILURE) -> Classifier:
        """Fit a classifier for one label on all training rows."""
        training_df = self.training_rows
        num_rows = self.counts[TRAIN]["rows"]
        num_positives = self.counts[TRAIN][label]
        if is_large_mllib_forest(settings, num_rows):
            training_df = checkpoint_frame(
                pinned(training_df.select(ID, label, "features"), num_rows)
            )
        return settings.fit(
            Sample(training_df, label, num_positives, num_rows - num_positives)
        )

    def fit_each(
        self, families: Mapping[str, Settings], labels: Sequence[str]
    ) -> dict[str, dict[str, Classifier]]:
        """Fit one classifier per model family and label concurrently. Large boosted fits share passes over the data."""
        counts = self.counts[TRAIN]
        tasks = list(itertools.product(families.values(), labels))
        num_rows = counts["rows"]
        boosting_tasks = [
            (settings, label)
            for settings, label in tasks
            if uses_block_boosting(settings, num_rows) and 0 < counts[label] < num_rows
        ]
        fitted, boosted = run_concurrently(
            lambda: self.run_fits(
                self.fit, [task for task in tasks if task not in boosting_tasks]
            ),
            lambda: (
                fit_boosted_classifiers(self.training_rows, num_rows, boosting_tasks)
                if boosting_tasks
                else []
            ),
        )
        fitted.update(zip(boosting_tasks, boosted))
        return {
            name: {label: fitted[settings, label] for label in labels}
            for name, settings in families.items()
        }
