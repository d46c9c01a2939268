"""Queries that evaluate candidate models using their stored holdout scores."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.operators import costs, estimates, evaluation
from wearwatch.schema import MACHINE_TYPE
from wearwatch.sources.tables import load_table

_BY_MODEL = ["model_name"]


def _load_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "holdout_scores")


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    return evaluation.roc_auc(_load_holdout_scores(spark, data_dir), _BY_MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC in one pass, without ranking the scores."""
    return estimates.roc_auc(_load_holdout_scores(spark, data_dir), _BY_MODEL)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with one point per distinct score."""
    return evaluation.roc_curve(_load_holdout_scores(spark, data_dir), _BY_MODEL)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return evaluation.confusion_matrix(
        evaluation.failure_outcomes(_load_holdout_scores(spark, data_dir), _BY_MODEL)
    )


def class_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, plus averages and accuracy."""
    return evaluation.classification_report(
        evaluation.failure_outcomes(_load_holdout_scores(spark, data_dir), _BY_MODEL)
    )


def mode_hamming_and_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the multilabel Hamming loss and macro Jaccard score of each model's failure mode predictions."""
    return evaluation.multilabel_scores(
        evaluation.mode_outcomes(_load_holdout_scores(spark, data_dir), _BY_MODEL),
        _BY_MODEL,
    )


def per_mode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for each model and failure mode."""
    return evaluation.classification_report(
        evaluation.mode_outcomes(_load_holdout_scores(spark, data_dir), _BY_MODEL)
    )


def model_quality_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute evaluation metrics for each model and machine type."""
    return evaluation.compute_group_metrics(
        _load_holdout_scores(spark, data_dir), [*_BY_MODEL, MACHINE_TYPE]
    )


def alert_threshold_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cost savings per alert threshold and flag the best threshold."""
    return costs.threshold_costs(_load_holdout_scores(spark, data_dir), _BY_MODEL)
