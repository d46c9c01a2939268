"""The study job: profile the data, compare classifiers, and predict failures and failure modes."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.errors import MissingInputError
from wearwatch.jobs.training import (
    BY_MODEL,
    Recipe,
    holdout_report,
    pick_winner,
    write_predictions,
)
from wearwatch.models.inspection import importance_ranking
from wearwatch.models.selection import holdout_scores
from wearwatch.models.trained import TrainedModel
from wearwatch.models.training_set import TrainingSet
from wearwatch.operators import correlation, evaluation, history, profiling, reports
from wearwatch.operators.imputation import clean_labelled
from wearwatch.operators.splits import random_split
from wearwatch.runtime import run_concurrently
from wearwatch.schema import (
    FAILURE,
    LABELLED_SCHEMA,
    LABELS,
    MODES,
    READINGS_SCHEMA,
    MACHINE_TYPE,
)
from wearwatch.sources.csv_files import Source, read_source
from wearwatch.sources.tables import write_table, write_tables

# Model family used to predict failure modes for new readings.
SCORING_FAMILY = "random_forest"


def write_profile(
    labelled_df: DataFrame, cleaned_df: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write data quality reports for the raw readings and summary statistics for the cleaned ones."""
    raw_distribution = profiling.sensor_distribution(labelled_df)
    profile_tables = {
        "columns": profiling.column_profile(labelled_df),
        "missing_values": profiling.missing_values(labelled_df),
        "value_counts": profiling.category_counts(labelled_df, [MACHINE_TYPE, *LABELS]),
        "sensors": profiling.describe(raw_distribution),
        "outliers": profiling.outlier_fences(raw_distribution),
        "impossible_values": profiling.impossible_values(labelled_df),
        "label_audit": profiling.label_audit(labelled_df),
        "class_balance": profiling.class_balance(labelled_df),
        "histograms": profiling.sensor_histograms(cleaned_df),
        "correlations": correlation.reading_correlations(cleaned_df),
        "modes_by_type": history.modes_by_type(cleaned_df),
    }
    return write_tables(profile_tables, f"{output_dir}/profile")


def _study_failures(
    training_set: TrainingSet, recipe: Recipe, output_dir: str
) -> TrainedModel:
    """Select the best candidate model, write its evaluation reports, then save and return it."""
    best = pick_winner(training_set, output_dir, recipe.candidates)
    scores_df = best.holdout_scores
    report_tables = {
        "holdout_metrics": holdout_report(scores_df),
        "confusion_counts": evaluation.confusion_matrix(
            evaluation.failure_outcomes(scores_df, BY_MODEL)
        ),
        "roc_curve": evaluation.roc_curve(scores_df, BY_MODEL),
    }
    classifier = best.model.classifiers[FAILURE]
    if classifier.settings.has_importances:
        report_tables["feature_importances"] = importance_ranking(
            scores_df.sparkSession, classifier
        )
    write_tables(report_tables, f"{output_dir}/reports")
    best.model.save(f"{output_dir}/model")
    return best.model


def _study_modes(
    training_set: TrainingSet, recipe: Recipe, output_dir: str
) -> TrainedModel:
    """Fit and evaluate each failure-mode model family, then save and return the model used for scoring."""
    fitted_models = training_set.fit_each(recipe.mode_candidates, MODES)
    outcomes_df = evaluation.mode_outcomes(
        holdout_scores(training_set, fitted_models), BY_MODEL
    )
    report_tables = {
        "mode_scores": evaluation.multilabel_scores(outcomes_df, BY_MODEL),
        "mode_metrics": evaluation.classification_report(outcomes_df),
    }
    write_tables(report_tables, f"{output_dir}/reports")
    model = TrainedModel.of(training_set, SCORING_FAMILY, fitted_models[SCORING_FAMILY])
    model.save(f"{output_dir}/mode_model")
    return model


def _write_findings(predictions_df: DataFrame, output_dir: str) -> None:
    report_tables = {
        "predictions_by_type": reports.predictions_by_type(predictions_df),
        "predicted_modes": reports.mode_distribution(predictions_df),
        "risk_matrix": reports.risk_matrix(predictions_df),
        "top_critical": reports.top_critical(predictions_df),
    }
    write_tables(report_tables, f"{output_dir}/reports")


def run_study(
    spark: SparkSession,
    labelled: Source,
    readings: Source,
    output_dir: str,
    recipe: Recipe = Recipe(),
) -> DataFrame:
    """Run the full study, without tuning, and return the predictions for ``readings`` with failure-mode flags.

    Writes ``cleaned``, ``profile``, ``model``, ``mode_model``, the ``predictions`` CSV,
    ``scores`` with its quarantine, and ``reports`` under ``output_dir``.
    """
    labelled = read_source(spark, labelled, LABELLED_SCHEMA)
    readings = read_source(spark, readings, READINGS_SCHEMA)
    if missing_modes := [mode for mode in MODES if mode not in labelled.columns]:
        raise MissingInputError(
            f"The study needs every failure mode, but {', '.join(missing_modes)} is absent."
        )
    cleaned_df = write_table(clean_labelled(labelled), output_dir, "cleaned")
    training_set = TrainingSet.build(cleaned_df, stress_method="minmax")
    failure_model, mode_model, _ = run_concurrently(
        lambda: _study_failures(training_set, recipe, output_dir),
        lambda: _study_modes(training_set.resplit(random_split), recipe, output_dir),
        lambda: write_profile(labelled, cleaned_df, output_dir),
    )
    predictions_df = write_predictions(
        mode_model.score(failure_model.score(readings)), output_dir
    )
    _write_findings(predictions_df, output_dir)
    return predictions_df
