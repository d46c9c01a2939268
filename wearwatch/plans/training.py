"""Queries that train, compare, tune, save and publish models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.functions.records import make_struct
from wearwatch.jobs import advising, publishing, retraining, serving, study, training
from wearwatch.jobs.training import BY_MODEL
from wearwatch.models import inspection, selection
from wearwatch.models.classifiers import CANDIDATES
from wearwatch.models.trained import TrainedModel
from wearwatch.models.training_set import (
    TrainingSet,
    prediction_columns,
    with_predictions,
)
from wearwatch.operators import evaluation
from wearwatch.operators.splits import SPLIT, random_split
from wearwatch.runtime import new_scratch_path
from wearwatch.schema import (
    RECOMMENDATION,
    FAILURE,
    ID,
    MACHINE_ID,
    MODES,
    PREDICTED,
    PROBABILITY,
    RISK_LEVEL,
    SERVED_CLASS,
    MACHINE_TYPE,
)
from wearwatch.sources.tables import load_table, write_routed


def _load_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "labelled_readings")


def _load_scoring_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "scoring_readings")


def _train_and_score_splits(
    spark: SparkSession, data_dir: str, family: str
) -> DataFrame:
    dataset = TrainingSet.build(_load_labelled_readings(spark, data_dir))
    scored_df = with_predictions(
        dataset.rows, {FAILURE: dataset.fit(CANDIDATES[family])}
    )
    return scored_df.select(ID, FAILURE, SPLIT, PREDICTED, PROBABILITY)


def _tune_and_save(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    output_dir = new_scratch_path(spark, "tuning")
    tuning_result = training.tune(
        TrainingSet.build(_load_labelled_readings(spark, data_dir)), family, output_dir
    )
    tuning_result.model.save(f"{output_dir}/model")
    return tuning_result.ranking


def _saved_boosting_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> TrainedModel:
    model = TrainedModel.train(
        _load_labelled_readings(spark, data_dir),
        "gradient_boosting",
        CANDIDATES["gradient_boosting"],
    )
    model.save(model_dir)
    return model


def _boosting_model_dir(spark: SparkSession, data_dir: str) -> str:
    model_dir = new_scratch_path(spark, "boosted-model")
    _saved_boosting_model(spark, data_dir, model_dir)
    return model_dir


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and score the training and holdout splits."""
    return _train_and_score_splits(spark, data_dir, "random_forest")


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and score the training and holdout splits."""
    return _train_and_score_splits(spark, data_dir, "gradient_boosting")


def train_deep_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train deeper boosted trees with a higher learning rate and score the training and holdout splits."""
    return _train_and_score_splits(spark, data_dir, "deep_boosting")


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression and score the training and holdout splits."""
    return _train_and_score_splits(spark, data_dir, "logistic_regression")


def fit_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all usable readings and return each feature's weight."""
    return inspection.logistic_weights(_load_labelled_readings(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twelve features by random forest feature importance."""
    dataset = TrainingSet.build(_load_labelled_readings(spark, data_dir))
    return inspection.importance_ranking(
        spark, dataset.fit(CANDIDATES["random_forest"])
    )


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's per-fold ROC AUC from stratified five-fold cross-validation on the training split."""
    dataset = TrainingSet.build(_load_labelled_readings(spark, data_dir))
    folds = selection.stratified_folds(dataset, 5)
    cv_results = selection.cross_validate(dataset, list(CANDIDATES.values()), folds)
    return inspection.fold_table(
        dataset,
        folds,
        {name: cv_results[params] for name, params in CANDIDATES.items()},
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard of the four candidates, saving their holdout reports and the best model."""
    output_dir = new_scratch_path(spark, "comparison")
    selection_result = training.pick_winner(
        TrainingSet.build(_load_labelled_readings(spark, data_dir)), output_dir
    )
    selection_result.model.save(f"{output_dir}/model")
    return selection_result.ranking


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full random forest parameter grid by three-fold ROC AUC and save the refitted best model."""
    return _tune_and_save(spark, data_dir, "random_forest")


def tune_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full gradient boosting parameter grid by three-fold ROC AUC and save the refitted best model."""
    return _tune_and_save(spark, data_dir, "gradient_boosting")


def tune_deep_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full deep boosting parameter grid by three-fold ROC AUC and save the refitted best model."""
    return _tune_and_save(spark, data_dir, "deep_boosting")


def train_failure_mode_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest for each of the five failure modes, returning scores per reading and mode."""
    dataset = TrainingSet.build(_load_labelled_readings(spark, data_dir), random_split)
    models = dataset.fit_each({"random_forest": CANDIDATES["random_forest"]}, MODES)
    training.save_mode_models(dataset, models, new_scratch_path(spark, "modes"))
    mode_structs = []
    for mode in MODES:
        predicted, probability = map(F.col, prediction_columns(mode))
        mode_structs.append(
            make_struct(
                mode=mode,
                actual=F.col(mode),
                split=F.col(SPLIT),
                probability=probability,
                predicted=predicted,
            )
        )
    return with_predictions(dataset.rows, models["random_forest"]).select(
        ID, F.inline(F.array(*mode_structs))
    )


def compare_mode_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three model families on the five failure modes by holdout outcomes, Hamming loss and Jaccard score."""
    dataset = TrainingSet.build(_load_labelled_readings(spark, data_dir), random_split)
    models = dataset.fit_each(training.Recipe().mode_candidates, MODES)
    outcomes_df = evaluation.mode_outcomes(
        selection.holdout_scores(dataset, models), BY_MODEL
    )
    rows_used = F.lit(dataset.size).cast("bigint").alias("rows_used")
    return outcomes_df.join(
        evaluation.multilabel_scores(outcomes_df, BY_MODEL), BY_MODEL
    ).select(
        *BY_MODEL,
        "mode",
        rows_used,
        *evaluation.OUTCOMES,
        "hamming_loss",
        "jaccard_macro",
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new readings with a saved and reloaded model, including the original model's probability for comparison."""
    output_dir = new_scratch_path(spark, "saved-model")
    original_model = _saved_boosting_model(spark, data_dir, f"{output_dir}/model")
    loaded_model = TrainedModel.load(spark, f"{output_dir}/model")
    readings_df = _load_scoring_readings(spark, data_dir)
    baseline_df = original_model.score(readings_df).select(
        *readings_df.columns, F.col(PROBABILITY).alias("probability_before_save")
    )
    scores_df = write_routed(
        loaded_model.score(baseline_df), output_dir, "scores"
    ).accepted
    return scores_df.select(
        ID, MACHINE_ID, MACHINE_TYPE, PREDICTED, PROBABILITY, "probability_before_save"
    )


def score_requests_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a logistic regression, then score the items of valid API requests."""
    output_dir = new_scratch_path(spark, "model-service")
    family = "logistic_regression"
    TrainedModel.train(
        _load_labelled_readings(spark, data_dir), family, CANDIDATES[family]
    ).save(f"{output_dir}/model")
    model = TrainedModel.load(spark, f"{output_dir}/model")
    predictions_df = serving.serve_with_model(
        load_table(spark, data_dir, "api_requests"), model, output_dir
    ).accepted
    return predictions_df.select(
        "request_id",
        "item_no",
        "machine_id",
        SERVED_CLASS,
        PROBABILITY,
        RISK_LEVEL,
        RECOMMENDATION,
    )


def train_and_serve_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a boosted model, then return a summary and JSON response for every logged request."""
    model_dir = _boosting_model_dir(spark, data_dir)
    requests_df = load_table(spark, data_dir, "api_requests")
    return serving.serve_requests_with_model(
        requests_df, model_dir, new_scratch_path(spark, "model-responses")
    )


def what_if_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a saved boosted model's what-if estimate for each new reading within the form's input limits."""
    return advising.estimate_what_if(
        spark,
        _load_scoring_readings(spark, data_dir),
        _boosting_model_dir(spark, data_dir),
    )


def explain_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature contributions to a saved boosted model's failure log-odds for each new reading."""
    model_dir = _boosting_model_dir(spark, data_dir)
    return advising.explain_readings(
        spark,
        _load_scoring_readings(spark, data_dir),
        model_dir,
        new_scratch_path(spark, "explanations"),
    )


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with uploaded labels, compare against a saved boosted model and report whether the new one was promoted."""
    inputs = _load_labelled_readings(spark, data_dir), load_table(
        spark, data_dir, "uploaded_files"
    )
    model_dir = _boosting_model_dir(spark, data_dir)
    return retraining.retrain_and_promote(
        spark, *inputs, model_dir, new_scratch_path(spark, "retraining")
    )


def describe_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a training run from its saved manifest and description."""
    return inspection.saved_model_summary(spark, _boosting_model_dir(spark, data_dir))


def publish_model_if_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the release job twice in a new directory: the first run trains a model and the second reuses it."""
    labelled_df = _load_labelled_readings(spark, data_dir)
    readings_df = _load_scoring_readings(spark, data_dir)
    work_dir = new_scratch_path(spark, "release-work")
    publish_dir = new_scratch_path(spark, "published")
    deterministic_mean = F.avg(F.col(PROBABILITY).cast("decimal(21, 20)")).cast(
        "double"
    )
    attempts = []
    for attempt in (1, 2):
        was_trained, published_df, quarantine_df = publishing.publish_if_missing(
            spark,
            labelled_df,
            readings_df,
            work_dir,
            publish_dir,
            family="logistic_regression",
        )
        row_count, mean_probability = published_df.agg(
            F.count("*"), deterministic_mean
        ).first()
        attempts.append(
            (attempt, was_trained, row_count, quarantine_df.count(), mean_probability)
        )
    schema = "attempt int, trained boolean, published_rows long, rejected_rows long, mean_probability double"
    return spark.createDataFrame(attempts, schema)


def explore_train_and_score_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study job end to end and return new readings with failure and failure mode predictions."""
    return study.run_study(
        spark,
        _load_labelled_readings(spark, data_dir),
        _load_scoring_readings(spark, data_dir),
        new_scratch_path(spark, "study"),
    )


def train_tune_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and score new readings with the best classifier, adding its name and holdout ROC AUC."""
    labelled_df = _load_labelled_readings(spark, data_dir)
    readings_df = _load_scoring_readings(spark, data_dir)
    model, predictions_df = training.train_and_score(
        spark, labelled_df, readings_df, new_scratch_path(spark, "training")
    )
    return predictions_df.withColumns(
        {
            "best_model_name": F.lit(model.manifest["best_model_name"]),
            "auc_score": F.lit(model.manifest["auc_score"]).cast("double"),
        }
    )
