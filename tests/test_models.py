"""Tests for fitting, validating, tuning and saving classifiers. Models are kept small so the tests run quickly."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.builders import (
    collect_column,
    make_dataframe,
    labelled,
    make_training_rows,
    make_reading,
)
from wearwatch.errors import ModelUnavailableError
from wearwatch.models import selection
from wearwatch.models.classifiers import CANDIDATES, Boosting, Forest, Logistic, Sample
from wearwatch.models.trained import TrainedModel, get_latest_version_dir
from wearwatch.models.training_set import TrainingSet, with_predictions
from wearwatch.operators.splits import fold_number, random_split
from wearwatch.schema import FAILURE, MODES, PROBABILITY, SENSORS, TORQUE, TOOL_WEAR

SMALL_MODEL_SETTINGS = {
    "forest": Forest(trees=6),
    "boosting": Boosting(rounds=4),
    "logistic": Logistic(max_iterations=15),
}
EDGE_CASE_ROWS = [
    labelled(9001, tipo=None),
    labelled(9002, falha_maquina="?"),
    labelled(9003, tipo="P", **{TORQUE: None}),
    labelled(9004, **dict.fromkeys(SENSORS)),
]


@pytest.fixture(scope="module")
def raw(spark):
    return make_dataframe(
        spark, "labelled_readings", make_training_rows(900) + EDGE_CASE_ROWS
    )


@pytest.fixture(scope="module")
def data(raw):
    return TrainingSet.build(raw)


@pytest.fixture(scope="module")
def comparison(data):
    return selection.compare_candidates(data, SMALL_MODEL_SETTINGS, folds=3)


def probabilities(classifier, df):
    return collect_column(classifier.with_probability(df), PROBABILITY)


def test_candidates_and_grids_match_published_settings():
    assert list(CANDIDATES.values()) == [
        Forest(trees=100, max_depth=None, min_leaf=1, min_split=2),
        Boosting(rounds=100, learning_rate=0.1, max_depth=3, subsample=1),
        Boosting(rounds=100, learning_rate=0.3, max_depth=6, subsample=1),
        Logistic(max_iterations=1000),
    ]
    assert [
        np.prod([len(values) for values in grid.values()])
        for grid in selection.GRIDS.values()
    ] == [81, 54, 36]


def test_drops_incomplete_rows_and_fits_scaler_on_training_rows_only(data):
    assert data.size == 901
    train_features = np.array(
        [row.features.toArray() for row in data.training_rows.collect()]
    )
    assert train_features.mean(axis=0) == pytest.approx(np.zeros(12), abs=1e-9)
    assert train_features.std(axis=0) == pytest.approx(np.ones(12))


def test_select_best_picks_first_on_tie_and_ranks_null_scores_last():
    assert selection.select_best({"a": None, "b": 0.0, "c": 0.0}) == "b"
    assert selection.select_best({"a": None, "b": None}) == "a"


def test_fold_auc_matches_pairwise_auc_of_manual_fit(data, comparison):
    in_fold = fold_number(3) == 2
    train_df = data.training_rows.where(~in_fold)
    failures = train_df.where(F.col(FAILURE) == 1).count()
    fitted = SMALL_MODEL_SETTINGS["logistic"].fit(
        Sample(train_df, FAILURE, failures, train_df.count() - failures)
    )
    val_df = data.training_rows.where(in_fold)
    scores = np.array(probabilities(fitted, val_df))
    failed = np.array(collect_column(val_df, FAILURE)) == 1
    expected_auc = (np.sign(scores[failed][:, None] - scores[~failed]).mean() + 1) / 2
    assert comparison.validation["logistic"].areas[1] == pytest.approx(expected_auc)


@pytest.mark.parametrize("name", SMALL_MODEL_SETTINGS)
def test_holdout_labels_do_not_leak_into_training(data, comparison, name):
    flipped = F.when(F.col("split") == "holdout", 1 - F.col(FAILURE)).otherwise(
        F.col(FAILURE)
    )
    refitted = replace(data, rows=data.rows.withColumn(FAILURE, flipped)).fit(
        SMALL_MODEL_SETTINGS[name]
    )
    assert probabilities(refitted, data.rows) == pytest.approx(
        probabilities(comparison.classifiers[name], data.rows)
    )


@pytest.fixture(scope="module")
def coarse_rows(spark):
    """Build a DataFrame with low-cardinality features so every learner has the same candidate splits."""
    rng = np.random.default_rng(5)
    values = rng.integers(0, 6, (3000, 4)).astype(float)
    failed = rng.random(3000) < 1 / (
        1 + np.exp(3 - values[:, 0] * values[:, 1] / 6 - values[:, 2] / 3)
    )
    table = pa.table(
        {
            "id": np.arange(3000),
            FAILURE: failed.astype(np.int32),
            "values": values.tolist(),
        }
    )
    return (
        spark.createDataFrame(table)
        .withColumn("features", array_to_vector("values"))
        .coalesce(1)
    )


def fold_column():
    return (F.col("id") % 3).cast("int")


def score_with_mllib(df, settings):
    fitted = settings.fit(Sample(df.where(fold_column() != 0), FAILURE, 1, 1))
    return sorted(probabilities(fitted, df.where(fold_column() == 0)))


def reference_forest(df, settings):
    """Fit a random forest recursively, one tree at a time, and return its sorted validation scores.

    MLlib cannot serve as the reference because it merges sibling leaves that predict the same class.
    """
    pdf = df.drop("features").toPandas()
    rng = np.random.default_rng(7)
    values = np.stack(pdf["values"])
    failed = pdf[FAILURE].to_numpy()
    val_mask = pdf.id.to_numpy() % 3 == 0

    def impurity(indices):
        return failed[indices].sum() * (1 - failed[indices].mean())

    def fit_predict(train_idx, predict_mask, depth):
        splits = [
            (impurity(train_idx[left]) + impurity(train_idx[~left]), feature, threshold)
            for feature in rng.choice(4, 2, replace=False)
            for threshold in range(5)
            if settings.min_leaf
            <= (left := values[train_idx, feature] <= threshold).sum()
            <= len(left) - settings.min_leaf
        ]
        if (
            depth == settings.max_depth
            or len(train_idx) < settings.min_split
            or not splits
        ):
            return failed[train_idx].mean()
        _, feature, threshold = min(splits)
        left = values[train_idx, feature] <= threshold
        child_scores = (
            fit_predict(train_idx[mask], predict_mask, depth + 1)
            for mask in (left, ~left)
        )
        return np.where(values[predict_mask, feature] <= threshold, *child_scores)

    bootstrap_samples = rng.choice(np.flatnonzero(~val_mask), (settings.trees, 2000))
    return sorted(
        np.mean(
            [fit_predict(sample, val_mask, 0) for sample in bootstrap_samples], axis=0
        )
    )


def test_forest_downsamples_to_max_fit_rows_and_scores_all_rows(data):
    positives = data.counts["train"][FAILURE]
    sample = Sample(
        data.training_rows, FAILURE, positives, data.counts["train"]["rows"] - positives
    )
    subsample = sample.at_most(60)
    assert (
        sorted(collect_column(subsample.rows, FAILURE))
        == [0] * subsample.negatives + [1] * subsample.positives
    )
    assert (
        subsample.positives
        == round(60 * positives / data.counts["train"]["rows"])
        == 60 - subsample.negatives
    )
    capped, uncapped = (
        data.fit(Forest(trees=5, max_fit_rows=limit)) for limit in (60, None)
    )
    assert 3 * capped.model.totalNumNodes < uncapped.model.totalNumNodes
    assert len(probabilities(capped, data.rows)) == data.size
    assert (
        TrainedModel.of(data, "forest", {FAILURE: capped}).manifest["max_fit_rows"]
        == 60
    )


@pytest.mark.parametrize("partitions", [4, 200])
def test_forest_is_independent_of_partitioning(
    raw, data, comparison, setting, partitions
):
    setting("spark.sql.shuffle.partitions", str(partitions))
    repartitioned = TrainingSet.build(raw.repartition(3))
    expected = probabilities(comparison.classifiers["forest"], data.rows)
    assert (
        probabilities(
            repartitioned.fit(SMALL_MODEL_SETTINGS["forest"]), repartitioned.rows
        )
        == expected
    )


def test_forest_respects_depth_and_node_size_limits(spark, data, tmp_path):
    forest = data.fit(Forest(trees=30, max_depth=5, min_leaf=2, min_split=30)).model
    forest.save(f"{tmp_path}/forest")
    nodes_df = spark.read.parquet(f"{tmp_path}/forest/data").select(
        "treeID", "nodeData.*"
    )
    assert len({tree.toDebugString.partition("\n")[2] for tree in forest.trees}) == 30
    assert max(tree.depth for tree in forest.trees) == 5
    assert nodes_df.where("leftChild >= 0").agg(F.min("rawCount")).first()[0] >= 30
    assert nodes_df.agg(F.min("rawCount")).first()[0] >= 2


def test_failure_modes_are_fitted_separately_and_mode_without_positives_is_constant(
    spark, data, tmp_path
):
    mode_data = data.resplit(random_split)
    fitted = mode_data.fit_each({"forest": SMALL_MODEL_SETTINGS["forest"]}, MODES)[
        "forest"
    ]
    scored_df = with_predictions(mode_data.holdout_rows, fitted)
    assert (
        scored_df.selectExpr(
            "avg(int(fdf = fdf_predito AND fdc = fdc_predito))"
        ).first()[0]
        > 0.93
    )
    TrainedModel.of(mode_data, "forest", fitted).save(str(tmp_path))
    loaded = TrainedModel.load(spark, str(tmp_path))
    high_wear_df = loaded.score(
        make_dataframe(
            spark, "scoring_readings", [make_reading(1, **{TOOL_WEAR: "245"})]
        )
    )
    assert tuple(
        high_wear_df.select("fdf_predito", "fdc_predito", "fa_probability").first()
    ) == (1, 0, 0)


def test_training_on_only_failures_predicts_failure(spark):
    data = TrainingSet.build(
        make_dataframe(
            spark,
            "labelled_readings",
            [labelled(n, falha_maquina="y") for n in range(4)],
        )
    )
    comparison = selection.compare_candidates(data)
    assert set(collect_column(comparison.scores, PROBABILITY)) == {1.0}
    assert comparison.winner == "random_forest"
    assert (
        {folds.mean for folds in comparison.validation.values()}
        == set(comparison.holdout_areas.values())
        == {None}
    )


@pytest.mark.parametrize(
    ("part", "message"),
    [
        ("scaler.json", "lacks its scaler"),
        ("preparation.json", "preparation is missing"),
        (f"classifiers/{FAILURE}/data/_SUCCESS", "classifier is missing"),
    ],
)
def test_load_rejects_incomplete_model(
    spark, data, comparison, tmp_path, part, message
):
    TrainedModel.of(
        data, "logistic", {FAILURE: comparison.classifiers["logistic"]}
    ).save(str(tmp_path))
    Path(get_latest_version_dir(spark, str(tmp_path)), part).unlink()
    with pytest.raises(ModelUnavailableError, match=message):
        TrainedModel.load(spark, str(tmp_path))
