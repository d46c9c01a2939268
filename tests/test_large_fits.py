"""Tests for large-scale model training. Row thresholds are lowered so small synthetic data takes those code paths."""

import gc
import re
import uuid
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.builders import (
    append_parquet_file,
    collect_column,
    make_dataframe,
    make_training_rows,
    make_reading,
)
from wearwatch.errors import ModelUnavailableError
from wearwatch.jobs import advising
from wearwatch.jobs.retraining import continued_split
from wearwatch.models import boosting, classifiers, forests, training_set
from wearwatch.models.classifiers import Boosting, Forest, Sample
from wearwatch.models.ensembles import TreeTraversal, Ensemble, Tree
from wearwatch.models.explanations import Explainer
from wearwatch.models.histograms import TREE_BINS, Block, bin_rows, merged
from wearwatch.models.linear import Linear
from wearwatch.models.selection import compute_auc_by_model
from wearwatch.models.trained import TrainedModel, get_latest_version_dir
from wearwatch.models.training_set import TrainingSet
from wearwatch.models.tree_runs import BoostingRun, ForestRun
from wearwatch.models.trees import PruningSpec
from wearwatch.operators import splits
from wearwatch.operators.scaling import fit_scaler
from wearwatch.schema import FAILURE, FEATURES, MODES, PROBABILITY, TOOL_WEAR
from wearwatch.sources.tables import load_table, stream_table
from wearwatch.streaming import scoring

ROW_COUNT = 20_000


@pytest.fixture(scope="module")
def sample(spark):
    """Build a sample with low-cardinality features so every learner has the same candidate splits."""
    rng = np.random.default_rng(11)
    values = rng.integers(0, 6, (ROW_COUNT, len(FEATURES))).astype(float)
    failed = rng.random(ROW_COUNT) < 1 / (
        1 + np.exp(3 - values[:, 0] * values[:, 1] / 6 - values[:, 2] / 3)
    )
    table = pa.table(
        {
            "id": np.arange(ROW_COUNT),
            FAILURE: failed.astype(np.int32),
            "values": values.tolist(),
        }
    )
    df = (
        spark.createDataFrame(table)
        .withColumn("features", array_to_vector("values"))
        .coalesce(2)
        .checkpoint()
    )
    return Sample(df, FAILURE, int(failed.sum()), int((~failed).sum()))


def patch_row_thresholds(monkeypatch, threshold):
    monkeypatch.setattr(classifiers, "ROWS_PER_TASK", threshold)
    monkeypatch.setattr(classifiers, "MLLIB_BOOSTING_ROWS", threshold)


def probabilities(classifier, sample):
    return np.array(
        collect_column(
            classifier.with_probability(sample.rows).select("id", PROBABILITY),
            PROBABILITY,
        )
    )


def count_jobs(spark, action):
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def as_lists(trees):
    return [[field.tolist() for field in tree] for tree in trees]


def test_distributed_boosting_matches_mllib(sample, monkeypatch):
    settings = Boosting(rounds=3, learning_rate=0.3, max_depth=4)
    expected = settings.fit(sample)
    patch_row_thresholds(monkeypatch, ROW_COUNT // 3)
    fitted = settings.fit(sample)
    assert isinstance(fitted.model, Ensemble) and not isinstance(
        expected.model, Ensemble
    )
    assert probabilities(fitted, sample) == pytest.approx(
        probabilities(expected, sample), abs=1e-6
    )
    assert fitted.importances() == pytest.approx(expected.importances(), abs=1e-6)


def test_checkpointed_boosting_matches_local_fit_and_unpersists_rdds(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "_TASKS_TO_COLLECT", 2)
    runs = [BoostingRun(0, 0.2, 2, 0.8, (6,)), BoostingRun(1, 0.1, 3, 1.0, (2,))]
    binned = bin_rows(sample.rows, ROW_COUNT, FAILURE, F.col("id") % 3, 3)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    trees_by_run = boosting.boost_distributed(binned, runs)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    blocks = binned.blocks.values().collect()
    assert len(blocks) == 3 and len(set(merged(blocks).draws)) == ROW_COUNT
    assert list(map(as_lists, trees_by_run)) == [
        as_lists(boosting.boost_block(run, merged(blocks))) for run in runs
    ]


def test_distributed_forest_approximates_mllib(sample, monkeypatch):
    settings = Forest(trees=100, min_leaf=100)
    expected = settings.fit(sample)
    patch_row_thresholds(monkeypatch, ROW_COUNT // 3)
    fitted = settings.fit(sample)
    assert isinstance(fitted.model, Ensemble) and not isinstance(
        expected.model, Ensemble
    )
    assert (
        np.abs(probabilities(fitted, sample) - probabilities(expected, sample)).mean()
        < 0.02
    )
    assert fitted.importances() == pytest.approx(expected.importances(), abs=0.03)


def test_scaler_downscales_only_columns_whose_squares_overflow(spark, monkeypatch):
    df = spark.createDataFrame(
        [(1.0, 1e200, None), (5.0, -1e200, None)],
        "plain double, huge double, empty double",
    )
    captured_exprs, select_expr = [], df.selectExpr
    monkeypatch.setattr(
        df,
        "selectExpr",
        lambda *exprs: captured_exprs.extend(exprs) or select_expr(*exprs),
    )
    scaler = fit_scaler(df, df.columns)
    assert scaler == {
        "plain": (3.0, 2.0),
        "huge": (0.0, pytest.approx(1e200)),
        "empty": (None, 1.0),
    }
    assert [expr.rpartition(" AS ")[2] for expr in captured_exprs if "pow" in expr] == [
        "`huge`"
    ]


def test_distributed_forest_respects_tree_limits_and_is_independent_of_partitioning(
    sample, monkeypatch
):
    settings = Forest(trees=12, max_depth=7, min_leaf=4, min_split=40)
    patch_row_thresholds(monkeypatch, ROW_COUNT // 3)
    trees = settings.fit(sample).model.trees
    assert len({tree.rows.tobytes() for tree in trees}) == 12
    assert all(
        tree.rows.min() >= 4 and tree.rows[tree.is_split].min() >= 40 for tree in trees
    )

    def trace_path(tree, row, node=0):
        child = tree.left[node] + (row[tree.feature[node]] > tree.limit[node])
        return (
            [node] if tree.left[node] == node else [node, *trace_path(tree, row, child)]
        )

    values = np.array(collect_column(sample.rows.filter("id < 300"), "values"))
    tree_paths = [[trace_path(tree, row) for row in values] for tree in trees]
    assert max(len(path) for paths in tree_paths for path in paths) == 1 + 7
    assert [tree.leaves_of(values).tolist() for tree in trees] == [
        [path[-1] for path in paths] for paths in tree_paths
    ]
    patch_row_thresholds(monkeypatch, ROW_COUNT // 2)
    assert as_lists(
        settings.fit(sample._replace(rows=sample.rows.repartition(5))).model.trees
    ) == as_lists(trees)


def test_distributed_boosting_explanations_match_mllib(
    spark, sample, monkeypatch, tmp_path
):
    settings = Boosting(rounds=3)
    (model := settings.fit(sample).model).save(f"{tmp_path}/model")
    mllib_explainer = Explainer.load(spark, f"{tmp_path}/model", model.treeWeights)
    patch_row_thresholds(monkeypatch, ROW_COUNT // 3)
    explainer = Explainer.of(settings.fit(sample).model)
    vectors = pa.array(collect_column(sample.rows.filter("id < 50"), "values"))
    actual, expected = (
        e.contributions(vectors).flatten().to_numpy()
        for e in (explainer, mllib_explainer)
    )
    assert actual == pytest.approx(expected, abs=1e-6)
    assert explainer.base_value == pytest.approx(mllib_explainer.base_value, abs=1e-6)


@pytest.fixture(scope="module")
def data(spark):
    return TrainingSet.build(
        make_dataframe(spark, "labelled_readings", make_training_rows(900))
    )


def saved_model(data, settings, monkeypatch, model_dir):
    patch_row_thresholds(monkeypatch, 400)
    model = TrainedModel.of(data, "large", {FAILURE: data.fit(settings)})
    assert isinstance(model.classifiers[FAILURE].model, Ensemble)
    model.save(model_dir)
    return model


@pytest.mark.parametrize("settings", [Forest(trees=4), Boosting(rounds=3)])
def test_saved_ensemble_round_trips_and_is_rejected_if_incomplete(
    spark, data, monkeypatch, tmp_path, settings
):
    model = saved_model(data, settings, monkeypatch, str(tmp_path))
    readings = make_dataframe(
        spark,
        "scoring_readings",
        [
            make_reading(1, **{TOOL_WEAR: "240"}),
            make_reading(2),
            make_reading(3, tipo=None),
        ],
    )
    loaded = TrainedModel.load(spark, str(tmp_path))
    high_wear, low_wear, missing_type = scores = collect_column(
        loaded.score(readings), PROBABILITY
    )
    assert (
        scores == collect_column(model.score(readings), PROBABILITY)
        and high_wear > 0.5 > low_wear
        and missing_type is None
    )
    assert loaded.describe() == model.describe()
    assert loaded.score(readings.filter("id > 3")).collect() == []
    Path(
        get_latest_version_dir(spark, str(tmp_path)),
        f"classifiers/{FAILURE}/data/_SUCCESS",
    ).unlink()
    with pytest.raises(ModelUnavailableError, match="classifier is missing"):
        TrainedModel.load(spark, str(tmp_path))


def test_saved_ensemble_scores_match_across_batch_streaming_and_explanations(
    spark, data, monkeypatch, tmp_path
):
    model = saved_model(
        data, Boosting(rounds=3), monkeypatch, model_dir := f"{tmp_path}/model"
    )
    rows = [make_reading(1, **{TOOL_WEAR: "240"}), make_reading(2)]
    readings = make_dataframe(spark, "scoring_readings", rows)
    batch_scores = collect_column(model.score(readings), PROBABILITY)
    append_parquet_file(tmp_path, "scoring_readings", rows)
    stream = stream_table(spark, str(tmp_path), "scoring_readings")
    scoring.score_readings_with_reload(
        stream, model_dir, f"{tmp_path}/live", None
    ).awaitTermination()
    assert (
        collect_column(
            scoring.read_scores(spark, f"{tmp_path}/live").accepted, PROBABILITY
        )
        == batch_scores
    )
    explanations_df = advising.explain_readings(
        spark, readings, model_dir, f"{tmp_path}/why"
    )
    risk_df = explanations_df.groupBy("id").agg(
        F.expr("1 / (1 + exp(-sum(contribution) - max(base_value))) AS risk")
    )
    assert collect_column(risk_df, "risk") == pytest.approx(batch_scores)


def test_each_boosting_run_caches_only_its_training_rows_in_separate_records(sample):
    runs = [
        BoostingRun(fold, rate, 2, 0.9, (2,))
        for rate in (0.05, 0.1, 0.15)
        for fold in range(4)
    ]
    records = boosting._build_initial_states(
        bin_rows(sample.rows, ROW_COUNT, FAILURE, F.col("id") % 4, 2), runs
    ).collect()
    margin_counts = [
        sum(len(margins) for key, margins in records if key == run_id)
        for run_id in range(len(runs))
    ]
    assert margin_counts == [ROW_COUNT * 3 // 4] * len(runs)


@pytest.mark.parametrize("features", [1, 5, 12])
def test_feature_pair_histograms_are_exact_at_max_gradient(features):
    rng = np.random.default_rng(3)
    num_rows = boosting._ROWS_PER_SUM + 1000
    bins = rng.integers(0, TREE_BINS, (features, num_rows), np.uint8)
    bins[0] = 7
    for sign in (1, -1):
        block = Block(bins=bins, failed=np.full((1, num_rows), sign > 0))
        margins = np.full(num_rows, -50.0 * sign)
        counts, sums = boosting._compute_histograms(
            BoostingRun(0, 0.1, 1, 1.0, (2,)), 1, block, margins, Tree.root(), [0]
        )
        assert np.array_equal(
            counts[:, 0],
            [np.bincount(feature_bins, minlength=TREE_BINS) for feature_bins in bins],
        )
        assert np.array_equal(sums, 4 * sign * counts)


def test_multi_label_boosting_shares_passes_and_matches_separate_fits(
    spark, sample, monkeypatch
):
    patch_row_thresholds(monkeypatch, ROW_COUNT // 2)
    labels = dict(
        zip(MODES, (F.col(FAILURE), F.expr("int(values[3] + id % 3 > 5)"), F.lit(0)))
    )
    df = sample.rows.withColumns({**labels, "split": F.lit("train")})
    counts = {
        "rows": ROW_COUNT,
        **df.agg(*[F.sum(label).alias(label) for label in labels]).first().asDict(),
    }
    data = TrainingSet(None, None, df, df, {"train": counts})
    fitted = {}
    candidates = {
        "shallow": Boosting(rounds=2, max_depth=1),
        "deep": Boosting(rounds=2, learning_rate=0.3),
    }
    assert (
        count_jobs(
            spark, lambda: fitted.update(data.fit_each(candidates, list(labels)))
        )
        <= 2 * 3 + 4
    )
    for name, settings in candidates.items():
        assert fitted[name][MODES[2]].model == 0.0
        for label in MODES[:2]:
            assert as_lists(fitted[name][label].model.trees) == as_lists(
                data.fit(settings, label).model.trees
            )


def test_holdout_auc_is_computed_without_checkpointing(spark, monkeypatch):
    rows = [
        ("sharp", 1, 0.9),
        ("sharp", 0, 0.1),
        ("tied", 1, 0.2),
        ("tied", 0, 0.2),
        ("tied", 0, 0.1),
        ("one", 0, 0.3),
    ]
    scores_df = spark.createDataFrame(rows, ["model_name", FAILURE, PROBABILITY])
    monkeypatch.setattr(type(scores_df), "checkpoint", None)
    assert compute_auc_by_model(scores_df) == {"sharp": 1.0, "tied": 0.75, "one": None}


@pytest.fixture(scope="module")
def deep_trees():
    """Fit trees on noise with far more splits than are evaluated column-wise, plus a pruned and a root-only tree."""
    rng, num_rows = np.random.default_rng(4), 3000
    bins = rng.integers(0, TREE_BINS, (5, num_rows), np.uint8)
    draws = rng.integers(0, 2**64, num_rows, np.uint64)
    block = Block(bins=bins, failed=rng.random((1, num_rows)) < 0.3, draws=draws)
    trees = forests._grow_tree_batch(
        ForestRun(0, 1, 1.0, (PruningSpec(2, 30, 2),)), block, range(2)
    )
    assert all(tree.is_split.sum() > 255 for tree in trees)
    return [*trees, forests.prune_tree(trees[0], PruningSpec(1, 9, 10)), Tree.root()]


def find_leaf(tree, row):
    node = 0
    while tree.left[node] != node:
        node = tree.left[node] + (row[tree.feature[node]] > tree.limit[node])
    return node


@pytest.mark.parametrize("size", [0, 1, 500])
def test_column_wise_traversal_matches_row_wise_traversal(deep_trees, size):
    bins = np.random.default_rng(6).integers(0, TREE_BINS, (5, size), np.uint8)
    for tree in deep_trees:
        assert TreeTraversal(tree).leaves(bins).tolist() == [
            find_leaf(tree, row) for row in bins.T
        ]


def test_binned_forest_scoring_matches_raw_value_scoring_even_at_split_thresholds(
    deep_trees,
):
    edges = [np.arange(TREE_BINS - 1.0)] * 5
    trees = [tree.on_values(edges) for tree in deep_trees]
    assert as_lists(tree.on_bins(edges) for tree in trees) == as_lists(deep_trees)
    values = np.random.default_rng(8).integers(-4, 2 * TREE_BINS + 4, (300, 5)) / 2
    for forest in (trees, trees[2:], trees[3:]):
        expected = sum(
            tree.means[[find_leaf(tree, row) for row in values]] for tree in forest
        ) / len(forest)
        assert Ensemble(forest).probabilities(values).tolist() == expected.tolist()


def collect_split_assignments(df):
    return Counter(df.select("id", FAILURE, "split").collect())


@pytest.mark.parametrize("ids", ["id", "id div 20", "if(id % 2 = 0, id, NULL)"])
def test_count_based_holdout_matches_rank_based_split(spark, monkeypatch, ids):
    monkeypatch.setattr(splits, "_BAND_BITS", 4)
    df = spark.range(1003).selectExpr(
        f"{ids} AS id", f"int(nullif(id % 11 % 3, 2)) AS {FAILURE}"
    )
    assert collect_split_assignments(
        splits.stratified_holdout(df)
    ) == collect_split_assignments(splits.stratified_split(df))


def test_reading_continued_split_does_not_recompute_join_or_ranking(spark):
    df = spark.range(200).selectExpr("id", f"int(id % 9 = 0) AS {FAILURE}")
    previous_df, new_df = (
        splits.stratified_split(df.filter(predicate))
        for predicate in ("id < 120", "id >= 120")
    )
    result_df = continued_split(df, previous_df.select("id", "split"))
    assert count_jobs(spark, result_df.collect) == 1
    assert collect_split_assignments(result_df) == collect_split_assignments(
        previous_df
    ) + collect_split_assignments(new_df)


@pytest.fixture(scope="module")
def unshuffled(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training_set, "MLLIB_BOOSTING_ROWS", 400)
        patch.setattr(training_set, "pinned", None)
        return TrainingSet.without_folds(
            make_dataframe(spark, "labelled_readings", make_training_rows(900))
        )


def test_large_training_set_without_folds_has_same_split_and_scaler(data, unshuffled):
    assert unshuffled.counts == data.counts and collect_split_assignments(
        unshuffled.rows
    ) == collect_split_assignments(data.rows)
    assert unshuffled.scaler == {
        name: pytest.approx(scale, abs=1e-9) for name, scale in data.scaler.items()
    }


def test_forest_without_row_limit_is_independent_of_unshuffled_row_layout(
    data, unshuffled, monkeypatch
):
    settings = Forest(trees=2, max_depth=2, max_fit_rows=None)
    expected = data.fit(settings).importances()
    monkeypatch.setattr(classifiers, "MOST_DRAWN_ROWS", 400)
    assert unshuffled.fit(settings).importances() == pytest.approx(expected)


def test_freeze_gc_excludes_imported_modules_but_not_new_objects():
    try:
        assert len(gc.get_objects()) > boosting._OBJECTS_TO_SWEEP
        boosting._freeze_gc()
        new_object = [[]]
        boosting._freeze_gc()
        tracked_objects = gc.get_objects()
        assert len(tracked_objects) < boosting._OBJECTS_TO_SWEEP and any(
            obj is new_object for obj in tracked_objects
        )
    finally:
        gc.unfreeze()


def test_cached_blocks_contain_only_required_fields():
    block = Block(
        bins=np.zeros((2, 4)),
        failed=np.zeros((1, 4)),
        folds=np.arange(4),
        draws=np.arange(4),
    )
    for subsample, expected in (
        (1.0, {"bins", "failed"}),
        (0.8, {"bins", "failed", "draws"}),
    ):
        (_, cached), (_, margins) = boosting._init_block_states(
            {0: BoostingRun(0, 0.1, 3, subsample, (2,))}, block
        )
        assert set(vars(cached)) == expected and len(margins) == 3


def test_logistic_and_boosted_models_match_with_and_without_folds(
    data, unshuffled, monkeypatch
):
    patch_row_thresholds(monkeypatch, 400)
    candidates = {
        "logistic": classifiers.Logistic(max_iterations=5),
        "boosted": Boosting(rounds=2),
    }
    expected, fitted = (
        dataset.fit_each(candidates, [FAILURE]) for dataset in (data, unshuffled)
    )
    for name in candidates:
        actual = probabilities(fitted[name][FAILURE], unshuffled)
        assert actual == pytest.approx(
            probabilities(expected[name][FAILURE], data), abs=1e-9
        )


def test_what_if_with_saved_ensemble_avoids_vector_udfs(
    spark, data, monkeypatch, tmp_path, capsys
):
    saved_model(data, Boosting(rounds=3), monkeypatch, str(tmp_path))
    readings = make_dataframe(
        spark,
        "scoring_readings",
        [make_reading(1, **{TOOL_WEAR: "240"}), make_reading(2)],
    )
    what_if_df = advising.estimate_what_if(spark, readings, str(tmp_path))
    what_if_df.explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "UDF(" not in plan
    high_wear, low_wear = collect_column(what_if_df, PROBABILITY)
    assert high_wear > 0.5 > low_wear


def test_binned_boosting_scores_match_row_wise_traversal(deep_trees, monkeypatch):
    monkeypatch.setattr(Tree, "rows_in", None)
    shallow_tree = forests.prune_tree(deep_trees[0], PruningSpec(1, 5, 2))
    trees = [
        tree.on_values([np.arange(TREE_BINS - 1.0)] * 5)
        for tree in (shallow_tree, *deep_trees)
    ]
    model = Ensemble(trees, 0.1)
    values = np.random.default_rng(9).integers(-4, 2 * TREE_BINS + 4, (300, 5)) / 2
    tree_margins = [
        tree.means[[find_leaf(tree, row) for row in values]] * weight
        for tree, weight in zip(trees, model.weights)
    ]
    assert (
        model.probabilities(values).tolist()
        == (1 / (1 + np.exp(-2 * sum(tree_margins)))).tolist()
    )


def test_shallow_boosting_persists_periodically_and_matches_local_fit(
    sample, monkeypatch
):
    binned = bin_rows(sample.rows, ROW_COUNT, FAILURE, F.col("id") % 3, 2)
    persist_calls = []
    persist = type(binned.blocks).persist
    monkeypatch.setattr(
        type(binned.blocks),
        "persist",
        lambda *args: persist_calls.append(args) or persist(*args),
    )
    runs = [BoostingRun(0, 0.2, 2, 0.8, (12,)), BoostingRun(0, 0.1, 3, 1.0, (7,))]
    trees_by_run = boosting.boost_distributed(binned, runs)
    merged_block = merged(binned.blocks.values().collect())
    assert len(persist_calls) == 3
    assert list(map(as_lists, trees_by_run)) == [
        as_lists(boosting.boost_block(run, merged_block)) for run in runs
    ]


def test_shallow_boosting_limits_rows_per_record_and_matches_local_fit(
    sample, monkeypatch
):
    monkeypatch.setattr(boosting, "_SHALLOW_ROWS_PER_RECORD", 3000)
    binned = bin_rows(sample.rows, ROW_COUNT, FAILURE, F.col("id") % 4, 2)
    run = BoostingRun(0, 0.2, 3, 0.8, (6,))
    sizes = [
        len(margins)
        for key, margins in boosting._build_initial_states(binned, [run]).collect()
        if key == 0
    ]
    assert max(sizes) <= 3000 and sum(sizes) == ROW_COUNT * 3 // 4
    (trees,) = boosting.boost_distributed(binned, [run])
    assert as_lists(trees) == as_lists(
        boosting.boost_block(run, merged(binned.blocks.values().collect()))
    )


@pytest.mark.parametrize("failed", [FAILURE, "int(values[0] + values[1] = 10)"])
def test_large_logistic_fit_matches_mllib_in_few_passes(
    spark, sample, monkeypatch, failed
):
    correlated = F.expr(
        "concat(slice(values, 1, 10), array(values[0] - values[1], 0D))"
    )
    df = sample.rows.withColumns(
        {FAILURE: F.expr(failed), "features": array_to_vector(correlated)}
    )
    positives = df.filter(F.col(FAILURE) == 1).count()
    sample, settings = Sample(
        df, FAILURE, positives, ROW_COUNT - positives
    ), classifiers.Logistic(tolerance=1e-11)
    expected, fitted = settings.fit(sample), []
    monkeypatch.setattr(classifiers, "MLLIB_LOGISTIC_ROWS", ROW_COUNT // 2)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert count_jobs(spark, lambda: fitted.append(settings.fit(sample))) <= 15
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert probabilities(fitted[0], sample) == pytest.approx(
        probabilities(expected, sample), abs=1e-6
    )
    assert list(fitted[0].model.coefficients) == pytest.approx(
        list(expected.model.coefficients), abs=1e-4
    )


def test_saved_large_logistic_model_round_trips(spark, data, monkeypatch, tmp_path):
    monkeypatch.setattr(classifiers, "MLLIB_LOGISTIC_ROWS", 400)
    (
        model := TrainedModel.of(
            data, "large", {FAILURE: data.fit(classifiers.Logistic())}
        )
    ).save(str(tmp_path))
    loaded = TrainedModel.load(spark, str(tmp_path))
    assert (
        isinstance(loaded.classifiers[FAILURE].model, Linear)
        and loaded.describe() == model.describe()
    )
    readings = make_dataframe(
        spark,
        "scoring_readings",
        [
            make_reading(1, **{TOOL_WEAR: "240"}),
            make_reading(2),
            make_reading(3, tipo=None),
        ],
    )
    high_wear, low_wear, missing_type = scores = collect_column(
        loaded.score(readings), PROBABILITY
    )
    assert (
        scores == collect_column(model.score(readings), PROBABILITY)
        and high_wear > low_wear
        and missing_type is None
    )


def test_scoring_validated_readings_stays_within_jit_method_size_limit(
    spark, data, setting, tmp_path, capsys
):
    model = TrainedModel.of(
        data, "small", {FAILURE: data.fit(classifiers.Logistic(max_iterations=2))}
    )
    append_parquet_file(tmp_path, "scoring_readings", [make_reading(1)])
    setting("spark.sql.adaptive.enabled", "false")
    scoring._predict_readings(
        load_table(spark, str(tmp_path), "scoring_readings"), model
    ).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
