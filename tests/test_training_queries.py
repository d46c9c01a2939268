"""Tests for the invariants and holdout metrics of the training queries.

The four production classifiers must meet their minimum scores on the larger sample. All queries also run with tiny
models on the edge-case tables, where only invariants are checked. ``pytest -m full_models`` runs all queries with
the production models and hyperparameter grids, and enforces the minimum scores.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pytest

from tests.comparing import run_sql
from wearwatch.models.classifiers import CANDIDATES, Boosting, Forest, Logistic
from wearwatch.models.selection import GRIDS, holdout_scores
from wearwatch.models.training_set import TrainingSet
from wearwatch.plans import preparation_sql, service_sql, streams, training
from wearwatch.plans.catalog import named_queries
from wearwatch.schema import (
    FAILURE,
    FEATURES,
    PREDICTED,
    PROBABILITY,
    SERVED_CLASS,
    TOOL_WEAR,
)
from wearwatch.sources.tables import load_table

MIN_HOLDOUT_SCORES = {
    "random_forest": 0.87,
    "gradient_boosting": 0.87,
    "deep_boosting": 0.85,
    "logistic_regression": 0.77,
}
REAL_CANDIDATES = dict(CANDIDATES)
TINY_CANDIDATES = dict(
    zip(
        CANDIDATES,
        [Forest(trees=2), Boosting(rounds=1), Boosting(1, 0.3, 2), Logistic(2)],
    )
)
TINY_GRIDS = dict(
    zip(GRIDS, [{"min_split": (2, 10)}, {"rounds": (1, 2)}, {"rounds": (1, 2)}])
)


@dataclass
class TrainingCase:
    spark: object
    data_dir: str
    full: bool
    started: dict = field(default_factory=dict)

    def compute(self, query):
        return query(self.spark, self.data_dir).toPandas()

    def run(self, query):
        return (
            self.started[query].result()
            if query in self.started
            else self.compute(query)
        )

    def sql(self, statement):
        return run_sql(statement, self.data_dir).to_pandas()

    @property
    def usable(self):
        return self.sql(preparation_sql.PREPARE_TRAINING_TABLE).dropna()

    @property
    def holdout_sizes(self):
        return {
            label: math.ceil(count / 5)
            for label, count in self.usable.falha_maquina.value_counts().items()
        }

    @property
    def training_size(self):
        return len(self.usable) - sum(self.holdout_sizes.values())

    def assert_reaches(self, value, minimum):
        """Assert ``value >= minimum`` for full models only. Tiny models are checked by the caller's invariants."""
        if self.full:
            assert value >= minimum

    def assert_scores(self, scored_df, statement, lift, prediction_col=PREDICTED):
        """Assert that every reading returned by ``statement`` is scored.

        For full models, high-wear readings must also average at least ``lift`` times the overall failure probability.
        """
        expected = self.sql(statement)
        assert sorted(scored_df.id) == sorted(expected.id)
        assert_classes_match_threshold(
            scored_df[prediction_col], scored_df[PROBABILITY]
        )
        is_high_wear = scored_df.id.isin(expected.id[expected[TOOL_WEAR] > 230])
        self.assert_reaches(
            scored_df[PROBABILITY][is_high_wear].mean() / scored_df[PROBABILITY].mean(),
            lift,
        )


@pytest.fixture(
    scope="module", params=["tiny", pytest.param("full", marks=pytest.mark.full_models)]
)
def case(request, spark):
    if request.param == "full":
        yield TrainingCase(
            spark, request.getfixturevalue("larger_sample_dir"), full=True
        )
        return
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        for registry, overrides in ((CANDIDATES, TINY_CANDIDATES), (GRIDS, TINY_GRIDS)):
            for family, value in overrides.items():
                patch.setitem(registry, family, value)
        case = TrainingCase(spark, request.getfixturevalue("awkward_dir"), full=False)
        # Tiny models leave most cores idle, so submit all queries up front unless only a few tests are selected.
        if sum(test.module is request.module for test in request.session.items) > 10:
            queries = [
                query
                for query in named_queries().values()
                if query.__module__ == training.__name__
            ]
            case.started.update(
                {query: pool.submit(case.compute, query) for query in queries}
            )
        yield case


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (1 - labels).sum()
    )


def assert_classes_match_threshold(classes, probabilities):
    assert probabilities.between(0, 1).all()
    assert (classes == (probabilities > 0.5)).all()


def test_production_classifiers_meet_minimum_holdout_auc(spark, larger_sample_dir):
    training_set = TrainingSet.build(
        load_table(spark, larger_sample_dir, "labelled_readings")
    )
    scores = holdout_scores(
        training_set, training_set.fit_each(REAL_CANDIDATES, [FAILURE])
    ).toPandas()
    for family, min_auc in MIN_HOLDOUT_SCORES.items():
        family_scores = scores[scores.model_name == family]
        assert (
            compute_roc_auc(family_scores[FAILURE], family_scores[PROBABILITY])
            >= min_auc
        ), family


@pytest.mark.parametrize("family", CANDIDATES)
def test_each_model_family_scores_train_and_holdout_splits(case, family):
    scored_df = case.run(getattr(training, f"train_{family}"))
    holdout_df = scored_df[scored_df.split == "holdout"]
    assert sorted(scored_df.id) == sorted(case.usable.id)
    assert holdout_df.falha_maquina.value_counts().to_dict() == case.holdout_sizes
    assert_classes_match_threshold(scored_df[PREDICTED], scored_df[PROBABILITY])
    case.assert_reaches(
        compute_roc_auc(holdout_df.falha_maquina, holdout_df[PROBABILITY]),
        MIN_HOLDOUT_SCORES[family],
    )


def test_logistic_weights(case):
    weights = case.run(training.fit_logistic_weights)
    assert list(weights.term) == [*FEATURES, "intercept"] and set(
        weights.rows_used
    ) == {len(case.usable)}
    assert 0 < weights.objective.max() < len(case.usable) * math.log(2)


def test_feature_importance(case):
    ranking = case.run(training.feature_importance).set_index("feature")
    assert set(ranking.index) == set(
        FEATURES
    ) and ranking.importance.sum() == pytest.approx(1)
    weak_feature_importances = ranking.importance[
        ["umidade_relativa", "desgaste_alto", "tipo_encoded"]
    ]
    case.assert_reaches(ranking.importance[TOOL_WEAR], weak_feature_importances.max())


def test_cross_validation(case):
    folds = case.run(training.cross_validate_models)
    assert len(folds) == 20
    for family, rows in folds.groupby("model_name"):
        assert rows.fold_rows.sum() == rows.train_rows.max() == case.training_size
        assert rows.fold_failures.max() - rows.fold_failures.min() <= 1
        assert (rows.cv_mean.max(), rows.cv_std.max()) == pytest.approx(
            (rows.auc.mean(), rows.auc.std(ddof=0))
        )
        case.assert_reaches(
            rows.cv_mean.max(), 0.78 if family == "logistic_regression" else 0.86
        )


def test_model_comparison(case):
    leaderboard = case.run(training.compare_models)
    assert list(leaderboard.model_name) == list(CANDIDATES)
    assert list(leaderboard.index[leaderboard.is_best]) == [
        leaderboard.holdout_auc.idxmax()
    ]
    assert set(leaderboard.holdout_failures) == {case.holdout_sizes[1]}
    for row in leaderboard.itertuples():
        case.assert_reaches(row.holdout_auc, MIN_HOLDOUT_SCORES[row.model_name])


@pytest.mark.parametrize("family", GRIDS)
def test_hyperparameter_tuning(case, family):
    grid_df = case.run(getattr(training, f"tune_{family}"))
    assert list(grid_df.point) == list(
        range(1, math.prod(map(len, GRIDS[family].values())) + 1)
    )
    assert set(grid_df.train_rows) == {case.training_size}
    assert (
        list(grid_df.index[grid_df.is_best])
        == list(grid_df.holdout_auc.dropna().index)
        == [grid_df.cv_auc.idxmax()]
    )
    case.assert_reaches(grid_df.holdout_auc.max(), 0.87)


def test_failure_mode_models(case):
    scored_df = case.run(training.train_failure_mode_models)
    assert (
        len(scored_df) == 5 * len(case.usable)
        and scored_df.groupby("id").split.nunique().max() == 1
    )
    assert_classes_match_threshold(scored_df.predicted, scored_df.probability)
    for _, rows in scored_df.query("split == 'holdout' and mode != 'fa'").groupby(
        "mode"
    ):
        if rows.actual.sum() >= 20:
            case.assert_reaches(compute_roc_auc(rows.actual, rows.probability), 0.8)


def test_failure_mode_model_comparison(case):
    metrics = case.run(training.compare_mode_models)
    assert len(metrics) == 15 and set(metrics.rows_used) == {len(case.usable)}
    (holdout_size,) = set(metrics.eval("true_pos + false_pos + false_neg + true_neg"))
    for family, rows in metrics.groupby("model_name"):
        assert rows.hamming_loss.max() == pytest.approx(
            (rows.false_pos + rows.false_neg).mean() / holdout_size
        )
        case.assert_reaches(1 - rows.hamming_loss.max(), 0.988)
        case.assert_reaches(
            rows.jaccard_macro.max(), 0 if family == "logistic_regression" else 0.05
        )


def test_scoring_with_saved_model(case):
    scored_df = case.run(training.score_with_saved_model)
    case.assert_scores(scored_df, preparation_sql.PREPARE_SCORING_TABLE, lift=3)
    assert list(scored_df[PROBABILITY]) == pytest.approx(
        list(scored_df.probability_before_save), abs=1e-12
    )


def test_scoring_requests_with_saved_model(case):
    scored_df = case.run(training.score_requests_with_saved_model)
    valid_df = case.sql(service_sql.VALIDATE_REQUESTS).query("verdict == 'valid'")
    assert scored_df.request_id.value_counts().to_dict() == dict(
        zip(valid_df.request_id, valid_df.item_count)
    )
    assert_classes_match_threshold(scored_df[SERVED_CLASS], scored_df[PROBABILITY])


def test_serving_requests_with_saved_model(case):
    responses = case.run(training.train_and_serve_calls).set_index("request_id")
    validation_results = case.sql(service_sql.VALIDATE_REQUESTS).set_index("request_id")
    statuses = validation_results.verdict.map({"valid": "ok", "empty": "empty"}).fillna(
        "rejected"
    )
    assert responses.status.to_dict() == statuses.to_dict()
    assert (
        responses.total_machines.dropna().to_dict()
        == validation_results.item_count[statuses != "rejected"].to_dict()
    )
    assert (responses.response.notna() == (responses.status == "ok")).all()


def test_what_if_estimates(case):
    valid_inputs_sql = f"""SELECT * FROM ({service_sql.SERVING_FEATURES}) WHERE umidade_relativa >= 80
        AND velocidade_rotacional BETWEEN 1000 AND 3000 AND torque BETWEEN 3 AND 80 AND {TOOL_WEAR} <= 300"""
    case.assert_scores(
        case.run(training.what_if_with_saved_model), valid_inputs_sql, 1.5, SERVED_CLASS
    )


def test_contributions_and_base_value_sum_to_log_odds(case):
    explanations = case.run(training.explain_failure_risk)
    prepared_df = case.sql(preparation_sql.PREPARE_SCORING_TABLE)
    assert explanations.id.value_counts().to_dict() == dict.fromkeys(prepared_df.id, 12)
    by_reading = explanations.groupby("id")
    log_odds = by_reading.contribution.sum() + by_reading.base_value.first()
    assert list(1 / (1 + math.e**-log_odds)) == pytest.approx(
        list(by_reading[PROBABILITY].first())
    )
    high_wear_contributions = (
        explanations[explanations.id.isin(prepared_df.id[prepared_df[TOOL_WEAR] > 230])]
        .groupby("feature")
        .contribution.mean()
    )
    case.assert_reaches(
        high_wear_contributions[TOOL_WEAR], high_wear_contributions.max()
    )


def test_retraining(case):
    scored_df = case.run(training.retrain_and_promote_model)
    joined_df = case.run(training.train_gradient_boosting).merge(scored_df, on="id")
    assert scored_df.id.is_unique and (joined_df.split_x == joined_df.split_y).all()
    holdout_df = scored_df[scored_df.split == "holdout"].dropna()
    auc_scores = [
        compute_roc_auc(holdout_df[FAILURE], holdout_df[f"{name}_probability"])
        for name in ("incumbent", "challenger")
    ]
    assert [
        scored_df.incumbent_auc.max(),
        scored_df.challenger_auc.max(),
    ] == pytest.approx(auc_scores)
    assert (
        scored_df.promoted == (scored_df.challenger_auc > scored_df.incumbent_auc)
    ).all()
    case.assert_reaches(min(auc_scores), 0.87)


def test_stream_scoring_with_saved_model(case):
    case.assert_scores(
        case.run(streams.stream_score_readings),
        service_sql.SERVING_FEATURES,
        2,
        SERVED_CLASS,
    )


def test_saved_model_summary(case):
    (summary,) = case.run(training.describe_saved_model).itertuples()
    assert (summary.best_model_name, summary.feature_names) == (
        "gradient_boosting",
        ",".join(FEATURES),
    )
    assert summary.dataset_rows == len(case.usable)
    case.assert_reaches(summary.auc_score, 0.87)


def test_publishing_is_idempotent(case):
    first, second = case.run(training.publish_model_if_missing).itertuples(index=False)
    assert (first.trained, second.trained) == (True, False)
    assert first.published_rows == len(case.sql(preparation_sql.PREPARE_SCORING_TABLE))
    assert first[2:] == pytest.approx(second[2:], rel=1e-12)


def test_study_end_to_end(case):
    scored_df = case.run(training.explore_train_and_score_modes)
    case.assert_scores(scored_df, preparation_sql.PREPARE_SCORING_TABLE, lift=3)
    for flag_col in ("fdc_predito", "fte_predito"):
        case.assert_reaches(scored_df[flag_col].sum(), 1)
        case.assert_reaches(1 - scored_df[flag_col].mean(), 0.97)


def test_training_job_end_to_end(case):
    scored_df = case.run(training.train_tune_and_score)
    case.assert_scores(scored_df, preparation_sql.PREPARE_SCORING_TABLE, lift=3)
    assert scored_df.best_model_name.nunique() == scored_df.auc_score.nunique() == 1
    case.assert_reaches(scored_df.auc_score.max(), 0.87)
