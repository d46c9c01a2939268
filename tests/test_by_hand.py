"""Tests for profiling, metrics and reports on small datasets with hand-computed expected results."""

import math
from datetime import date

import numpy as np
import pytest

from tests.builders import (
    collect_column,
    make_dataframe,
    labelled,
    prediction,
    make_reading,
)
from wearwatch.jobs import preparation
from wearwatch.operators import (
    correlation,
    drift,
    evaluation,
    profiling,
    reports,
    scaling,
)
from wearwatch.operators.overview import build_overview
from wearwatch.schema import (
    AIR_TEMPERATURE,
    HUMIDITY,
    MODE_FLAGS,
    MODES,
    SPEED,
    TORQUE,
    TOOL_WEAR,
)

BY_MODEL = ["model_name"]


def assert_rows(df, expected, order_by=None):
    actual = df.orderBy(*(order_by or df.columns[:1])).collect()
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert tuple(row) == pytest.approx(expected_row)


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        labelled(
            1, falha_maquina="sim", fdf="1", **{AIR_TEMPERATURE: "-1", TORQUE: "0"}
        ),
        labelled(
            2,
            falha_maquina="?",
            fp="y",
            **{AIR_TEMPERATURE: "0", HUMIDITY: "100", TORQUE: "1"},
        ),
        labelled(3, tipo="M", falha_maquina=None, **{HUMIDITY: "100.1", TORQUE: None}),
        labelled(
            4, tipo="M", id_produto="M1", fdc="True", **{SPEED: "-0.1", TORQUE: None}
        ),
        labelled(5, tipo=None, **{TOOL_WEAR: "-3", TORQUE: "4"}),
    ]
    return make_dataframe(spark, "labelled_readings", rows)


@pytest.fixture(scope="module")
def archive(spark):
    rows = [
        prediction(5, 0.0),
        prediction(4, 0.3, fdc_predito=1),
        prediction(3, 0.7, day=6, fp_predito=1),
        prediction(2, 1.0, day=7),
        prediction(1, 1.0, tipo="M", id_produto="M1"),
        prediction(6, math.nan, tipo="M", id_produto="M2"),
    ]
    return make_dataframe(spark, "past_predictions", rows)


@pytest.fixture(scope="module")
def scores(spark):
    def make_score_row(model, actual, probability, **modes):
        mode_defaults = dict.fromkeys([*MODES, *MODE_FLAGS.values()], 0)
        outcome = {
            "falha_maquina": actual,
            "falha_predita": int(probability > 0.5),
            "probabilidade_falha": probability,
        }
        return {"model_name": model, **outcome, **mode_defaults, **modes}

    rows = [
        make_score_row("a", 1, 0.9, fdf=1, fdf_predito=1),
        make_score_row("a", 1, 0.3, fdf=1),
        make_score_row("a", 0, 0.7, fp_predito=1),
        make_score_row("a", 0, 0.3),
        make_score_row("a", 0, 0.1),
        make_score_row("healthy", 0, 0.2),
    ]
    return make_dataframe(spark, "holdout_scores", rows)


def test_profiles_columns_categories_and_missing_or_invalid_values(raw):
    profile = (
        profiling.column_profile(raw)
        .filter("column_name IN ('id', 'tipo', 'torque')")
        .drop("column_count")
    )
    expected = [
        ("id", 1, 5, 5, 5, "integer"),
        ("tipo", 3, 5, 4, 0, "text"),
        ("torque", 8, 5, 3, 3, "number"),
    ]
    assert_rows(profile, expected)
    assert_rows(
        profiling.missing_values(raw),
        [("falha_maquina", 1, 20, 3), ("tipo", 1, 20, 2), ("torque", 2, 40, 1)],
    )
    assert_rows(
        profiling.category_counts(raw, ["tipo"]).drop("column_name"),
        [(1, "L", 2), (2, "M", 2), (3, None, 1)],
    )
    assert_rows(profiling.impossible_values(raw), [(5, 1, 1, 1, 1)])


def test_histogram_includes_empty_bins_and_upper_bound(raw):
    bins = (
        profiling.sensor_histograms(raw, 4).filter("sensor = 'torque'").drop("sensor")
    )
    assert_rows(bins, [(0, 0, 1, 1), (1, 1, 2, 1), (2, 2, 3, 0), (3, 3, 4, 1)])


def test_roc_curve_handles_tied_scores_and_missing_class(scores):
    curve = evaluation.roc_curve(scores, BY_MODEL).select(
        "model_name", "point_no", "threshold", "tpr", "fpr"
    )
    points = [
        (0, None, 0, 0),
        (1, 0.9, 0.5, 0),
        (2, 0.7, 0.5, 1 / 3),
        (3, 0.3, 1, 2 / 3),
        (4, 0.1, 1, 1),
    ]
    expected = [
        *[("a", *point) for point in points],
        ("healthy", 0, None, None, 0),
        ("healthy", 1, 0.2, None, 1),
    ]
    assert_rows(curve, expected, ["model_name", "point_no"])


def test_confusion_matrix_and_classification_report(scores):
    outcomes = evaluation.failure_outcomes(scores, BY_MODEL)
    counts = evaluation.confusion_matrix(outcomes)
    assert collect_column(
        counts, "row_count", ["model_name", "actual", "predicted"]
    ) == [2, 1, 1, 1, 1, 0, 0, 0]
    report = evaluation.classification_report(outcomes).select(
        "model_name", "line", "f1_score", "support", "accuracy"
    )
    mixed_rows = [
        ("0", 2 / 3, 3),
        ("1", 0.5, 2),
        ("macro", 7 / 12, 5),
        ("weighted", 0.6, 5),
    ]
    healthy_rows = [("0", 1, 1), ("1", 0, 0), ("macro", 0.5, 1), ("weighted", 1, 1)]
    expected = [
        *[("a", *row, 0.6) for row in mixed_rows],
        *[("healthy", *row, 1) for row in healthy_rows],
    ]
    assert_rows(report, expected, ["model_name", "line"])


def test_failure_mode_metrics(scores):
    outcomes = evaluation.mode_outcomes(scores, BY_MODEL)
    assert_rows(
        evaluation.multilabel_scores(outcomes, BY_MODEL),
        [("a", 5, 2, 2 / 25, 0.1), ("healthy", 1, 0, 0, 0)],
    )
    wear_report = evaluation.classification_report(outcomes).filter(
        "model_name = 'a' AND mode = 'fdf' AND line = '1'"
    )
    assert_rows(wear_report, [("a", "fdf", "1", 1, 0.5, 2 / 3, 2, 0.8)])


def test_fleet_and_type_summaries_assign_boundary_values_to_lower_band(archive):
    summary = reports.fleet_summary(reports.type_totals(archive))
    assert_rows(summary, [(6, 3, 0.5, 0.6, 2, 1, 2, 1 / 3, 1 / 6, 1 / 3, "M")])
    tied_rates = [
        ("L", 4, 4, 2, 0.5, 0.5, 1, 0, 1, True),
        ("M", 2, 2, 1, 0.5, 1, 1, 1, 1, False),
    ]
    assert_rows(reports.predictions_by_type(archive), tied_rates)
    assert_rows(
        build_overview(archive).filter("panel = 'mean_risk'").select("item", "value"),
        [("L", 0.5), ("M", 1)],
    )
    assert_rows(reports.risk_matrix(archive), [("L", 1, 1, 1), ("M", 0, 0, 1)])


def test_rankings_break_ties_by_id_and_by_listed_order(archive):
    assert collect_column(
        reports.top_risk_predictions(archive, 3), "id", "risk_rank"
    ) == [1, 2, 3]
    assert collect_column(reports.top_critical(archive), "id", "risk_rank") == [1, 2]
    assert collect_column(reports.preview(archive, 2), "id", "row_no") == [1, 2]
    modes = (
        reports.mode_distribution(archive)
        .filter("predicted_cases > 0")
        .drop("display_name")
    )
    assert_rows(modes, [("fdc", 1, 100 / 6, True), ("fp", 1, 100 / 6, False)])


def test_sanity_checks(archive):
    assert_rows(
        reports.sanity_checks(archive),
        [(1, False, 0, True, 0.9 / math.sqrt(0.78 * 1.2), 0.5, False)],
    )


def test_rolling_failure_rate_includes_six_preceding_days(archive):
    trend = reports.daily_trend(archive).filter("tipo = 'L'")
    assert collect_column(trend, "failure_rate_7d", "score_date") == pytest.approx(
        [0, 1 / 3, 1]
    )


def test_daily_drift_uses_kolmogorov_smirnov_distance(spark, raw):
    samples = [(0, "2"), (0, "2.0"), (0, None), (1, "junk"), *[(2, "9")] * 30]
    rows = [
        prediction(row_id, 0.1, day, **{TORQUE: torque})
        for row_id, (day, torque) in enumerate(samples)
    ]
    drift_df = drift.daily_drift(
        raw, make_dataframe(spark, "past_predictions", rows + rows[:1])
    ).filter("sensor = 'torque'")
    assert collect_column(drift_df, "score_date", "score_date") == [
        date(2026, 3, day) for day in (1, 2, 3)
    ]
    expected = [
        (0, None, 1, None, None),
        (2, 2, 1 / 3, 2 / 3, False),
        (30, 9, 0, 1, True),
    ]
    assert_rows(
        drift_df.select(
            "day_values", "day_mean", "missing_share", "ks_distance", "drifted"
        ),
        expected,
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_correlation_ignores_outliers_in_incomplete_pairs(spark, direction):
    complete_pairs = [
        (40 + i % 17 + 3.0 * (i % 5 == 0), float(i % 5 == 0)) for i in range(300)
    ]
    rows = ([(4294967295.0, None)] * 150 + complete_pairs)[::direction]
    matrix = correlation.correlations(
        spark.createDataFrame(rows, "torque double, failed double"),
        ["torque", "failed"],
    )
    expected = [(300, np.corrcoef(np.array(complete_pairs).T)[0, 1])] * 2
    assert_rows(
        matrix.filter("variable_a != variable_b").select("pair_rows", "correlation"),
        expected,
    )


def test_standard_deviation_does_not_overflow_on_large_values(spark):
    df = spark.createDataFrame([(0.0,), (2e160,)], "torque double")
    stats = profiling.describe(profiling.sensor_distribution(df, [TORQUE])).first()
    assert stats.std_value == pytest.approx(math.sqrt(2) * 1e160)
    assert scaling.fit_scaler(df, [TORQUE])[TORQUE] == pytest.approx((1e160, 1e160))


def test_fitted_bounds_type_codes_and_scaler_can_be_reloaded(spark, tmp_path):
    training_df = make_dataframe(
        spark,
        "labelled_readings",
        [labelled(1, tipo="M"), labelled(2, **{TOOL_WEAR: "200"})],
    )
    readings = make_dataframe(spark, "scoring_readings", [make_reading(3)])
    for job in (
        preparation.index_stress,
        preparation.encode_types,
        preparation.standardize,
    ):
        job(training_df, readings, str(tmp_path))
    assert scaling.load_scaler(spark, f"{tmp_path}/stress_bounds.json")[TOOL_WEAR] == (
        100,
        100,
    )
    assert scaling.load_scaler(spark, f"{tmp_path}/scaler.json")[TOOL_WEAR] == (150, 50)
    assert_rows(spark.read.parquet(f"{tmp_path}/type_codes"), [("L", 0), ("M", 1)])
