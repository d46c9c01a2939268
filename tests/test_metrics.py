"""Tests for exact metrics against brute force, approximate metrics against their error bounds, and cost formulas."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearwatch.operators import estimates, evaluation
from wearwatch.operators.cleaning import clean_sensors
from wearwatch.operators.correlation import correlations
from wearwatch.schema import SENSORS
from wearwatch.sources.tables import load_table

SCORE_DISTRIBUTIONS = {
    "smooth": lambda rng, label: rng.random() ** (1 if label else 3),
    "tied": lambda rng, label: rng.randrange(3 + 2 * label) / 10,
    "crowded": lambda rng, label: 1e-12 * rng.random() ** (2 if label else 9),
    "constant": lambda rng, label: 0.5,
}


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(3)
    labels = [int(rng.random() < 0.05) for _ in range(6000)]
    rows = [
        (name, label, sampler(rng, label))
        for name, sampler in SCORE_DISTRIBUTIONS.items()
        for label in labels
    ]
    rows += [
        ("one class", 0, 0.2),
        ("one class", 1, float("nan")),
        ("one class", None, 0.9),
    ]
    return (
        spark.createDataFrame(
            rows, "model_name string, falha_maquina int, probabilidade_falha double"
        ),
        rows,
    )


def pairwise_auc(rows, model_name):
    negatives, positives = (
        np.array([p for model, y, p in rows if (model, y) == (model_name, c)])
        for c in (0, 1)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.mark.parametrize(
    ("metric", "error"), [(evaluation.roc_auc, 1e-12), (estimates.roc_auc, 0.002)]
)
def test_roc_auc_matches_pairwise_auc(scores, metric, error):
    df, rows = scores
    auc_by_model = {
        row.model_name: row[-1] for row in metric(df, ["model_name"]).collect()
    }
    assert auc_by_model.pop("one class") is None
    assert auc_by_model == pytest.approx(
        {name: pairwise_auc(rows, name) for name in SCORE_DISTRIBUTIONS}, abs=error
    )


def assert_within_rank_error(estimate, quantile, values):
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (quantile + 0.001) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - 0.001) * len(values) - 1
    )


@pytest.mark.parametrize("folder", ["larger_sample_dir", "awkward_dir"])
def test_sensor_quartiles_are_within_rank_error(spark, request, folder):
    readings = load_table(spark, request.getfixturevalue(folder), "labelled_readings")
    cleaned_pdf = clean_sensors(readings).toPandas()
    groups = estimates.sensor_quartiles(readings.repartition(5)).collect()
    assert len(groups) == cleaned_pdf.tipo.nunique() * len(SENSORS)
    for group in groups:
        values = (
            cleaned_pdf[cleaned_pdf.tipo == group.tipo][group.sensor].dropna().tolist()
        )
        assert group.value_count == len(values)
        for estimate, quantile in [(group.q1, 0.25), (group.q2, 0.5), (group.q3, 0.75)]:
            if values:
                assert_within_rank_error(estimate, quantile, values)
            else:
                assert estimate is None


@pytest.mark.parametrize("folder", ["larger_sample_dir", "awkward_dir"])
def test_machine_quantiles_are_within_rank_error(spark, request, folder):
    hot_key_df = spark.range(60_000).select(
        F.lit("busy").alias("id_produto"), (F.rand(1) ** 4).alias("probabilidade_falha")
    )
    history_df = load_table(spark, request.getfixturevalue(folder), "past_predictions")
    predictions_df = history_df.select(*hot_key_df.columns).union(hot_key_df)
    values = defaultdict(list)
    for machine, probability in (
        predictions_df.dropna().where("probabilidade_falha BETWEEN 0 AND 1").collect()
    ):
        values[machine].append(probability)
    machines = estimates.risk_quantiles_by_machine(predictions_df).collect()
    assert {row.id_produto: row.row_count for row in machines} == {
        name: len(probs) for name, probs in values.items()
    }
    for row in machines:
        for estimate, quantile in [(row.p50, 0.5), (row.p75, 0.75), (row.p99, 0.99)]:
            assert_within_rank_error(estimate, quantile, values[row.id_produto])


def test_daily_and_cumulative_distinct_machine_counts_are_within_tolerance(spark):
    timestamp_template = (
        "TIMESTAMP_NTZ '2026-03-01 23:30:00' + make_dt_interval({}) AS scored_at"
    )
    machine_id_expr = "string(id % 30000 + id div 30000 * 5000) AS id_produto"
    fleet_df = spark.range(90_000).selectExpr(
        machine_id_expr, timestamp_template.format("id div 30000")
    )
    edge_case_df = spark.range(2).selectExpr(
        "if(id = 0, '', NULL) AS id_produto", timestamp_template.format("id - 2")
    )
    days = (
        estimates.estimate_distinct_machines(fleet_df.union(edge_case_df))
        .orderBy("score_date")
        .collect()
    )
    assert [row.row_count for row in days] == [1, 1, 30_000, 30_000, 30_000]
    assert [row.machines_on_date for row in days] == pytest.approx(
        [1, 0, 30_000, 30_000, 30_000], rel=0.03
    )
    assert [row.machines_to_date for row in days] == pytest.approx(
        [1, 1, 30_001, 35_001, 40_001], rel=0.03
    )


def test_correlations_drop_nulls_pairwise_like_pandas(spark):
    df = spark.range(0, 500, numPartitions=7).selectExpr(
        "if(id % 7 = 0, NULL, 1e6 + rand(1)) AS offset",
        "if(id % 5 = 0, NULL, id + 200 * rand(2)) AS trend",
        "int(id > 300) AS step",
        "if(id % 5 = 0, rand(3), 0.1D) AS constant_beside_trend",
        "if(id = 1, 1D, NULL) AS single",
    )
    pdf = df.toPandas()
    actual = (
        correlations(df, df.columns).toPandas().set_index(["variable_a", "variable_b"])
    )
    expected = pdf.corr()
    expected.loc["trend", "constant_beside_trend"] = expected.loc[
        "constant_beside_trend", "trend"
    ] = np.nan
    assert len(actual) == 25
    for (col_a, col_b), pair in actual.iterrows():
        assert pair.pair_rows == (pdf[col_a].notna() & pdf[col_b].notna()).sum()
        assert pair.correlation == pytest.approx(
            expected.loc[col_a, col_b], abs=1e-8, nan_ok=True
        )


def test_bucketed_auc_matches_rank_based_auc_without_checkpointing(spark, monkeypatch):
    rng = random.Random(5)
    rows = [
        (name, n % 2, sampler(rng, n % 2))
        for name, sampler in SCORE_DISTRIBUTIONS.items()
        for n in range(400)
    ]
    edge_cases = [
        (1, None),
        (0, float("nan")),
        (1, float("inf")),
        (None, 0.5),
        (2, 0.5),
        (1, -3.0),
        (0, -1.0),
        (0, 1e300),
    ]
    rows += [("smooth", *values) for values in edge_cases] + [
        ("one class", 1, 0.5),
        (None, 1, 1.0),
        (None, 0, 0.0),
    ]
    scores_df = spark.createDataFrame(
        rows, "name string, falha_maquina int, probabilidade_falha double"
    )
    expected = set(evaluation.roc_auc(scores_df, ["name"]).collect())
    monkeypatch.setattr(type(scores_df), "checkpoint", None)
    assert set(evaluation.probability_auc(scores_df, ["name"]).collect()) == expected
