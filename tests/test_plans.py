"""Tests for physical query plans and the runtime guards that keep execution distributed."""

import re
from types import SimpleNamespace

import pytest

from wearwatch import runtime
from wearwatch.errors import WearwatchError
from wearwatch.models.releases import get_current_release, score_readings
from wearwatch.operators.reports import filter_predictions
from wearwatch.plans import evaluation, preparation, profiling, reports, service
from wearwatch.schema import SENSORS
from wearwatch.sources.tables import load_table


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.debug.maxToStringFields", "1000")

    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query",
    [
        preparation.prepare_training_table,
        preparation.stratified_split,
        profiling.sensor_outlier_fences,
        profiling.correlation_matrix,
        evaluation.alert_threshold_costs,
        evaluation.roc_curve_points,
        reports.dashboard_overview,
        reports.machine_comparison,
        reports.daily_sensor_drift,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_exact_percentile(
    spark, sample_dir, plan_of, query
):
    assert not re.search(
        r"Cartesian|NestedLoop|EvalPython|InPandas|percentile\(",
        plan_of(query(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.prepare_training_table,
        preparation.clean_and_drop_sparse_rows,
        service.serving_features,
    ],
)
def test_each_sensor_column_is_parsed_once(spark, sample_dir, plan_of, query):
    assert plan_of(query(spark, sample_dir)).count("RLIKE") == len(SENSORS)


def test_request_bodies_are_parsed_once_and_use_python_udf_only_on_parse_failure(
    spark, sample_dir, plan_of
):
    plan = plan_of(service.parse_request_bodies(spark, sample_dir))
    assert plan.count("parseJson") == 1
    assert (
        len(re.findall(r"read_items\(CASE WHEN \(+isnull\(document", plan))
        == plan.count("read_items")
        == 1
    )
    assert not re.search(r"Cartesian|NestedLoop|BatchEvalPython|InPandas", plan)


@pytest.mark.parametrize(
    ("query", "most"),
    [(preparation.prepare_training_table, 15), (profiling.failure_modes_by_type, 3)],
)
def test_small_lookups_trigger_few_spark_jobs(spark, sample_dir, query, most):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", query.__name__)
    try:
        query(spark, sample_dir).write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(query.__name__)) <= most


def test_session_defaults_preserve_user_config_and_reset_on_outermost_exit(spark):
    default_key = "spark.wearwatch.trial"
    user_key = "spark.sql.shuffle.partitions"
    with runtime.session_defaults(spark, {default_key: "on", user_key: "999"}):
        with runtime.session_defaults(spark, {default_key: "on"}):
            assert spark.conf.get(user_key) == "8"
        assert spark.conf.get(default_key) == "on"
    assert spark.conf.get(default_key, None) is None


def test_scoring_with_release_requires_no_shuffle(spark, sample_dir, plan_of):
    release = get_current_release(load_table(spark, sample_dir, "model_releases"))
    assert "Exchange" not in plan_of(
        score_readings(load_table(spark, sample_dir, "scoring_readings"), release)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    assert "struct<tipo:string,falha_maquina:string>" in plan_of(
        profiling.failure_rate_by_type(spark, sample_dir)
    )
    plan = plan_of(
        filter_predictions(
            load_table(spark, sample_dir, "past_predictions"), ["L", "M"], 0.3, 0.7
        )
    )
    assert (
        "In(tipo, [L,M])" in plan and "LessThanOrEqual(probabilidade_falha,0.7)" in plan
    )


def test_lookup_is_broadcast_only_below_size_limit(spark, plan_of, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 1000)
    for width, join_strategy in [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]:
        lookup_df = spark.range(3).selectExpr(
            "id", f"repeat(string(id), {width}) AS text"
        )
        assert join_strategy in plan_of(
            spark.range(100).join(runtime.broadcast_if_small(lookup_df), "id", "left")
        )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(WearwatchError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=fake_sc, conf={}))


def test_concurrent_calls_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("wearwatch.test", "inherited")
    assert runtime.run_concurrently(
        lambda: sc.getLocalProperty("wearwatch.test"), lambda: 2
    ) == ["inherited", 2]
    with pytest.raises(ZeroDivisionError):
        runtime.map_concurrently(lambda divisor: 1 / divisor, [1, 0, 2])
