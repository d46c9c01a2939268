"""Tests that streaming results match batch results across micro-batch boundaries, restarts and replays."""

import json
import random
import re
from dataclasses import replace
from pathlib import Path

import pytest

from tests import awkward
from tests.builders import (
    append_parquet_file,
    make_batch_request,
    call,
    collect_column,
    make_dataframe,
    item,
    make_training_rows,
    make_reading,
    make_release,
)
from tests.comparing import assert_same_rows, run_sql
from wearwatch.errors import ModelUnavailableError
from wearwatch.models.classifiers import Logistic
from wearwatch.models.trained import TrainedModel, get_latest_version_dir
from wearwatch.operators.features import serving_features
from wearwatch.operators.validation import validate_readings, filter_valid_readings
from wearwatch.plans import service_sql, streams_sql
from wearwatch.sources.tables import load_table, stream_table, table_path
from wearwatch.streaming import monitors, scoring
from wearwatch.streaming.runner import start


def run_stream_with_restarts(spark, base_dir, table_name, start_stream):
    """Stream the shuffled edge-case table in three chunks, restarting between them and forcing one batch replay."""
    rows = awkward.make_edge_case_tables()[table_name]
    random.Random(5).shuffle(rows)
    data_dir = f"{base_dir}/data"
    output_dir = f"{base_dir}/output"
    for chunk_index in range(3):
        append_parquet_file(data_dir, table_name, rows[chunk_index::3])
        start_stream(
            stream_table(spark, data_dir, table_name), output_dir
        ).awaitTermination()
        if chunk_index == 1:
            # Simulate a crash after the batch is written to the sink but before the checkpoint commit.
            for commit_file in Path(output_dir, "checkpoint", "commits").glob("*1*"):
                commit_file.unlink()
    return output_dir


def assert_matches_sql(actual_df, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert_same_rows(actual_df.select(*expected.column_names), expected)


@pytest.fixture(scope="module")
def model(spark):
    rows = [row for row in make_training_rows(400) if row["tipo"] != "H"]
    return TrainedModel.train(
        make_dataframe(spark, "labelled_readings", rows),
        "logistic",
        Logistic(max_iterations=5),
    )


@pytest.mark.parametrize(
    ("monitor", "keys", "statement"),
    [
        (
            monitors.monitor_fleet_risk,
            monitors.FLEET_KEYS,
            streams_sql.STREAM_RISK_MONITOR,
        ),
        (
            monitors.monitor_daily_service,
            monitors.DAILY_KEYS,
            streams_sql.STREAM_DAILY_SERVICE_STATS,
        ),
        (
            monitors.monitor_machine_risk,
            monitors.MACHINE_KEYS,
            streams_sql.STREAM_LATEST_MACHINE_RISK,
        ),
    ],
    ids=["fleet", "daily", "machine"],
)
def test_monitors_resume_from_checkpoint(
    spark, awkward_dir, tmp_path, monitor, keys, statement
):
    output_dir = run_stream_with_restarts(
        spark,
        tmp_path,
        "past_predictions",
        lambda df, out_dir: monitor(df, out_dir, None),
    )
    assert_matches_sql(
        monitors.get_metrics_table(spark, output_dir, keys).read(),
        statement,
        awkward_dir,
    )


def test_scores_requests_once_and_quarantines_invalid_items(
    spark, awkward_dir, tmp_path
):
    releases = load_table(spark, awkward_dir, "model_releases")
    output_dir = run_stream_with_restarts(
        spark,
        tmp_path,
        "api_requests",
        lambda df, out_dir: scoring.score_requests(df, releases, out_dir, None),
    )
    accepted_df, quarantine_df = scoring.read_scores(spark, output_dir)
    assert_matches_sql(accepted_df, streams_sql.STREAM_SCORE_REQUESTS, awkward_dir)
    validation_results = run_sql(service_sql.VALIDATE_REQUESTS, awkward_dir).to_pandas()
    assert (
        quarantine_df.count()
        == validation_results.bad_items.sum()
        + (validation_results.item_count == 0).sum()
    )
    assert quarantine_df.where("body = 'tipo=L'").first().reason == "malformed"


def test_scores_requests_with_release_active_at_request_time(
    spark, awkward_dir, tmp_path
):
    releases_path = table_path(spark, awkward_dir, "model_releases")
    output_dir = run_stream_with_restarts(
        spark,
        tmp_path,
        "api_requests",
        lambda df, out_dir: scoring.score_requests_with_reload(
            df, releases_path, out_dir, None
        ),
    )
    assert_matches_sql(
        scoring.read_scores(spark, output_dir).accepted,
        streams_sql.STREAM_SCORE_WITH_RELOAD,
        awkward_dir,
    )


def test_running_stream_loads_valid_releases_and_reports_invalid_ones(spark, tmp_path):
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/output"
    append_parquet_file(data_dir, "model_releases", [make_release(1)])
    append_parquet_file(
        data_dir, "api_requests", [call(1, item()), make_batch_request(9, [item(), {}])]
    )
    releases_path = table_path(spark, data_dir, "model_releases")
    requests = stream_table(spark, data_dir, "api_requests")
    query = scoring.score_requests_with_reload(
        requests, releases_path, output_dir, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        for release in (make_release(2), make_release(3, scaler_scale=None)):
            append_parquet_file(data_dir, "model_releases", [release])
            append_parquet_file(
                data_dir, "api_requests", [call(release["model_version"], item())]
            )
            query.processAllAvailable()
    finally:
        query.stop()
    accepted_df, quarantine_df = scoring.read_scores(spark, output_dir)
    assert collect_column(accepted_df, "model_version", "request_id") == [1, 2, 2]
    assert collect_column(quarantine_df, "request_id", "request_id") == [9]
    assert (
        "scaler_scale"
        in json.loads(Path(output_dir, "broken_releases", "3.json").read_text())[
            "reason"
        ]
    )


def test_streaming_scores_match_batch_scores(spark, awkward_dir, tmp_path, model):
    model_dir = f"{tmp_path}/model"
    model.save(model_dir)
    output_dir = run_stream_with_restarts(
        spark,
        tmp_path,
        "scoring_readings",
        lambda df, out_dir: scoring.score_readings(df, model_dir, out_dir, None),
    )
    batch_df = model.score(
        validate_readings(load_table(spark, awkward_dir, "scoring_readings"))
    )
    accepted_df, quarantine_df = scoring.read_scores(spark, output_dir)
    columns = ("id", "tipo", "probabilidade_falha")
    assert_same_rows(
        accepted_df.select(*columns),
        batch_df.where("reason IS NULL").select(*columns).toArrow(),
    )
    assert set(collect_column(accepted_df, "tipo")) == {"L", "M"}
    assert {"unseen machine type", "tipo"} < set(
        collect_column(quarantine_df, "reason")
    )
    assert accepted_df.count() + quarantine_df.count() == batch_df.count()


def test_stream_switches_to_new_model_only_if_loadable(spark, tmp_path, model):
    data_dir, model_dir, output_dir = (
        f"{tmp_path}/{name}" for name in ("data", "model", "output")
    )

    def save_as(model_id):
        replace(model, manifest={"model_id": model_id}).save(model_dir)

    append_parquet_file(data_dir, "scoring_readings", [make_reading(1)])
    readings = stream_table(spark, data_dir, "scoring_readings")
    with pytest.raises(ModelUnavailableError, match="No saved model"):
        scoring.score_readings(readings, model_dir, output_dir)
    save_as("first")
    query = scoring.score_readings_with_reload(
        readings, model_dir, output_dir, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        save_as("second")
        append_parquet_file(data_dir, "scoring_readings", [make_reading(2)])
        query.processAllAvailable()
        save_as("broken")
        Path(get_latest_version_dir(spark, model_dir), "scaler.json").unlink()
        append_parquet_file(data_dir, "scoring_readings", [make_reading(3)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_column(
        scoring.read_scores(spark, output_dir).accepted, "model_id"
    ) == ["first", "second", "second"]
    assert (
        "lacks its scaler"
        in json.loads(Path(output_dir, "broken_models", "3.json").read_text())["reason"]
    )

    append_parquet_file(data_dir, "scoring_readings", [make_reading(4)])
    scoring.score_readings_with_reload(
        readings, model_dir, output_dir, None
    ).awaitTermination()
    assert collect_column(
        scoring.read_scores(spark, output_dir).accepted, "model_version"
    ) == [1, 2, 2, 2]


def test_default_session_uses_rocksdb_state_store_and_keeps_request_bodies_in_jvm(
    spark, sample_dir, tmp_path, capsys
):
    default_session = spark.newSession()
    requests = stream_table(default_session, sample_dir, "api_requests")
    query = scoring.score_requests(
        requests,
        load_table(default_session, sample_dir, "model_releases"),
        str(tmp_path),
        None,
    )
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert (
        default_session.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )
    query.explain()
    assert re.search(r"_first_in_batch\(request_id#\d+L\)", capsys.readouterr().out)


def test_serving_features_support_streaming_input(spark, sample_dir, tmp_path):
    features = serving_features(
        filter_valid_readings(stream_table(spark, sample_dir, "scoring_readings"))
    )
    writer = features.writeStream.option("path", f"{tmp_path}/features")
    start(spark, writer, str(tmp_path), None).awaitTermination()
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/features"),
        service_sql.SERVING_FEATURES,
        sample_dir,
    )
