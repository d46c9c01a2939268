"""Tests for jobs that load a saved model: serving, what-if estimates, explanations and retraining."""

import itertools
import json
import math
from pathlib import Path

import pytest

from tests.builders import (
    append_parquet_file,
    make_batch_request,
    call,
    collect_column,
    make_dataframe,
    item,
    make_training_rows,
    make_reading,
    make_upload,
)
from wearwatch.errors import ModelUnavailableError
from wearwatch.jobs import advising, retraining, serving
from wearwatch.models.classifiers import CANDIDATES, Boosting
from wearwatch.models.trained import TrainedModel, get_latest_version_dir
from wearwatch.models.training_set import with_feature_vector
from wearwatch.schema import (
    FAILURE,
    FEATURES,
    HUMIDITY,
    PROBABILITY,
    PROCESS_TEMPERATURE,
    TORQUE,
    TOOL_WEAR,
)
from wearwatch.sources.tables import stream_table
from wearwatch.streaming import scoring

TRAINING_ROWS = [row for row in make_training_rows(700) if row["tipo"] != "H"]


@pytest.fixture(scope="module")
def model(spark):
    return TrainedModel.train(
        make_dataframe(spark, "labelled_readings", TRAINING_ROWS),
        "boosted",
        Boosting(rounds=3, max_depth=4),
    )


@pytest.fixture(scope="module")
def model_dir(model, tmp_path_factory):
    model.save(save_dir := str(tmp_path_factory.mktemp("model")))
    return save_dir


def test_scores_match_across_batch_api_and_streaming(spark, model, model_dir, tmp_path):
    wear_values = [240, 10, 221]
    readings = [
        make_reading(i, **{TOOL_WEAR: str(wear)}) for i, wear in enumerate(wear_values)
    ]
    batch_scores = collect_column(
        model.score(make_dataframe(spark, "scoring_readings", readings)), PROBABILITY
    )
    assert batch_scores[0] > 0.7 > 0.3 > batch_scores[1]

    append_parquet_file(tmp_path, "scoring_readings", readings)
    stream = stream_table(spark, str(tmp_path), "scoring_readings")
    scoring.score_readings(
        stream, model_dir, f"{tmp_path}/live", None
    ).awaitTermination()
    assert (
        collect_column(
            scoring.read_scores(spark, f"{tmp_path}/live").accepted, PROBABILITY
        )
        == batch_scores
    )

    items = [item(**{TOOL_WEAR: wear}) for wear in wear_values]
    rejected_requests = [
        make_batch_request(4, [item(), item(tipo="H")]),
        call(5, item(), "/health"),
    ]
    accepted_requests = [
        call(1, items[0]),
        make_batch_request(2, items),
        make_batch_request(2, items),
        make_batch_request(3, []),
    ]
    requests = make_dataframe(
        spark, "api_requests", accepted_requests + rejected_requests
    )
    item_scores_df = serving.serve_with_model(
        requests, model, str(tmp_path)
    ).accepted.filter("request_id = 2")
    assert collect_column(item_scores_df, PROBABILITY, "item_no") == batch_scores
    responses = (
        serving.serve_requests_with_model(requests, model_dir, str(tmp_path))
        .orderBy("request_id")
        .collect()
    )
    single, batch = (json.loads(row.response) for row in responses[:2])
    assert (single["machine_id"], single[PROBABILITY]) == (None, batch_scores[0])
    assert [entry[PROBABILITY] for entry in batch["predictions"]] == batch_scores
    assert (
        batch["summary"]["average_probability"]
        == responses[1].average_probability
        == pytest.approx(sum(batch_scores) / 3)
    )
    assert [row[2:] for row in responses[2:4]] == [
        ("empty", 0, 0, None, None, 0, 0, 0, None),
        ("rejected", *[None] * 8),
    ]
    assert spark.read.text(f"{tmp_path}/responses").count() == 2
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/quarantine"), "body", "request_id"
    ) == [req["body"] for req in rejected_requests]


def test_stored_responses_are_compact_and_support_column_pruning(
    spark, model_dir, tmp_path, capsys
):
    batches = [
        make_batch_request(i, [item(**{TOOL_WEAR: wear}) for wear in range(250)])
        for i in range(20)
    ]
    responses = serving.serve_requests_with_model(
        make_dataframe(spark, "api_requests", batches), model_dir, str(tmp_path)
    )
    stored_bytes = sum(
        Path(path.removeprefix("file:")).stat().st_size
        for path in responses.inputFiles()
    )
    assert (
        0
        < stored_bytes
        < sum(path.stat().st_size for path in tmp_path.glob("responses/part-*")) / 4
    )
    response_lines = collect_column(
        spark.read.text(f"{tmp_path}/responses"), "value", "value"
    )
    assert len(response_lines) == len(batches) and response_lines == collect_column(
        responses, "response", "response"
    )
    responses.select("status").explain()
    assert "ReadSchema: struct<status:string>" in capsys.readouterr().out


def test_what_if_drops_invalid_inputs_and_uses_training_encoding(spark, model_dir):
    invalid_inputs = [
        {"tipo": "H"},
        {HUMIDITY: "79.9"},
        {TORQUE: None},
        {TOOL_WEAR: "301"},
    ]
    rows = [
        make_reading(1, **{TOOL_WEAR: "155"}),
        make_reading(2, tipo="M", **{TOOL_WEAR: "300"}),
        *[make_reading(3, **overrides) for overrides in invalid_inputs],
    ]
    estimates = advising.estimate_what_if(
        spark, make_dataframe(spark, "scoring_readings", rows), model_dir
    ).orderBy("id")
    actual = estimates.drop(PROBABILITY, "recomendacao").collect()
    assert actual == [(1, "L", 0, 0.5, 0, 0, "BAIXO"), (2, "M", 1, 0.5, 1, 1, "ALTO")]


def brute_force_shapley(nodes, feature_values):
    def expected_prediction(subset, node):
        if node.leftChild < 0:
            return node.prediction
        children = (nodes[node.leftChild], nodes[node.rightChild])
        feature = node.split.featureIndex
        if feature in subset:
            return expected_prediction(
                subset,
                children[
                    int(
                        feature_values[feature]
                        > node.split.leftCategoriesOrThreshold[0]
                    )
                ],
            )
        return (
            sum(
                child.rawCount * expected_prediction(subset, child)
                for child in children
            )
            / node.rawCount
        )

    split_features = {
        node.split.featureIndex for node in nodes.values() if node.leftChild >= 0
    }
    return [
        sum(
            (
                expected_prediction({*subset, feature}, nodes[0])
                - expected_prediction(subset, nodes[0])
            )
            / math.comb(len(split_features) - 1, size)
            for size in range(len(split_features))
            for subset in itertools.combinations(split_features - {feature}, size)
        )
        / len(split_features)
        for feature in range(len(feature_values))
    ]


def test_contributions_match_brute_force_shapley_values(
    spark, model, model_dir, tmp_path
):
    high_temp_reading = make_reading(
        1, **{TOOL_WEAR: "230", PROCESS_TEMPERATURE: "315.5"}
    )
    readings = make_dataframe(
        spark,
        "scoring_readings",
        [high_temp_reading, high_temp_reading, make_reading(2, tipo="H")],
    )
    explanations = advising.explain_readings(
        spark, readings, model_dir, str(tmp_path)
    ).collect()
    prepared_df = model.preparation.scoring_table(readings.filter("id = 1"))
    feature_values = with_feature_vector(prepared_df, model.scaler).first().features
    node_rows = spark.read.parquet(
        f"{get_latest_version_dir(spark, model_dir)}/classifiers/{FAILURE}/data"
    ).collect()
    expected = dict.fromkeys(FEATURES, 0.0)
    for tree_id, weight in enumerate([1, 0.1, 0.1]):
        nodes = {
            row.nodeData.id: row.nodeData for row in node_rows if row.treeID == tree_id
        }
        for feature, shapley_value in zip(
            FEATURES, brute_force_shapley(nodes, feature_values)
        ):
            expected[feature] += 2 * weight * shapley_value
    assert len(explanations) == 12 and {
        row.feature: row.contribution for row in explanations
    } == pytest.approx(expected)
    assert collect_column(spark.read.parquet(f"{tmp_path}/quarantine"), "id") == [2]


def test_single_class_model_returns_null_contributions(spark, tmp_path):
    healthy_df = make_dataframe(
        spark,
        "labelled_readings",
        [row for row in TRAINING_ROWS[:20] if row[FAILURE] == "False"],
    )
    TrainedModel.train(healthy_df, "constant", Boosting()).save(f"{tmp_path}/model")
    explanations = advising.explain_readings(
        spark, healthy_df.limit(1), f"{tmp_path}/model", str(tmp_path)
    )
    assert (
        explanations.select("contribution", "base_value", PROBABILITY).collect()
        == [(None, None, 0)] * 12
    )


def test_promotes_challenger_only_when_strictly_better(spark, tmp_path, monkeypatch):
    labelled_df = make_dataframe(spark, "labelled_readings", TRAINING_ROWS)
    model_dir = f"{tmp_path}/model"
    new_rows = [
        row | {"id": row["id"] + 5000} for row in make_training_rows(60, seed=8)
    ]
    csv_text = "\n".join(
        [
            ",".join(new_rows[0]),
            *[",".join(map(str, row.values())) for row in new_rows],
            "not a reading",
        ]
    )
    uploads = make_dataframe(
        spark, "uploaded_files", [make_upload(1, "labelled", csv_text)]
    )
    with pytest.raises(ModelUnavailableError):
        retraining.retrain_and_promote(
            spark, labelled_df, uploads, model_dir, f"{tmp_path}/early"
        )
    TrainedModel.train(labelled_df, "stump", Boosting(rounds=1, max_depth=1)).save(
        model_dir
    )
    monkeypatch.setitem(
        CANDIDATES, "gradient_boosting", Boosting(rounds=1, max_depth=2)
    )
    for promoted in (True, False):
        rows = retraining.retrain_and_promote(
            spark, labelled_df, uploads, model_dir, f"{tmp_path}/run"
        ).collect()
        assert {row.promoted for row in rows} == {promoted}
        assert (
            json.loads((tmp_path / "run" / "decision.json").read_text())["promoted"]
            == promoted
        )
        assert get_latest_version_dir(spark, model_dir).endswith("v000002")
        unscored_ids = {row.id for row in rows if row.incumbent_probability is None}
        assert unscored_ids == {
            row["id"] for row in new_rows if row["tipo"] == "H" and promoted
        }
