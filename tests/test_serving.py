"""Tests for the scoring service: JSON body parsing, release selection and per-request output."""

import json
import math
from datetime import datetime

import pytest

from tests.builders import (
    make_batch_request,
    call,
    collect_column,
    make_dataframe,
    item,
    make_release,
)
from wearwatch.errors import ModelUnavailableError
from wearwatch.jobs import serving
from wearwatch.models.releases import get_current_release
from wearwatch.schema import TOOL_WEAR
from wearwatch.sources import calls

VALID_BODY = json.dumps(item())


def expected_risk(wear):
    return 1 / (1 + math.exp(-(wear - 200) / 50))


def test_accepts_only_strict_json_objects(spark):
    expected_verdicts = {
        f" \n{VALID_BODY}\t": "valid",
        VALID_BODY.replace('"L"', '"\\u004c"'): "valid",
        VALID_BODY.replace("{", '{"tipo": "X", '): "valid",
        VALID_BODY.replace("100.0", "1e2"): "valid",
        VALID_BODY.replace("100.0", "1e999"): "invalid",
        VALID_BODY.replace("100.0", "NaN"): "malformed",
        VALID_BODY.replace("100.0", "0100"): "malformed",
        VALID_BODY.replace('"', "'"): "malformed",
        VALID_BODY.replace("}", ",}"): "malformed",
        VALID_BODY + VALID_BODY: "malformed",
        f"{VALID_BODY},{VALID_BODY}": "malformed",
        f"{VALID_BODY}]": "malformed",
        f"{VALID_BODY},0]": "malformed",
        f"[{VALID_BODY}]": "malformed",
        json.dumps(VALID_BODY): "malformed",
    }
    requests = make_dataframe(
        spark,
        "api_requests",
        [call(i, body) for i, body in enumerate(expected_verdicts)],
    )
    assert collect_column(
        calls.validate_requests(requests), "verdict", "request_id"
    ) == list(expected_verdicts.values())


def test_validation_is_independent_of_body_size_and_nesting_depth(spark):
    def with_field(field):
        return "{" + field + ", " + VALID_BODY[1:]

    large_bodies = [
        with_field(f'"note": "{"x" * 21_000_000}"'),
        with_field(f'"{"n" * 60_000}": 1'),
        with_field('"deep": ' + '[{"a":' * 30_000 + '"]"' + "}]" * 30_000),
        VALID_BODY.replace("40.0", "40." + "0" * 1100),
    ]
    malformed_bodies = [
        with_field('"deep": ' + "[" * 1100 + "1,," + "]" * 1100),
        large_bodies[1] + "x",
        large_bodies[3][:-1],
    ]
    request_rows = [
        call(i, body) for i, body in enumerate(large_bodies + malformed_bodies)
    ]
    request_rows.append(
        call(
            9,
            '{"machines": [' + large_bodies[1] + ', {"tipo": 5, "torque": "4e1"}, 7]}',
            calls.BATCH_ENDPOINT,
        )
    )
    validated_rows = (
        calls.validate_requests(make_dataframe(spark, "api_requests", request_rows))
        .drop("body")
        .collect()
    )
    *single_requests, batch_request = sorted(
        validated_rows, key=lambda row: row.request_id
    )
    assert [row.verdict for row in single_requests] == ["valid"] * 4 + ["malformed"] * 3
    assert [(item.tipo, item.torque) for item in batch_request["items"]] == [
        ("L", 40),
        (None, 40),
        (None, None),
    ]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_rejects_double_encoded_json_items_and_lists(spark):
    requests = make_dataframe(
        spark,
        "api_requests",
        [make_batch_request(1, [VALID_BODY]), make_batch_request(2, f"[{VALID_BODY}]")],
    )
    assert collect_column(
        calls.validate_requests(requests), "verdict", "request_id"
    ) == ["invalid", "malformed"]


def test_current_release_is_highest_valid_version_regardless_of_publish_date(spark):
    releases = [
        make_release(1, day=5),
        make_release(2, day=1),
        make_release(3, day=9, intercept=None),
    ]
    assert (
        get_current_release(
            make_dataframe(spark, "model_releases", releases)
        ).model_version
        == 2
    )


@pytest.mark.parametrize(
    "serve", [serving.serve_single_calls, serving.serve_batch_calls]
)
def test_serving_raises_when_no_release_is_loadable(spark, tmp_path, serve):
    invalid_releases = make_dataframe(
        spark, "model_releases", [make_release(1, coefficients=[1.0])]
    )
    with pytest.raises(ModelUnavailableError, match="No model release is loadable"):
        serve(
            make_dataframe(spark, "api_requests", []), invalid_releases, str(tmp_path)
        )


def test_each_single_request_is_served_once_or_quarantined(spark, tmp_path):
    received_at = datetime(2026, 3, 8, 2, 30, 0, 120000)
    request_rows = [
        call(1, item(**{TOOL_WEAR: 300})) | {"received_at": received_at}
    ] * 2 + [call(2, item(tipo="X")), call(3, "{")]
    releases = make_dataframe(spark, "model_releases", [make_release(1)])
    serving.serve_single_calls(
        make_dataframe(spark, "api_requests", request_rows), releases, str(tmp_path)
    )

    (response,) = [
        json.loads(row.value)
        for row in spark.read.text(f"{tmp_path}/single_responses").collect()
    ]
    assert response["probabilidade_falha"] == pytest.approx(expected_risk(300))
    assert (response["falha_prevista"], response["nivel_risco"]) == (1, "ALTO")
    assert response["recomendacao"].startswith("AÇÃO IMEDIATA")
    assert datetime.fromisoformat(response["timestamp"]) == received_at
    quarantine_df = spark.read.parquet(f"{tmp_path}/single_quarantine")
    assert collect_column(quarantine_df, "reason", "request_id") == [
        "invalid item 1: tipo",
        "malformed",
    ]
    assert collect_column(quarantine_df, "body", "request_id") == [
        request_rows[2]["body"],
        "{",
    ]


def test_batch_response_preserves_machine_order_and_includes_summary(spark, tmp_path):
    wear_values = [(i * 37) % 150 for i in range(1200)] + [400, 400]
    request_rows = [
        make_batch_request(1, [item(**{TOOL_WEAR: wear}) for wear in wear_values]),
        make_batch_request(2, []),
        make_batch_request(3, [item(), None]),
    ]
    releases = make_dataframe(spark, "model_releases", [make_release(1)])
    responses = serving.serve_batch_calls(
        make_dataframe(spark, "api_requests", request_rows), releases, str(tmp_path)
    )

    assert collect_column(responses, "status", "request_id") == [
        "ok",
        "empty",
        "rejected",
    ]
    response_json, *other_responses = collect_column(
        responses, "response", "request_id"
    )
    assert other_responses == [None, None]
    assert [
        row.value for row in spark.read.text(f"{tmp_path}/batch_responses").collect()
    ] == [response_json]
    response = json.loads(response_json)
    assert response["total_machines"] == len(wear_values)
    assert [entry["machine_id"] for entry in response["predictions"]] == [
        f"machine_{n + 1}" for n in range(1202)
    ]
    risks = [expected_risk(wear) for wear in wear_values]
    assert [
        entry["probabilidade_falha"] for entry in response["predictions"]
    ] == pytest.approx(risks)
    assert response["summary"] == {
        "total_failures_predicted": 2,
        "failure_rate": pytest.approx(2 / 1202),
        "average_probability": pytest.approx(sum(risks) / 1202),
        "high_risk_machines": 2,
        "risk_distribution": {"BAIXO": 1200, "MÉDIO": 0, "ALTO": 2},
    }
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/batch_quarantine"), "request_id", "request_id"
    ) == [3]
