"""Tests for label normalization, sensor parsing, out-of-range values, validation and risk rules."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import collect_column, make_dataframe, labelled, make_reading
from wearwatch.functions import risk
from wearwatch.functions.numbers import finite, round_half_even, whole_number
from wearwatch.operators import cleaning
from wearwatch.operators.validation import (
    SERVICE_RULES,
    ValidationRules,
    validate_readings,
)
from wearwatch.schema import (
    AIR_TEMPERATURE,
    HUMIDITY,
    PROCESS_TEMPERATURE,
    SPEED,
    TORQUE,
    TOOL_WEAR,
)

DECIMAL = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def evaluate_expression(spark, expression, values):
    return (
        spark.range(1)
        .select(F.transform(F.lit(values), lambda value: expression(value)))
        .first()[0]
    )


def test_overall_and_mode_labels_accept_different_spellings(spark):
    spellings = ["Sim", "y", "NÃO", "-", "1.0", " sim", "na\N{COMBINING TILDE}o", None]
    rows = [
        labelled(row_id, falha_maquina=text, fdf=text)
        for row_id, text in enumerate(spellings)
    ]
    normalized_df = cleaning.normalize_labels(
        make_dataframe(spark, "labelled_readings", rows)
    )
    assert collect_column(normalized_df, "falha_maquina") == [
        1,
        1,
        0,
        None,
        None,
        None,
        None,
        None,
    ]
    assert collect_column(normalized_df, "fdf") == [
        1,
        None,
        0,
        0,
        None,
        None,
        None,
        None,
    ]


def test_missing_mode_columns_are_skipped(spark):
    partial_df = make_dataframe(
        spark, "labelled_readings", [labelled(1, fp="TRUE")]
    ).drop("fdf", "fa")
    normalized_df = cleaning.normalize_labels(partial_df)
    assert normalized_df.columns == partial_df.columns
    assert collect_column(normalized_df, "fp") == [1]


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(
        st.text("0123456789+-.eE \tdfx,", max_size=6) | st.floats().map(repr),
        min_size=60,
        max_size=200,
    )
)
def test_only_finite_decimal_numbers_are_parsed(spark, values):
    rows = [
        make_reading(row_id, **{TORQUE: value}) for row_id, value in enumerate(values)
    ]
    expected = [
        (
            float(value)
            if DECIMAL.fullmatch(value) and math.isfinite(float(value))
            else None
        )
        for value in values
    ]
    assert (
        collect_column(
            cleaning.parse_sensors(make_dataframe(spark, "scoring_readings", rows)),
            TORQUE,
        )
        == expected
    )


def test_out_of_range_values_are_nulled_or_capped_idempotently(spark):
    rows = [
        make_reading(
            1,
            **{
                AIR_TEMPERATURE: "249.9",
                SPEED: "-1",
                TOOL_WEAR: "-1",
                HUMIDITY: "120",
                PROCESS_TEMPERATURE: "-38",
            }
        ),
        make_reading(
            2, **{AIR_TEMPERATURE: "250", SPEED: "0", TOOL_WEAR: "0", HUMIDITY: "-5"}
        ),
        make_reading(3, **{HUMIDITY: None}),
    ]
    cleaned_df = cleaning.clean_sensors(make_dataframe(spark, "scoring_readings", rows))
    assert collect_column(cleaned_df, AIR_TEMPERATURE) == [None, 250, 299]
    assert collect_column(cleaned_df, SPEED) == [None, 0, 1500]
    assert collect_column(cleaned_df, TOOL_WEAR) == [None, 0, 100]
    assert collect_column(cleaned_df, HUMIDITY) == [100, -5, None]
    assert collect_column(cleaned_df, PROCESS_TEMPERATURE)[0] == -38
    assert cleaning.clean_sensors(cleaned_df).collect() == cleaned_df.collect()


def test_drops_rows_with_fewer_than_four_non_null_values(spark):
    rows = [
        {"id": 1, "tipo": "L", "fa": "0"},
        {"id": 2, "tipo": "L", "fa": "0", "fp": "0"},
    ]
    assert collect_column(
        cleaning.drop_sparse_rows(make_dataframe(spark, "labelled_readings", rows)),
        "id",
    ) == [2]


def test_validation_reports_invalid_fields_and_preserves_raw_values(spark):
    rows = [
        make_reading(1, tipo="l", **{TORQUE: None}),
        make_reading(2, **{AIR_TEMPERATURE: " 320"}),
        make_reading(3, **{AIR_TEMPERATURE: "320.1"}),
    ]
    readings = make_dataframe(spark, "scoring_readings", rows)
    assert collect_column(validate_readings(readings), "reason") == [
        "tipo,torque",
        None,
        AIR_TEMPERATURE,
    ]
    assert collect_column(validate_readings(readings), AIR_TEMPERATURE) == [
        "299.0",
        " 320",
        "320.1",
    ]
    lenient_rules = ValidationRules(
        ("L", "l"), {**SERVICE_RULES.limits, AIR_TEMPERATURE: (0, 400)}
    )
    assert collect_column(validate_readings(readings, lenient_rules), "reason") == [
        "torque",
        None,
        None,
    ]


def test_risk_level_and_band_differ_only_at_boundaries(spark):
    probabilities = [0.0, 0.3, 0.5, 0.7, 1.0, None]
    assert evaluate_expression(spark, risk.risk_level, probabilities) == [
        "BAIXO",
        "MÉDIO",
        "MÉDIO",
        "ALTO",
        "ALTO",
        None,
    ]
    assert evaluate_expression(spark, risk.risk_band, probabilities) == [
        "low",
        "low",
        "medium",
        "medium",
        "high",
        None,
    ]
    assert evaluate_expression(spark, risk.predicted_class, probabilities) == [
        0,
        0,
        0,
        1,
        1,
        None,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_helpers(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    assert evaluate_expression(
        spark, finite, [1e308, -5e-324, math.nan, -math.inf]
    ) == [1e308, -5e-324, None, None]
    assert evaluate_expression(spark, whole_number, [1.0, -2.0, 0.5, 2.0**31]) == [
        1,
        -2,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, lambda value: round_half_even(value, 2), [0.125, 0.375, 1.015]
    ) == [0.12, 0.38, 1.01]
