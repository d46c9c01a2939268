"""Tests for fitted preprocessing: imputation, feature engineering, scaling and persistence."""

import pytest

from tests.builders import collect_column, make_dataframe, labelled, make_reading
from tests.comparing import assert_same_rows, run_sql
from wearwatch import runtime
from wearwatch.jobs.preparation import prepare_for_scoring, prepare_for_training
from wearwatch.operators import features, ordering, scaling
from wearwatch.operators.cleaning import clean_sensors
from wearwatch.operators.imputation import SensorStatistics, fill_with_type_medians
from wearwatch.operators.preparation import Preparation
from wearwatch.operators.validation import filter_valid_readings
from wearwatch.plans import preparation, preparation_sql
from wearwatch.schema import DERIVED_FEATURES, SENSORS, TORQUE, TOOL_WEAR
from wearwatch.sources.csv_files import write_csv
from wearwatch.sources.tables import load_table


def test_imputes_nulls_with_median_of_same_machine_type(spark):
    type_torque_pairs = [
        ("L", "1"),
        ("L", "3"),
        ("L", None),
        ("M", None),
        (None, "5"),
        (None, None),
    ]
    readings = make_dataframe(
        spark,
        "scoring_readings",
        [
            make_reading(n, tipo=t, torque=x)
            for n, (t, x) in enumerate(type_torque_pairs)
        ],
    )
    imputed_df = fill_with_type_medians(
        clean_sensors(readings), SensorStatistics(readings).type_lookup
    )
    assert collect_column(imputed_df, TORQUE) == [1, 3, 2, None, 5, None]


def test_flags_high_wear_strictly_above_interpolated_upper_quartile(spark):
    rows = [
        labelled(i, tipo=None, **{TOOL_WEAR: wear})
        for i, wear in enumerate(["1", "2", "3", "4", None])
    ]
    readings = make_dataframe(spark, "labelled_readings", rows)
    fitted = Preparation.fit(readings)
    assert fitted.wear_threshold == 3.25
    assert collect_column(fitted.training_table(readings), "desgaste_alto") == [
        0,
        0,
        0,
        1,
        0,
    ]


def test_serving_features_match_known_values(spark):
    sensor_values = dict(zip(SENSORS, ["298.3", "309.1", "90", "1616", "31.1", "195"]))
    valid_df = filter_valid_readings(
        make_dataframe(spark, "scoring_readings", [make_reading(1, **sensor_values)])
    )
    feature_row = (
        features.serving_features(valid_df)
        .select(*DERIVED_FEATURES, "tipo_encoded")
        .first()
    )
    assert list(feature_row) == pytest.approx(
        [10.8, 50257.6, 1.036205, 1, 0.680430, 0], abs=1e-6
    )
    assert (
        features.serving_features(valid_df, constant_stress=True)
        .first()
        .stress_operacional
        == 0.5
    )


def test_constant_column_is_centred_but_not_scaled(spark):
    df = spark.range(0, 30, numPartitions=7).selectExpr("id", "0.1D AS constant")
    scaler = scaling.fit_scaler(df, ["id", "constant"])
    assert scaler["constant"].width == 1
    moments = (
        scaling.apply_scaler(df, scaler)
        .selectExpr("avg(id)", "stddev_pop(id)", "max(abs(constant))")
        .first()
    )
    assert list(moments) == pytest.approx([0, 1, 0], abs=1e-12)


def test_rejects_unknown_stress_scaling_method():
    with pytest.raises(ValueError, match="zscore or minmax"):
        features.fit_stress_scaler(dict.fromkeys(SENSORS), "median")


def test_saved_preparation_builds_scoring_table_without_training_data(
    spark, awkward_dir, tmp_path
):
    prepare_for_training(
        spark, load_table(spark, awkward_dir, "labelled_readings"), str(tmp_path)
    )
    restored = Preparation.load(spark, f"{tmp_path}/preparation")
    scoring_df = prepare_for_scoring(
        spark, f"{awkward_dir}/scoring_readings.parquet", restored, str(tmp_path)
    )
    assert_same_rows(
        scoring_df, run_sql(preparation_sql.PREPARE_SCORING_TABLE, awkward_dir)
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert dict(quarantine_df.select("tipo", "reason").collect()) == {
        None: "missing machine type",
        "X": "unseen machine type",
    }
    assert (
        quarantine_df.count() + scoring_df.count()
        == load_table(spark, awkward_dir, "scoring_readings").count()
    )


def test_csv_input_produces_same_training_table(spark, sample_dir, tmp_path):
    write_csv(
        load_table(spark, sample_dir, "labelled_readings"), str(tmp_path), "labelled"
    )
    training_df = prepare_for_training(spark, f"{tmp_path}/labelled", str(tmp_path))
    assert_same_rows(
        training_df, run_sql(preparation_sql.PREPARE_TRAINING_TABLE, sample_dir)
    )


def test_training_table_is_unchanged_when_lookups_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(ordering, "BLOCK_BITS", 2)
    training_df = preparation.prepare_training_table(spark, awkward_dir)
    assert_same_rows(
        training_df, run_sql(preparation_sql.PREPARE_TRAINING_TABLE, awkward_dir)
    )
