"""Queries for data cleaning, feature engineering and train/holdout splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.jobs import preparation
from wearwatch.operators import cleaning, features, profiling, splits
from wearwatch.operators.imputation import (
    SensorStatistics,
    clean_labelled,
    fill_with_type_medians,
    fill_with_constants,
)
from wearwatch.operators.preparation import Preparation, compute_training_serving_skew
from wearwatch.runtime import new_scratch_path
from wearwatch.schema import (
    DERIVED_FEATURES,
    FAILURE,
    ID,
    LABELS,
    SENSORS,
    MACHINE_TYPE,
    TOOL_WEAR,
)
from wearwatch.sources.tables import load_table


def _load_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "labelled_readings")


def _load_scoring_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "scoring_readings")


def _load_labelled_and_scoring(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _load_labelled_readings(spark, data_dir), _load_scoring_readings(
        spark, data_dir
    )


def _load_fully_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(normalize_labels(spark, data_dir), LABELS)


def _clean_and_count_sensors(readings: DataFrame) -> DataFrame:
    return cleaning.clean_sensors(readings).withColumn(
        "measured", cleaning.count_non_null(SENSORS)
    )


def _with_fill_count(filled: DataFrame, *keys: str) -> DataFrame:
    imputed_count = cleaning.count_non_null(SENSORS) - F.col("measured")
    return filled.select(*keys, *SENSORS, imputed_count.alias("filled_cells"))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each reading's six labels to 0, 1 or null."""
    return cleaning.normalize_labels(_load_labelled_readings(spark, data_dir)).select(
        ID, *LABELS
    )


def parse_sensor_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sensor columns as numbers, returning null for unparseable values."""
    return cleaning.parse_sensors(_load_labelled_readings(spark, data_dir)).select(
        ID, *SENSORS
    )


def clean_sensor_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace physically impossible sensor values with null and cap humidity."""
    return cleaning.clean_sensors(_load_labelled_readings(spark, data_dir)).select(
        ID, *SENSORS
    )


def impute_by_type_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sensor columns and impute missing values with the exact median for each machine type."""
    labelled = _load_labelled_readings(spark, data_dir)
    filled = fill_with_type_medians(
        _clean_and_count_sensors(labelled), SensorStatistics(labelled).type_lookup
    )
    return _with_fill_count(filled, ID, MACHINE_TYPE)


def impute_from_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the scoring readings with the overall medians of the training data."""
    medians = SensorStatistics(_load_labelled_readings(spark, data_dir)).overall_medians
    return _with_fill_count(
        fill_with_constants(
            _clean_and_count_sensors(_load_scoring_readings(spark, data_dir)), medians
        ),
        ID,
    )


def clean_and_drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and impute the labelled readings for analysis, dropping rows that are mostly null."""
    return clean_labelled(_load_labelled_readings(spark, data_dir))


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features for the scoring readings, using statistics computed from the same batch."""
    readings = _load_scoring_readings(spark, data_dir)
    statistics = SensorStatistics(readings)
    filled = fill_with_type_medians(
        cleaning.clean_sensors(readings), statistics.type_lookup
    )
    stress = features.stress_index(features.fit_stress_scaler(statistics.filled))
    derived = features.derive_features(
        filled, statistics.filled[TOOL_WEAR].upper_quartile, stress
    )
    return derived.select(ID, *DERIVED_FEATURES)


def stress_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save min-max bounds on the training data, then compute the stress index of training and scoring rows."""
    return preparation.index_stress(
        *_load_labelled_and_scoring(spark, data_dir), new_scratch_path(spark, "stress")
    )


def encode_machine_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save type codes on the training data, then encode scoring readings, flagging missing or unseen types."""
    return preparation.encode_types(
        *_load_labelled_and_scoring(spark, data_dir), new_scratch_path(spark, "codes")
    )


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table of twelve features and six labels, and save the fitted preprocessing parameters."""
    return preparation.prepare_for_training(
        spark,
        _load_labelled_readings(spark, data_dir),
        new_scratch_path(spark, "training-table"),
    )


def describe_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each derived feature in the training table."""
    labelled = _load_labelled_readings(spark, data_dir)
    training_table = Preparation.fit(labelled).training_table(labelled)
    summary = profiling.describe(
        profiling.sensor_distribution(training_table, DERIVED_FEATURES)
    )
    return summary.withColumnRenamed("sensor", "feature")


def prepare_scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the twelve features for scoring readings from training statistics only. Unknown types are quarantined."""
    preprocessor = Preparation.fit(_load_labelled_readings(spark, data_dir))
    readings = _load_scoring_readings(spark, data_dir)
    return preparation.prepare_for_scoring(
        spark, readings, preprocessor, new_scratch_path(spark, "scoring-table")
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scaler on the training data, then standardize the training and scoring features."""
    return preparation.standardize(
        *_load_labelled_and_scoring(spark, data_dir), new_scratch_path(spark, "scaler")
    )


def training_serving_feature_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew between fitted and fixed-constant service features on the same readings."""
    return compute_training_serving_skew(
        Preparation.fit(_load_labelled_readings(spark, data_dir)),
        _load_scoring_readings(spark, data_dir),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the fully labelled readings, holding out exactly 20% of each class, rounded up."""
    split_readings = splits.stratified_split(_load_fully_labelled(spark, data_dir))
    return split_readings.select(ID, FAILURE, "class_rows", splits.SPLIT)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the fully labelled readings, holding out approximately 20% without stratification."""
    return splits.random_split(_load_fully_labelled(spark, data_dir)).select(
        ID, splits.SPLIT
    )
