"""Row-level cleaning of raw readings: label normalization, sensor parsing and out-of-range values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.labels import failure_label, mode_label
from wearwatch.functions.numbers import finite, parse_number
from wearwatch.runtime import filter_without_pushdown
from wearwatch.schema import (
    AIR_TEMPERATURE,
    FAILURE,
    HUMIDITY,
    LABELS,
    SENSORS,
    SPEED,
    TOOL_WEAR,
)

# Values below the lower bound are sensor faults and are set to null. Values above the upper bound are capped.
SENSOR_LOWER_BOUNDS = {AIR_TEMPERATURE: 250.0, SPEED: 0.0, TOOL_WEAR: 0.0}
SENSOR_UPPER_BOUNDS = {HUMIDITY: 100.0}
MIN_NON_NULL_FRACTION = 0.3


def label_columns(df: DataFrame) -> list[str]:
    """Return the label columns present in the DataFrame."""
    return [label for label in LABELS if label in df.columns]


def normalized_label(label: str) -> Column:
    """Normalize a raw label column to 0, 1 or null."""
    return (failure_label if label == FAILURE else mode_label)(label)


def normalize_labels(df: DataFrame) -> DataFrame:
    """Normalize each label column present to 0, 1 or null. No label is inferred from another."""
    return df.withColumns(
        {label: normalized_label(label) for label in label_columns(df)}
    )


def as_number(df: DataFrame, column: str) -> Column:
    """Convert a string or numeric column to a finite double or null."""
    if dict(df.dtypes)[column] == "string":
        return parse_number(F.col(column))
    return finite(F.col(column).cast("double"))


def parse_sensors(df: DataFrame) -> DataFrame:
    """Parse the sensor columns as doubles, setting unparseable values to null."""
    return df.withColumns({sensor: as_number(df, sensor) for sensor in SENSORS})


def is_impossible(sensor: str, value: Column) -> Column:
    """Check whether a parsed value is outside the sensor's bounds."""
    if sensor in SENSOR_LOWER_BOUNDS:
        return value < SENSOR_LOWER_BOUNDS[sensor]
    if sensor in SENSOR_UPPER_BOUNDS:
        return value > SENSOR_UPPER_BOUNDS[sensor]
    return F.lit(False)


def apply_sensor_bounds(sensor: str, value: Column) -> Column:
    """Null out values below the sensor's lower bound or cap values at its upper bound, if it has one."""
    return F.when(
        is_impossible(sensor, value), F.lit(SENSOR_UPPER_BOUNDS.get(sensor))
    ).otherwise(value)


def clean_sensors(df: DataFrame) -> DataFrame:
    """Parse the sensor columns, null out physically impossible values and cap humidity."""
    bounded = {
        sensor: apply_sensor_bounds(sensor, F.col(sensor))
        for sensor in (*SENSOR_LOWER_BOUNDS, *SENSOR_UPPER_BOUNDS)
    }
    return parse_sensors(df).withColumns(bounded)


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values across ``columns`` in each row."""
    return F.expr(" + ".join(f"int(`{column}` IS NOT NULL)" for column in columns))


def min_non_null_count(
    df: DataFrame, min_fraction: float = MIN_NON_NULL_FRACTION
) -> int:
    """Return the required number of non-null values per row: ``min_fraction`` of the columns, rounded down."""
    return int(min_fraction * len(df.columns))


def drop_sparse_rows(
    df: DataFrame, min_fraction: float = MIN_NON_NULL_FRACTION
) -> DataFrame:
    """Drop rows with fewer than :func:`min_non_null_count` non-null values."""
    return filter_without_pushdown(
        df, count_non_null(df.columns) >= min_non_null_count(df, min_fraction)
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return filter_without_pushdown(df, count_non_null(columns) == len(columns))
