"""Exact quantiles, moments and outlier fences for groups of any size.

Rows are first aggregated to a count per distinct value, which mitigates skew from hot keys and repeated values.
The counts are then ranked with :mod:`wearwatch.operators.ordering`, so no task holds a whole group even when
every value is distinct.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.numbers import sum_or_zero
from wearwatch.operators.cleaning import (
    SENSOR_UPPER_BOUNDS,
    SENSOR_LOWER_BOUNDS,
    as_number,
    apply_sensor_bounds,
)
from wearwatch.operators.ordering import running_totals
from wearwatch.runtime import broadcast_if_small, checkpoint_frame
from wearwatch.schema import SENSORS

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def value_counts(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Count the ``occurrences`` of each ``value`` of a numeric column per group."""
    return df.groupBy(*group_cols, F.col(column).alias("value")).agg(
        F.count("*").alias("occurrences")
    )


def sensor_counts(
    readings_df: DataFrame,
    group_cols: Sequence[str] = (),
    sensors: Sequence[str] = SENSORS,
) -> DataFrame:
    """Count the ``occurrences`` of each ``value`` per group and ``sensor``, treating unparseable values as null.

    Strings are counted before parsing, so they are parsed once per distinct string rather than once per reading.
    A value with several string representations therefore has several rows.
    """
    is_string = [dict(readings_df.dtypes)[sensor] == "string" for sensor in sensors]
    sensor_cols = (
        sensors
        if all(is_string)
        else [as_number(readings_df, sensor) for sensor in sensors]
    )
    counts = (
        readings_df.select(
            *group_cols, F.posexplode(F.array(*sensor_cols)).alias("position", "cell")
        )
        .groupBy(*group_cols, "position", "cell")
        .agg(F.count("*").alias("occurrences"))
    )
    sensor = F.get(F.lit(list(sensors)), "position")
    return counts.select(
        *group_cols,
        sensor.alias("sensor"),
        as_number(counts, "cell").alias("value"),
        "occurrences",
    )


def clean_counts(counts: DataFrame) -> DataFrame:
    """Apply each sensor's bounds to the values returned by :func:`sensor_counts`."""
    cleaned = value = F.col("value")
    for sensor in (*SENSOR_LOWER_BOUNDS, *SENSOR_UPPER_BOUNDS):
        cleaned = F.when(
            F.col("sensor") == sensor, apply_sensor_bounds(sensor, value)
        ).otherwise(cleaned)
    return counts.withColumn("value", cleaned)


class Distribution:
    """Ranked value counts per group. The source is read only during construction."""

    def __init__(self, counts: DataFrame, group_cols: Sequence[str]):
        self.by = list(group_cols)
        measures = {
            "values": F.expr("if(value IS NULL, 0, occurrences)"),
            "sum": F.expr("coalesce(value * occurrences, 0)"),
            "magnitude": F.expr("coalesce(abs(value), 0)"),
        }
        self._ranked = running_totals(counts, self.by, ["value"], measures)

    @property
    def counts(self) -> DataFrame:
        """The materialized value counts, including null values."""
        return self._ranked.select(*self.by, "value", "occurrences")

    def summary(self, **quantiles: float) -> DataFrame:
        """Compute each group's count, mean, min, max and ``spread``, plus one column per named quantile.

        ``spread`` is the square root of the sum of squared deviations. To avoid overflow, deviations are scaled
        by a power of two near the magnitude of the values before squaring.
        """
        scale = "pow(2, coalesce(floor(log2(magnitude_total)), 0))"
        deviation = f"(value - try_divide(sum_total, values_total)) / {scale}"
        return self._ranked.groupBy(*self.by).agg(
            F.max("values_total").alias("value_count"),
            F.try_divide(F.max("sum_total"), F.max("values_total")).alias("mean_value"),
            F.expr(
                f"sqrt(sum(occurrences * pow({deviation}, 2))) * max({scale})"
            ).alias("spread"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *[
                _interpolated_quantile(quantile).alias(name)
                for name, quantile in quantiles.items()
            ],
        )

    def box_statistics(self, iqr_multiplier: float = 1.5) -> DataFrame:
        """Compute per-group quartiles, fences ``iqr_multiplier`` IQRs beyond them, whiskers and outlier counts."""
        margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
        fences_df = self.summary(**QUARTILES).withColumns(
            {"lower_fence": F.col("q1") - margin, "upper_fence": F.col("q3") + margin}
        )
        is_inlier = F.col("value").between(F.col("lower_fence"), F.col("upper_fence"))
        return (
            self.counts.join(broadcast_if_small(checkpoint_frame(fences_df)), self.by)
            .groupBy(*fences_df.columns)
            .agg(
                F.min(F.when(is_inlier, F.col("value"))).alias("lower_whisker"),
                F.max(F.when(is_inlier, F.col("value"))).alias("upper_whisker"),
                sum_or_zero(F.when(~is_inlier, F.col("occurrences"))).alias(
                    "outlier_count"
                ),
            )
        )


def _interpolated_quantile(quantile: float) -> Column:
    """Build an aggregate that interpolates a ranked group's value at zero-based position ``quantile * (n - 1)``."""
    position = f"{quantile}D * (values_total - 1)"
    lower = f"min(value) FILTER (WHERE values_so_far > floor({position}))"
    upper = f"min(value) FILTER (WHERE values_so_far > ceil({position}))"
    weight = f"max({position} % 1)"
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )
