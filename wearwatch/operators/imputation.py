"""Imputation of missing sensor values with exact medians."""

import math
from collections.abc import Callable, Mapping
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.operators.cleaning import (
    clean_sensors,
    drop_sparse_rows,
    normalize_labels,
)
from wearwatch.operators.distributions import Distribution, clean_counts, sensor_counts
from wearwatch.runtime import broadcast_if_small, checkpoint_frame
from wearwatch.schema import SENSORS, MACHINE_TYPE

TYPE_MEDIANS = "type_medians"


class SensorSummary(NamedTuple):
    """Overall statistics for one sensor after cleaning and imputation. All fields are None if it has no values."""

    least: float | None = None
    median: float | None = None
    upper_quartile: float | None = None
    greatest: float | None = None
    mean: float | None = None
    deviation: float | None = None


class SensorStatistics:
    """All statistics needed for feature preparation, computed from a single scan of the readings.

    Imputation only adds a type's null count to the frequency of its median, so post-imputation statistics
    can be derived from the same value counts as the medians. ``describe_types`` may add columns to the
    machine type lookup table.
    """

    def __init__(
        self,
        readings: DataFrame,
        describe_types: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._describe_types = describe_types
        self._by_type = Distribution(
            clean_counts(sensor_counts(readings, [MACHINE_TYPE])),
            [MACHINE_TYPE, "sensor"],
        )

    @cached_property
    def type_lookup(self) -> DataFrame:
        """Lookup table to join to readings, with one sensor-to-median map per machine type."""
        medians_df = self._by_type.summary(median=0.5).filter(F.isnotnull(MACHINE_TYPE))
        median_entries = F.collect_list(F.struct("sensor", "median"))
        lookup_df = medians_df.groupBy(MACHINE_TYPE).agg(
            F.map_from_entries(median_entries).alias(TYPE_MEDIANS)
        )
        return broadcast_if_small(checkpoint_frame(self._describe_types(lookup_df)))

    @cached_property
    def filled(self) -> dict[str, SensorSummary]:
        """Per-sensor statistics after imputation by machine type, using the population standard deviation."""
        imputed_value = F.coalesce(
            "value", F.try_element_at(TYPE_MEDIANS, F.col("sensor"))
        )
        counts_df = (
            self._by_type.counts.join(self.type_lookup, MACHINE_TYPE, "left")
            .groupBy("sensor", imputed_value.alias("value"))
            .agg(F.sum("occurrences").alias("occurrences"))
        )
        distribution = Distribution(counts_df, ["sensor"])
        summaries = dict.fromkeys(SENSORS, SensorSummary())
        for row in (
            distribution.summary(q2=0.5, q3=0.75).filter("value_count > 0").collect()
        ):
            stddev = row.spread / math.sqrt(row.value_count)
            summaries[row.sensor] = SensorSummary(
                row.min_value, row.q2, row.q3, row.max_value, row.mean_value, stddev
            )
        return summaries

    @property
    def overall_medians(self) -> dict[str, float | None]:
        """Each sensor's median across all machine types, including imputed values."""
        return {sensor: summary.median for sensor, summary in self.filled.items()}


def fill_with_type_medians(cleaned_df: DataFrame, type_lookup: DataFrame) -> DataFrame:
    """Impute null sensor values with the median for the reading's machine type, where available."""
    medians = F.col(TYPE_MEDIANS)
    imputed_df = cleaned_df.join(type_lookup, MACHINE_TYPE, "left").withColumns(
        {sensor: F.coalesce(sensor, medians[sensor]) for sensor in SENSORS}
    )
    extra_cols = [
        name for name in type_lookup.columns if name not in (MACHINE_TYPE, TYPE_MEDIANS)
    ]
    return imputed_df.select(*cleaned_df.columns, *extra_cols)


def fill_with_constants(
    cleaned_df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Impute null sensor values with a constant per sensor."""
    return cleaned_df.withColumns(
        {
            sensor: F.coalesce(sensor, F.lit(value))
            for sensor, value in fill_values.items()
        }
    )


def clean_labelled(labelled_df: DataFrame) -> DataFrame:
    """Prepare readings for analysis: normalize labels, clean and impute sensors, and drop sparse rows."""
    cleaned_df = clean_sensors(normalize_labels(labelled_df))
    return drop_sparse_rows(
        fill_with_type_medians(cleaned_df, SensorStatistics(labelled_df).type_lookup)
    )
