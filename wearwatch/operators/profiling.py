"""Data profiling for readings: missing values, category frequencies, distributions and label quality."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.records import make_struct
from wearwatch.operators import cleaning
from wearwatch.operators.aggregates import aggregate_rows, build_dimension_grid
from wearwatch.operators.distributions import QUARTILES, Distribution, sensor_counts
from wearwatch.operators.ordering import with_row_number
from wearwatch.runtime import checkpoint_frame
from wearwatch.schema import (
    AIR_TEMPERATURE,
    HUMIDITY,
    MACHINE_ID,
    SENSORS,
    SPEED,
    TOOL_WEAR,
)

Bounds = tuple[float, float]


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: table dimensions, non-null and numeric counts, and inferred content type."""
    column_stats = []
    for position, (column, dtype) in enumerate(df.dtypes, start=1):
        is_integer = dtype in ("int", "bigint")
        numeric_value = F.col(column) if is_integer else cleaning.as_number(df, column)
        column_stats.append(
            make_struct(
                column_name=column,
                column_no=position,
                column_count=len(df.columns),
                row_count=F.count("*"),
                filled_cells=F.count(column),
                numeric_cells=F.count(numeric_value),
                is_integer=is_integer,
            )
        )
    content_type = (
        F.when(F.col("is_integer"), "integer")
        .when(F.col("filled_cells") == 0, "empty")
        .when(F.col("numeric_cells") == F.col("filled_cells"), "number")
        .otherwise("text")
    )
    return (
        aggregate_rows(df, column_stats)
        .withColumn("content_type", content_type)
        .drop("is_integer")
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Return the columns that contain nulls, ranked by descending null count."""
    column_stats = [
        make_struct(filled=F.count(column), position=position, column_name=column)
        for position, column in enumerate(df.columns)
    ]
    counts_df = df.agg(
        F.count("*").alias("rows"), F.sort_array(F.array(*column_stats)).alias("lines")
    )
    null_count = F.col("rows") - F.col("line.filled")
    return (
        counts_df.select("rows", F.posexplode("lines").alias("place", "line"))
        .filter(null_count > 0)
        .select(
            "line.column_name",
            null_count.alias("missing_count"),
            (100 * null_count / F.col("rows")).alias("missing_percent"),
            (F.col("place") + 1).alias("missing_rank"),
        )
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each distinct value per column and rank by frequency, with nulls last."""
    strings_df = df.select(*[F.col(column).cast("string") for column in columns])
    counts_df = (
        strings_df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )
    ranked_df = with_row_number(
        counts_df,
        ["column_name"],
        [F.isnull("value"), F.desc("row_count"), "value"],
        "value_rank",
    )
    return ranked_df.select(
        "column_name", F.col("value_rank").cast("int"), "value", "row_count"
    )


def sensor_distribution(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> Distribution:
    """Return the distribution of uncleaned values, with a group for every sensor even if the input is empty."""
    zero_counts_df = build_dimension_grid(
        readings.sparkSession, sensor=sensors, occurrences=[0]
    )
    counts_df = sensor_counts(readings, sensors=sensors).unionByName(
        zero_counts_df, allowMissingColumns=True
    )
    return Distribution(counts_df, ["sensor"])


def describe(distribution: Distribution) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles per group."""
    return distribution.summary(**QUARTILES).select(
        *distribution.by,
        "value_count",
        "mean_value",
        F.try_divide("spread", F.sqrt(F.col("value_count") - 1)).alias("std_value"),
        "min_value",
        *QUARTILES,
        "max_value",
    )


def outlier_fences(
    distribution: Distribution, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return Tukey fences, ``iqr_multiplier`` IQRs beyond the quartiles, and the outlier count per group."""
    return distribution.box_statistics(iqr_multiplier).select(
        *distribution.by,
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
        "outlier_count",
        "min_value",
        "max_value",
    )


def impossible_values(readings: DataFrame) -> DataFrame:
    """Count physically impossible readings. These checks flag fewer values than the cleaning rules do."""
    return cleaning.parse_sensors(readings).agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col(AIR_TEMPERATURE) < 0).alias("negative_air"),
        F.count_if(F.col(SPEED) < 0).alias("negative_speed"),
        F.count_if(F.col(TOOL_WEAR) < 0).alias("negative_wear"),
        F.count_if(F.col(HUMIDITY) > 100).alias("humidity_over_100"),
    )


def histograms(
    counts_df: DataFrame, key_col: str, bounds: Mapping[str, Bounds], bins: int = 50
) -> DataFrame:
    """Build a histogram of ``value`` per ``key_col`` over its min and max ``bounds``, weighted by ``occurrences``.

    Bins have equal width, empty bins are included, and the last bin includes the maximum.
    """
    map_entries = []
    for name, (min_value, max_value) in bounds.items():
        low, high = (
            (min_value - 0.5, max_value + 0.5)
            if min_value == max_value
            else (min_value, max_value)
        )
        map_entries += [F.lit(name), make_struct(low=low, width=high - low)]
    range_map = F.create_map(*map_entries).cast(
        "map<string, struct<low: double, width: double>>"
    )
    bin_expr = f"int(least(floor(try_divide({bins} * (value - span.low), span.width)), {bins - 1})) AS bin"
    binned_df = (
        counts_df.filter(F.isnotnull("value"))
        .withColumn("span", F.try_element_at(range_map, key_col))
        .selectExpr(key_col, "span.*", bin_expr, "occurrences")
    )
    empty_bins_df = (
        build_dimension_grid(counts_df.sparkSession, bin=range(bins), occurrences=[0])
        .select("*", F.explode(range_map).alias(key_col, "span"))
        .select(key_col, "span.*", "bin", "occurrences")
    )
    return (
        binned_df.unionByName(empty_bins_df)
        .groupBy(key_col, "low", "width", "bin")
        .agg(F.sum("occurrences").alias("row_count"))
        .selectExpr(
            key_col,
            "bin",
            f"low + bin * width / {bins} AS bin_start",
            f"low + (bin + 1) * width / {bins} AS bin_end",
            "row_count",
        )
    )


def sensor_histograms(cleaned_df: DataFrame, bins: int = 50) -> DataFrame:
    """Build a histogram for each sensor with non-null values, deriving bounds and bins from a single scan."""
    counts_df = checkpoint_frame(sensor_counts(cleaned_df).filter(F.isnotnull("value")))
    bounds = dict(
        counts_df.groupBy("sensor")
        .agg(F.array(F.min("value"), F.max("value")))
        .collect()
    )
    return histograms(counts_df, "sensor", bounds, bins)


def class_balance(labelled_df: DataFrame) -> DataFrame:
    """Return class counts and proportions for each label, over the rows where that label is valid."""
    class_stats = []
    for label in cleaning.label_columns(labelled_df):
        valid_count = F.count(label)
        positives = F.sum(label)
        class_stats.append(
            make_struct(
                label=label,
                label_value=0,
                row_count=valid_count - positives,
                usable=valid_count,
            )
        )
        class_stats.append(
            make_struct(
                label=label, label_value=1, row_count=positives, usable=valid_count
            )
        )
    counts_df = aggregate_rows(
        cleaning.normalize_labels(labelled_df), class_stats
    ).filter("row_count > 0")
    return counts_df.withColumn("share", F.col("row_count") / F.col("usable")).drop(
        "usable"
    )


def label_audit(labelled_df: DataFrame) -> DataFrame:
    """Count missing and unrecognized labels per column. The ``any`` row counts the rows dropped from training."""
    label_cols = cleaning.label_columns(labelled_df)
    flagged_df = labelled_df.withColumns(
        {
            f"{label}_missing": cleaning.normalized_label(label).isNull()
            for label in label_cols
        }
    )
    is_missing = {label: F.col(f"{label}_missing") for label in label_cols}
    is_unrecognized = {
        label: is_missing[label] & F.isnotnull(label) for label in label_cols
    }
    is_missing["any"] = reduce(or_, is_missing.values())
    is_unrecognized["any"] = reduce(or_, is_unrecognized.values())
    label_stats = [
        make_struct(
            label=label,
            missing_rows=F.count_if(is_missing[label]),
            unrecognized_rows=F.count_if(is_unrecognized[label]),
            remaining_rows=F.count("*") - F.count_if(is_missing[label]),
        )
        for label in is_missing
    ]
    return aggregate_rows(flagged_df, label_stats)


def quality_by_machine(labelled_df: DataFrame) -> DataFrame:
    """Count null, unparseable and impossible sensor values, and rows missing a label, per machine."""
    label_cols = cleaning.label_columns(labelled_df)
    raw_df = labelled_df.filter(F.isnotnull(MACHINE_ID)).withColumn(
        "stored", cleaning.count_non_null(SENSORS)
    )
    parsed_df = cleaning.parse_sensors(cleaning.normalize_labels(raw_df))
    impossible_counts = [
        F.count_if(cleaning.is_impossible(sensor, F.col(sensor))) for sensor in SENSORS
    ]
    stats_df = parsed_df.groupBy(MACHINE_ID).agg(
        F.count("*").alias("readings"),
        F.sum(len(SENSORS) - F.col("stored")).alias("null_cells"),
        F.sum(F.col("stored") - cleaning.count_non_null(SENSORS)).alias(
            "unreadable_cells"
        ),
        reduce(add, impossible_counts).alias("impossible_cells"),
        F.count_if(cleaning.count_non_null(label_cols) < len(label_cols)).alias(
            "unlabelled_rows"
        ),
    )
    error_count_cols = ("null_cells", "unreadable_cells", "impossible_cells")
    error_rate = reduce(add, map(F.col, error_count_cols)) / (
        len(SENSORS) * F.col("readings")
    )
    return stats_df.select(
        MACHINE_ID,
        "readings",
        *error_count_cols,
        error_rate.alias("bad_cell_share"),
        "unlabelled_rows",
    )
