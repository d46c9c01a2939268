"""Single-pass approximations using mergeable sketches, for inputs where an exact result is too costly to shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.functions.records import make_struct
from wearwatch.operators.aggregates import aggregate_rows
from wearwatch.operators.cleaning import clean_sensors
from wearwatch.operators.distributions import QUARTILES
from wearwatch.operators.evaluation import class_counts, is_scored
from wearwatch.operators.reports import score_date
from wearwatch.schema import FAILURE, MACHINE_ID, PROBABILITY, SENSORS, MACHINE_TYPE

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2500
# 2 ** 14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
DISTINCT_PRECISION = 14

RISK_QUANTILES = {"p50": 0.5, "p75": 0.75, "p99": 0.99}


def _approx_quantiles(column: str, quantiles: Mapping[str, float]) -> Column:
    return F.percentile_approx(
        column, list(quantiles.values()), QUANTILE_ACCURACY
    ).alias("quantiles")


def _expand_quantiles(df: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    quantile_cols = {
        name: F.get("quantiles", index) for index, name in enumerate(quantiles)
    }
    return df.withColumns(quantile_cols).drop("quantiles")


def sensor_quartiles(readings: DataFrame) -> DataFrame:
    """Return approximate quartiles and exact count, min and max for each cleaned sensor per machine type."""
    sensor_stats = [
        make_struct(
            sensor=sensor,
            value_count=F.count(sensor),
            min_value=F.min(sensor),
            max_value=F.max(sensor),
            quantiles=_approx_quantiles(sensor, QUARTILES),
        )
        for sensor in SENSORS
    ]
    cleaned_df = clean_sensors(readings.filter(F.isnotnull(MACHINE_TYPE)))
    return _expand_quantiles(
        aggregate_rows(cleaned_df, sensor_stats, [MACHINE_TYPE]), QUARTILES
    )


def risk_quantiles_by_machine(predictions: DataFrame) -> DataFrame:
    """Estimate the p50, p75 and p99 probabilities, using one sketch per machine regardless of its row count."""
    valid_df = predictions.filter(
        F.isnotnull(MACHINE_ID) & F.col(PROBABILITY).between(0, 1)
    )
    stats_df = valid_df.groupBy(MACHINE_ID).agg(
        F.count("*").alias("row_count"), _approx_quantiles(PROBABILITY, RISK_QUANTILES)
    )
    return _expand_quantiles(stats_df, RISK_QUANTILES)


def roc_auc(scores: DataFrame, by: Sequence[str], points: int = 1000) -> DataFrame:
    """Approximate ROC AUC from ``points`` evenly spaced quantiles of each class's scores.

    Quantiles adapt to the score density, so for any distribution the error is bounded by
    ``1 / points + 2 / QUANTILE_ACCURACY``.
    """
    quantile_levels = F.expr(
        f"array({', '.join(f'{(step + 0.5) / points}D' for step in range(points))})"
    )
    sketches = [
        F.percentile_approx(
            F.when(is_scored() & (F.col(FAILURE) == label), F.col(PROBABILITY)),
            quantile_levels,
            QUANTILE_ACCURACY,
        )
        for label in (0, 1)
    ]
    group_cols = [*by, "positives", "negatives"]
    quantiles_df = (
        scores.groupBy(*by)
        .agg(*class_counts(), F.array(*sketches).alias("classes"))
        .select(*group_cols, F.posexplode("classes").alias("label", "scores"))
        .select(*group_cols, "label", F.explode_outer("scores").alias("score"))
    )
    score_window = Window.partitionBy(*by).orderBy("score")
    is_negative = 1 - F.col("label")
    negatives_below = (
        F.sum(is_negative).over(score_window)
        - F.sum(is_negative).over(score_window.rangeBetween(0, 0)) / 2
    )
    auc = F.sum(F.col("label") * F.col("beaten")) / points**2
    has_both_classes = (F.col("positives") > 0) & (F.col("negatives") > 0)
    auc_estimate = F.when(has_both_classes, auc).alias("auc_estimate")
    return (
        quantiles_df.withColumn("beaten", negatives_below)
        .groupBy(*group_cols)
        .agg(auc_estimate)
    )


def estimate_distinct_machines(predictions: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct machine counts. The cumulative union merges one sketch per day."""
    # Hash the IDs because the HLL sketch ignores empty strings, which are valid machine IDs.
    machine_hash = F.when(F.isnotnull(MACHINE_ID), F.xxhash64(MACHINE_ID))
    daily_df = predictions.groupBy(score_date()).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(machine_hash, DISTINCT_PRECISION).alias("machines"),
    )
    cumulative_window = Window.orderBy("score_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_df.select(
        "score_date",
        "row_count",
        F.hll_sketch_estimate("machines").alias("machines_on_date"),
        F.hll_sketch_estimate(
            F.hll_union_agg("machines").over(cumulative_window)
        ).alias("machines_to_date"),
    )
