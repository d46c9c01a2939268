"""Data drift detection: compare each day's sensor distributions with the training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.operators.distributions import clean_counts, sensor_counts
from wearwatch.operators.ordering import running_totals
from wearwatch.operators.reports import score_date
from wearwatch.runtime import checkpoint_frame
from wearwatch.schema import ID, SCORED_AT, SENSORS

# Critical value coefficient for the two-sample Kolmogorov-Smirnov test at the 1% significance level.
KS_FACTOR = 1.63


def _empirical_cdf(sample: str, inclusive: bool) -> Column:
    """Return the fraction of a sample's values below the row's value, or at or below it if ``inclusive``."""
    return F.try_divide(
        F.col(f"{sample}_so_far") - (0 if inclusive else F.col(sample)),
        f"{sample}_total",
    )


def daily_drift(
    training_df: DataFrame, predictions_df: DataFrame, ks_factor: float = KS_FACTOR
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of cleaned values from training, per sensor and scoring date.

    The maximum CDF difference occurs at or just below a value observed that day. The training distribution is
    therefore ranked once, together with the values from all days, and each day joins on only its own values.
    Predictions are deduplicated first.
    """
    deduplicated_df = predictions_df.dropDuplicates([ID, SCORED_AT]).select(
        score_date(), *SENSORS
    )
    non_null_count = F.when(F.isnotnull("value"), F.col("occurrences")).otherwise(0)
    join_key = F.struct("sensor", "value").alias("point")
    daily_counts_df = checkpoint_frame(
        clean_counts(sensor_counts(deduplicated_df, ["score_date"]))
        .groupBy("sensor", "score_date", "value")
        .agg(F.sum(non_null_count).alias("day"), F.sum("occurrences").alias("rows"))
    )
    pooled_df = (
        clean_counts(sensor_counts(training_df))
        .unionByName(
            daily_counts_df.select("sensor", "value", F.lit(0).alias("occurrences"))
        )
        .groupBy("sensor", "value")
        .agg(F.sum(non_null_count).alias("training"))
    )
    measures = {
        "training": F.col("training"),
        "sum": F.coalesce(F.col("value") * F.col("training"), F.lit(0.0)),
    }
    training_totals_df = (
        running_totals(pooled_df, ["sensor"], ["value"], measures)
        .select(join_key, "*")
        .drop("sensor", "value")
    )
    daily_totals_df = running_totals(
        daily_counts_df, ["sensor", "score_date"], ["value"], {"day": F.col("day")}
    ).select(join_key, "*")

    cdf_diffs = [
        F.abs(_empirical_cdf("day", inclusive) - _empirical_cdf("training", inclusive))
        for inclusive in (True, False)
    ]
    critical_value = ks_factor * F.sqrt(
        F.try_divide(F.lit(1), "training_values") + F.try_divide(F.lit(1), "day_values")
    )
    return (
        daily_totals_df.join(training_totals_df, "point")
        .groupBy("sensor", "score_date")
        .agg(
            F.max("training_total").alias("training_values"),
            F.sum("day").alias("day_values"),
            F.max(F.try_divide("sum_total", "training_total")).alias("training_mean"),
            F.try_divide(F.sum(F.col("value") * F.col("day")), F.sum("day")).alias(
                "day_mean"
            ),
            (F.sum(F.col("rows") - F.col("day")) / F.sum("rows")).alias(
                "missing_share"
            ),
            F.max(F.greatest(*cdf_diffs)).alias("ks_distance"),
        )
        .withColumn("drifted", F.col("ks_distance") > critical_value)
    )
