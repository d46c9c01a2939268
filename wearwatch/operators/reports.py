"""Prediction reports. Rows are not deduplicated, and non-finite probabilities are treated as null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch import schema
from wearwatch.functions import risk
from wearwatch.functions.numbers import (
    finite,
    is_finite,
    pearson,
    round_half_even,
    sum_or_zero,
)
from wearwatch.functions.records import make_struct
from wearwatch.operators.distributions import Distribution, value_counts
from wearwatch.operators.ordering import top_n_rows
from wearwatch.runtime import checkpoint_frame
from wearwatch.schema import (
    ID,
    MACHINE_ID,
    MODE_FLAGS,
    PREDICTED,
    PROBABILITY,
    SCORED_AT,
    MACHINE_TYPE,
)

# Plausible range of the predicted failure rate for an industrial fleet.
REALISTIC_FAILURE_RATE = (0.005, 0.05)


def nullify_non_finite_probability(predictions: DataFrame) -> DataFrame:
    """Replace NaN and infinite probabilities with null. Spark treats NaN as greater than any threshold."""
    return predictions.withColumn(PROBABILITY, finite(F.col(PROBABILITY)))


def score_date() -> Column:
    """Return the scoring timestamp cast to a date."""
    return F.col(SCORED_AT).cast("date").alias("score_date")


def high_risk_count() -> Column:
    """Return an aggregate expression that counts rows in the high-risk band."""
    return F.count_if(F.col(PROBABILITY) > risk.HIGH_RISK)


def tiebreak_columns(predictions: DataFrame) -> list[str]:
    """Return the tie-breaking sort columns: the reading ID, then the scoring timestamp if present."""
    return [column for column in (ID, SCORED_AT) if column in predictions.columns]


def with_risk_labels(predictions: DataFrame) -> DataFrame:
    """Add the service risk level, reporting risk band and maintenance recommendation columns."""
    probability = F.col(PROBABILITY)
    return nullify_non_finite_probability(predictions).withColumns(
        {
            schema.RISK_LEVEL: risk.risk_level(probability),
            "risk_band": risk.risk_band(probability),
            schema.RECOMMENDATION: risk.maintenance_advice(probability),
        }
    )


def filter_predictions(
    predictions: DataFrame, types: Sequence[str] | None, lower: float, upper: float
) -> DataFrame:
    """Filter by machine type and an inclusive probability range. ``types=None`` matches any non-null type."""
    if lower > upper:
        raise ValueError(f"The lower bound {lower} lies above the upper bound {upper}.")
    type_filter = (
        F.isnotnull(MACHINE_TYPE)
        if types is None
        else F.col(MACHINE_TYPE).isin(list(types))
    )
    return predictions.filter(type_filter & F.col(PROBABILITY).between(lower, upper))


def type_totals(predictions: DataFrame) -> DataFrame:
    """Aggregate counts, sums and min/max per machine type, including null, in one scan shared by several reports."""
    probability = F.col(PROBABILITY)
    return (
        nullify_non_finite_probability(predictions)
        .groupBy(MACHINE_TYPE)
        .agg(
            F.count("*").alias("row_count"),
            F.count(PREDICTED).alias("classified_rows"),
            sum_or_zero(PREDICTED).alias("predicted_failures"),
            F.count(probability).alias("scored_rows"),
            F.sum(probability).alias("probability_sum"),
            F.max(probability).alias("max_probability"),
            F.min(probability).alias("min_probability"),
            high_risk_count().alias("high_risk"),
            F.count_if(probability <= risk.MEDIUM_RISK).alias("low_risk"),
        )
        .withColumns(
            {
                "medium_risk": F.expr("scored_rows - high_risk - low_risk"),
                "failure_rate": F.try_divide("predicted_failures", "classified_rows"),
                "mean_probability": F.try_divide("probability_sum", "scored_rows"),
            }
        )
    )


def fleet_summary(totals: DataFrame) -> DataFrame:
    """Roll up :func:`type_totals` into one row with failures, mean risk, risk bands and the riskiest type."""
    total_rows = sum_or_zero("row_count")
    bands = tuple(reversed(risk.BANDS))
    risk_sort_key = F.when(
        F.isnotnull(MACHINE_TYPE) & F.isnotnull("mean_probability"),
        F.struct(-F.col("mean_probability"), MACHINE_TYPE),
    )
    return totals.agg(
        total_rows.alias("total_rows"),
        sum_or_zero("predicted_failures").alias("predicted_failures"),
        F.try_divide(F.sum("predicted_failures"), F.sum("classified_rows")).alias(
            "failure_rate"
        ),
        F.try_divide(F.sum("probability_sum"), F.sum("scored_rows")).alias(
            "mean_probability"
        ),
        *[sum_or_zero(f"{band}_risk").alias(f"{band}_risk") for band in bands],
        *[
            F.try_divide(F.sum(f"{band}_risk"), total_rows).alias(f"{band}_share")
            for band in bands
        ],
        F.min(risk_sort_key)[MACHINE_TYPE].alias("riskiest_type"),
    )


def type_summary(totals: DataFrame) -> DataFrame:
    """Round materialized :func:`type_totals` for display and flag the type with the highest predicted failure rate."""
    rate_columns = (
        "failure_rate",
        "mean_probability",
        "max_probability",
        "min_probability",
    )
    summary = totals.filter(F.isnotnull(MACHINE_TYPE)).select(
        MACHINE_TYPE,
        "row_count",
        "classified_rows",
        "predicted_failures",
        *[round_half_even(F.col(column), 4).alias(column) for column in rate_columns],
        "high_risk",
    )
    riskiest = (
        summary.filter(F.isnotnull("failure_rate"))
        .orderBy(F.desc("failure_rate"), MACHINE_TYPE)
        .limit(1)
    )
    riskiest_lookup = F.broadcast(
        riskiest.select(MACHINE_TYPE, F.lit(True).alias("is_riskiest"))
    )
    return summary.join(riskiest_lookup, MACHINE_TYPE, "left").fillna(
        {"is_riskiest": False}
    )


def predictions_by_type(predictions: DataFrame) -> DataFrame:
    """Compute :func:`type_summary` from a predictions table."""
    return type_summary(checkpoint_frame(type_totals(predictions)))


def mode_distribution(predictions: DataFrame) -> DataFrame:
    """Count predictions per failure mode and flag the most common. Ties go to the first mode listed."""
    mode_structs = [
        make_struct(
            mode=mode,
            display_name=schema.MODE_NAMES[mode],
            predicted_cases=sum_or_zero(flag),
        )
        for mode, flag in MODE_FLAGS.items()
    ]
    totals = predictions.agg(
        F.count("*").alias("rows"), F.array(*mode_structs).alias("modes")
    )
    case_counts = F.col("modes.predicted_cases")
    return totals.select("*", F.posexplode("modes").alias("position", "line")).select(
        "line.*",
        F.try_divide(100 * F.col("line.predicted_cases"), "rows").alias(
            "percent_of_rows"
        ),
        (
            F.col("position") + 1
            == F.array_position(case_counts, F.array_max(case_counts))
        ).alias("is_most_common"),
    )


def risk_matrix(predictions: DataFrame) -> DataFrame:
    """Cross-tabulate machine type by risk band. Lower bounds are exclusive, so a probability of 0 is not counted."""
    probability = F.col(PROBABILITY)
    band_names = ("baixo", "medio", "alto")
    band = risk.risk_band(probability, band_names)
    valid_predictions = predictions.filter(
        F.isnotnull(MACHINE_TYPE) & (probability > 0) & (probability <= 1)
    )
    return valid_predictions.groupBy(MACHINE_TYPE).agg(
        *[F.count_if(band == name).alias(name) for name in band_names]
    )


def risk_box_plot(predictions: DataFrame) -> DataFrame:
    """Compute :func:`box_plot` for predictions with a non-null machine type and a valid probability."""
    return box_plot(filter_predictions(predictions, None, 0.0, 1.0))


def box_plot(valid_predictions: DataFrame) -> DataFrame:
    """Exact quartiles, whiskers and outlier count of the probabilities of each machine type."""
    stats = Distribution(
        value_counts(valid_predictions, [MACHINE_TYPE], PROBABILITY), [MACHINE_TYPE]
    ).box_statistics()
    return stats.withColumnRenamed("value_count", "row_count").select(
        MACHINE_TYPE,
        "row_count",
        "q1",
        "q2",
        "q3",
        "lower_whisker",
        "upper_whisker",
        "outlier_count",
    )


def sanity_checks(predictions: DataFrame) -> DataFrame:
    """Report probability and class validity, their correlation, and whether the failure rate is plausible."""
    probability = F.col(PROBABILITY)
    predicted = F.col(PREDICTED)
    invalid_probability_count = F.count("*") - F.count_if(probability.between(0, 1))
    invalid_class_count = F.count("*") - F.count_if(predicted.isin(0, 1))
    return nullify_non_finite_probability(predictions).agg(
        invalid_probability_count.alias("bad_probabilities"),
        (invalid_probability_count == 0).alias("probabilities_valid"),
        invalid_class_count.alias("bad_classes"),
        (invalid_class_count == 0).alias("classes_valid"),
        pearson(probability, predicted).alias("correlation"),
        F.avg(predicted).alias("failure_rate"),
        F.coalesce(
            F.avg(predicted).between(*REALISTIC_FAILURE_RATE), F.lit(False)
        ).alias("rate_realistic"),
    )


def top_risk_predictions(predictions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-probability predictions, adding the probability as a percentage with two decimals."""
    probability = F.col(PROBABILITY)
    sort_keys = [probability.desc(), *tiebreak_columns(predictions)]
    top_rows = top_n_rows(
        predictions.filter(is_finite(probability)), sort_keys, limit, "risk_rank"
    )
    percent = F.rint(probability * 10_000) / 100
    return top_rows.select(
        "risk_rank",
        ID,
        MACHINE_ID,
        MACHINE_TYPE,
        PROBABILITY,
        percent.alias("risk_percent"),
    )


def top_critical(predictions: DataFrame, limit: int = 10) -> DataFrame:
    """Apply :func:`top_risk_predictions` to high-risk rows only, which may return fewer than ``limit`` rows."""
    return top_risk_predictions(
        predictions.filter(F.col(PROBABILITY) > risk.HIGH_RISK), limit
    )


def preview(predictions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` predictions by reading ID, including any failure mode flag columns present."""
    flag_columns = [flag for flag in MODE_FLAGS.values() if flag in predictions.columns]
    first_rows = top_n_rows(
        nullify_non_finite_probability(predictions),
        tiebreak_columns(predictions),
        limit,
        "row_no",
    )
    return first_rows.select(
        "row_no", ID, MACHINE_TYPE, PREDICTED, PROBABILITY, *flag_columns
    )


def daily_trend(predictions: DataFrame) -> DataFrame:
    """Aggregate predicted failures and risk per machine type and date, with a trailing 7-day failure rate."""
    daily_totals = (
        nullify_non_finite_probability(predictions.filter(F.isnotnull(MACHINE_TYPE)))
        .groupBy(MACHINE_TYPE, score_date())
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero(PREDICTED).alias("predicted_failures"),
            F.avg(PREDICTED).alias("failure_rate"),
            F.avg(PROBABILITY).alias("mean_probability"),
            high_risk_count().alias("high_risk"),
            F.count(PREDICTED).alias("classified_rows"),
        )
    )
    window_7d = (
        Window.partitionBy(MACHINE_TYPE)
        .orderBy(F.unix_date("score_date"))
        .rangeBetween(-6, 0)
    )
    rate_7d = F.try_divide(
        F.sum("predicted_failures").over(window_7d),
        F.sum("classified_rows").over(window_7d),
    )
    return daily_totals.withColumn("failure_rate_7d", rate_7d).drop("classified_rows")
