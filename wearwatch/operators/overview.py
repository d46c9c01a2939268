"""Metrics for the fleet overview page, as a long-format table keyed by panel and item."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.operators import reports
from wearwatch.operators.profiling import histograms
from wearwatch.runtime import checkpoint_frame
from wearwatch.schema import ID, PROBABILITY, MACHINE_TYPE


def _to_panel_rows(
    df: DataFrame,
    panel: str,
    item_col: str,
    value_col: str,
    reading_id: Column | None = None,
) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"),
        F.col(item_col).cast("string").alias("item"),
        F.col(value_col).cast("double").alias("value"),
        F.lit(reading_id).cast("bigint").alias(ID),
    )


def build_overview(
    predictions: DataFrame, bins: int = 50, top_n: int = 10
) -> DataFrame:
    """Build the panels: summary ``metric`` values, ``mean_risk`` per type, risk ``histogram`` and ``top`` rows."""
    totals_df = checkpoint_frame(reports.type_totals(predictions))
    metrics_df = (
        reports.fleet_summary(totals_df)
        .withColumn(
            "failure_percent",
            F.try_divide(100 * F.col("predicted_failures"), "total_rows"),
        )
        .unpivot(
            [],
            ["total_rows", "predicted_failures", "failure_percent", "high_risk"],
            "metric",
            "value",
        )
    )
    min_probability, max_probability = totals_df.agg(
        F.min("min_probability"), F.max("max_probability")
    ).first()
    bounds = (
        (0.0, 1.0) if min_probability is None else (min_probability, max_probability)
    )
    probabilities_df = reports.nullify_non_finite_probability(predictions).selectExpr(
        "'risk' AS measure", f"{PROBABILITY} AS value", "1 AS occurrences"
    )
    histogram_df = histograms(probabilities_df, "measure", {"risk": bounds}, bins)
    panels = [
        _to_panel_rows(metrics_df, "metric", "metric", "value"),
        _to_panel_rows(
            totals_df.filter(F.isnotnull(MACHINE_TYPE)),
            "mean_risk",
            MACHINE_TYPE,
            "mean_probability",
        ),
        _to_panel_rows(histogram_df, "histogram", "bin", "row_count"),
        _to_panel_rows(
            reports.top_risk_predictions(predictions, top_n),
            "top",
            "risk_rank",
            PROBABILITY,
            F.col(ID),
        ),
    ]
    return reduce(DataFrame.unionByName, panels)
