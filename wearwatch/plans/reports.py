"""Queries over the predictions archive: risk, priorities, costs and trends."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.jobs import reporting
from wearwatch.operators import drift, estimates, history, reports
from wearwatch.operators.overview import build_overview
from wearwatch.runtime import new_scratch_path
from wearwatch.schema import (
    RECOMMENDATION,
    ID,
    PREDICTIONS_SCHEMA,
    PROBABILITY,
    RISK_LEVEL,
    SCORED_AT,
)
from wearwatch.sources.csv_files import read_source, write_csv
from wearwatch.sources.tables import load_table


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "past_predictions")


def results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results report and return its fleet summary with risk bands and expected savings."""
    sections = reporting.write_results_report(
        spark, _load_predictions(spark, data_dir), new_scratch_path(spark, "results")
    )
    return sections["summary"]


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics for the dashboard overview page."""
    return build_overview(_load_predictions(spark, data_dir))


def export_filtered_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export type L and M predictions with a probability from 0.3 to 0.7 to CSV and read the export back."""
    predictions = _load_predictions(spark, data_dir)
    return reporting.export_predictions(
        predictions, new_scratch_path(spark, "export"), ["L", "M"], 0.3, 0.7
    )


def analyze_filtered_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and box plot statistics for type L and M predictions with a probability from 0.3 to 0.7.

    Also writes their scatter plot data and a CSV export.
    """
    predictions = _load_predictions(spark, data_dir)
    return reporting.analyze_selection(
        spark, predictions, new_scratch_path(spark, "analysis"), ["L", "M"], 0.3, 0.7
    )


def round_trip_predictions_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive in the plant's predictions CSV format and reload it with the reader the reports use."""
    output_dir = new_scratch_path(spark, "predictions-file")
    write_csv(
        _load_predictions(spark, data_dir).drop(SCORED_AT), output_dir, "predictions"
    )
    return read_source(spark, f"{output_dir}/predictions", PREDICTIONS_SCHEMA)


def maintenance_work_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the high- and medium-priority work lists and return them with the five most critical rows ranked."""
    return reporting.write_work_lists(
        _load_predictions(spark, data_dir), new_scratch_path(spark, "work-lists")
    )


def risk_levels_and_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction with its risk level, risk band and maintenance recommendation."""
    risk_df = reports.with_risk_labels(_load_predictions(spark, data_dir))
    return risk_df.select(
        ID, SCORED_AT, PROBABILITY, RISK_LEVEL, "risk_band", RECOMMENDATION
    )


def predictions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted failures and risk by machine type and flag the riskiest type."""
    return reports.predictions_by_type(_load_predictions(spark, data_dir))


def predicted_mode_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per failure mode and flag the most common mode."""
    return reports.mode_distribution(_load_predictions(spark, data_dir))


def risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by machine type and risk band."""
    return reports.risk_matrix(_load_predictions(spark, data_dir))


def risk_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of failure probability for each machine type."""
    return reports.risk_box_plot(_load_predictions(spark, data_dir))


def maintenance_cost_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost of all predicted failures with the maintenance cost for high-risk predictions."""
    return reporting.cost_savings(_load_predictions(spark, data_dir))


def prediction_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sanity checks that should be reviewed before relying on the predictions."""
    return reports.sanity_checks(_load_predictions(spark, data_dir))


def top_risk_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten predictions with the highest failure probability."""
    return reports.top_risk_predictions(_load_predictions(spark, data_dir))


def top_critical_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten predictions in the high-risk band by failure probability."""
    return reports.top_critical(_load_predictions(spark, data_dir))


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten predictions ordered by reading ID."""
    return reports.preview(_load_predictions(spark, data_dir))


def daily_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted failures and risk by day and machine type."""
    return reports.daily_trend(_load_predictions(spark, data_dir))


def daily_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each sensor's daily drift from the training data and flag statistically significant drift."""
    return drift.daily_drift(
        load_table(spark, data_dir, "labelled_readings"),
        _load_predictions(spark, data_dir),
    )


def machine_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine's observed failures with its predicted risk."""
    labelled_readings = load_table(spark, data_dir, "labelled_readings")
    return history.machine_comparison(
        labelled_readings, _load_predictions(spark, data_dir)
    )


def approx_risk_quantiles_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper-tail quantiles of failure probability per machine."""
    return estimates.risk_quantiles_by_machine(_load_predictions(spark, data_dir))


def approx_machines_monitored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative approximate distinct counts of scored machines."""
    return estimates.estimate_distinct_machines(_load_predictions(spark, data_dir))
