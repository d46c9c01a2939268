"""Queries that profile the labelled readings: shape, missing values, distributions and observed failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.operators import correlation, estimates, history, profiling
from wearwatch.operators.imputation import clean_labelled
from wearwatch.schema import LABELS, MACHINE_TYPE
from wearwatch.sources.tables import load_table


def _load_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "labelled_readings")


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape and column contents of the training and scoring inputs."""
    labelled_profile, scoring_profile = (
        profiling.column_profile(load_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("labelled_readings", "scoring_readings")
    )
    return labelled_profile.unionByName(scoring_profile)


def describe_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each sensor before cleaning."""
    return profiling.describe(
        profiling.sensor_distribution(_load_labelled_readings(spark, data_dir))
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that contain nulls, by descending null count."""
    return profiling.missing_values(_load_labelled_readings(spark, data_dir))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each distinct raw value in the machine type and label columns."""
    return profiling.category_counts(
        _load_labelled_readings(spark, data_dir), [MACHINE_TYPE, *LABELS]
    )


def sensor_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's values outside the 1.5 * IQR fences before cleaning."""
    return profiling.outlier_fences(
        profiling.sensor_distribution(_load_labelled_readings(spark, data_dir))
    )


def impossible_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count physically impossible sensor values."""
    return profiling.impossible_values(_load_labelled_readings(spark, data_dir))


def sensor_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each sensor after cleaning and imputation."""
    return profiling.sensor_histograms(
        clean_labelled(_load_labelled_readings(spark, data_dir))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the cleaned sensor, machine type and label columns."""
    return correlation.reading_correlations(
        clean_labelled(_load_labelled_readings(spark, data_dir))
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of each label."""
    return profiling.class_balance(_load_labelled_readings(spark, data_dir))


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unusable labels per column and the rows excluded from training as a result."""
    return profiling.label_audit(_load_labelled_readings(spark, data_dir))


def data_quality_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid sensor values and labels per machine."""
    return profiling.quality_by_machine(_load_labelled_readings(spark, data_dir))


def approx_sensor_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cleaned sensor's quartiles per machine type in one pass."""
    return estimates.sensor_quartiles(_load_labelled_readings(spark, data_dir))


def failure_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observed failure rate of each machine type."""
    return history.failure_rate_by_type(_load_labelled_readings(spark, data_dir))


def failure_modes_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observed cases of each failure mode per machine type."""
    return history.raw_modes_by_type(_load_labelled_readings(spark, data_dir))
