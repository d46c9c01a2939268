"""Preprocessing of raw readings into the twelve model features, using statistics fitted once and persisted."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.errors import ModelUnavailableError
from wearwatch.functions.records import make_struct
from wearwatch.operators import cleaning, features
from wearwatch.operators.aggregates import aggregate_rows
from wearwatch.operators.imputation import (
    SensorStatistics,
    fill_with_type_medians,
    fill_with_constants,
)
from wearwatch.operators.scaling import Scaler, scaler_from_json, scaler_to_json
from wearwatch.operators.validation import filter_valid_readings
from wearwatch.runtime import broadcast_if_small
from wearwatch.schema import (
    FEATURES,
    HIGH_WEAR,
    ID,
    REASON,
    SENSORS,
    STRESS,
    MACHINE_TYPE,
    TYPE_CODE,
    TOOL_WEAR,
)
from wearwatch.sources import files
from wearwatch.sources.tables import write_table

# Features that use fitted values in training but constants in serving, and the tolerance for comparing them.
DIVERGING_FEATURES = (HIGH_WEAR, STRESS, TYPE_CODE)
GAP_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Preparation:
    """Preprocessing parameters fitted on the training readings and applied to each row independently.

    Machine type cardinality is unbounded, so the per-type medians and codes are kept in a DataFrame.
    """

    types: DataFrame
    overall_medians: dict[str, float | None]
    wear_threshold: float | None
    stress: Scaler

    @classmethod
    def fit(cls, readings: DataFrame, stress_method: str = "zscore") -> "Preparation":
        """Fit on all rows of ``readings``, including unlabelled ones."""
        statistics = SensorStatistics(readings, features.with_type_codes)
        summaries = statistics.filled
        return cls(
            types=statistics.type_lookup,
            overall_medians=statistics.overall_medians,
            wear_threshold=summaries[TOOL_WEAR].upper_quartile,
            stress=features.fit_stress_scaler(summaries, stress_method),
        )

    def training_table(self, labelled_df: DataFrame) -> DataFrame:
        """Return the ID, features and labels of rows whose labels are all valid. Features may still be null."""
        label_cols = cleaning.label_columns(labelled_df)
        valid_df = cleaning.drop_incomplete(
            cleaning.normalize_labels(labelled_df), label_cols
        )
        imputed_df = fill_with_type_medians(
            cleaning.clean_sensors(valid_df), self.types
        )
        return self._derive(imputed_df).select(ID, *FEATURES, *label_cols)

    def scoring_table(self, readings: DataFrame) -> DataFrame:
        """Add features to every reading, with a rejection ``reason`` if its machine type is missing or unseen.

        Null sensor values are imputed with the per-type median, falling back to the overall median.
        """
        imputed_df = fill_with_constants(
            fill_with_type_medians(cleaning.clean_sensors(readings), self.types),
            self.overall_medians,
        )
        return self._derive(imputed_df).withColumn(
            REASON, features.type_rejection_reason()
        )

    def known_types(self, candidates: Sequence[str]) -> tuple[str, ...]:
        """Filter a small list of machine types to those seen during training."""
        return tuple(
            row[MACHINE_TYPE]
            for row in self.types.filter(F.col(MACHINE_TYPE).isin(*candidates))
            .select(MACHINE_TYPE)
            .collect()
        )

    def _derive(self, imputed_df: DataFrame) -> DataFrame:
        return features.derive_features(
            imputed_df, self.wear_threshold, features.stress_index(self.stress)
        )

    def save(self, path: str) -> None:
        """Save the fitted parameters to the directory at ``path``."""
        write_table(self.types, path, "types")
        params = {
            "overall_medians": self.overall_medians,
            "wear_threshold": self.wear_threshold,
            "stress": scaler_to_json(self.stress),
        }
        files.write_json(self.types.sparkSession, f"{path}/preparation.json", params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        """Load the fitted parameters written by :meth:`save`."""
        params = files.read_json(spark, f"{path}/preparation.json")
        if params is None or not files.is_complete(spark, f"{path}/types"):
            raise ModelUnavailableError(
                f"The fitted preparation is missing from {path}."
            )
        return cls(
            types=broadcast_if_small(spark.read.parquet(f"{path}/types")),
            overall_medians=params["overall_medians"],
            wear_threshold=params["wear_threshold"],
            stress=scaler_from_json(params["stress"]),
        )


def compute_training_serving_skew(
    preparation: Preparation, readings: DataFrame
) -> DataFrame:
    """Measure the skew between constant-based serving features and fitted ones, on readings valid for both.

    Both versions are computed on the same row, which avoids a join on potentially duplicate IDs.
    """
    serving_df = features.serving_features(filter_valid_readings(readings))
    nested_df = serving_df.select(
        MACHINE_TYPE, *SENSORS, F.struct(*DIVERGING_FEATURES).alias("served")
    )
    comparison_df = preparation.scoring_table(nested_df).filter(F.isnull(REASON))
    skew_stats = []
    for feature in DIVERGING_FEATURES:
        abs_diff = F.abs(F.col(feature) - F.col(f"served.{feature}")).cast("double")
        skew_stats.append(
            make_struct(
                feature=feature,
                row_count=F.count("*"),
                differing_rows=F.count_if(abs_diff > GAP_TOLERANCE),
                mean_gap=F.avg(abs_diff),
                max_gap=F.max(abs_diff),
            )
        )
    return aggregate_rows(comparison_df, skew_stats)
