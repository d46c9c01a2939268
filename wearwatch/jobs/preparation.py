"""Build training and scoring feature tables from raw readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.operators import cleaning, features, scaling
from wearwatch.operators.imputation import (
    SensorStatistics,
    fill_with_type_medians,
    fill_with_constants,
)
from wearwatch.operators.preparation import Preparation
from wearwatch.operators.validation import with_raw_struct
from wearwatch.runtime import broadcast_if_small
from wearwatch.schema import (
    FEATURES,
    ID,
    LABELLED_SCHEMA,
    READINGS_SCHEMA,
    REASON,
    STRESS,
    MACHINE_TYPE,
    TYPE_CODE,
)
from wearwatch.sources.csv_files import Source, read_source
from wearwatch.sources.tables import write_table


def prepare_for_training(
    spark: SparkSession, labelled: Source, output_dir: str
) -> DataFrame:
    """Build the feature and label table from labelled readings, saving the fitted preprocessor to ``preparation``."""
    labelled = read_source(spark, labelled, LABELLED_SCHEMA)
    preprocessor = Preparation.fit(labelled)
    preprocessor.save(f"{output_dir}/preparation")
    return preprocessor.training_table(labelled)


def prepare_for_scoring(
    spark: SparkSession, readings: Source, preprocessor: Preparation, output_dir: str
) -> DataFrame:
    """Build the scoring feature table. Rows with a missing or unseen type are written unchanged to ``quarantine``."""
    prepared_df = preprocessor.scoring_table(
        with_raw_struct(read_source(spark, readings, READINGS_SCHEMA))
    )
    write_table(
        prepared_df.filter(F.isnotnull(REASON)).select("raw.*", REASON),
        output_dir,
        "quarantine",
    )
    return prepared_df.filter(F.isnull(REASON)).select(ID, *FEATURES)


def _union_sources(
    labelled: DataFrame, readings: DataFrame, *columns: str
) -> DataFrame:
    training_df = labelled.select(F.lit("labelled").alias("source"), ID, *columns)
    return training_df.unionByName(
        readings.select(F.lit("scoring").alias("source"), ID, *columns)
    )


def index_stress(
    labelled: DataFrame, readings: DataFrame, output_dir: str
) -> DataFrame:
    """The min-max stress index of training and new readings. The bounds are saved as ``stress_bounds.json``."""
    statistics = SensorStatistics(labelled)
    scaler = features.fit_stress_scaler(statistics.filled, "minmax")
    scaling.save_scaler(
        labelled.sparkSession, scaler, f"{output_dir}/stress_bounds.json"
    )
    imputed_df = _union_sources(
        fill_with_type_medians(
            cleaning.clean_sensors(labelled), statistics.type_lookup
        ),
        fill_with_constants(
            cleaning.clean_sensors(readings), statistics.overall_medians
        ),
        *features.STRESS_INPUTS,
    )
    return imputed_df.select("source", ID, features.stress_index(scaler).alias(STRESS))


def encode_types(
    labelled: DataFrame, readings: DataFrame, output_dir: str
) -> DataFrame:
    """Encode the machine types of new readings and save the mapping to ``type_codes``. Unseen types get a null code."""
    type_codes_df = write_table(
        features.fit_type_codes(labelled), output_dir, "type_codes"
    )
    encoded_df = readings.join(broadcast_if_small(type_codes_df), MACHINE_TYPE, "left")
    return encoded_df.select(
        ID, MACHINE_TYPE, TYPE_CODE, features.type_status().alias("status")
    )


def standardize(labelled: DataFrame, readings: DataFrame, output_dir: str) -> DataFrame:
    """Standardize training and scoring features to z-scores, saving ``preparation`` and ``scaler.json``."""
    preprocessor = Preparation.fit(labelled)
    training_df = cleaning.drop_incomplete(
        preprocessor.training_table(labelled), FEATURES
    )
    scoring_df = preprocessor.scoring_table(readings).filter(F.isnull(REASON))
    scaler = scaling.fit_scaler(training_df, FEATURES)
    preprocessor.save(f"{output_dir}/preparation")
    scaling.save_scaler(labelled.sparkSession, scaler, f"{output_dir}/scaler.json")
    return scaling.apply_scaler(
        _union_sources(training_df, scoring_df, *FEATURES), scaler
    )
