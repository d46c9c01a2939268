"""What-if estimates and prediction explanations from a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.jobs.preparation import prepare_for_scoring
from wearwatch.jobs.serving import answer
from wearwatch.models.explanations import explain
from wearwatch.models.trained import TrainedModel, get_latest_version_dir
from wearwatch.models.training_set import with_feature_vector
from wearwatch.operators.features import serving_features
from wearwatch.operators.preparation import DIVERGING_FEATURES
from wearwatch.operators.validation import WHAT_IF_RULES, filter_valid_readings
from wearwatch.schema import (
    FAILURE,
    ID,
    PROBABILITY,
    READINGS_SCHEMA,
    MACHINE_TYPE,
    TYPE_CODE,
)
from wearwatch.sources.csv_files import Source, read_source


def estimate_what_if(
    spark: SparkSession, readings: Source, model_dir: str
) -> DataFrame:
    """Use the saved model to score readings that have a known machine type and pass what-if validation.

    No cleaning or imputation is applied. Features match those used in serving, with a neutral stress index,
    except that the machine type uses the model's training encoding.
    """
    model = TrainedModel.load(spark, model_dir)
    valid_df = filter_valid_readings(
        read_source(spark, readings, READINGS_SCHEMA), WHAT_IF_RULES
    )
    features_df = serving_features(valid_df, constant_stress=True).drop(TYPE_CODE)
    encoded_df = features_df.join(
        model.preparation.types.select(MACHINE_TYPE, TYPE_CODE), MACHINE_TYPE
    )
    vectors_df = with_feature_vector(
        encoded_df.withColumn("shown", F.struct(*DIVERGING_FEATURES)), model.scaler
    )
    response_columns = answer(F.col(PROBABILITY))
    scored_df = (
        model.classifiers[FAILURE]
        .with_probability(vectors_df)
        .withColumns(response_columns)
    )
    return scored_df.select(ID, MACHINE_TYPE, "shown.*", *response_columns)


def explain_readings(
    spark: SparkSession, readings: Source, model_dir: str, output_dir: str
) -> DataFrame:
    """Compute feature contributions for readings deduplicated by ID. Unknown types are written to ``quarantine``."""
    version_dir = get_latest_version_dir(spark, model_dir)
    model = TrainedModel.load_parts(spark, version_dir)
    prepared_df = prepare_for_scoring(spark, readings, model.preparation, output_dir)
    return explain(prepared_df.dropDuplicates([ID]), model, version_dir)
