"""Retrain on existing and uploaded labels, promoting the new model only if it outperforms the saved one."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.jobs.ingestion import merge_uploads
from wearwatch.models.classifiers import CANDIDATES
from wearwatch.models.selection import compute_auc_by_model
from wearwatch.models.trained import TrainedModel
from wearwatch.models.training_set import TrainingSet
from wearwatch.operators.cleaning import parse_sensors
from wearwatch.operators.splits import HOLDOUT, SPLIT, stratified_holdout
from wearwatch.runtime import materialize_numeric
from wearwatch.schema import (
    FAILURE,
    ID,
    LABELLED_SCHEMA,
    PROBABILITY,
    REASON,
    SENSORS,
    MACHINE_TYPE,
)
from wearwatch.sources import files
from wearwatch.sources.csv_files import Source
from wearwatch.sources.tables import write_table
from wearwatch.sources.uploads import UploadSource


def continued_split(df: DataFrame, previous_splits_df: DataFrame) -> DataFrame:
    """Preserve the ``split`` of IDs in ``previous_splits_df`` and apply a stratified split to new IDs."""
    joined_df = materialize_numeric(
        df.join(previous_splits_df, ID, "left"), "continued-split"
    )
    return joined_df.filter(F.isnotnull(SPLIT)).unionByName(
        stratified_holdout(joined_df.filter(F.isnull(SPLIT)))
    )


def retrain_and_promote(
    spark: SparkSession,
    labelled: Source,
    uploads: UploadSource,
    model_dir: str,
    output_dir: str,
    family: str = "gradient_boosting",
) -> DataFrame:
    """Train a challenger on ``labelled`` merged with ``uploads`` and save it to ``model_dir`` if it improves AUC.

    Both models are evaluated on the holdout readings that both can score. Neither was trained on these rows.
    The merged table, its quarantine, ``decision.json`` and the returned ``comparison`` are written to ``output_dir``.
    """
    incumbent = TrainedModel.load(spark, model_dir)
    merged_df = merge_uploads(spark, labelled, uploads, output_dir).select(
        *LABELLED_SCHEMA.names
    )
    training_set = TrainingSet.without_folds(
        merged_df, lambda df: continued_split(df, incumbent.splits())
    )
    challenger = TrainedModel.of(
        training_set, family, {FAILURE: training_set.fit(CANDIDATES[family])}
    )

    scored_df = training_set.table.select(ID, FAILURE, SPLIT).join(
        parse_sensors(merged_df.select(ID, MACHINE_TYPE, *SENSORS)), ID
    )
    models_by_column = {
        "incumbent_probability": incumbent,
        "challenger_probability": challenger,
    }
    for name, model in models_by_column.items():
        scored_df = (
            model.score(scored_df).withColumnRenamed(PROBABILITY, name).drop(REASON)
        )
    comparison_df = write_table(
        scored_df.select(ID, FAILURE, SPLIT, *models_by_column),
        output_dir,
        "comparison",
    )
    holdout_df = comparison_df.filter(F.col(SPLIT) == HOLDOUT).dropna(
        subset=list(models_by_column)
    )
    auc_by_model = compute_auc_by_model(
        holdout_df.unpivot(FAILURE, list(models_by_column), "model_name", PROBABILITY)
    )
    old_auc, new_auc = (auc_by_model[name] for name in models_by_column)
    decision = {
        "incumbent_auc": old_auc,
        "challenger_auc": new_auc,
        "promoted": new_auc is not None and new_auc > old_auc,
    }

    if decision["promoted"]:
        replace(
            challenger, manifest={**challenger.manifest, "auc_score": new_auc}
        ).save(model_dir)
    model_ids = {
        "incumbent": incumbent.manifest["model_id"],
        "challenger": challenger.manifest["model_id"],
    }
    files.write_json(spark, f"{output_dir}/decision.json", model_ids | decision)
    dtypes = ("double", "double", "boolean")
    return comparison_df.withColumns(
        {
            name: F.lit(decision[name]).cast(dtype)
            for name, dtype in zip(decision, dtypes)
        }
    )
