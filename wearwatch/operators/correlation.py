"""Pearson correlation matrices with pairwise deletion of nulls.

Rows with the same null pattern contribute to the same column pairs. The scan therefore aggregates means and
centred co-moments per null pattern, and each pair merges the patterns in which both of its columns are non-null.
Raw sums of squares are never subtracted, so neither large values nor row order cause a loss of precision.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.numbers import finite, sum_or_zero
from wearwatch.operators.aggregates import build_dimension_grid
from wearwatch.operators.cleaning import label_columns
from wearwatch.operators.features import fit_type_codes
from wearwatch.runtime import checkpoint_frame
from wearwatch.schema import SENSORS, MACHINE_TYPE, TYPE_CODE


def _compute_partial_moments(
    df: DataFrame, variables: Sequence[Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute checkpointed partial moments per pair of variable indices ``a`` and ``b``, where both are non-null.

    Each partial aggregate holds its row count in ``rows`` and the two variables' statistics in ``left`` and ``right``.
    """
    names = [f"x{index}" for index in range(len(variables))]
    null_pattern = F.expr(
        " + ".join(
            f"if({name} IS NULL, {1 << bit}, 0L)" for bit, name in enumerate(names)
        )
    )
    covariances = F.array(*[F.covar_pop("x", name) for name in names])
    variable_stats_df = (
        df.select(
            *group_cols,
            *[
                variable.cast("double").alias(name)
                for variable, name in zip(variables, names)
            ],
        )
        .withColumn("null_pattern", null_pattern)
        .select("*", F.posexplode(F.array(*names)).alias("number", "x"))
        .groupBy(*group_cols, "null_pattern", "number")
        .agg(
            F.count("*").alias("rows"),
            F.avg("x").alias("mean"),
            F.min("x").alias("least"),
            F.max("x").alias("greatest"),
            covariances.alias("covariances"),
        )
        .filter(F.isnotnull("mean"))
    )
    stats_struct = F.struct("number", "mean", "least", "greatest", "covariances")
    patterns_df = variable_stats_df.groupBy(*group_cols, "null_pattern", "rows").agg(
        F.collect_list(stats_struct).alias("all")
    )
    return (
        checkpoint_frame(patterns_df)
        .withColumn("left", F.explode("all"))
        .select(*group_cols, "rows", "left", F.explode("all").alias("right"))
        .withColumns({"a": F.col("left.number"), "b": F.col("right.number")})
    )


def _compute_pairwise_correlations(
    moments_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    sides = ("left", "right")
    means_df = moments_df.groupBy("a", "b").agg(
        *[
            (F.sum(F.col("rows") * F.col(f"{side}.mean")) / F.sum("rows")).alias(
                f"{side}_centre"
            )
            for side in sides
        ]
    )

    def co_moment(side_a: str, side_b: str) -> Column:
        offsets = [
            F.col(f"{side}.mean") - F.col(f"{side}_centre") for side in (side_a, side_b)
        ]
        partial_covariance = F.get(f"{side_a}.covariances", F.col(f"{side_b}.number"))
        return F.sum(F.col("rows") * (partial_covariance + offsets[0] * offsets[1]))

    def centred_norm(side: str) -> Column:
        return F.when(
            F.min(f"{side}.least") < F.max(f"{side}.greatest"),
            F.sqrt(co_moment(side, side)),
        )

    all_pairs_df = build_dimension_grid(
        moments_df.sparkSession, a=range(len(names)), b=range(len(names))
    )
    return (
        moments_df.join(F.broadcast(means_df), ["a", "b"])
        .unionByName(all_pairs_df, allowMissingColumns=True)
        .groupBy("a", "b")
        .agg(
            sum_or_zero("rows").alias("pair_rows"),
            finite(
                F.try_divide(
                    co_moment(*sides), centred_norm("left") * centred_norm("right")
                )
            ).alias("r"),
        )
        .filter("a <= b")
        .select(
            F.explode(
                F.array_distinct(F.array(F.array("a", "b"), F.array("b", "a")))
            ).alias("pair"),
            "*",
        )
        .select(
            F.get(F.lit(list(names)), F.col("pair")[0]).alias("variable_a"),
            F.get(F.lit(list(names)), F.col("pair")[1]).alias("variable_b"),
            "pair_rows",
            F.expr("if(a = b OR abs(r) > 1, signum(r), r)").alias("correlation"),
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for each ordered pair of numeric columns; null if either is constant on their shared rows."""
    return _compute_pairwise_correlations(
        _compute_partial_moments(df, list(map(F.col, columns))), columns
    )


def reading_correlations(cleaned_df: DataFrame) -> DataFrame:
    """Compute :func:`correlations` among the sensors, labels and encoded machine type of cleaned readings.

    The encoding depends on which types occur. To avoid an extra scan, moments are aggregated per type,
    where the code is constant, and the actual code is substituted afterwards.
    """
    columns = [*SENSORS, *label_columns(cleaned_df)]
    moments_df = _compute_partial_moments(
        cleaned_df,
        [*map(F.col, columns), F.when(F.isnotnull(MACHINE_TYPE), 0)],
        [MACHINE_TYPE],
    )

    def apply_type_code(stats: Column) -> Column:
        code = F.col(TYPE_CODE).cast("double")
        code_stats = (
            stats.withField("mean", code)
            .withField("least", code)
            .withField("greatest", code)
        )
        return F.when(stats.number == len(columns), code_stats).otherwise(stats)

    moments_df = moments_df.join(fit_type_codes(moments_df), MACHINE_TYPE, "left")
    return _compute_pairwise_correlations(
        moments_df.withColumns(
            {side: apply_type_code(F.col(side)) for side in ("left", "right")}
        ),
        [*columns, TYPE_CODE],
    )
