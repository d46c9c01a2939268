"""Exact classification metrics from stored labels and scores, for any number of groups at once.

Each function takes the grouping columns as ``by``, typically the model name.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.functions.numbers import is_finite, ratio_or_zero
from wearwatch.functions.records import make_struct
from wearwatch.operators.aggregates import aggregate_rows
from wearwatch.operators.ordering import running_totals
from wearwatch.schema import FAILURE, MODE_FLAGS, PREDICTED, PROBABILITY

# Maps each confusion matrix cell to its (actual, predicted) classes.
OUTCOMES = {
    "true_pos": (1, 1),
    "false_pos": (0, 1),
    "false_neg": (1, 0),
    "true_neg": (0, 0),
}
_PROBABILITY_BUCKETS = 2**14


def _all_binary(*columns: str) -> Column:
    return F.expr(" AND ".join(f"{column} IN (0, 1)" for column in columns))


def is_scored() -> Column:
    """Return whether a row has both a binary label and a finite probability."""
    return _all_binary(FAILURE) & is_finite(F.col(PROBABILITY))


def class_counts() -> list[Column]:
    """Return aggregates counting ``positives`` and ``negatives`` among rows matching :func:`is_scored`."""
    label = F.when(is_scored(), F.col(FAILURE))
    return [
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    ]


def _outcome_counts(label_col: str, prediction_col: str) -> dict[str, Column]:
    return {
        name: F.expr(
            f"count_if({label_col} = {actual} AND {prediction_col} = {predicted})"
        )
        for name, (actual, predicted) in OUTCOMES.items()
    }


def _cumulative_counts_by_score(
    scores: DataFrame, by: Sequence[str], extra_aggs: Mapping[str, Column]
) -> DataFrame:
    """Compute class counts and ``extra_aggs`` per distinct score, with running totals in descending score order."""
    aggregates = [
        *class_counts(),
        *[column.alias(name) for name, column in extra_aggs.items()],
    ]
    counts_df = scores.groupBy(*by, PROBABILITY).agg(*aggregates)
    measures = {name: F.col(name) for name in ("positives", "negatives", *extra_aggs)}
    return running_totals(counts_df, by, [F.desc(PROBABILITY)], measures)


def _auc_expr() -> Column:
    """Return the fraction of concordant positive-negative pairs, counting ties as half; null if there are no pairs."""
    positives_above = F.col("positives_so_far") - F.col("positives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(F.sum(F.col("negatives") * positives_above), pair_count)


def roc_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC and class counts for each group."""
    return (
        _cumulative_counts_by_score(scores, by, {})
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _auc_expr().alias("auc"),
        )
    )


def _merge_rank_counts(
    counts_df: DataFrame, by: Sequence[str], rank_col: str
) -> DataFrame:
    """Sum each group's class counts and concordant (``ordered``) pairs, both within and across rows."""
    window = (
        Window.partitionBy(*by)
        .orderBy(F.desc(rank_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    positives_above = F.sum("positives").over(window) - F.col("positives")
    counts_df = counts_df.withColumn(
        "ordered",
        F.col("ordered") + positives_above.cast("double") * F.col("negatives"),
    )
    return counts_df.groupBy(*by).agg(
        *[F.sum(name).alias(name) for name in ("positives", "negatives", "ordered")]
    )


def probability_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact :func:`roc_auc` for scores in [0, 1] in a single scan, without checkpointing.

    The range is known, so fixed buckets distribute each group across tasks. Buckets are narrowest near 0, where
    most probabilities fall when failures are rare.
    """
    bucket = F.floor(F.sqrt(F.greatest(PROBABILITY, F.lit(0.0))) * _PROBABILITY_BUCKETS)
    tie_credit = F.col("positives") / 2 * F.col("negatives")
    counts_df = (
        scores.groupBy(*by, PROBABILITY)
        .agg(*class_counts())
        .withColumns({"band": bucket, "ordered": tie_credit})
    )
    totals_df = _merge_rank_counts(
        _merge_rank_counts(counts_df, [*by, "band"], PROBABILITY), by, "band"
    )
    pair_count = F.col("positives").cast("double") * F.col("negatives")
    return totals_df.withColumn("auc", F.try_divide("ordered", pair_count)).drop(
        "ordered"
    )


def roc_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the full ROC curve: the origin, then one point per distinct score in descending order."""
    cumulative_df = _cumulative_counts_by_score(
        scores.filter(is_scored()), by, {"points": F.lit(1)}
    )
    point = make_struct(
        point_no=F.col("points_so_far"),
        threshold=F.col(PROBABILITY),
        true_pos=F.col("positives_so_far"),
        false_pos=F.col("negatives_so_far"),
    )
    origin = make_struct(point_no=0, threshold=F.lit(None), true_pos=0, false_pos=0)
    points = F.when(F.col("points_so_far") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    rates = {
        "tpr": F.try_divide("true_pos", "positives_total"),
        "fpr": F.try_divide("false_pos", "negatives_total"),
    }
    curve_df = cumulative_df.select(
        *by, F.inline(points), "positives_total", "negatives_total"
    )
    return curve_df.withColumns(rates).drop("positives_total", "negatives_total")


def compute_group_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC AUC, precision and recall per group, using rows with a valid label, prediction and score."""
    valid_df = scores.filter(is_scored() & _all_binary(PREDICTED)).dropna(
        subset=list(by)
    )
    prediction_counts = {
        "alarms": F.sum(PREDICTED),
        "caught": F.sum(F.col(PREDICTED) * F.col(FAILURE)),
    }
    return (
        _cumulative_counts_by_score(valid_df, by, prediction_counts)
        .groupBy(*by)
        .agg(
            F.sum(F.col("positives") + F.col("negatives")).alias("row_count"),
            F.sum("positives").alias("failures"),
            _auc_expr().alias("auc"),
            ratio_or_zero(F.sum("caught"), F.sum("alarms")).alias("precision_score"),
            ratio_or_zero(F.sum("caught"), F.sum("positives")).alias("recall_score"),
        )
    )


def failure_outcomes(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the four :data:`OUTCOMES` of the stored failure predictions, returning one row per group."""
    counts = _outcome_counts(FAILURE, PREDICTED)
    return scores.groupBy(*by).agg(
        *[count.alias(name) for name, count in counts.items()]
    )


def mode_outcomes(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the four :data:`OUTCOMES` per group and ``mode``, using rows whose mode labels and flags are all binary."""
    valid_df = scores.filter(_all_binary(*MODE_FLAGS, *MODE_FLAGS.values()))
    mode_counts = [
        make_struct(mode=mode, **_outcome_counts(mode, flag))
        for mode, flag in MODE_FLAGS.items()
    ]
    return aggregate_rows(valid_df, mode_counts, by)


def _group_keys(outcomes_df: DataFrame) -> list[str]:
    return [column for column in outcomes_df.columns if column not in OUTCOMES]


def confusion_matrix(outcomes_df: DataFrame) -> DataFrame:
    """Unpivot outcome counts into one row per actual and predicted class."""
    cells = [
        make_struct(actual=actual, predicted=predicted, row_count=F.col(name))
        for name, (actual, predicted) in OUTCOMES.items()
    ]
    return outcomes_df.select(*_group_keys(outcomes_df), F.inline(F.array(*cells)))


def _class_metrics_row(
    name: str, true_pos_col: str, false_pos_col: str, false_neg_col: str
) -> Column:
    true_pos = F.col(true_pos_col)
    support = F.col(true_pos_col) + F.col(false_neg_col)
    predicted_pos = true_pos + F.col(false_pos_col)
    return make_struct(
        line=name,
        precision_score=ratio_or_zero(true_pos, predicted_pos),
        recall_score=ratio_or_zero(true_pos, support),
        f1_score=ratio_or_zero(2 * true_pos, predicted_pos + support),
        support=support,
    )


def _average_metrics_row(
    name: str, negative_weight: Column, positive_weight: Column
) -> Column:
    means = {
        metric: (
            F.col(f"negative.{metric}") * negative_weight
            + F.col(f"positive.{metric}") * positive_weight
        )
        / (negative_weight + positive_weight)
        for metric in ("precision_score", "recall_score", "f1_score")
    }
    return make_struct(line=name, **means, support=F.col("rows"))


def classification_report(outcomes_df: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, macro and weighted averages, and accuracy."""
    class_metrics_df = outcomes_df.withColumns(
        {
            "negative": _class_metrics_row("0", "true_neg", "false_neg", "false_pos"),
            "positive": _class_metrics_row("1", "true_pos", "false_pos", "false_neg"),
            "rows": F.expr(" + ".join(OUTCOMES)),
        }
    )
    report_rows = F.array(
        "negative",
        "positive",
        _average_metrics_row("macro", F.lit(1), F.lit(1)),
        _average_metrics_row(
            "weighted", F.col("negative.support"), F.col("positive.support")
        ),
    )
    accuracy = (F.col("true_pos") + F.col("true_neg")) / F.col("rows")
    return class_metrics_df.filter("rows > 0").select(
        *_group_keys(outcomes_df), F.inline(report_rows), accuracy.alias("accuracy")
    )


def multilabel_scores(mode_outcomes_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute Hamming loss and macro Jaccard score from :func:`mode_outcomes`."""
    row_count = F.expr(" + ".join(OUTCOMES))
    error_count = F.col("false_pos") + F.col("false_neg")
    return mode_outcomes_df.groupBy(*by).agg(
        F.max(row_count).alias("row_count"),
        F.sum(error_count).alias("wrong_cells"),
        ratio_or_zero(F.sum(error_count), F.sum(row_count)).alias("hamming_loss"),
        F.avg(ratio_or_zero(F.col("true_pos"), F.col("true_pos") + error_count)).alias(
            "jaccard_macro"
        ),
    )
