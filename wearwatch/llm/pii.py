"""PII detection and redaction with gradient-boosted trees over candidate spans, using only DataFrame functions.

Candidate generators produce spans that may overlap. An MLlib GBT classifier is trained on their format and context
features, and a threshold for each PII kind is calibrated on held-out examples. The trees are then compiled into a
single SQL expression, so detection and redaction run row by row without a shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.errors import WearwatchError
from wearwatch.llm.documents import DOC_ID, wrap_rows, unwrap_rows, text_or_empty
from wearwatch.llm.pii_candidates import KINDS, candidates, features
from wearwatch.llm.spans import bind_once, replace_spans, with_covered_offset
from wearwatch.runtime import checkpoint_frame

# A leaf value, or (feature index, split threshold, left subtree, right subtree). Values <= the threshold go left.
Tree = float | tuple[int, float, "Tree", "Tree"]

DEFAULT_THRESHOLD = 0.5
_CALIBRATION_FOLDS = 4
_TREE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def extract_trees(model: GBTClassificationModel) -> list[Tree]:
    """Parse the trees from the model's preorder debug string, scaling each leaf by its tree's weight."""

    def parse(nodes: Iterator[tuple[str, str, str]], weight: float) -> Tree:
        feature, threshold, leaf = next(nodes)
        return (
            weight * float(leaf)
            if leaf
            else (
                int(feature),
                float(threshold),
                parse(nodes, weight),
                parse(nodes, weight),
            )
        )

    nodes = iter(_TREE_LINE.findall(model.toDebugString))
    return [parse(nodes, weight) for weight in model.treeWeights]


def probability(trees: list[Tree], feature_values: Column) -> Column:
    """Return the ensemble's positive-class probability for a feature array."""

    def compile_tree(tree: Tree) -> Column:
        if isinstance(tree, float):
            return F.lit(tree)
        feature, threshold, left, right = tree
        return F.when(
            feature_values[feature] <= threshold, compile_tree(left)
        ).otherwise(compile_tree(right))

    margin = F.aggregate(
        F.array(*map(compile_tree, trees)), F.lit(0.0), lambda acc, leaf: acc + leaf
    )
    return 1 / (1 + F.exp(-2 * margin))


def calibrate_thresholds(
    scored_df: DataFrame, false_negative_cost: float
) -> dict[str, float]:
    """Return the ``score`` threshold for each ``kind`` that minimizes misclassification cost against ``label``.

    Thresholds are searched in steps of 0.05. A false positive costs 1 and a false negative ``false_negative_cost``.
    Ties go to the threshold closest to 0.5.
    """
    threshold = F.col("threshold")
    is_pii = F.col("label") == 1
    is_flagged = F.col("score") >= threshold
    cost = F.count_if(is_flagged & ~is_pii) + false_negative_cost * F.count_if(
        ~is_flagged & is_pii
    )
    best_thresholds_df = (
        scored_df.withColumn(
            "threshold", F.explode(F.lit([step / 20 for step in range(1, 20)]))
        )
        .groupBy("kind", "threshold")
        .agg(cost.alias("cost"))
        .groupBy("kind")
        .agg(
            F.min_by(
                threshold,
                F.struct("cost", F.abs(threshold - DEFAULT_THRESHOLD), threshold),
            )
        )
    )
    return dict.fromkeys(KINDS, DEFAULT_THRESHOLD) | dict(best_thresholds_df.collect())


@dataclass(frozen=True)
class PersonalDataDetector:
    """Detects PII with boosted ``trees`` and per-kind thresholds. Rule-validated (``proven``) spans always pass."""

    trees: list[Tree]
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_candidates: int = 50_000,
        max_iter: int = 10,
        max_depth: int = 6,
        false_negative_cost: float = 2.0,
    ) -> "PersonalDataDetector":
        """Train on rows of ``text`` and labelled ``spans``, with ``start`` and ``end`` as code point offsets.

        A candidate is positive if a labelled span contains it. Up to ``max_candidates`` are sampled by hash.
        Candidates from a quarter of the texts are held out for threshold calibration, and the rest train the trees.
        """
        span = F.col("span")
        is_pii = F.exists(
            "spans",
            lambda true_span: (true_span.start <= span.start)
            & (span.end <= true_span.end),
        )
        candidates_df = labelled_df.select(
            "spans",
            F.xxhash64(text_or_empty()).alias("draw"),
            F.explode_outer(candidates(text_or_empty())).alias("span"),
        )
        examples_df = candidates_df.filter(~span.proven).select(
            "draw",
            "span.kind",
            features(span).alias("values"),
            F.when(is_pii, 1.0).otherwise(0.0).alias("label"),
        )
        sample_df = checkpoint_frame(
            examples_df.orderBy(F.xxhash64("draw", "values"), "label").limit(
                max_candidates
            )
        )
        is_calibration = F.pmod("draw", F.lit(_CALIBRATION_FOLDS)) == 0
        train_df = sample_df.filter(~is_calibration).select(
            "label", array_to_vector("values").alias("features")
        )
        if train_df.select("label").distinct().count() < 2:
            raise WearwatchError(
                "The examples must hold both personal data and look-alikes."
            )
        trees = extract_trees(
            GBTClassifier(
                maxIter=max_iter, maxDepth=max_depth, stepSize=0.4, seed=0
            ).fit(train_df)
        )
        scored_df = sample_df.filter(is_calibration).withColumn(
            "score", probability(trees, F.col("values"))
        )
        return cls(trees, calibrate_thresholds(scored_df, false_negative_cost))

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and PII ``spans``, sorted by start, with ``kind``, ``proven`` and ``score``.

        ``start`` and ``end`` are code point offsets, and ``end`` is exclusive. Spans may overlap, but a span contained
        in another is dropped unless it is ``proven``. Null or empty text yields no spans.
        """
        spans = F.transform(
            self._spans(), lambda span: span.dropFields("first_byte", "end_byte")
        )
        return docs.select(DOC_ID, spans.alias("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return all rows with each PII span replaced by a placeholder such as ``<EMAIL>``. Null text stays null."""

        def format_placeholder(span: Column) -> Column:
            return F.format_string("<%s>", F.upper(span.kind))

        redacted = bind_once(
            self._spans(),
            lambda spans: replace_spans(text_or_empty(), spans, format_placeholder),
        )
        return unwrap_rows(wrap_rows(docs, redacted=redacted), F.col("redacted"))

    def _spans(self) -> Column:
        thresholds = F.create_map(
            *[F.lit(item) for entry in self.thresholds.items() for item in entry]
        )

        def score_span(span: Column) -> Column:
            model_score = bind_once(
                features(span),
                lambda feature_values: probability(self.trees, feature_values),
            )
            return F.struct(
                F.struct(span.start, -span.end, ~span.proven).alias("order"),
                *[
                    span[name].alias(name)
                    for name in (
                        "kind",
                        "start",
                        "end",
                        "first_byte",
                        "end_byte",
                        "proven",
                    )
                ],
                F.when(span.proven, 1.0).otherwise(model_score).alias("score"),
            )

        def drop_nested(spans: Column) -> Column:
            filtered_spans = F.filter(
                with_covered_offset(spans),
                lambda span: span.proven | (span.end_byte > span.covered),
            )
            return F.transform(
                filtered_spans, lambda span: span.dropFields("order", "covered")
            )

        scored = F.transform(bind_once(text_or_empty(), candidates), score_span)
        return bind_once(
            F.sort_array(
                F.filter(scored, lambda span: span.score >= thresholds[span.kind])
            ),
            drop_nested,
        )
