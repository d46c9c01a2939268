"""Explain predictions with exact Shapley (SHAP) values for boosted trees (Lundberg et al., 2020).

A leaf's contribution to each feature's Shapley value depends only on which of its path conditions a reading meets.
Contributions are precomputed per leaf and bitmask, so explaining a reading takes one lookup per leaf and no shuffle.
"""

import math
from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wearwatch.errors import ModelUnavailableError
from wearwatch.models.classifiers import Boosting
from wearwatch.models.ensembles import Ensemble, Tree
from wearwatch.models.trained import TrainedModel
from wearwatch.models.training_set import with_feature_vector
from wearwatch.schema import FAILURE, FEATURES, ID, PROBABILITY


class Condition(NamedTuple):
    """A decision path's bounds on one feature, and the ``share`` of training rows that pass its splits on that feature."""

    above: float = -math.inf
    up_to: float = math.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's contribution to the log-odds and its path conditions, keyed by feature index."""

    value: float
    conditions: Mapping[int, Condition]

    def shapley_table(self) -> np.ndarray:
        """Build a Shapley value lookup table with a row per path feature and a column per bitmask of conditions met."""
        size = len(self.conditions)
        is_met = np.arange(1 << size) >> np.arange(size)[:, None] & 1
        shares = [condition.share for condition in self.conditions.values()]
        shapley_weights = np.array(
            [
                1 / (size * math.comb(size - 1, subset_size))
                for subset_size in range(size)
            ]
        )
        table = np.empty(is_met.shape)
        for i in range(size):
            # Row k sums the weight of reaching the leaf over all subsets of k other features with known values.
            path_weights = np.eye(size, 1) * np.ones(1 << size)
            for j in set(range(size)) - {i}:
                path_weights = (
                    path_weights * shares[j]
                    + np.roll(path_weights, 1, axis=0) * is_met[j]
                )
            table[i] = (
                self.value * (is_met[i] - shares[i]) * (shapley_weights @ path_weights)
            )
        return table


class Node(NamedTuple):
    """A tree node's prediction and training row count, plus its split if it has ``children``."""

    value: float
    rows: float
    children: tuple[int, ...] = ()
    feature: int = 0
    limit: float = math.inf


def _parse_saved_node(node_data: Row) -> Node:
    if node_data.leftChild < 0:
        return Node(node_data.prediction, node_data.rawCount)
    feature = node_data.split.featureIndex
    threshold = node_data.split.leftCategoriesOrThreshold[0]
    return Node(
        node_data.prediction,
        node_data.rawCount,
        (node_data.leftChild, node_data.rightChild),
        feature,
        threshold,
    )


def _nodes(tree: Tree) -> dict[int, Node]:
    children = [
        () if left == node_id else (left, left + 1)
        for node_id, left in enumerate(tree.left.tolist())
    ]
    fields = (
        tree.means.tolist(),
        tree.rows.tolist(),
        children,
        tree.feature.tolist(),
        tree.limit.tolist(),
    )
    return dict(enumerate(map(Node, *fields)))


def _leaves(
    nodes: dict[int, Node],
    weight: float,
    node: Node,
    conditions: Mapping[int, Condition],
) -> Iterator[Leaf]:
    if not node.children:
        yield Leaf(weight * node.value, conditions)
        return
    lower, upper, share = conditions.get(node.feature, Condition())
    child_bounds = (lower, min(upper, node.limit)), (max(lower, node.limit), upper)
    for child, bounds in zip(node.children, child_bounds):
        child_condition = Condition(*bounds, share * nodes[child].rows / node.rows)
        yield from _leaves(
            nodes, weight, nodes[child], {**conditions, node.feature: child_condition}
        )


class Explainer:
    """Computes Shapley values from a boosted model's leaves. The leaf count is bounded by its rounds and tree depth."""

    def __init__(self, trees: list[dict[int, Node]], tree_weights: list[float]):
        """Collect the leaves, doubling the weights because the log-odds are twice the weighted sum of the trees."""
        weighted_trees = zip(trees, tree_weights)
        self._leaves = [
            leaf
            for nodes, weight in weighted_trees
            for leaf in _leaves(nodes, 2 * weight, nodes[0], {})
        ]

    @classmethod
    def of(cls, model: Ensemble) -> "Explainer":
        """Create an explainer from a boosted :class:`Ensemble`."""
        return cls([_nodes(tree) for tree in model.trees], model.weights)

    @classmethod
    def load(
        cls, spark: SparkSession, classifier_path: str, tree_weights: list[float]
    ) -> "Explainer":
        """Create an explainer from the node table of a saved MLlib model."""
        trees: list[dict[int, Node]] = [{} for _ in tree_weights]
        for row in spark.read.parquet(f"{classifier_path}/data").collect():
            trees[row.treeID][row.nodeData.id] = _parse_saved_node(row.nodeData)
        return cls(trees, tree_weights)

    @property
    def base_value(self) -> float:
        """The expected log-odds when no feature values are known."""
        return sum(
            leaf.value * math.prod(cond.share for cond in leaf.conditions.values())
            for leaf in self._leaves
        )

    @cached_property
    def _tables(self) -> list[np.ndarray]:
        return [leaf.shapley_table() for leaf in self._leaves]

    def contributions(self, vectors: pa.Array) -> pa.Array:
        """Return the Shapley values for each standardized feature vector."""
        values = np.ascontiguousarray(
            vectors.flatten().to_numpy().reshape(len(vectors), len(FEATURES)).T
        )
        totals = np.zeros_like(values)
        for leaf, table in zip(self._leaves, self._tables):
            bitmask = sum(
                ((values[feature] > lower) & (values[feature] <= upper)) * (1 << bit)
                for bit, (feature, (lower, upper, _)) in enumerate(
                    leaf.conditions.items()
                )
            )
            for feature, row in zip(leaf.conditions, table):
                totals[feature] += row.take(bitmask)
        return pa.FixedSizeListArray.from_arrays(totals.T.ravel(), len(FEATURES)).cast(
            pa.list_(pa.float64())
        )


def explain(features_df: DataFrame, model: TrainedModel, model_path: str) -> DataFrame:
    """Return each feature's ``contribution`` to the log-odds of failure, as twelve rows per input row.

    ``features_df`` must have ``id`` and the feature columns, and ``model`` must be the model saved at ``model_path``.
    For a constant model, the contributions and ``base_value`` are null.
    """
    classifier = model.classifiers[FAILURE]
    if not isinstance(classifier.settings, Boosting):
        raise ModelUnavailableError(
            f"Only boosted trees can be explained, not a {classifier.settings.description}."
        )
    contributions = F.lit(None).cast("array<double>")
    base_value = None
    if not isinstance(classifier.model, float):
        if isinstance(classifier.model, Ensemble):
            explainer = Explainer.of(classifier.model)
        else:
            classifier_path = f"{model_path}/classifiers/{FAILURE}"
            explainer = Explainer.load(
                features_df.sparkSession, classifier_path, classifier.model.treeWeights
            )
        shapley_udf = F.arrow_udf(
            lambda vectors: explainer.contributions(vectors), "array<double>"
        )
        contributions = shapley_udf(vector_to_array("features"))
        base_value = explainer.base_value
    vectors_df = with_feature_vector(
        features_df.withColumn("values", F.array(*FEATURES)), model.scaler
    )
    return (
        classifier.with_probability(vectors_df)
        .withColumn("contributions", contributions)
        .select(
            ID,
            PROBABILITY,
            "contributions",
            F.posexplode("values").alias("place", "feature_value"),
        )
        .select(
            ID,
            F.get(F.lit(list(FEATURES)), "place").alias("feature"),
            "feature_value",
            F.get("contributions", "place").alias("contribution"),
            F.lit(base_value).cast("double").alias("base_value"),
            PROBABILITY,
        )
    )
