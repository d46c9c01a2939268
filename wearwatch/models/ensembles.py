"""Array-based decision trees and the fitted ensemble model built from them."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wearwatch.models.histograms import TREE_BINS, LevelSplits, as_matrix

# Filtering out rows that have reached a leaf costs about as much as a traversal step, so only do it every few steps.
_STEPS_PER_PASS = 3
# The maximum number of splits for which the root and all children can be indexed with a uint8.
_HOT_SPLITS = 127


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays, with nodes in level order.

    Each node has a split ``feature``, an inclusive threshold (``limit``) for going to its ``left`` child, a row count
    and a target sum. The right child is at ``left + 1``. A leaf is its own left child, and no row exceeds its threshold.
    """

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    rows: np.ndarray
    sums: np.ndarray

    @classmethod
    def root(cls) -> "Tree":
        """Create an untrained, single-node tree for binned features."""
        return cls._of_leaves(0, np.zeros(1), np.zeros(1))

    @classmethod
    def _of_leaves(
        cls, first_id: int, row_counts: np.ndarray, sums: np.ndarray
    ) -> "Tree":
        node_ids = np.arange(first_id, first_id + len(row_counts), dtype=np.int32)
        return cls(
            np.zeros(len(row_counts), np.int16),
            np.full(len(row_counts), TREE_BINS, np.uint8),
            node_ids,
            row_counts,
            sums,
        )

    @property
    def size(self) -> int:
        """The number of nodes."""
        return len(self.left)

    @property
    def means(self) -> np.ndarray:
        """The mean target value of each node."""
        return self.sums / np.maximum(self.rows, 1)

    @property
    def is_split(self) -> np.ndarray:
        """Whether each node has children."""
        return self.left != np.arange(self.size)

    def split(self, leaves: np.ndarray, splits: LevelSplits) -> "Tree":
        """Return a copy of the tree with the positive-gain ``splits`` applied to ``leaves``."""
        has_gain = splits.useful
        children = self._of_leaves(
            self.size, splits.rows[has_gain].ravel(), splits.sums[has_gain].ravel()
        )
        tree = self._make(map(np.concatenate, zip(self, children)))
        parents = leaves[has_gain]
        tree.rows[leaves], tree.sums[leaves] = splits.rows.sum(axis=1), splits.sums.sum(
            axis=1
        )
        tree.feature[parents], tree.limit[parents] = (
            splits.feature[has_gain],
            splits.last_bin[has_gain],
        )
        tree.left[parents] = children.left[::2]
        return tree

    def on_values(self, edges: Sequence[np.ndarray]) -> "Tree":
        """Return the tree with its thresholds converted from bin indices to feature values."""
        thresholds = np.full((len(edges), TREE_BINS + 1), np.inf)
        for row, feature_edges in zip(thresholds, edges):
            row[: len(feature_edges)] = feature_edges
        return self._replace(limit=thresholds[self.feature, self.limit])

    def on_bins(self, edges: Sequence[np.ndarray]) -> "Tree":
        """Return the tree with its thresholds converted to bin indices. ``edges`` must include every threshold."""
        thresholds = np.full(self.size, TREE_BINS, np.uint8)
        is_split = self.is_split
        for feature, feature_edges in enumerate(edges):
            uses_feature = is_split & (self.feature == feature)
            thresholds[uses_feature] = feature_edges.searchsorted(
                self.limit[uses_feature]
            )
        return self._replace(limit=thresholds)

    def leaves_of(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of a feature matrix."""
        return TreeTraversal(self).leaves(np.ascontiguousarray(values.T))

    def rows_in(
        self, leaves: Sequence[int], columns: np.ndarray, row_mask: np.ndarray
    ) -> list[np.ndarray]:
        """Return the indices of the rows in each of ``leaves``, restricted to ``row_mask``.

        Intended for shallow trees on many rows. At each split, row indices are materialized only for the smaller
        child; the larger child just narrows a boolean mask.
        """
        rows_by_leaf = dict.fromkeys(leaves)
        stack = [(0, None, row_mask)]
        feature, thresholds, left, row_counts, _ = (field.tolist() for field in self)

        def apply_mask(rows: np.ndarray | None, mask: np.ndarray | None) -> np.ndarray:
            return (
                rows
                if mask is None
                else np.flatnonzero(mask) if rows is None else rows.compress(mask)
            )

        while stack:
            node, rows, mask = stack.pop()
            if node in rows_by_leaf:
                rows_by_leaf[node] = apply_mask(rows, mask)
            elif left[node] != node:
                column = columns[feature[node]]
                goes_right = (
                    column if rows is None else column.take(rows)
                ) > thresholds[node]
                smaller = left[node] + (
                    row_counts[left[node] + 1] < row_counts[left[node]]
                )
                for child, split_mask in enumerate(
                    (~goes_right, goes_right), start=left[node]
                ):
                    child_mask = split_mask if mask is None else split_mask & mask
                    stack.append(
                        (child, apply_mask(rows, child_mask), None)
                        if child == smaller
                        else (child, rows, child_mask)
                    )
        return list(rows_by_leaf.values())

    def steps(self, columns: np.ndarray, weight: float) -> np.ndarray:
        """Return this boosted tree's weighted contribution to each row's margin."""
        values = self.means * weight
        leaves = np.flatnonzero(~self.is_split)
        *other_leaves, largest_leaf = leaves[self.rows[leaves].argsort()].tolist()
        updates = np.full(columns.shape[1], values[largest_leaf])
        for leaf, rows in zip(
            other_leaves,
            self.rows_in(other_leaves, columns, np.ones(len(updates), bool)),
        ):
            updates[rows] = values[leaf]
        return updates

    def gains(self, num_features: int) -> np.ndarray:
        """Return the reduction in the sum of squared errors from the splits on each feature."""
        parents = np.flatnonzero(self.is_split)
        means = self.means
        left = self.left[parents]
        gains = (
            self.rows[left]
            * self.rows[left + 1]
            / self.rows[parents]
            * (means[left] - means[left + 1]) ** 2
        )
        return np.bincount(self.feature[parents], gains, num_features)


class TreeTraversal:
    """Vectorized tree traversal for batch prediction.

    Most traversal steps occur at a few hot splits near the root. These are evaluated bottom-up on whole columns, which
    is much cheaper per row than a lookup. Only the remaining splits use per-row lookups.
    """

    def __init__(self, tree: Tree):
        self._feature = tree.feature.astype(np.intp)
        self._left = tree.left.astype(np.intp)
        self._limit = tree.limit
        self._is_split = tree.is_split
        splits = np.flatnonzero(self._is_split)
        hot_splits = np.sort(
            splits[(-tree.rows[splits]).argsort(kind="stable")[:_HOT_SPLITS]]
        )
        self._top = np.hstack([0, (self._left[hot_splits, None] + (0, 1)).ravel()])
        fields = (
            self._top.searchsorted(hot_splits),
            tree.feature[hot_splits],
            tree.limit[hot_splits],
        )
        self._busy = list(zip(*(field.tolist() for field in fields)))

    def _past_busy_splits(self, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Route each row through the hot splits and return the value of the node it reaches.

        ``values`` has an entry for the root and for each child of a hot split.
        """
        exit_nodes = list(np.arange(len(self._top), dtype=np.uint8)[:, None])
        for index, feature, threshold in reversed(self._busy):
            right, left = exit_nodes.pop(), exit_nodes.pop()
            exit_nodes[index] = selected = (columns[feature] > threshold).view(np.uint8)
            selected *= right - left
            selected += left
        return values.take(np.broadcast_to(exit_nodes[0], columns.shape[1]))

    def values(self, node_values: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row. This takes a single lookup if all splits are hot."""
        if len(self._top) == len(node_values):
            return self._past_busy_splits(columns, node_values.take(self._top))
        return node_values.take(self.leaves(columns))

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row, given ``columns`` of shape (features, rows)."""
        flat_values = columns.ravel()
        offsets = self._feature * columns.shape[1]
        leaves = self._past_busy_splits(columns, self._top)
        rows = np.flatnonzero(self._is_split.take(leaves))
        while len(rows):
            nodes = leaves.take(rows)
            for _ in range(_STEPS_PER_PASS):
                nodes = self._left.take(nodes) + (
                    flat_values.take(offsets.take(nodes) + rows)
                    > self._limit.take(nodes)
                )
            leaves[rows] = nodes
            rows = rows.compress(self._is_split.take(nodes))
        return leaves


def _normalize(amounts: np.ndarray) -> np.ndarray:
    return amounts / (amounts.sum() or 1.0)


@dataclass(frozen=True, eq=False)
class Ensemble:
    """A tree ensemble on unbinned features: gradient-boosted if ``learning_rate`` is set, otherwise a random forest."""

    trees: list[Tree]
    learning_rate: float | None = None

    @property
    def weights(self) -> list[float]:
        """The weight of each boosted tree: 1.0 for the first and the learning rate for the rest."""
        return [1.0] + [self.learning_rate] * (len(self.trees) - 1)

    @cached_property
    def _binned_trees(
        self,
    ) -> tuple[list[np.ndarray], list[tuple[TreeTraversal, np.ndarray]]]:
        """Each feature's split thresholds as bin edges, and each tree's binned traversal and weighted node values."""
        features = np.hstack([tree.feature[tree.is_split] for tree in self.trees])
        thresholds = np.hstack([tree.limit[tree.is_split] for tree in self.trees])
        edges = [
            np.unique(thresholds[features == feature])
            for feature in range(features.max(initial=0) + 1)
        ]
        weights = (
            [1.0] * len(self.trees) if self.learning_rate is None else self.weights
        )
        return edges, [
            (TreeTraversal(tree.on_bins(edges)), tree.means * weight)
            for tree, weight in zip(self.trees, weights)
        ]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of a feature matrix."""
        edges, trees = self._binned_trees
        bins = np.array(
            [
                feature_edges.searchsorted(column)
                for feature_edges, column in zip(edges, values.T)
            ],
            np.uint8,
        )
        totals = sum(
            traversal.values(node_values, bins) for traversal, node_values in trees
        )
        return (
            totals / len(trees)
            if self.learning_rate is None
            else 1 / (1 + np.exp(-2 * totals))
        )

    @cached_property
    def _scorer(self) -> Callable[[Column], Column]:
        """The scoring UDF, cached so the trees are shipped to the executors only once.

        The closure captures a copy of the model that does not hold this UDF.
        """
        model = type(self)(self.trees, self.learning_rate)
        return F.arrow_udf(
            lambda vectors: pa.array(model.probabilities(as_matrix(vectors))), "double"
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of class 1 for a column of feature arrays."""
        return self._scorer(features)

    def importances(self, num_features: int) -> np.ndarray:
        """Return each feature's share of the impurity decrease. In a forest, all trees are weighted equally."""
        gains = [tree.gains(num_features) for tree in self.trees]
        return _normalize(
            sum(map(_normalize, gains) if self.learning_rate is None else gains)
        )

    def save(self, path: str) -> None:
        """Save the model as Parquet with one row per tree."""
        table = pa.table(
            {
                "tree": range(len(self.trees)),
                **dict(zip(Tree._fields, map(list, zip(*self.trees)))),
            }
        )
        rate = F.lit(self.learning_rate).cast("double")
        SparkSession.active().createDataFrame(table).withColumn(
            "learning_rate", rate
        ).write.parquet(f"{path}/data")

    @classmethod
    def load(cls, path: str) -> "Ensemble":
        """Load a model written by :meth:`save`."""
        table = (
            SparkSession.active().read.parquet(f"{path}/data").toArrow().sort_by("tree")
        )
        fields = [
            [nodes.values.to_numpy() for nodes in table[name]] for name in Tree._fields
        ]
        return cls(list(map(Tree, *fields)), table["learning_rate"][0].as_py())
