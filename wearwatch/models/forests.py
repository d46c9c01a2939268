"""Forests on a bounded draw of binned rows, with the trees spread over the tasks.

The histograms of a deep tree are far larger than the rows that it learns from. So the drawn rows are shuffled to the
trees, and a forest costs one job rather than one per level and group of nodes.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from wearwatch.models.ensembles import Tree
from wearwatch.models.histograms import (
    TREE_BINS,
    BinnedDataset,
    Block,
    find_best_splits,
    merged,
    take_block_rows,
    uniform,
)
from wearwatch.models.tree_runs import ForestRun
from wearwatch.models.trees import PruningSpec
from wearwatch.operators.splits import SEED

# A forest that learns from more rows is left to MLlib, which never holds them in one task.
MOST_DRAWN_ROWS = 400_000
_TREES_PER_BATCH = 10
_ROWS_PER_BATCH = 2**12
# The chance that a bootstrap draws a row at most 0, 1, 2... times.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(times) for times in range(12)])


class _GrowingTree:
    """A growing tree, its ``open`` leaves, and which of them each remaining row of its bootstrap is in."""

    def __init__(self, drawn: Block, number: int, min_leaf: int):
        times = _POISSON_CDF.searchsorted(uniform(drawn.draws, number))
        self.tree = Tree.root()
        self.open = np.zeros(1, int)
        self._bins = drawn.bins
        self._rows = np.flatnonzero(times)
        self._nodes, self._times = np.zeros_like(self._rows), times[self._rows].astype(
            float
        )
        self._failed = drawn.failed[0][self._rows]
        self._min_leaf = min_leaf

    def deepen(self, features: np.ndarray) -> None:
        """Split each open leaf by the best in its column of ``features``."""
        size, nodes = len(self.open), self._nodes
        tried = np.array(
            [
                self._bins.take((own * self._bins.shape[1]).take(nodes) + self._rows)
                for own in features
            ]
        )
        starts = (nodes + size * self._failed) * TREE_BINS
        histograms = np.empty((2, len(features), size, TREE_BINS))
        for place, column in enumerate(tried):
            histograms[:, place] = np.bincount(
                starts + column, self._times, 2 * size * TREE_BINS
            ).reshape(2, size, -1)
        histograms[0] += histograms[1]
        level = find_best_splits(histograms, self._min_leaf)

        chosen = tried.take(
            (level.feature * len(nodes)).take(nodes) + np.arange(len(nodes))
        )
        children = 2 * nodes + (chosen > level.last_bin.take(nodes))
        exists = level.useful.repeat(2)
        grows = exists & (level.means > 0) & (level.means < 1)
        level = level._replace(feature=features[level.feature, np.arange(size)])
        self.tree, self.open = self.tree.split(
            self.open, level
        ), self.tree.size + np.flatnonzero(grows[exists])
        stay = np.flatnonzero(grows.take(children))
        self._nodes = (grows.cumsum() - 1).take(children.take(stay))
        self._rows, self._times, self._failed = (
            self._rows.take(stay),
            self._times.take(stay),
            self._failed.take(stay),
        )


def _iter_tree_batches(cuts: Sequence[PruningSpec]) -> Iterator[range]:
    """The numbers of the trees that grow together. No grove reaches past the end of a variant."""
    first = 0
    for end in sorted({cut.trees for cut in cuts}):
        yield from (
            range(start, min(start + _TREES_PER_BATCH, end))
            for start in range(first, end, _TREES_PER_BATCH)
        )
        first = end


def _grow_tree_batch(run: ForestRun, drawn: Block, grove: range) -> list[Tree]:
    """Each node tries the square root of the number of features."""
    saplings = [_GrowingTree(drawn, number, run.min_leaf) for number in grove]
    features = len(drawn.bins)
    for depth in range(max(1, *(cut.max_depth for cut in run.cuts))):
        ends = np.cumsum([len(sapling.open) for sapling in saplings])
        order = (
            np.random.default_rng([SEED, grove.start, depth])
            .random((features, ends[-1]))
            .argsort(axis=0)
        )
        for sapling, tried in zip(
            saplings, np.split(order[: math.ceil(math.sqrt(features))], ends, axis=1)
        ):
            if tried.size:
                sapling.deepen(tried)
    return [sapling.tree for sapling in saplings]


def grow_forest(binned: BinnedDataset, run: ForestRun) -> list[Tree]:
    """The trees of the run's largest variant, in order."""
    groves = list(_iter_tree_batches(run.cuts))

    def draw(block: Block) -> Iterator[tuple[int, Block]]:
        drawn = take_block_rows(
            block,
            np.flatnonzero(
                (block.folds != run.fold) & (uniform(block.draws, -1) < run.share)
            ),
        )
        return ((number, drawn) for number in range(len(groves)))

    def grow(dealt: tuple[int, Sequence[Block]]) -> Iterator[tuple]:
        number, pieces = dealt
        return map(tuple, _grow_tree_batch(run, merged(list(pieces)), groves[number]))

    dealt = binned.blocks.values().flatMap(draw).groupByKey(len(groves), int)
    return [Tree(*fields) for fields in dealt.flatMap(grow).collect()]


def _parents_by_depth(tree: Tree) -> Iterator[np.ndarray]:
    nodes = np.zeros(1, int)
    while len(parents := nodes[tree.left[nodes] != nodes]):
        yield parents
        nodes = (tree.left[parents, None] + (0, 1)).ravel()


def prune_tree(tree: Tree, cut: PruningSpec) -> Tree:
    """The tree within the limits of ``cut``. As in MLlib, sibling leaves with the same majority class are merged."""
    ends, fails = ~tree.is_split, tree.means > 0.5
    for depth, parents in reversed(list(enumerate(_parents_by_depth(tree)))):
        left = tree.left[parents]
        ends[parents] = (
            ends[left] & ends[left + 1] & (fails[left] == fails[left + 1])
        ) | (depth >= cut.max_depth)
    ends |= tree.rows < cut.min_split
    left = np.where(ends, np.arange(tree.size), tree.left)
    tree = tree._replace(left=left, limit=np.where(ends, TREE_BINS, tree.limit))
    kept = np.hstack(
        [
            0,
            *(
                (left[parents, None] + (0, 1)).ravel()
                for parents in _parents_by_depth(tree)
            ),
        ]
    )
    return Tree(*(field[kept] for field in tree))._replace(
        left=kept.searchsorted(left[kept]).astype(np.int32)
    )


def _pruned_node_values(
    tree: Tree, max_depths: np.ndarray, min_splits: np.ndarray
) -> np.ndarray:
    """Per node and pair of limits, the value of the node at which those limits end the way to it."""
    votes = tree.means[:, None].repeat(len(max_depths), axis=1)
    for depth, parents in enumerate(_parents_by_depth(tree)):
        follows = (tree.rows[parents, None] >= min_splits) & (depth < max_depths)
        for children in (tree.left[parents], tree.left[parents] + 1):
            votes[children] = np.where(follows, votes[children], votes[parents])
    return votes


def forest_scores(
    run: ForestRun, trees: Sequence[Tree], bins: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Each variant's probabilities for binned rows. Every leaf keeps its own vote; siblings are not merged."""
    limits = list(dict.fromkeys(cut[1:] for cut in run.cuts))
    totals = np.zeros((bins.shape[1], len(limits)))
    for done, tree in enumerate(trees, start=1):
        votes = _pruned_node_values(tree, *np.transpose(limits))
        leaves = tree.leaves_of(bins.T)
        for start in range(0, len(leaves), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            totals[rows] += votes.take(leaves[rows], axis=0)
        for variant, cut in enumerate(run.cuts):
            if cut.trees == done:
                # Rounding makes those sums of votes equal again that tie.
                yield variant, (totals[:, limits.index(cut[1:])] / done).round(12)
