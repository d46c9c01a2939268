"""Histogram-based gradient boosting over blocks of binned rows, for one run or several in lockstep.

Blocks are cached with each run's margins, which are refreshed every few trees. One pass per tree level computes
histograms for every block, and their totals determine the splits. Only the smaller child of a split is computed; its
sibling is derived by histogram subtraction. All sums are exact, so the trees do not depend on how rows are partitioned.
"""

import gc
import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle

from wearwatch.models.ensembles import TreeTraversal, Tree
from wearwatch.models.histograms import (
    TREE_BINS,
    BinnedDataset,
    Block,
    find_best_splits,
    take_block_rows,
    uniform,
)
from wearwatch.models.tree_runs import BoostingRun
from wearwatch.runtime import get_shared_dir
from wearwatch.sources.files import OwnFolders

# Gradients are quantized to multiples of this, so their sums are exact in any order.
_GRADIENT_STEP = 2.0**-20
# Gradients never exceed 4. Adding this offset to each packs the count and total of this many rows into one 64-bit sum.
_ROWS_PER_SUM, _ROW_OFFSET = 2**19, 2**43
_ROWS_AT_ONCE = 2**14
_ROWS_FOR_PAIRS = 2**15
_RUNS_PER_TEAM = 16
_BLOCKS_PER_TASK = 10
_TREES_PER_CHECKPOINT = 10
# Traversing a few trees this shallow on every pass is cheaper than re-caching all rows after each tree.
_SHALLOW_DEPTH, _SHALLOW_TREES_PER_CACHE = 3, 5
# For shallow trees, data transfer costs more than computing histograms, and small records transfer fastest.
_SHALLOW_ROWS_PER_RECORD = 2**16
# Just under the largest allocation whose release makes the C allocator retain freed memory.
_REUSED_BYTES = 31 * 2**20
# A worker that starts a task with more GC-tracked objects than this has imported modules since the last gc.freeze().
_OBJECTS_TO_SWEEP = 20_000
# Above this many tasks, histograms are reduced on the executors before being collected.
_TASKS_TO_COLLECT = 48

RunsById = Mapping[int, BoostingRun]
# Blocks, each followed by its rows' margins for a subset of the runs. Margins are keyed by run ID and blocks by None.
# They are separate records because every pass reads them, and small records are much cheaper to transfer.
BlockStates = Iterable[tuple[int | None, Block | np.ndarray]]
# Maps each run ID to its partially grown tree and the leaves that need histograms.
HistogramRequests = Mapping[int, tuple[Tree, list[int]]]
# A mask of the non-empty histogram cells, and the row counts and gradient sums of those cells.
SparseHistograms = tuple[np.ndarray, np.ndarray]
# Predictors for the trees not yet included in a run's cached margins. Each returns margin increments for binned rows.
RecentPredictors = Sequence[Callable[[np.ndarray], np.ndarray]]


def _iter_gradient_batches(
    run: BoostingRun,
    done: int,
    block: Block,
    margins: np.ndarray,
    rows: range | np.ndarray,
    recent: RecentPredictors,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bins and weights per batch of ``rows``. A weight is the quantized gradient plus offset, 0 if unsampled."""
    for start in range(0, len(rows), _ROWS_AT_ONCE):
        batch = rows[start : start + _ROWS_AT_ONCE]
        if is_contiguous := isinstance(batch, range):
            batch = slice(batch.start, batch.stop)
        bins = (
            block.bins[:, batch]
            if is_contiguous
            else block.bins.take(batch, axis=1, mode="clip")
        )
        probabilities = 1 / (
            1 + np.exp(-2 * sum((predict(bins) for predict in recent), margins[batch]))
        )
        gradients = (block.failed[run.label][batch] - probabilities) * (
            (4 if done else 2) / _GRADIENT_STEP
        )
        weights = np.rint(gradients).astype(np.int64) + _ROW_OFFSET
        if run.subsample < 1:
            weights *= uniform(block.draws[batch], done) < run.subsample
        yield bins, weights


def _sum_bin_weights(
    weighted: Iterable[tuple[np.ndarray, np.ndarray]], features: int
) -> np.ndarray:
    """Return the total weight per feature and bin."""
    sums = np.zeros((features, TREE_BINS), np.int64)
    for bins, weights in weighted:
        for feature_sums, feature_bins in zip(sums, bins):
            np.add.at(feature_sums, feature_bins, weights)
    return sums


def _sum_bin_weights_paired(
    weighted: Iterable[tuple[np.ndarray, np.ndarray]], features: int
) -> np.ndarray:
    """Compute :func:`_sum_bin_weights` for large inputs, halving the additions with a 2D histogram per feature pair."""
    num_pairs = math.ceil(features / 2)
    pair_sums = np.zeros((num_pairs, TREE_BINS, TREE_BINS), np.int64)
    for bins, weights in weighted:
        for histogram, pair_bins in zip(
            pair_sums, bins[:num_pairs] * np.uint16(TREE_BINS) + bins[-num_pairs:]
        ):
            np.add.at(histogram.ravel(), pair_bins.astype(np.intp), weights)
    return np.vstack(
        [pair_sums.sum(axis=2)[: features - num_pairs], pair_sums.sum(axis=1)]
    )


def _compute_histograms(
    run: BoostingRun,
    done: int,
    block: Block,
    margins: np.ndarray,
    tree: Tree,
    leaves: list[int],
    recent: RecentPredictors = (),
) -> np.ndarray:
    """Return a block's row counts and gradient sums per feature, leaf and bin, after ``done`` boosting rounds."""
    num_features, num_rows = block.bins.shape
    histograms = np.zeros((2, num_features, len(leaves), TREE_BINS))
    rows_by_leaf = (
        tree.rows_in(leaves, block.bins, np.ones(num_rows, bool))
        if tree.size > 1
        else [range(num_rows)]
    )
    for leaf, leaf_rows in enumerate(rows_by_leaf):
        for start in range(0, len(leaf_rows), _ROWS_PER_SUM):
            rows = leaf_rows[start : start + _ROWS_PER_SUM]
            sum_weights = (
                _sum_bin_weights_paired
                if len(rows) > _ROWS_FOR_PAIRS
                else _sum_bin_weights
            )
            packed_sums = sum_weights(
                _iter_gradient_batches(run, done, block, margins, rows, recent),
                num_features,
            )
            counts = (packed_sums + _ROW_OFFSET // 2) // _ROW_OFFSET
            histograms[0, :, leaf] += counts
            histograms[1, :, leaf] += (
                packed_sums - counts * _ROW_OFFSET
            ) * _GRADIENT_STEP
    return histograms


def _with_siblings(
    child_histograms: np.ndarray, parents: np.ndarray, places: np.ndarray
) -> np.ndarray:
    children = (parents - child_histograms).repeat(2, axis=2)
    children[:, :, places] = child_histograms
    return children


def _grow_next_trees(
    runs: RunsById, count: Callable[[HistogramRequests], dict[int, np.ndarray]]
) -> dict[int, Tree]:
    """Grow the next tree for each run, calling ``count`` once per level to compute histograms."""
    trees = {run_id: Tree.root() for run_id in runs}
    totals = count({run_id: (tree, [0]) for run_id, tree in trees.items()})
    for depth in itertools.count(1):
        requests, parents = {}, {}
        for run_id, total in totals.items():
            run, num_nodes = runs[run_id], trees[run_id].size
            splits = find_best_splits(
                total, run.min_leaf if run.max_depth else math.inf
            )
            trees[run_id] = trees[run_id].split(
                np.arange(num_nodes - total.shape[2], num_nodes), splits
            )
            if depth < run.max_depth and splits.useful.any():
                smaller_children = 2 * np.arange(splits.useful.sum()) + splits.rows[
                    splits.useful
                ].argmin(axis=1)
                requests[run_id] = (
                    trees[run_id],
                    (num_nodes + smaller_children).tolist(),
                )
                parents[run_id] = (
                    total.compress(splits.useful, axis=2),
                    smaller_children,
                )
        if not requests:
            return trees
        totals = {
            run_id: _with_siblings(histograms, *parents[run_id])
            for run_id, histograms in count(requests).items()
        }


def _build_recent_predictors(
    runs: RunsById, done: int, latest: Mapping[int, Sequence[tuple]]
) -> dict[int, RecentPredictors]:
    """Build predictors for each run's ``latest`` trees, which are the most recent of its ``done`` completed trees."""

    def make_predictor(
        run_id: int, tree_index: int, tree: Tree
    ) -> Callable[[np.ndarray], np.ndarray]:
        weight = runs[run_id].learning_rate if tree_index else 1.0
        if runs[run_id].max_depth > _SHALLOW_DEPTH:
            return partial(tree.steps, weight=weight)
        return partial(TreeTraversal(tree).values, tree.means * weight)

    return {
        run_id: [
            make_predictor(run_id, i, Tree(*tree))
            for i, tree in enumerate(trees, start=done - len(trees))
        ]
        for run_id, trees in latest.items()
    }


def _update_margins(
    runs: RunsById,
    done: int,
    latest: Mapping[int, Sequence[tuple]],
    states: BlockStates,
) -> BlockStates:
    predictors = _build_recent_predictors(runs, done, latest)
    for run_id, value in states:
        if run_id is None:
            yield None, (block := value)
        elif run_id in predictors:
            yield run_id, sum(
                (predict(block.bins) for predict in predictors[run_id]), value
            )


def _accumulate_histograms(
    runs: RunsById,
    done: int,
    recent: Mapping[int, RecentPredictors],
    states: BlockStates,
    wanted: HistogramRequests,
) -> dict[int, np.ndarray]:
    totals = {}
    for run_id, value in states:
        if run_id is None:
            block = value
        elif run_id in wanted:
            histograms = _compute_histograms(
                runs[run_id],
                done,
                block,
                value,
                *wanted[run_id],
                recent.get(run_id, ()),
            )
            totals[run_id] = (
                totals[run_id] + histograms if run_id in totals else histograms
            )
    return totals


def _to_sparse(histograms: np.ndarray) -> SparseHistograms:
    non_empty = histograms[0] > 0
    return non_empty, histograms.reshape(2, -1).compress(non_empty.ravel(), axis=1)


def _sum_sparse_histograms(partials: Sequence[SparseHistograms]) -> np.ndarray:
    template = partials[0][0]
    indices = np.concatenate([np.flatnonzero(non_empty) for non_empty, _ in partials])
    stats = np.hstack([values for _, values in partials])
    return np.array(
        [np.bincount(indices, row, template.size) for row in stats], float
    ).reshape(2, *template.shape)


def _freeze_gc() -> None:
    """Exclude this worker's imports from the garbage collection after each task, which takes longer than a pass."""
    if len(gc.get_objects()) > _OBJECTS_TO_SWEEP:
        gc.collect()
        gc.freeze()


def _tune_allocator() -> None:
    """Make the allocator reuse freed memory for a pass's arrays instead of requesting new pages from the OS."""
    np.empty(_REUSED_BYTES, np.uint8)


def _histogram_task(
    runs: RunsById,
    done: int,
    latest: Mapping[int, Sequence[tuple]],
    asked: Mapping[int, tuple],
    states: BlockStates,
) -> list[tuple[int, SparseHistograms]]:
    _freeze_gc()
    _tune_allocator()
    requests = {
        run_id: (Tree(*fields), leaves) for run_id, (fields, leaves) in asked.items()
    }
    totals = _accumulate_histograms(
        runs, done, _build_recent_predictors(runs, done, latest), states, requests
    )
    return [(run_id, _to_sparse(total)) for run_id, total in totals.items()]


def _aggregate_histograms(
    task: bytes,
    done: int,
    latest: Mapping[int, Sequence[tuple]],
    states: RDD,
    wanted: HistogramRequests,
) -> dict[int, np.ndarray]:
    """Aggregate histograms in one pass. ``task`` is pre-pickled and trees are tuples, to avoid re-serializing code."""
    requests = {
        run_id: (tuple(tree), leaves) for run_id, (tree, leaves) in wanted.items()
    }
    partials = states.mapPartitions(
        lambda partition: pickle.loads(task)(done, latest, requests, partition)
    )
    if states.getNumPartitions() > _TASKS_TO_COLLECT:
        partials = partials.reduceByKey(
            lambda *pair: _to_sparse(_sum_sparse_histograms(pair)), len(wanted)
        )
    collected = partials.collect()
    return {
        run_id: _sum_sparse_histograms(
            [value for key, value in collected if key == run_id]
        )
        for run_id in wanted
    }


def _all_shallow(runs: Iterable[BoostingRun]) -> bool:
    return all(run.max_depth <= _SHALLOW_DEPTH for run in runs)


def _split_block(block: Block) -> Iterator[Block]:
    num_rows = block.bins.shape[1]
    return (
        take_block_rows(block, rows)
        for rows in np.array_split(
            np.arange(num_rows), math.ceil(num_rows / _SHALLOW_ROWS_PER_RECORD)
        )
    )


def _init_block_states(run_group: RunsById, block: Block) -> BlockStates:
    """Return a block's training rows and initial margins for a group of runs that share a fold."""
    (fold,) = {run.fold for run in run_group.values()}
    block = take_block_rows(block, np.flatnonzero(block.folds != fold))
    if all(run.subsample >= 1 for run in run_group.values()):
        del block.draws
    del block.folds
    return [
        (None, block),
        *dict.fromkeys(run_group, np.zeros(block.bins.shape[1])).items(),
    ]


def _build_initial_states(binned: BinnedDataset, runs: Sequence[BoostingRun]) -> RDD:
    """Replicate each block once per group of runs. A fold gets several groups if it has many runs or few blocks."""
    cores = binned.table.sparkSession.sparkContext.defaultParallelism
    folds, run_groups = sorted({run.fold for run in runs}), []
    for fold in folds:
        fold_runs = [
            (run_id, run) for run_id, run in enumerate(runs) if run.fold == fold
        ]
        num_groups = min(
            len(fold_runs),
            math.ceil(
                max(
                    cores / (binned.count * len(folds)), len(fold_runs) / _RUNS_PER_TEAM
                )
            ),
        )
        run_groups += [
            dict(fold_runs[offset::num_groups]) for offset in range(num_groups)
        ]

    def replicate_block(keyed_block: tuple[int, Block]) -> Iterator[tuple[int, Block]]:
        block_id, block = keyed_block
        return (
            (block_id * len(run_groups) + group_id, block)
            for group_id in range(len(run_groups))
        )

    def init_states(keyed_block: tuple[int, Block]) -> BlockStates:
        replica_id, block = keyed_block
        for chunk in _split_block(block) if _all_shallow(runs) else [block]:
            yield from _init_block_states(
                run_groups[replica_id % len(run_groups)], chunk
            )

    num_blocks = binned.count * len(run_groups)
    num_partitions = min(
        num_blocks, cores * math.ceil(num_blocks / (cores * _BLOCKS_PER_TASK))
    )
    return (
        binned.blocks.flatMap(replicate_block)
        .partitionBy(num_partitions, int)
        .flatMap(init_states)
    )


def boost_distributed(
    binned: BinnedDataset, runs: Sequence[BoostingRun]
) -> list[list[Tree]]:
    """Train all runs using shared passes over the blocks, and return each run's trees."""
    spark = binned.table.sparkSession
    get_shared_dir(spark)
    ensembles = [[] for _ in runs]
    cached_rdds = []
    states = _build_initial_states(binned, runs)
    old_checkpoint = OwnFolders(spark)
    new_checkpoint = OwnFolders(spark)
    task = cloudpickle.dumps(partial(_histogram_task, dict(enumerate(runs))))
    cache_interval = _SHALLOW_TREES_PER_CACHE if _all_shallow(runs) else 1
    try:
        for iteration in range(max(max(run.rounds) for run in runs)):
            active_runs = {
                run_id: run
                for run_id, run in enumerate(runs)
                if iteration < max(run.rounds)
            }
            if should_cache := iteration % cache_interval == 0:
                if iteration:
                    new_trees = {
                        run_id: ensembles[run_id][-cache_interval:]
                        for run_id in active_runs
                    }
                    states = states.mapPartitions(
                        partial(_update_margins, active_runs, iteration, new_trees)
                    )
                cached_rdds.append(states.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            # A checkpoint survives executor loss and truncates the lineage. The previous one is deleted afterwards.
            if (
                should_checkpoint := should_cache
                and iteration
                and iteration % _TREES_PER_CHECKPOINT < cache_interval
            ):
                new_checkpoint.claim(
                    f"{spark.sparkContext.getCheckpointDir()}/rdd-{states.id()}"
                )
                states.checkpoint()
            latest = {
                run_id: list(
                    map(
                        tuple,
                        ensembles[run_id][iteration - iteration % cache_interval :],
                    )
                )
                for run_id in active_runs
            }
            trees = _grow_next_trees(
                active_runs,
                partial(_aggregate_histograms, task, iteration, latest, states),
            )
            if should_checkpoint:
                old_checkpoint.clear()
                old_checkpoint, new_checkpoint = new_checkpoint, old_checkpoint
            if should_cache and iteration:
                cached_rdds.pop(0).unpersist()
            for run_id, tree in trees.items():
                ensembles[run_id].append(tree)
    finally:
        for states in cached_rdds:
            states.unpersist()
        old_checkpoint.clear()
        new_checkpoint.clear()
    return ensembles


def boost_block(run: BoostingRun, block: Block) -> list[Tree]:
    """Train a run whose rows are all in one block, so no histogram aggregation across blocks is needed."""
    runs, ensemble = {0: run}, []
    states = _init_block_states(runs, block)
    for iteration in range(max(run.rounds)):
        trees = _grow_next_trees(
            runs, partial(_accumulate_histograms, runs, iteration, {}, states)
        )
        ensemble.append(trees[0])
        states = list(_update_margins(runs, iteration + 1, {0: ensemble[-1:]}, states))
    return ensemble


def boosting_scores(
    run: BoostingRun, trees: Sequence[Tree], bins: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each variant in ``run.rounds`` with its predicted probabilities for the binned rows."""
    margins = np.zeros(bins.shape[1])
    for iteration, tree in enumerate(trees):
        margins += tree.steps(bins, run.learning_rate if iteration else 1.0)
        for variant in np.flatnonzero(np.equal(run.rounds, iteration + 1)):
            yield variant, (1 + np.tanh(margins)) / 2
