"""Distributed logistic regression using Newton's method.

With a dozen features, computing the full Hessian costs little more per pass than computing the gradient. A fit takes
about ten passes, whereas gradient-only methods need many dozens on features this highly correlated.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.models.histograms import as_matrix, feature_array
from wearwatch.schema import FEATURES

# Above this many tasks, use treeReduce to combine the partial sums on the executors.
_TASKS_TO_COLLECT = 1000


@dataclass(frozen=True)
class Linear:
    """A fitted logistic regression model with log-odds ``intercept + dot(weights, features)``."""

    weights: list[float]
    intercept: float

    @property
    def coefficients(self) -> DenseVector:
        """The weights as a dense vector, matching MLlib's model API."""
        return DenseVector(self.weights)

    def probability(self, features: Column) -> Column:
        """Return the probability of class 1 for a column of feature arrays."""
        margin = (
            reduce(add, [features[i] * weight for i, weight in enumerate(self.weights)])
            + self.intercept
        )
        return 1 / (1 + F.exp(-margin))


def _to_signed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert each batch to a pickled feature matrix with an intercept column, negating the rows of class 0."""
    for batch in filter(len, batches):
        signs = np.where(batch["label"].to_numpy() > 0, 1.0, -1.0)[:, None]
        yield pa.record_batch(
            {
                "block": [
                    pickle.dumps(np.hstack([as_matrix(batch["values"]) * signs, signs]))
                ]
            }
        )


def _block_loss_and_derivatives(point: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Return a block's loss, gradient and flattened Hessian at ``point``, concatenated into one array."""
    margins = block @ point
    odds = np.exp(-np.abs(margins))
    residuals = np.where(margins > 0, odds, 1) / (1 + odds)
    loss = np.log1p(odds).sum() - np.minimum(margins, 0).sum()
    scaled = block * (np.sqrt(odds) / (1 + odds))[:, None]
    return np.hstack([loss, -residuals @ block, (scaled.T @ scaled).ravel()])


def _compute_newton_step(
    blocks: RDD, point: np.ndarray
) -> tuple[float, np.ndarray, float]:
    """Compute the regularized loss, Newton step and expected loss decrease at ``point`` in a single pass."""
    block_stats = blocks.map(partial(_block_loss_and_derivatives, point))
    sums = (
        block_stats.treeReduce(add)
        if block_stats.getNumPartitions() > _TASKS_TO_COLLECT
        else block_stats.reduce(add)
    )
    (loss,), gradient, hessian = np.split(sums, [1, 1 + len(point)])
    penalty_mask = np.append(np.ones(len(point) - 1), 0)
    gradient = gradient + penalty_mask * point
    step = -np.linalg.lstsq(
        hessian.reshape(len(point), -1) + np.diag(penalty_mask), gradient
    )[0]
    return loss + penalty_mask @ point**2 / 2, step, -gradient @ step / 2


def fit_logistic_regression(
    df: DataFrame,
    label_col: str,
    prior_odds: float,
    max_iterations: int,
    tolerance: float,
) -> Linear:
    """Fit an L2-regularized model by minimizing the total logistic loss plus half the sum of squared weights.

    The intercept is initialized from the ``prior_odds`` of class 1. A step that does not reduce the loss is halved.
    Once a step's expected decrease is at most ``tolerance`` times the loss, it is applied and the fit stops.
    """
    training_df = df.select(
        F.col(label_col).alias("label"), feature_array(df).alias("values")
    )
    blocks = training_df.mapInArrow(_to_signed_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    # Persist to disk only: a few passes do not justify evicting other fits' cached data from memory.
    blocks.persist(StorageLevel.DISK_ONLY)
    try:
        point = np.append(np.zeros(len(FEATURES)), math.log(prior_odds))
        loss, step, expected_decrease = _compute_newton_step(blocks, point)
        for _ in range(max_iterations):
            if expected_decrease <= tolerance * loss:
                point = point + step
                break
            trial = _compute_newton_step(blocks, point + step)
            if trial[0] < loss:
                point, (loss, step, expected_decrease) = point + step, trial
            else:
                step, expected_decrease = step / 2, expected_decrease / 2
    finally:
        blocks.unpersist()
    *weights, intercept = point.tolist()
    return Linear(weights, intercept)
