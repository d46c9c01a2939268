"""Candidate classifiers: hyperparameters, training logic and fitted models."""

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple

from pyspark.ml import classification as mllib
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.models.boosting import boost_distributed
from wearwatch.models.ensembles import Ensemble
from wearwatch.models.forests import MOST_DRAWN_ROWS, grow_forest, prune_tree
from wearwatch.models.histograms import (
    TREE_BINS,
    BinnedDataset,
    bin_rows,
    get_num_blocks,
    feature_array,
)
from wearwatch.models.linear import Linear, fit_logistic_regression
from wearwatch.models.tree_runs import BoostingRun, ForestRun
from wearwatch.models.trees import (
    MAX_TREE_DEPTH,
    PruningSpec,
    prune_forest,
    merge_forests,
)
from wearwatch.operators.splits import SEED, sample_per_class
from wearwatch.runtime import checkpoint_frame, map_concurrently
from wearwatch.schema import FEATURES, ID, PROBABILITY

log = logging.getLogger(__name__)

# Forests are trained as sub-forests of this many trees. Earlier sub-forests do not depend on how many follow.
GROVE_SIZE = 25
# Training makes hundreds of passes, so each task needs enough rows to amortize its startup overhead.
ROWS_PER_TASK = 50_000
# Up to this many rows, boosting time is dominated by job overhead, which is lower in MLlib.
MLLIB_BOOSTING_ROWS = 200_000
# The same applies to logistic regression, where MLlib needs several times as many passes.
MLLIB_LOGISTIC_ROWS = 200_000
# Sentinel fold that matches no rows. A run that holds it out trains on the full dataset.
_NO_FOLD = -1


def task_count(rows: int) -> int:
    """Return the number of tasks to use for a pass over the given number of rows."""
    return max(1, math.ceil(rows / ROWS_PER_TASK))


def pinned(rows: DataFrame, size: int) -> DataFrame:
    """Partition and sort about ``size`` rows by ID for reproducibility, as MLlib samples by partition and position."""
    return rows.repartition(task_count(size), ID).sortWithinPartitions(ID)


def _bin_rows(rows: DataFrame, size: int, labels: list[str]) -> BinnedDataset:
    """Bin the rows and group them into blocks, with an equal number of blocks per core."""
    num_blocks = get_num_blocks(size, rows.sparkSession.sparkContext.defaultParallelism)
    return bin_rows(rows, size, labels, F.lit(0), min(num_blocks, task_count(size)))


class Sample(NamedTuple):
    """Training rows with a ``features`` vector, and the positive and negative class counts of their ``label``."""

    rows: DataFrame
    label: str
    positives: int
    negatives: int

    @property
    def size(self) -> int:
        """The number of rows."""
        return self.positives + self.negatives

    def at_most(self, limit: int | None) -> "Sample":
        """Downsample to ``limit`` rows using hash-based stratified sampling, or return this sample if it fits."""
        if limit is None or self.size <= limit:
            return self
        positives = min(max(round(limit * self.positives / self.size), 1), limit - 1)
        quotas = {
            1: (positives, self.positives),
            0: (limit - positives, self.negatives),
        }
        sampled_df = sample_per_class(
            self.rows.select(ID, self.label, "features"), self.label, quotas
        )
        return Sample(
            checkpoint_frame(pinned(sampled_df, limit)),
            self.label,
            positives,
            limit - positives,
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted binary classifier. ``model`` is a constant probability if the training data had only one class."""

    settings: "Settings"
    model: mllib.ProbabilisticClassificationModel | Ensemble | Linear | float

    def with_probability(self, rows: DataFrame, name: str = PROBABILITY) -> DataFrame:
        """Add the probability of class 1 to rows that have a ``features`` vector."""
        if isinstance(self.model, float):
            return rows.withColumn(name, F.lit(self.model))
        if isinstance(self.model, Ensemble | Linear):
            return rows.withColumn(name, self.model.probability(feature_array(rows)))
        probability = vector_to_array(F.col(self.model.getProbabilityCol()))[1]
        return self.model.transform(rows).select(*rows.columns, probability.alias(name))

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the impurity decrease, or all zeros if no tree has a split."""
        if not self.settings.has_importances:
            raise ValueError(
                f"A {self.settings.description} has no feature importances."
            )
        if isinstance(self.model, float):
            return dict.fromkeys(FEATURES, 0.0)
        if isinstance(self.model, Ensemble):
            return dict(zip(FEATURES, self.model.importances(len(FEATURES)).tolist()))
        return dict(zip(FEATURES, self.model.featureImportances.toArray().tolist()))


class Settings(ABC):
    """Hyperparameters for one type of classifier."""

    description: ClassVar[str]
    model_class: ClassVar[type]
    has_importances: ClassVar[bool] = True
    # Number of concurrent MLlib fits used to train one model.
    parts: ClassVar[int] = 1

    @abstractmethod
    def _fit(
        self, sample: Sample
    ) -> mllib.ProbabilisticClassificationModel | Ensemble | Linear:
        """Fit a model on a sample that contains both classes."""

    def fit(self, sample: Sample) -> Classifier:
        """Fit a classifier for the sample's label, falling back to a constant if a class is missing."""
        if sample.positives and sample.negatives:
            return Classifier(self, self._fit(sample))
        log.warning(
            "The training rows lack a class of %s, so its model is a constant.",
            sample.label,
        )
        return Classifier(self, 1.0 if sample.positives else 0.0)

    def enclosing(self, others: list["Settings"]) -> "Settings":
        """Return settings for a larger model that contains this one and as many ``others`` as possible as submodels."""
        return self


@dataclass(frozen=True)
class Forest(Settings):
    """Random forest with bootstrap sampling, Gini impurity and sqrt(feature count) candidate features per split.

    The size of a deep tree scales with the training data, and the model must fit in a single JVM. Training therefore
    uses at most ``max_fit_rows`` rows, which caps each tree at twice that many nodes. Set it to None to disable the
    limit.
    """

    trees: int = 100
    max_depth: int | None = None
    min_leaf: int = 1
    min_split: int = 2
    max_fit_rows: int | None = 200_000

    description = "random forest"
    model_class = mllib.RandomForestClassificationModel
    parts = 4

    def _fit(self, sample: Sample) -> mllib.RandomForestClassificationModel | Ensemble:
        """Train the forest as concurrent sub-forests, which is several times faster for deep trees."""
        sample = sample.at_most(self.max_fit_rows)
        if ROWS_PER_TASK < sample.size <= MOST_DRAWN_ROWS:
            binned = _bin_rows(sample.rows, sample.size, [sample.label])
            trees = grow_forest(
                binned, ForestRun(_NO_FOLD, self.min_leaf, 1.0, (self.cut,))
            )
            return Ensemble(
                [prune_tree(tree, self.cut).on_values(binned.edges) for tree in trees]
            )

        def fit_subforest(first_tree: int) -> mllib.RandomForestClassificationModel:
            return mllib.RandomForestClassifier(
                labelCol=sample.label,
                numTrees=min(GROVE_SIZE, self.trees - first_tree),
                maxDepth=self.cut.max_depth,
                minInstancesPerNode=self.min_leaf,
                impurity="gini",
                featureSubsetStrategy="sqrt",
                bootstrap=True,
                maxBins=TREE_BINS,
                cacheNodeIds=True,
                # MLlib adds the partition index to the seed, so space the sub-forest seeds far apart.
                seed=SEED + (first_tree << 32),
            ).fit(sample.rows)

        forest = merge_forests(
            map_concurrently(
                fit_subforest, range(0, self.trees, GROVE_SIZE), self.parts
            )
        )
        return (
            prune_forest(forest, self.min_split)
            if self.min_split > 2 * self.min_leaf
            else forest
        )

    @property
    def cut(self) -> PruningSpec:
        """The pruning spec that derives this forest from a larger one with the same ``min_leaf``."""
        return PruningSpec(
            self.trees,
            MAX_TREE_DEPTH if self.max_depth is None else self.max_depth,
            self.min_split,
        )

    def enclosing(self, others: list["Forest"]) -> "Forest":
        deepest = max(others, key=lambda other: other.cut.max_depth)
        num_trees = max(other.trees for other in others)
        return Forest(
            num_trees, deepest.max_depth, self.min_leaf, max_fit_rows=self.max_fit_rows
        )


@dataclass(frozen=True)
class Boosting(Settings):
    """Gradient-boosted trees with logistic loss. ``subsample`` is the fraction of rows sampled in each round."""

    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    subsample: float = 1.0

    description = "gradient-boosted tree ensemble"
    model_class = mllib.GBTClassificationModel

    def _fit(self, sample: Sample) -> mllib.GBTClassificationModel | Ensemble:
        if uses_block_boosting(self, sample.size):
            return fit_boosted_classifiers(
                sample.rows, sample.size, [(self, sample.label)]
            )[0].model
        return mllib.GBTClassifier(
            labelCol=sample.label,
            lossType="logistic",
            maxIter=self.rounds,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            subsamplingRate=self.subsample,
            maxBins=TREE_BINS,
            seed=SEED,
        ).fit(sample.rows)

    def enclosing(self, others: list["Boosting"]) -> "Boosting":
        return replace(self, rounds=max(other.rounds for other in others))


def uses_block_boosting(settings: Settings, size: int) -> bool:
    """Return whether training on ``size`` rows uses :func:`fit_boosted_classifiers`."""
    return isinstance(settings, Boosting) and size > MLLIB_BOOSTING_ROWS


def is_large_mllib_forest(settings: Settings, size: int) -> bool:
    """Return whether this is a forest that trains on all ``size`` rows in MLlib because they do not fit in one task."""
    return isinstance(settings, Forest) and MOST_DRAWN_ROWS < size <= (
        settings.max_fit_rows or size
    )


def fit_boosted_classifiers(
    rows: DataFrame, size: int, fit_specs: Sequence[tuple[Boosting, str]]
) -> list[Classifier]:
    """Fit one classifier per (settings, label) pair, binning the rows once and sharing the passes over them."""
    labels = list(dict.fromkeys(label for _, label in fit_specs))
    binned = _bin_rows(rows, size, labels)
    runs = [
        BoostingRun(
            _NO_FOLD,
            params.learning_rate,
            params.max_depth,
            params.subsample,
            (params.rounds,),
            label=labels.index(label),
        )
        for params, label in fit_specs
    ]
    return [
        Classifier(
            settings,
            Ensemble(
                [tree.on_values(binned.edges) for tree in trees], settings.learning_rate
            ),
        )
        for (settings, _), trees in zip(fit_specs, boost_distributed(binned, runs))
    ]


@dataclass(frozen=True)
class Logistic(Settings):
    """L2-regularized logistic regression: total log loss plus half the squared weights, excluding the intercept."""

    max_iterations: int = 1000
    tolerance: float = 1e-6

    description = "logistic regression"
    model_class = mllib.LogisticRegressionModel
    has_importances = False

    def _fit(self, sample: Sample) -> mllib.LogisticRegressionModel | Linear:
        if sample.size > MLLIB_LOGISTIC_ROWS:
            odds = sample.positives / sample.negatives
            return fit_logistic_regression(
                sample.rows, sample.label, odds, self.max_iterations, self.tolerance
            )
        return mllib.LogisticRegression(
            labelCol=sample.label,
            family="binomial",
            # MLlib averages the loss over the rows, so divide the penalty by the row count as well.
            regParam=1 / (sample.positives + sample.negatives),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(sample.rows)


# Candidate models, in tie-breaking order.
CANDIDATES: dict[str, Settings] = {
    "random_forest": Forest(),
    "gradient_boosting": Boosting(),
    "deep_boosting": Boosting(learning_rate=0.3, max_depth=6),
    "logistic_regression": Logistic(),
}


def bounded_candidates(max_fit_rows: int | None) -> dict[str, Settings]:
    """Return the candidates with each forest's training row limit set to ``max_fit_rows``."""
    return {
        name: (
            replace(settings, max_fit_rows=max_fit_rows)
            if isinstance(settings, Forest)
            else settings
        )
        for name, settings in CANDIDATES.items()
    }
