"""Model selection: cross-validation, holdout comparison and grid search."""

import itertools
import statistics
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.models.classifiers import (
    CANDIDATES,
    Boosting,
    Classifier,
    Forest,
    Sample,
    Settings,
    task_count,
)
from wearwatch.models.forests import MOST_DRAWN_ROWS
from wearwatch.models.histograms import get_num_blocks
from wearwatch.models.training_set import Task, TrainingSet, with_predictions
from wearwatch.models.tree_folds import fold_scores
from wearwatch.models.tree_runs import BoostingRun, ForestRun, Run
from wearwatch.operators.evaluation import probability_auc, roc_auc
from wearwatch.operators.splits import TRAIN, fold_number
from wearwatch.runtime import checkpoint_frame, map_concurrently, run_concurrently
from wearwatch.schema import FAILURE

Grid = Mapping[str, Sequence[Any]]

# Default hyperparameter grid for each model family.
GRIDS: dict[str, Grid] = {
    "random_forest": {
        "max_depth": (10, 20, None),
        "min_leaf": (1, 2, 4),
        "min_split": (2, 5, 10),
        "trees": (100, 200, 300),
    },
    "gradient_boosting": {
        "learning_rate": (0.05, 0.1, 0.15),
        "max_depth": (3, 5, 7),
        "rounds": (100, 200),
        "subsample": (0.8, 0.9, 1.0),
    },
    "deep_boosting": {
        "learning_rate": (0.05, 0.1, 0.15),
        "max_depth": (3, 5, 7),
        "rounds": (100, 200),
        "subsample": (0.8, 0.9),
    },
}


class Fold(NamedTuple):
    """A cross-validation fold with its row and failure counts."""

    number: int
    rows: int
    failures: int

    @property
    def has_both_classes(self) -> bool:
        """Whether the fold contains both classes, which ROC AUC requires."""
        return 0 < self.failures < self.rows


class FoldAucs(NamedTuple):
    """Per-fold ROC AUCs for one model, with None for folds that lack a class."""

    areas: list[float | None]

    @property
    def mean(self) -> float | None:
        """The mean AUC, ignoring folds where it is undefined."""
        return self._summarized(statistics.fmean)

    @property
    def deviation(self) -> float | None:
        """The population standard deviation of the AUC, ignoring folds where it is undefined."""
        return self._summarized(statistics.pstdev)

    def _summarized(self, statistic) -> float | None:
        valid_aucs = [auc for auc in self.areas if auc is not None]
        return statistic(valid_aucs) if valid_aucs else None


def select_best(scores: Mapping[Hashable, float | None]) -> Any:
    """Return the key with the highest score. None ranks last, and ties go to the first key."""
    return max(scores, key=lambda key: -1.0 if scores[key] is None else scores[key])


def stratified_folds(data: TrainingSet, num_folds: int) -> list[Fold]:
    """Return stratified folds of the training rows. Per-class counts differ by at most one across folds."""
    fold_counts = (
        data.training_rows.groupBy(fold_number(num_folds))
        .agg(F.count("*"), F.sum(FAILURE))
        .collect()
    )
    folds_by_number = {row[0]: Fold(*row) for row in fold_counts}
    return [
        folds_by_number.get(number, Fold(number, 0, 0))
        for number in range(1, num_folds + 1)
    ]


def compute_auc_by_model(scores_df: DataFrame) -> dict[str, float | None]:
    """Compute the exact ROC AUC per ``model_name``, with None for a model without rows of both classes."""
    return defaultdict(
        lambda: None,
        probability_auc(scores_df, ["model_name"])
        .select("model_name", "auc")
        .collect(),
    )


def cross_validate(
    data: TrainingSet, candidates: Sequence[Settings], folds: Sequence[Fold]
) -> dict[Settings, FoldAucs]:
    """Evaluate each candidate on each fold after training it on the remaining folds.

    Candidates nested in a larger model, such as the same boosting settings with fewer rounds, reuse its fit. Boosted
    models and size-limited forests also share their binned rows; see :mod:`wearwatch.models.tree_folds`.
    """
    num_rows = data.counts[TRAIN]["rows"]

    def uses_shared_bins(settings: Settings) -> bool:
        if isinstance(settings, Forest):
            return min(settings.max_fit_rows or num_rows, num_rows) <= MOST_DRAWN_ROWS
        return isinstance(settings, Boosting)

    variants_by_settings = defaultdict(list)
    for candidate in dict.fromkeys(candidates):
        same_type = [other for other in candidates if type(other) is type(candidate)]
        variants_by_settings[
            candidate.enclosing(same_type) if uses_shared_bins(candidate) else candidate
        ].append(candidate)

    tasks = [
        (settings, fold)
        for settings in variants_by_settings
        for fold in folds
        if fold.has_both_classes
    ]
    tree_tasks = [task for task in tasks if uses_shared_bins(task[0])]
    standalone_tasks = [task for task in tasks if task not in tree_tasks]
    standalone_aucs, tree_aucs = run_concurrently(
        lambda: data.run_fits(
            lambda settings, fold: _compute_fold_auc(data, settings, fold, len(folds)),
            standalone_tasks,
        ),
        lambda: (
            _compute_tree_aucs(data, tree_tasks, variants_by_settings, len(folds))
            if tree_tasks
            else {}
        ),
    )
    aucs = standalone_aucs | tree_aucs
    return {
        candidate: FoldAucs([aucs.get((candidate, fold)) for fold in folds])
        for candidate in candidates
    }


def _compute_tree_aucs(
    data: TrainingSet,
    tasks: Sequence[Task],
    variants_by_settings: Mapping[Settings, Sequence[Settings]],
    num_folds: int,
) -> dict[Task, float]:
    num_rows = data.counts[TRAIN]["rows"]

    def build_run(settings: Settings, fold: Fold) -> Run:
        variants = variants_by_settings[settings]
        if isinstance(settings, Forest):
            fraction = (settings.max_fit_rows or num_rows) / max(
                num_rows - fold.rows, 1
            )
            return ForestRun(
                fold.number,
                settings.min_leaf,
                fraction,
                tuple(variant.cut for variant in variants),
            )
        rounds = tuple(variant.rounds for variant in variants)
        return BoostingRun(
            fold.number,
            settings.learning_rate,
            settings.max_depth,
            settings.subsample,
            rounds,
        )

    runs = list(itertools.starmap(build_run, tasks))
    scores_df = fold_scores(
        data.training_rows,
        fold_number(num_folds),
        runs,
        min(task_count(num_rows), get_num_blocks(num_rows, 2)),
    )
    aucs = {}
    for row in probability_auc(scores_df, ["run", "variant"]).collect():
        settings, fold = tasks[row.run]
        aucs[variants_by_settings[settings][row.variant], fold] = row.auc
    return aucs


def _compute_fold_auc(
    data: TrainingSet, settings: Settings, fold: Fold, num_folds: int
) -> float:
    in_fold = fold_number(num_folds) == fold.number
    num_failures = data.counts[TRAIN][FAILURE] - fold.failures
    num_healthy = data.counts[TRAIN]["rows"] - fold.rows - num_failures
    classifier = settings.fit(
        Sample(data.training_rows.filter(~in_fold), FAILURE, num_failures, num_healthy)
    )
    return (
        roc_auc(classifier.with_probability(data.training_rows.filter(in_fold)), [])
        .first()
        .auc
    )


def holdout_scores(
    data: TrainingSet, models: Mapping[str, Mapping[str, Classifier]]
) -> DataFrame:
    """Score the holdout set with each model and return the checkpointed predictions with their labels."""

    def score(name: str) -> DataFrame:
        return checkpoint_frame(
            with_predictions(data.holdout_rows, models[name]).withColumn(
                "model_name", F.lit(name)
            )
        )

    return reduce(DataFrame.unionByName, map_concurrently(score, models))


@dataclass(frozen=True)
class ModelComparison:
    """Candidates fitted on all training rows, with their cross-validation and holdout results, keyed by name."""

    classifiers: dict[str, Classifier]
    validation: dict[str, FoldAucs]
    scores: DataFrame
    holdout_areas: dict[str, float | None]

    @property
    def winner(self) -> str:
        """The name of the candidate with the highest holdout ROC AUC."""
        return select_best(self.holdout_areas)


def compare_candidates(
    data: TrainingSet, candidates: Mapping[str, Settings] = CANDIDATES, folds: int = 5
) -> ModelComparison:
    """Cross-validate, fit and evaluate every candidate on the same split."""
    cv_results, fitted = run_concurrently(
        lambda: cross_validate(
            data, list(candidates.values()), stratified_folds(data, folds)
        ),
        lambda: data.fit_each(candidates, [FAILURE]),
    )
    scores_df = holdout_scores(data, fitted)
    aucs = compute_auc_by_model(scores_df)
    return ModelComparison(
        classifiers={name: fitted[name][FAILURE] for name in candidates},
        validation={
            name: cv_results[settings] for name, settings in candidates.items()
        },
        scores=scores_df,
        holdout_areas={name: aucs[name] for name in candidates},
    )


@dataclass(frozen=True)
class GridSearchResult:
    """Each parameter combination with its mean fold AUC, and the best model refitted on all training rows."""

    points: list[dict[str, Any]]
    areas: list[float | None]
    best: int
    classifier: Classifier

    @property
    def best_parameters(self) -> dict[str, Any]:
        """The parameter combination with the highest mean AUC."""
        return self.points[self.best]


def grid_search(
    data: TrainingSet, family: str, grid: Grid | None = None, folds: int = 3
) -> GridSearchResult:
    """Cross-validate every parameter combination on the same folds, varying the last parameter fastest."""
    if family not in GRIDS:
        raise ValueError(
            f"Cannot tune the model family {family!r}; choose one of {', '.join(GRIDS)}."
        )
    grid = GRIDS[family] if grid is None else grid
    param_maps = [
        dict(zip(grid, values)) for values in itertools.product(*grid.values())
    ]
    candidates = [replace(CANDIDATES[family], **params) for params in param_maps]
    cv_results = cross_validate(data, candidates, stratified_folds(data, folds))
    mean_aucs = [cv_results[candidate].mean for candidate in candidates]
    best_index = select_best(dict(enumerate(mean_aucs)))
    return GridSearchResult(
        param_maps, mean_aucs, best_index, data.fit(candidates[best_index])
    )
