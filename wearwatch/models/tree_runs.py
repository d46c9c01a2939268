"""Specifications for training trees on binned rows. Each run holds out one fold and has one or more variants."""

from typing import NamedTuple

from wearwatch.models.trees import PruningSpec


class BoostingRun(NamedTuple):
    """A boosting run with one variant per iteration count in ``rounds``. As in MLlib, the first tree has weight 1.

    ``label`` is the index of the target label.
    """

    fold: int
    learning_rate: float
    max_depth: int
    subsample: float
    rounds: tuple[int, ...]
    min_leaf: int = 1
    label: int = 0


class ForestRun(NamedTuple):
    """A forest run on a fraction (``share``) of the other folds' rows, with a variant per pruning spec in ``cuts``."""

    fold: int
    min_leaf: int
    share: float
    cuts: tuple[PruningSpec, ...]


Run = BoostingRun | ForestRun
