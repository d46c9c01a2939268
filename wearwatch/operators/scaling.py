"""Centring and scaling of numeric columns using fitted parameters.

MLlib's scalers use the sample standard deviation, handle constant columns differently and only accept
vectors, so this module uses plain column expressions instead.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.errors import ModelUnavailableError
from wearwatch.sources import files


class Scale(NamedTuple):
    """Parameters of the transform ``(value - centre) / width``. If ``centre`` is None, the result is always null."""

    centre: float | None
    width: float

    @classmethod
    def standard(
        cls,
        mean: float | None,
        stddev: float | None,
        min_value: float | None,
        max_value: float | None,
    ) -> "Scale":
        """Create a z-score scale. Min and max detect constant columns, whose stddev may be floating-point noise."""
        return cls(mean, stddev if stddev and min_value != max_value else 1.0)

    @classmethod
    def between(cls, min_value: float | None, max_value: float | None) -> "Scale":
        """Create a min-max scale that maps ``min_value`` to 0 and ``max_value`` to 1, without clipping."""
        return cls(min_value, max_value - min_value if min_value != max_value else 1.0)

    def of(self, value: Column) -> Column:
        """Return the scaled value."""
        return (value - F.lit(self.centre)) / self.width


Scaler = dict[str, Scale]


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit each column's mean and population standard deviation, in one pass unless the variance overflows."""

    def compute_stats(names: Sequence[str], stddev_template: str) -> dict[str, tuple]:
        agg_template = (
            "struct(avg({0}), " + stddev_template + ", min({0}), max({0})) AS {0}"
        )
        return (
            df.selectExpr(*[agg_template.format(f"`{name}`") for name in names])
            .first()
            .asDict()
        )

    stats = compute_stats(columns, "stddev_pop({0})")
    # On overflow, recompute the stddev from values scaled down by a power of two. Computing both variants in one
    # pass makes the aggregation too wide for whole-stage code generation.
    if overflowed := [
        name for name, (_, stddev, *_) in stats.items() if not (stddev or 0.0) < 1e300
    ]:
        stats |= compute_stats(
            overflowed, "stddev_pop({0} / pow(2, 600)) * pow(2, 600)"
        )
    return {column: Scale.standard(*stats[column]) for column in columns}


def apply_scaler(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each of the scaler's columns with its scaled value."""
    return df.withColumns(
        {column: scale.of(F.col(column)) for column, scale in scaler.items()}
    )


def scaler_to_json(scaler: Scaler) -> dict:
    """Convert a scaler to a JSON-serializable dict."""
    return {column: scale._asdict() for column, scale in scaler.items()}


def scaler_from_json(document: dict) -> Scaler:
    """Deserialize a scaler from the output of :func:`scaler_to_json`."""
    return {column: Scale(**params) for column, params in document.items()}


def save_scaler(spark: SparkSession, scaler: Scaler, path: str) -> None:
    """Write a scaler to a single JSON file."""
    files.write_json(spark, path, scaler_to_json(scaler))


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    """Load a scaler written by :func:`save_scaler`."""
    document = files.read_json(spark, path)
    if document is None:
        raise ModelUnavailableError(f"No fitted scaler found at {path}.")
    return scaler_from_json(document)
