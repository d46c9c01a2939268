"""Helpers for building report rows from aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_struct(**fields: Column | str | float) -> Column:
    """Build a struct from the given fields, treating non-Column values as literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])
