"""Numeric expressions that return null instead of raising an error or producing NaN or infinity."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast already validates numeric syntax. This pattern rejects the other formats it would accept:
# type suffixes ("12d"), hexadecimal, "NaN", "inf" and padding other than spaces.
_DECIMAL_CHARACTERS = r"\A[-+.0-9eE ]++\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity returns the value if it is finite and NaN otherwise, so the input is evaluated only once.
    return F.nanvl(value % math.inf, F.lit(None))


def is_finite(value: Column) -> Column:
    """Check whether the value is finite, using a range check that supports Parquet predicate pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def parse_number(text: Column) -> Column:
    """Parse a decimal string such as ``' +2.5E1'`` as a double, returning null if invalid or non-finite."""
    return finite(F.when(text.rlike(_DECIMAL_CHARACTERS), text.try_cast("double")))


def whole_number(value: Column) -> Column:
    """Cast to a 32-bit integer, returning null if the value has a fractional part or overflows."""
    int_value = value.try_cast("int")
    return F.when(int_value == value, int_value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Compute a ratio for score and return metrics, defaulting to 0 on a zero denominator or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale, round to the nearest integer with ties to even, then scale back."""
    return F.rint(value * 10**decimals) / 10**decimals


def pearson(left: Column, right: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs, returning null if either column is constant."""
    paired_left = F.when(right.isNotNull(), left)
    paired_right = F.when(left.isNotNull(), right)
    both_vary = (F.min(paired_left) < F.max(paired_left)) & (
        F.min(paired_right) < F.max(paired_right)
    )
    denominator = F.sqrt(F.regr_sxx(left, right)) * F.sqrt(F.regr_syy(left, right))
    return F.when(both_vary, finite(F.try_divide(F.regr_sxy(left, right), denominator)))
