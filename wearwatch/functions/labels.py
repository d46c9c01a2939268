"""Parse operator-entered failure labels into binary values."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted lowercase values for the overall failure label and the failure-mode labels.
FAILURE_YES = ("sim", "true", "1", "y")
FAILURE_NO = ("não", "nao", "n", "false", "0")
MODE_YES = ("sim", "true", "1")
MODE_NO = ("não", "nao", "n", "false", "0", "-")


def _case_variants_sql(words: Sequence[str]) -> str:
    """Build a SQL IN list of all case variants. For short words, a lookup is faster than lowercasing each value."""
    variants = {
        "".join(chars)
        for word in words
        for chars in product(*[(char, char.upper()) for char in word])
    }
    return ", ".join(map(repr, sorted(variants)))


def label_value(
    column: str, true_values: Sequence[str], false_values: Sequence[str]
) -> Column:
    """Map the listed values to 1 or 0, ignoring case. Anything else, including padded text, becomes null."""
    text_sql = f"string(`{column}`)"
    return F.expr(
        f"CASE WHEN {text_sql} IN ({_case_variants_sql(false_values)}) THEN 0 WHEN {text_sql} IN ({_case_variants_sql(true_values)}) THEN 1 END"
    )


def failure_label(column: str) -> Column:
    """Parse the overall machine failure label as 1, 0 or null."""
    return label_value(column, FAILURE_YES, FAILURE_NO)


def mode_label(column: str) -> Column:
    """Parse a failure-mode label as 1, 0 or null."""
    return label_value(column, MODE_YES, MODE_NO)
