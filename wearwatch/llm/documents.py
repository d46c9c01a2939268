"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_ID = "doc_id"
TEXT = "text"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the document text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(TEXT).cast("string")), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def make_row_key(row_id: Column, content: Column) -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids. It sorts by id, nulls last."""
    return F.struct(
        F.isnull(row_id).alias("unnamed"), row_id.alias("id"), content.alias("content")
    )


def document_key() -> Column:
    """Build the key used to join results back to a document (see :func:`make_row_key`)."""
    return make_row_key(F.col(DOC_ID), F.xxhash64(text_or_empty()))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return F.coalesce(
        F.crc32(F.col(DOC_ID).cast("string")) % num_folds == fold, F.lit(False)
    )


def wrap_rows(docs_df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_columns`` alongside it."""
    return docs_df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_columns.items()],
    )


def unwrap_rows(wrapped_df: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the columns nested by :func:`wrap_rows`, optionally replacing non-null text with ``text``."""
    if text is not None:
        wrapped_df = wrapped_df.select(
            F.col("row")
            .withField(TEXT, F.when(F.isnotnull(f"row.{TEXT}"), text))
            .alias("row")
        )
    return wrapped_df.select("row.*")
