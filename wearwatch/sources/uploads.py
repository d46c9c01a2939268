"""Line-by-line parsing and validation of uploaded CSV files with per-file headers.

Spark's CSV reader applies one header to all files and does not report line numbers for malformed records.
This reader resolves columns by name from each file's own header and preserves line numbers. Each record is
one line; fields may be double-quoted, with embedded quotes escaped by doubling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearwatch.errors import MissingInputError
from wearwatch.runtime import broadcast_if_small, checkpoint_frame
from wearwatch.schema import (
    ID,
    LABELLED_SCHEMA,
    PREDICTIONS_SCHEMA,
    READINGS_SCHEMA,
    REASON,
    csv_header,
)
from wearwatch.sources import files
from wearwatch.sources.csv_files import split_cells, cast_to_schema

UPLOAD_SCHEMAS = {
    "labelled": LABELLED_SCHEMA,
    "scoring": READINGS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
}
# A DataFrame with one uploaded file per row, or the path to a directory of CSV files.
UploadSource = DataFrame | str
FILE_COLUMNS = ("file_id", "file_name", "uploaded_at")


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _with_header_metadata(
    df: DataFrame, first_line: Column, columns: Sequence[str]
) -> DataFrame:
    """Add the header's field count (``width``) and the zero-based indices of ``columns`` (``places``, -1 if missing)."""
    header = split_cells(
        F.regexp_replace(_strip_carriage_return(first_line), "^\ufeff", "")
    )

    def get_column_index(column: str) -> Column:
        long_name_pos, short_name_pos = (
            F.array_position("header", name) for name in (csv_header(column), column)
        )
        return (
            F.when(long_name_pos > 0, long_name_pos)
            .otherwise(short_name_pos)
            .cast("int")
            - 1
        )

    header_metadata = {
        "width": F.array_size("header"),
        "places": F.array(*map(get_column_index, columns)),
    }
    return df.withColumn("header", header).withColumns(header_metadata).drop("header")


def _read_table_lines(uploads_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    with_metadata_df = _with_header_metadata(
        uploads_df, F.substring_index("csv_text", "\n", 1), columns
    )
    lines_df = with_metadata_df.select(
        *FILE_COLUMNS,
        "width",
        "places",
        F.posexplode(F.split("csv_text", "\n")).alias("line_no", "line"),
    )
    # One file may contain a large share of the lines, so repartition before parsing to avoid skew.
    return lines_df.withColumn("line_no", F.col("line_no") + 1).repartition(
        "file_id", "line_no"
    )


def _read_folder_lines(
    spark: SparkSession, input_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read files in input splits and derive line numbers from each split's row count.

    The upload time is the file's modification time. The file ID is a hash of that time and the file path.
    """
    if not files.has_glob_match(spark, input_dir):
        raise MissingInputError(
            f"The uploads are missing: nothing found at {input_dir}."
        )
    lines_df = checkpoint_frame(
        spark.read.text(
            input_dir, lineSep="\n", pathGlobFilter="*.{csv,CSV,csv.gz}"
        ).select(
            F.xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
                "file_id"
            ),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("uploaded_at"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
    )
    file_window = Window.partitionBy("file_id").orderBy("split")
    splits_df = (
        lines_df.groupBy("file_id", "split")
        .agg(
            F.count("*").alias("size"),
            F.min(F.struct("position", "line")).alias("start"),
        )
        .select(
            "file_id",
            "split",
            (
                F.sum("size").over(file_window)
                - F.col("size")
                - F.col("start.position")
                + 1
            ).alias("shift"),
            F.first("start.line").over(file_window).alias("first_line"),
        )
    )
    metadata_df = checkpoint_frame(
        _with_header_metadata(splits_df, F.col("first_line"), columns).drop(
            "first_line"
        )
    )
    line_no = (F.col("position") + F.col("shift")).cast("int")
    return lines_df.join(
        broadcast_if_small(metadata_df), ["file_id", "split"]
    ).withColumn("line_no", line_no)


def _parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    line = F.col("line")
    field_exprs = {
        name: F.nullif(F.get("cells", F.get("places", index)), F.lit(""))
        for index, name in enumerate(schema.names)
    }
    reason = (
        F.when(F.isnull("cells"), "a quote stays open")
        .when(F.isnull("width"), "a quote stays open in the header")
        .when(
            F.array_size("cells") != F.col("width"),
            "cell count differs from the header",
        )
        .when(F.col(ID).rlike(r"\A[0-9]{1,18}\z"), None)
        .otherwise("id is not 1 to 18 digits")
    )
    validated_df = (
        lines_df.filter((F.col("line_no") > 1) & ~line.isin("", "\r"))
        .withColumn("line", _strip_carriage_return(line))
        .withColumn("cells", split_cells(line))
        .withColumns(field_exprs)
        .withColumn(REASON, reason)
    )
    rejected_text = F.when(F.isnotnull(REASON), line).alias("rejected_text")
    return cast_to_schema(validated_df, schema).select(
        *FILE_COLUMNS, "line_no", *schema.names, rejected_text, REASON
    )


def read_uploads(
    spark: SparkSession, source: UploadSource, file_kind: str
) -> DataFrame:
    """Return one row per data line of the ``labelled``, ``scoring`` or ``predictions`` files in ``source``.

    A directory must contain only files of ``file_kind``. Failure mode columns may use their long or short header.
    Unknown columns are ignored and missing columns are null. Invalid lines have ``reason`` and ``rejected_text`` set.
    """
    schema = UPLOAD_SCHEMAS[file_kind]
    if isinstance(source, DataFrame):
        lines_df = _read_table_lines(
            source.filter(F.col("file_kind") == file_kind), schema.names
        )
    else:
        lines_df = _read_folder_lines(spark, source, schema.names)
    return _parse_lines(lines_df, schema)
