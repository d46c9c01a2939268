"""Read and write CSV files that share a header: job inputs, predictions and exports.

Every input record is either accepted or quarantined with a reason; otherwise the read fails. Uploads, where each
file has its own header, are handled by :mod:`wearwatch.sources.uploads`.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from wearwatch.errors import MissingInputError, UnreadableInputError
from wearwatch.functions.numbers import finite, parse_number, whole_number
from wearwatch.schema import ID, MODE_FLAGS, MODES, REASON, SCORED_AT, csv_header
from wearwatch.sources import files

log = logging.getLogger(__name__)

# Use standard quoting and no whitespace trimming so that cell values survive a round trip.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_OPTIONAL_COLUMNS = {*MODES, *MODE_FLAGS.values(), SCORED_AT}
# Sidecar file written with this library's CSV output to tell readers that cells may contain line breaks.
_DIALECT_FILE = "_dialect.json"

# A quote character starts quoted text only at the beginning of a cell. Elsewhere it is a literal.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_CELL_PATTERN = f'"{_QUOTED_TEXT_PATTERN}"[^,]*+|(?!")[^,]*+'


@dataclass(frozen=True)
class InputSpec:
    """An input path and the read options that apply if it contains CSV.

    Each record is one line unless ``multiline`` allows line breaks in quoted cells, which makes files unsplittable.
    Malformed lines are written to the ``lines`` table in the ``quarantine`` directory. They raise an error if that
    directory is not set or the input is multiline.
    """

    path: str
    multiline: bool = False
    quarantine: str | None = None


Source = DataFrame | InputSpec | str


def split_cells(line: Column) -> Column:
    """The cells of one CSV line without their quotes; null if a quote stays open."""
    prefixed_line = F.concat(F.lit(","), line)
    quoted_cells = F.regexp_extract_all(prefixed_line, F.lit(f",({_CELL_PATTERN})"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        prefixed_line.rlike(rf"\A(?:,(?:{_CELL_PATTERN}))++\z"),
        F.transform(quoted_cells, _unquote_cell),
    )


def _unquote_cell(cell: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(cell, rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        cell.startswith('"'),
        F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(cell)


def write_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` as CSV to ``output_dir/name`` and return the data read back from it.

    Overwrites any existing output and uses the plant's long-form headers for failure modes.
    Empty strings and non-finite numbers are read back as null.
    """
    path = f"{output_dir}/{name}"
    sanitized_df = df.withColumns(
        {
            column: finite(F.col(column))
            for column, dtype in df.dtypes
            if dtype == "double"
        }
    )
    writer = sanitized_df.toDF(*map(csv_header, df.columns)).write.options(
        **_CSV_OPTIONS, lineSep="\n", emptyValue=""
    )
    writer.csv(path, mode="overwrite")
    files.write_json(
        df.sparkSession, f"{path}/{_DIALECT_FILE}", {"multiLine": True, "lineSep": "\n"}
    )
    return read_written_csv(df.sparkSession, [path], df.schema)


def read_written_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the output of :func:`write_csv` using the schema it was written with."""
    csv_schema = StructType(
        [StructField(csv_header(field.name), field.dataType) for field in schema]
    )
    reader = spark.read.schema(csv_schema).options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True, mode="FAILFAST"
    )
    return reader.csv(list(paths)).toDF(*schema.names)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in ``schema``. Values that cannot be cast become null."""
    cast_exprs = {}
    for field in schema:
        if field.name not in df.columns:
            continue
        cell = F.col(field.name)
        if field.dataType == DoubleType():
            cast_exprs[field.name] = parse_number(cell)
        elif field.dataType == IntegerType():
            cast_exprs[field.name] = whole_number(parse_number(cell))
        elif field.dataType != StringType():
            cast_exprs[field.name] = cell.try_cast(field.dataType)
    return df.withColumns(cast_exprs)


def _get_column_positions(
    header: Sequence[str], columns: Sequence[str]
) -> dict[str, int]:
    """Map each column found in the header to its index, preferring the long-form name over the short one."""
    aliases = [
        (column, name) for column in columns for name in (column, csv_header(column))
    ]
    return {column: header.index(name) for column, name in aliases if name in header}


def _read_single_line_csv(
    spark: SparkSession, source: InputSpec, columns: Sequence[str]
) -> DataFrame:
    line, cells = F.col("line"), F.col("cells")
    lines_df = (
        spark.read.text(source.path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.ltrim("value", F.lit("\ufeff")).alias("line"),
        )
        .filter(line != "")
        .withColumn("cells", split_cells(line))
    )
    header_row = lines_df.first()
    if header_row is None or header_row.cells is None:
        raise UnreadableInputError(
            f"The CSV input {source.path} has no readable header."
        )
    positions = _get_column_positions(header_row.cells, columns)
    has_invalid_id = (
        F.isnull(F.get(cells, positions[ID]).try_cast("bigint"))
        if ID in positions
        else F.lit(False)
    )
    reason = (
        F.when(F.isnull(cells), "a quote stays open")
        .when(
            F.array_size(cells) != len(header_row.cells),
            "cell count differs from the header",
        )
        .when(has_invalid_id, "id is no whole number")
    )
    is_header = cells.eqNullSafe(F.lit(header_row.cells))
    error_message = F.when(
        ~is_header, F.concat(reason, F.lit(": "), F.left(line, F.lit(200)))
    )
    mismatched_file, malformed_count, sample_error = (
        lines_df.groupBy("file")
        .agg(
            F.bool_or(is_header).alias("headed"),
            F.count(error_message).alias("faults"),
            F.min(error_message).alias("example"),
        )
        .agg(
            F.min(F.when(~F.col("headed"), F.col("file"))),
            F.sum("faults"),
            F.min("example"),
        )
        .first()
    )
    if mismatched_file:
        raise UnreadableInputError(
            f"The header of {mismatched_file} differs from that of {header_row.file}."
        )
    records_df = lines_df.filter(~is_header).withColumn(REASON, reason)
    if source.quarantine:
        records_df.filter(F.isnotnull(REASON)).drop("cells").write.parquet(
            f"{source.quarantine}/lines", mode="overwrite"
        )
    elif malformed_count:
        raise UnreadableInputError(
            f"{malformed_count} lines of {source.path} cannot be read, such as this one; {sample_error}"
        )
    if malformed_count:
        log.warning(
            "%d lines of %s cannot be read and lie in %s.",
            malformed_count,
            source.path,
            source.quarantine,
        )
    select_exprs = [
        F.nullif(F.get(cells, position), F.lit("")).alias(column)
        for column, position in positions.items()
    ]
    return records_df.filter(F.isnull(REASON)).select(*select_exprs)


def _read_multiline_csv(
    spark: SparkSession, path: str, columns: Sequence[str], line_sep: str | None
) -> DataFrame:
    """Read multiline CSV files. Malformed records raise an error because their boundaries cannot be determined."""
    quote_count = F.sum(
        F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    )
    quote_counts_df = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(quote_count.alias("quotes"))
    )
    if unbalanced := quote_counts_df.filter("quotes % 2 = 1").first():
        raise UnreadableInputError(f"A quote stays open in {unbalanced.file_path}.")
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    try:
        raw_df = spark.read.options(**_CSV_OPTIONS, **strict_options).csv(
            path, multiLine=True, lineSep=line_sep
        )
        positions = _get_column_positions(raw_df.columns, columns)
        raw_df = raw_df.toDF(
            *[f"cell_{position}" for position in range(len(raw_df.columns))]
        )
        has_invalid_id = (
            F.isnull(raw_df[positions[ID]].try_cast("bigint"))
            if ID in positions
            else F.lit(False)
        )
        # Hash all columns to prevent pruning: Spark only validates a record's cell count when every column is read.
        invalid_id_count, _ = raw_df.agg(
            F.count_if(has_invalid_id), F.max(F.hash(*raw_df.columns))
        ).first()
    except (Py4JJavaError, PySparkException) as error:
        if not any(
            marker in str(error)
            for marker in (
                "MALFORMED_",
                "TextParsingException",
                "header does not conform",
            )
        ):
            raise
        raise UnreadableInputError(
            f"A record of {path} has a stray quote or does not fit the header."
        ) from error
    if invalid_id_count:
        raise UnreadableInputError(
            f"{invalid_id_count} records of {path} have an id that is no whole number."
        )
    return raw_df.select(
        *[raw_df[position].alias(column) for column, position in positions.items()]
    )


def read_csv(spark: SparkSession, source: InputSpec, schema: StructType) -> DataFrame:
    """Read a CSV file, or a directory of files with identical headers, resolving columns by name."""
    dialect = files.read_json(spark, f"{source.path}/{_DIALECT_FILE}") or {
        "multiLine": source.multiline
    }
    if dialect["multiLine"]:
        return cast_to_schema(
            _read_multiline_csv(
                spark, source.path, schema.names, dialect.get("lineSep")
            ),
            schema,
        )
    return cast_to_schema(_read_single_line_csv(spark, source, schema.names), schema)


def read_source(spark: SparkSession, source: Source, schema: StructType) -> DataFrame:
    """Load a job's input from a DataFrame, a path to CSV with a header, or a path to Parquet.

    Selects the columns in ``schema``. Only the failure mode columns and the scoring timestamp are optional.
    """
    source = InputSpec(source) if isinstance(source, str) else source
    if isinstance(source, DataFrame):
        df = source
    elif not files.has_glob_match(spark, source.path):
        raise MissingInputError(f"An input is missing: nothing found at {source.path}.")
    elif source.path.endswith((".csv", ".csv.gz")) or files.has_glob_match(
        spark, f"{source.path}/*.{{csv,csv.gz}}"
    ):
        df = read_csv(spark, source, schema)
    else:
        df = spark.read.parquet(source.path)
    missing_columns = [name for name in schema.names if name not in df.columns]
    if missing_required := [
        name for name in missing_columns if name not in _OPTIONAL_COLUMNS
    ]:
        raise MissingInputError(
            f"An input lacks the columns {', '.join(missing_required)}."
        )
    return df.select(*[name for name in schema.names if name not in missing_columns])
