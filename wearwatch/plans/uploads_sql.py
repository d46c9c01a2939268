"""DuckDB SQL equivalents of the queries in :mod:`wearwatch.plans.uploads`."""

from wearwatch.plans.shared_sql import (
    INVALID_FIELDS_EXPR,
    LABELS,
    MODES,
    READING_COLUMNS,
    RELEASES_CTES,
    render_per_column,
    number,
    parsed,
    scored,
)

# Long-form headers of the failure mode columns in uploaded files.
_MODE_HEADERS = {
    "fdf": "FDF (Falha Desgaste Ferramenta)",
    "fdc": "FDC (Falha Dissipacao Calor)",
    "fp": "FP (Falha Potencia)",
    "fte": "FTE (Falha Tensao Excessiva)",
    "fa": "FA (Falha Aleatoria)",
}
_HEADERS = _MODE_HEADERS | {
    f"{mode}_predito": f"{header}_predito" for mode, header in _MODE_HEADERS.items()
}
_MODE_FLAG_COLUMNS = tuple(f"{mode}_predito" for mode in MODES)

_CSV_FIELD_PATTERN = ',("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|)'
_QUOTED_FIELD_PATTERN = '^"((?:[^"]|"")*)"(.*)'


def _accepted_lines_ctes(kind: str, columns: tuple[str, ...]) -> str:
    column_template = "nullif(cells[coalesce(list_position(header, '{0}'), list_position(header, '{1}'))], '') AS {1}"
    select_list = ", ".join(
        column_template.format(_HEADERS.get(column, column), column)
        for column in columns
    )
    return f"""
    texts AS (
        SELECT file_id, uploaded_at, string_split(regexp_replace(csv_text, '^' || chr(65279), ''), chr(10)) AS parts
        FROM uploaded_files WHERE file_kind = '{kind}'),
    lines AS (
        SELECT file_id, uploaded_at, generate_subscripts(parts, 1)::INT AS line_no,
            ',' || regexp_replace(unnest(parts), chr(13) || '$', '') AS line
        FROM texts),
    records AS (
        SELECT *, [
            if(cell[1] = '"',
                replace(regexp_extract(cell, '{_QUOTED_FIELD_PATTERN}', 1), '""', '"') || regexp_extract(cell, '{_QUOTED_FIELD_PATTERN}', 2), cell)
            FOR cell IN regexp_extract_all(line, '{_CSV_FIELD_PATTERN}', 1)] AS cells
        FROM lines WHERE line <> ',' AND regexp_full_match(line, '(?:{_CSV_FIELD_PATTERN})+')),
    accepted AS (
        SELECT * REPLACE (TRY_CAST(id AS BIGINT) AS id)
        FROM (
            SELECT file_id, line_no, uploaded_at, {select_list}
            FROM records JOIN (SELECT file_id, cells AS header FROM records WHERE line_no = 1) USING (file_id)
            WHERE line_no > 1 AND len(cells) = len(header))
        WHERE regexp_full_match(id, '[0-9]{{1,18}}'))"""


INGEST_LABELLED_FILES = f"""
WITH {_accepted_lines_ctes("labelled", (*READING_COLUMNS, *LABELS))} SELECT * EXCLUDE (uploaded_at) FROM accepted"""

_INTEGER_CAST_TEMPLATE = (
    f"CASE WHEN ({number('@')}) % 1 = 0 THEN TRY_CAST({number('@')} AS INT) END AS @"
)

INGEST_PREDICTION_FILES = f"""
WITH {_accepted_lines_ctes("predictions", (*READING_COLUMNS, "falha_predita", "probabilidade_falha", *_MODE_FLAG_COLUMNS))}
SELECT * EXCLUDE (uploaded_at)
    REPLACE ({number("probabilidade_falha")} AS probabilidade_falha, {render_per_column(_INTEGER_CAST_TEMPLATE, ("falha_predita", *_MODE_FLAG_COLUMNS))})
FROM accepted"""

SCORE_UPLOADED_FILES = f"""
WITH {_accepted_lines_ctes("scoring", READING_COLUMNS)}, {RELEASES_CTES},
scores AS (SELECT file_id, line_no, model_version, p FROM {scored(parsed("accepted"))} WHERE {INVALID_FIELDS_EXPR} IS NULL)
SELECT file_id, line_no, {render_per_column("@", READING_COLUMNS)}, model_version, (p > 0.5)::INT AS falha_predita,
    p AS probabilidade_falha
FROM accepted JOIN scores USING (file_id, line_no)"""

MERGE_LABELLED_UPLOADS = f"""
WITH {_accepted_lines_ctes("labelled", (*READING_COLUMNS, *LABELS))}
SELECT {render_per_column("@", (*READING_COLUMNS, *LABELS))},
    if(id IN (SELECT id FROM labelled_readings), 'updated', 'inserted') AS outcome, file_id
FROM accepted QUALIFY row_number() OVER (PARTITION BY id ORDER BY uploaded_at DESC, file_id DESC, line_no DESC) = 1
UNION ALL
SELECT *, 'kept', NULL FROM labelled_readings WHERE id NOT IN (SELECT id FROM accepted)"""
