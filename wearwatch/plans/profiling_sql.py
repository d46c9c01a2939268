"""DuckDB reference SQL for the queries in :mod:`wearwatch.plans.profiling`."""

from wearwatch.plans.shared_sql import (
    SUMMARY_STATS,
    LABELLED_CTES,
    LABELS,
    MODES,
    READING_COLUMNS,
    SENSORS,
    render_per_column,
    number,
    parsed,
    unpivot_sensors_sql,
)

_TABLE_COLUMNS = {
    "labelled_readings": (*READING_COLUMNS, *LABELS),
    "scoring_readings": READING_COLUMNS,
}
_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
        {len(columns)} AS column_count, count(*) AS row_count, count({column}) AS filled_cells,
        count({number(f"{column}::VARCHAR")}) AS numeric_cells FROM {table}"""
    for table, columns in _TABLE_COLUMNS.items()
    for position, column in enumerate(columns, start=1)
)
_RAW_VALUES_CTES = (
    f"parsed AS {parsed('labelled_readings')}, cells AS {unpivot_sensors_sql('parsed')}"
)

PROFILE_SCHEMA = f"""
SELECT *, CASE WHEN column_name = 'id' THEN 'integer' WHEN filled_cells = 0 THEN 'empty'
    WHEN numeric_cells = filled_cells THEN 'number' ELSE 'text' END AS content_type
FROM ({_COLUMN_COUNTS})"""

DESCRIBE_SENSORS = (
    f"WITH {_RAW_VALUES_CTES} SELECT sensor, {SUMMARY_STATS} FROM cells GROUP BY sensor"
)

MISSING_VALUE_REPORT = f"""
SELECT column_name, row_count - filled_cells AS missing_count, 100 * missing_count / row_count AS missing_percent,
    row_number() OVER (ORDER BY filled_cells, column_no)::INT AS missing_rank
FROM ({_COLUMN_COUNTS}) WHERE table_name = 'labelled_readings' AND filled_cells < row_count"""

CATEGORY_VALUE_COUNTS = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY value IS NULL, count(*) DESC, value)::INT AS value_rank,
    value, count(*) AS row_count
FROM ({render_per_column("SELECT '@' AS column_name, @ AS value FROM labelled_readings", ("tipo", *LABELS), " UNION ALL ")})
GROUP BY column_name, value"""

SENSOR_OUTLIER_FENCES = f"""
WITH {_RAW_VALUES_CTES},
fences AS (
    SELECT sensor, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM cells GROUP BY sensor)
SELECT fences.*, count(*) FILTER (x < lower_fence OR x > upper_fence) AS outlier_count,
    min(x) AS min_value, max(x) AS max_value
FROM cells JOIN fences USING (sensor) GROUP BY ALL"""

IMPOSSIBLE_VALUE_COUNTS = f"""
SELECT count(*) AS total_rows,
    count(*) FILTER (temperatura_ar < 0) AS negative_air,
    count(*) FILTER (velocidade_rotacional < 0) AS negative_speed,
    count(*) FILTER (desgaste_da_ferramenta < 0) AS negative_wear,
    count(*) FILTER (umidade_relativa > 100) AS humidity_over_100
FROM {parsed("labelled_readings")}"""

SENSOR_HISTOGRAMS = f"""
WITH {LABELLED_CTES},
cells AS (SELECT * FROM {unpivot_sensors_sql("kept")} WHERE x IS NOT NULL),
spans AS (
    SELECT sensor, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM cells GROUP BY sensor),
counts AS (
    SELECT sensor, least(floor(50 * (x - lo) / (hi - lo)), 49) AS bin, count(*) AS n
    FROM cells JOIN spans USING (sensor) GROUP BY ALL)
SELECT sensor, bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_start, lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
    coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(50)) AS bin FROM spans) LEFT JOIN counts USING (sensor, bin)"""

_VARIABLES = (*SENSORS, *LABELS, "tipo_encoded")
_VARIABLE_NAMES = render_per_column("'@'", _VARIABLES)

CORRELATION_MATRIX = f"""
WITH {LABELLED_CTES},
coded AS (
    SELECT *, CASE WHEN tipo IS NOT NULL THEN dense_rank() OVER (ORDER BY tipo NULLS LAST) - 1 END AS tipo_encoded
    FROM kept),
cells AS ({render_per_column("SELECT id, '@' AS name, @::DOUBLE AS x FROM coded WHERE @ IS NOT NULL", _VARIABLES, " UNION ALL ")}),
pairs AS (
    SELECT a.name AS variable_a, b.name AS variable_b, count(*) AS n,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM cells a JOIN cells b USING (id) GROUP BY a.name, b.name)
SELECT variable_a, variable_b, coalesce(n, 0) AS pair_rows, correlation
FROM (SELECT *, unnest([{_VARIABLE_NAMES}]) AS variable_b FROM (SELECT unnest([{_VARIABLE_NAMES}]) AS variable_a))
LEFT JOIN pairs USING (variable_a, variable_b)"""

CLASS_BALANCE = f"""
WITH {LABELLED_CTES}
SELECT label, label_value, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM ({render_per_column("SELECT '@' AS label, @ AS label_value FROM normalized", LABELS, " UNION ALL ")})
WHERE label_value IS NOT NULL GROUP BY label, label_value"""


def _label_audit_sql(name: str, labels: tuple[str, ...]) -> str:
    return f"""
    SELECT '{name}' AS label, count(*) FILTER ({render_per_column("n.@ IS NULL", labels, " OR ")}) AS missing_rows,
        count(*) FILTER ({render_per_column("(n.@ IS NULL AND raw.@ IS NOT NULL)", labels, " OR ")}) AS unrecognized_rows,
        count(*) - missing_rows AS remaining_rows
    FROM normalized n JOIN labelled_readings raw USING (id)"""


LABEL_AUDIT = f"""
WITH {LABELLED_CTES}
{" UNION ALL ".join(_label_audit_sql(label, (label,)) for label in LABELS)} UNION ALL {_label_audit_sql("any", LABELS)}"""

DATA_QUALITY_BY_MACHINE = f"""
WITH {LABELLED_CTES}
SELECT raw.id_produto, count(*) AS readings,
    {render_per_column("count(*) FILTER (raw.@ IS NULL)", SENSORS, " + ")} AS null_cells,
    {render_per_column("count(raw.@) - count(n.@)", SENSORS, " + ")} AS unreadable_cells,
    count(*) FILTER (n.temperatura_ar < 250) + count(*) FILTER (n.velocidade_rotacional < 0)
        + count(*) FILTER (n.desgaste_da_ferramenta < 0) + count(*) FILTER (n.umidade_relativa > 100)
        AS impossible_cells,
    (null_cells + unreadable_cells + impossible_cells) / (6 * readings) AS bad_cell_share,
    count(*) FILTER ({render_per_column("n.@ IS NULL", LABELS, " OR ")}) AS unlabelled_rows
FROM labelled_readings raw JOIN {parsed("normalized")} n USING (id)
WHERE raw.id_produto IS NOT NULL GROUP BY raw.id_produto"""

FAILURE_RATE_BY_TYPE = f"""
WITH {LABELLED_CTES}
SELECT tipo, count(falha_maquina) AS labelled_rows, count(*) FILTER (falha_maquina = 1) AS failures,
    failures / nullif(labelled_rows, 0) AS failure_rate
FROM normalized WHERE tipo IS NOT NULL GROUP BY tipo"""

FAILURE_MODES_BY_TYPE = f"""
WITH {LABELLED_CTES}
SELECT tipo, {render_per_column("count(*) FILTER (@ = 1) AS @", MODES)} FROM kept WHERE tipo IS NOT NULL GROUP BY tipo"""
