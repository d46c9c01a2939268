"""DuckDB SQL fragments shared by the reference queries.

Names and constants are deliberately hardcoded so that the queries verify the library independently.
"""

from collections.abc import Iterable

SENSORS = (
    "temperatura_ar",
    "temperatura_processo",
    "umidade_relativa",
    "velocidade_rotacional",
    "torque",
    "desgaste_da_ferramenta",
)
STRESS_INPUTS = (
    "temperatura_processo",
    "velocidade_rotacional",
    "torque",
    "desgaste_da_ferramenta",
)
DERIVED_FEATURES = (
    "temp_diff",
    "potencia_estimada",
    "eficiencia_termica",
    "desgaste_alto",
    "stress_operacional",
)
FEATURES = (*SENSORS, *DERIVED_FEATURES, "tipo_encoded")
MODES = ("fdf", "fdc", "fp", "fte", "fa")
LABELS = ("falha_maquina", *MODES)
READING_COLUMNS = ("id", "id_produto", "tipo", *SENSORS)


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render ``template`` for each column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def number(expr: str) -> str:
    """Build SQL that parses a string expression as a finite decimal number, or NULL if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parsed(relation: str) -> str:
    """Build a subquery that parses the sensor columns of ``relation`` as numbers."""
    return f"(SELECT * REPLACE ({render_per_column(number('@') + ' AS @', SENSORS)}) FROM {relation})"


def cleaned(relation: str) -> str:
    """Build a subquery that parses the sensor columns and nulls or caps physically impossible values."""
    return f"""(
    SELECT * REPLACE (
        CASE WHEN temperatura_ar >= 250 THEN temperatura_ar END AS temperatura_ar,
        CASE WHEN umidade_relativa > 100 THEN 100 ELSE umidade_relativa END AS umidade_relativa,
        CASE WHEN velocidade_rotacional >= 0 THEN velocidade_rotacional END AS velocidade_rotacional,
        CASE WHEN desgaste_da_ferramenta >= 0 THEN desgaste_da_ferramenta END AS desgaste_da_ferramenta)
    FROM {parsed(relation)})"""


def filled(relation: str) -> str:
    """Build a subquery that imputes null sensor values in a cleaned ``relation`` with the median per machine type."""
    impute_template = "coalesce(@, CASE WHEN tipo IS NOT NULL THEN median(@) OVER (PARTITION BY tipo) END) AS @"
    return f"(SELECT * REPLACE ({render_per_column(impute_template, SENSORS)}) FROM {relation})"


def unpivot_sensors_sql(relation: str, columns: Iterable[str] = SENSORS) -> str:
    """Build a subquery that unpivots ``columns`` into (sensor, x) rows.

    Adds one null row per sensor so that every sensor appears even when the input is empty.
    """
    select_template = f"SELECT '@' AS sensor, @::DOUBLE AS x FROM {relation} UNION ALL SELECT '@', NULL"
    return f"({render_per_column(select_template, columns, ' UNION ALL ')})"


def band(probability: str) -> str:
    """Build SQL that maps a probability to the risk band used in reports."""
    return f"""CASE WHEN {probability} > 0.7::DOUBLE THEN 'high' WHEN {probability} > 0.3::DOUBLE THEN 'medium'
        WHEN {probability} IS NOT NULL THEN 'low' END"""


def risk_level_sql(probability: str) -> str:
    """Build SQL that maps a probability to the risk level used by the scoring service."""
    return f"""CASE WHEN {probability} >= 0.7::DOUBLE THEN 'ALTO' WHEN {probability} >= 0.3::DOUBLE THEN 'MÉDIO'
        WHEN {probability} IS NOT NULL THEN 'BAIXO' END"""


def advice_sql(probability: str) -> str:
    """Build SQL that maps a probability to a maintenance recommendation."""
    return f"""CASE {band(probability)}
        WHEN 'high' THEN
        'AÇÃO IMEDIATA: Parar máquina para inspeção. Verificar sistema de resfriamento e desgaste da ferramenta.'
        WHEN 'medium' THEN 'MONITORAMENTO INTENSIVO: Aumentar frequência de inspeções e preparar peças de reposição.'
        WHEN 'low' THEN 'OPERAÇÃO NORMAL: Manter monitoramento de rotina e cronograma de manutenção preventiva.'
        END"""


_MODE_LABEL_TEMPLATE = """CASE WHEN lower(@) IN ('sim', 'true', '1') THEN 1
    WHEN lower(@) IN ('não', 'nao', 'n', 'false', '0', '-') THEN 0 END AS @"""

LABELLED_CTES = f"""
normalized AS (
    SELECT * REPLACE (
        CASE WHEN lower(falha_maquina) IN ('sim', 'true', '1', 'y') THEN 1
            WHEN lower(falha_maquina) IN ('não', 'nao', 'n', 'false', '0') THEN 0 END AS falha_maquina,
        {render_per_column(_MODE_LABEL_TEMPLATE, MODES)})
    FROM labelled_readings),
cleaned AS {cleaned("normalized")},
filled AS {filled("cleaned")},
kept AS (SELECT * FROM filled WHERE {render_per_column("(@ IS NOT NULL)::INT", (*READING_COLUMNS, *LABELS), " + ")} >= 4)"""

PREDICTIONS_CTE = """
predictions AS (
    SELECT *, CASE WHEN isfinite(probabilidade_falha) THEN probabilidade_falha END AS p FROM past_predictions)"""

SUMMARY_STATS = """count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value"""

PHYSICAL_FEATURES = """
    temperatura_processo - temperatura_ar AS temp_diff,
    torque * velocidade_rotacional AS potencia_estimada,
    temperatura_processo / temperatura_ar AS eficiencia_termica"""

INVALID_FIELDS_EXPR = """nullif(concat_ws(',',
    CASE WHEN (tipo IN ('L', 'M', 'H')) IS NOT TRUE THEN 'tipo' END,
    CASE WHEN (temperatura_ar BETWEEN 250 AND 320) IS NOT TRUE THEN 'temperatura_ar' END,
    CASE WHEN (temperatura_processo BETWEEN 250 AND 320) IS NOT TRUE THEN 'temperatura_processo' END,
    CASE WHEN (umidade_relativa BETWEEN 0 AND 100) IS NOT TRUE THEN 'umidade_relativa' END,
    CASE WHEN (velocidade_rotacional BETWEEN 0 AND 5000) IS NOT TRUE THEN 'velocidade_rotacional' END,
    CASE WHEN (torque BETWEEN 0 AND 100) IS NOT TRUE THEN 'torque' END,
    CASE WHEN (desgaste_da_ferramenta BETWEEN 0 AND 500) IS NOT TRUE THEN 'desgaste_da_ferramenta' END), '')"""

_SERVICE_STRESS_EXPR = """
    (temperatura_processo / 313.8 + velocidade_rotacional / 2886 + torque / 76.6 + desgaste_da_ferramenta / 253) / 4"""


def served(relation: str, stress: str = _SERVICE_STRESS_EXPR) -> str:
    """Build a subquery that adds the serving features to a parsed ``relation``."""
    return f"""(
    SELECT *, {PHYSICAL_FEATURES},
        (desgaste_da_ferramenta > 155)::INT AS desgaste_alto,
        {stress} AS stress_operacional,
        CASE tipo WHEN 'L' THEN 0 WHEN 'M' THEN 1 WHEN 'H' THEN 2 END AS tipo_encoded
    FROM {relation})"""


_FINITE_VECTOR_CHECK = "len(@) = 12 AND len([x FOR x IN @ IF isfinite(x)]) = 12"

RELEASES_CTES = f"""
loadable AS (
    SELECT * FROM model_releases
    WHERE isfinite(intercept) AND list_min(scaler_scale) > 0
        AND {render_per_column(_FINITE_VECTOR_CHECK, ("scaler_mean", "scaler_scale", "coefficients"), " AND ")}),
newest AS (SELECT max(model_version) AS model_version FROM loadable)"""


def scored(
    relation: str,
    version: str = "(SELECT model_version FROM newest)",
    stress: str = _SERVICE_STRESS_EXPR,
) -> str:
    """Build a subquery that scores a parsed ``relation``, adding ``model_version`` and its failure probability ``p``."""
    terms = " + ".join(
        f"coefficients[{index}] * ({feature} - scaler_mean[{index}]) / scaler_scale[{index}]"
        for index, feature in enumerate(FEATURES, start=1)
    )
    return f"""(
    SELECT *, 1 / (1 + exp(-(intercept + {terms}))) AS p
    FROM (SELECT *, {version} AS model_version FROM {served(relation, stress)}) LEFT JOIN loadable USING (model_version))"""


_ITEM_SENSOR_TEMPLATE = number("json_extract_string(item, '$.@')") + " AS @"

REQUESTS_CTES = f"""
documents AS (
    SELECT DISTINCT request_id, received_at, endpoint,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS document
    FROM api_requests),
calls AS (
    SELECT request_id, received_at, endpoint,
        CASE WHEN endpoint = '/predict' AND document IS NOT NULL THEN [document::JSON]
            WHEN endpoint = '/predict/batch' AND json_type(document, '$.machines') = 'ARRAY'
            THEN json_extract(document, '$.machines[*]') END AS elements
    FROM documents),
items AS (
    SELECT request_id, item_no::INT AS item_no,
        CASE WHEN endpoint = '/predict/batch' THEN 'machine_' || item_no END AS machine_id,
        CASE WHEN json_type(item, '$.tipo') = 'VARCHAR' THEN json_extract_string(item, '$.tipo') END AS tipo,
        {render_per_column(_ITEM_SENSOR_TEMPLATE, SENSORS)}
    FROM (
        SELECT request_id, endpoint, unnest(elements) AS item, generate_subscripts(elements, 1) AS item_no
        FROM calls)),
checked_items AS (SELECT *, {INVALID_FIELDS_EXPR} AS bad_fields FROM items),
verdicts AS (
    SELECT request_id, received_at, endpoint,
        CASE WHEN endpoint NOT IN ('/predict', '/predict/batch') THEN 'unknown_endpoint'
            WHEN unreadable THEN 'malformed' WHEN count(item_no) = 0 THEN 'empty'
            WHEN count(bad_fields) > 0 THEN 'invalid' ELSE 'valid' END AS verdict,
        count(item_no) AS item_count,
        count(bad_fields) AS bad_items,
        min(item_no) FILTER (bad_fields IS NOT NULL) AS first_bad_item,
        arg_min(bad_fields, item_no) AS bad_fields
    FROM (SELECT * EXCLUDE (elements), elements IS NULL AS unreadable FROM calls)
    LEFT JOIN checked_items USING (request_id)
    GROUP BY request_id, received_at, endpoint, unreadable),
accepted_items AS (
    SELECT items.*, received_at FROM items JOIN verdicts USING (request_id) WHERE verdict = 'valid')"""
