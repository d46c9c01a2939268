"""DuckDB reference SQL for the queries in :mod:`wearwatch.plans.reports`."""

from wearwatch.plans.shared_sql import (
    LABELLED_CTES,
    MODES,
    PREDICTIONS_CTE,
    SENSORS,
    advice_sql,
    band,
    cleaned,
    render_per_column,
    risk_level_sql,
    unpivot_sensors_sql,
)

_FAILURE_COUNT = "coalesce(sum(falha_predita), 0)::BIGINT"
_HIGH_RISK_COUNT = "count(*) FILTER (p > 0.7::DOUBLE)"
_ORDER_BY_RISK_DESC = "ORDER BY p DESC, id, scored_at"

RESULTS_REPORT = f"""
WITH {PREDICTIONS_CTE}
SELECT count(*) AS total_rows, {_FAILURE_COUNT} AS predicted_failures, avg(falha_predita) AS failure_rate,
    avg(p) AS mean_probability, {_HIGH_RISK_COUNT} AS high_risk,
    count(*) FILTER ({band("p")} = 'medium') AS medium_risk, count(*) FILTER ({band("p")} = 'low') AS low_risk,
    {render_per_column("@_risk / nullif(total_rows, 0) AS @_share", ("high", "medium", "low"))},
    (SELECT tipo FROM predictions WHERE tipo IS NOT NULL AND p IS NOT NULL
        GROUP BY tipo ORDER BY avg(p) DESC, tipo LIMIT 1) AS riskiest_type,
    50000 * predicted_failures AS cost_without, 5000 * high_risk AS cost_with,
    40000 * high_risk - cost_with AS savings, coalesce(100 * savings / nullif(cost_with, 0), 0) AS roi_percent
FROM predictions"""

DASHBOARD_OVERVIEW = f"""
WITH {PREDICTIONS_CTE},
spanned AS (
    SELECT p, min(p) OVER () AS least_p, max(p) OVER () AS greatest_p,
        least_p - if(least_p = greatest_p, 0.5, 0) AS lo, greatest_p + if(least_p = greatest_p, 0.5, 0) AS hi
    FROM predictions WHERE p IS NOT NULL),
binned AS (SELECT p, least(floor(50 * (p - lo) / (hi - lo)), 49)::BIGINT AS bin FROM spanned)
SELECT 'metric' AS panel, 'total_rows' AS item, count(*)::DOUBLE AS value, NULL::BIGINT AS id FROM predictions
UNION ALL SELECT 'metric', 'predicted_failures', {_FAILURE_COUNT}, NULL FROM predictions
UNION ALL SELECT 'metric', 'failure_percent', 100 * {_FAILURE_COUNT} / nullif(count(*), 0), NULL FROM predictions
UNION ALL SELECT 'metric', 'high_risk', {_HIGH_RISK_COUNT}, NULL FROM predictions
UNION ALL SELECT 'mean_risk', tipo, avg(p), NULL FROM predictions WHERE tipo IS NOT NULL GROUP BY tipo
UNION ALL
SELECT 'histogram', bin::VARCHAR, count(p), NULL FROM range(50) bins(bin) LEFT JOIN binned USING (bin) GROUP BY bin
UNION ALL
SELECT 'top', place::VARCHAR, p, id
FROM (SELECT *, row_number() OVER ({_ORDER_BY_RISK_DESC}) AS place FROM predictions WHERE p IS NOT NULL)
WHERE place <= 10"""

EXPORT_FILTERED_PREDICTIONS = f"""
SELECT * REPLACE ({render_per_column("nullif(@, '') AS @", ("id_produto", *SENSORS))})
FROM past_predictions WHERE tipo IN ('L', 'M') AND probabilidade_falha BETWEEN 0.3::DOUBLE AND 0.7::DOUBLE"""

MAINTENANCE_WORK_LISTS = f"""
WITH {PREDICTIONS_CTE}
SELECT id, id_produto, tipo, scored_at, probabilidade_falha, if(p > 0.7::DOUBLE, 'ALTA', 'MÉDIA') AS priority,
    CASE WHEN priority = 'ALTA' AND place <= 5 THEN place::INT END AS critical_rank
FROM (SELECT *, row_number() OVER ({_ORDER_BY_RISK_DESC}) AS place FROM predictions WHERE p > 0.3::DOUBLE)"""

RISK_LEVELS_AND_ADVICE = f"""
WITH {PREDICTIONS_CTE}
SELECT id, scored_at, p AS probabilidade_falha, {risk_level_sql("p")} AS nivel_risco, {band("p")} AS risk_band,
    {advice_sql("p")} AS recomendacao
FROM predictions"""

PREDICTIONS_BY_TYPE = f"""
WITH {PREDICTIONS_CTE},
types AS (
    SELECT tipo, count(*) AS row_count, count(falha_predita) AS classified_rows, {_FAILURE_COUNT} AS predicted_failures,
        round_even(avg(falha_predita) * 10000, 0) / 10000 AS failure_rate,
        round_even(avg(p) * 10000, 0) / 10000 AS mean_probability,
        round_even(max(p) * 10000, 0) / 10000 AS max_probability,
        round_even(min(p) * 10000, 0) / 10000 AS min_probability,
        {_HIGH_RISK_COUNT} AS high_risk
    FROM predictions WHERE tipo IS NOT NULL GROUP BY tipo)
SELECT *, failure_rate IS NOT NULL AND row_number() OVER (ORDER BY failure_rate DESC NULLS LAST, tipo) = 1
    AS is_riskiest
FROM types"""

PREDICTED_MODE_DISTRIBUTION = f"""
WITH modes AS (
    SELECT unnest(range(5)) AS place, unnest([{render_per_column("'@'", MODES)}]) AS mode,
        unnest(['Falha Desgaste Ferramenta', 'Falha Dissipacao Calor', 'Falha Potencia', 'Falha Tensao Excessiva',
            'Falha Aleatoria']) AS display_name,
        unnest([{render_per_column("coalesce(sum(@_predito), 0)::BIGINT", MODES)}]) AS predicted_cases, count(*) AS n
    FROM past_predictions)
SELECT mode, display_name, predicted_cases, 100 * predicted_cases / nullif(n, 0) AS percent_of_rows,
    row_number() OVER (ORDER BY predicted_cases DESC, place) = 1 AS is_most_common
FROM modes"""

RISK_MATRIX = f"""
WITH {PREDICTIONS_CTE}
SELECT tipo, count(*) FILTER ({band("p")} = 'low') AS baixo, count(*) FILTER ({band("p")} = 'medium') AS medio,
    {_HIGH_RISK_COUNT} AS alto
FROM predictions WHERE tipo IS NOT NULL AND p > 0 AND p <= 1 GROUP BY tipo"""


def _box_plot_sql(predicate: str, *leading_columns: str) -> str:
    return f"""
WITH {PREDICTIONS_CTE},
counted AS (SELECT tipo, p FROM predictions WHERE {predicate}),
boxes AS (
    SELECT tipo, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS q2, quantile_cont(p, 0.75) AS q3
    FROM counted GROUP BY tipo)
SELECT {", ".join(leading_columns)}, count(*) AS row_count, q1, q2, q3, min(p) FILTER (inside) AS lower_whisker,
    max(p) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT *, p BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM counted JOIN boxes USING (tipo))
GROUP BY tipo, q1, q2, q3"""


RISK_BOX_STATS = _box_plot_sql("tipo IS NOT NULL AND p BETWEEN 0 AND 1", "tipo")

ANALYZE_FILTERED_PREDICTIONS = _box_plot_sql(
    "tipo IN ('L', 'M') AND p BETWEEN 0.3::DOUBLE AND 0.7::DOUBLE",
    "tipo",
    "(SELECT count(*) FROM counted) AS selected_rows",
)

ROUND_TRIP_PREDICTIONS_FILE = f"""
WITH {PREDICTIONS_CTE}
SELECT * EXCLUDE (scored_at, p)
    REPLACE (p AS probabilidade_falha, {render_per_column("nullif(@, '') AS @", ("id_produto", "tipo", *SENSORS))})
FROM predictions"""

DAILY_SENSOR_DRIFT = f"""
WITH training AS (SELECT * FROM {unpivot_sensors_sql(cleaned("labelled_readings"))}),
scored AS {cleaned("(SELECT DISTINCT ON (id, scored_at) * FROM past_predictions)")},
days AS ({render_per_column("SELECT '@' AS sensor, scored_at::DATE AS score_date, @ AS x FROM scored", SENSORS, " UNION ALL ")}),
pooled AS (
    SELECT sensor, score_date, x, true AS today FROM days
    UNION ALL
    SELECT sensor, score_date, x, false
    FROM training JOIN (SELECT DISTINCT sensor, score_date FROM days) USING (sensor)),
gaps AS (
    SELECT *, abs(
        count(x) FILTER (today) OVER up_to / nullif(count(x) FILTER (today) OVER whole, 0)
        - count(x) FILTER (NOT today) OVER up_to / nullif(count(x) FILTER (NOT today) OVER whole, 0)) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY sensor, score_date), up_to AS (PARTITION BY sensor, score_date ORDER BY x))
SELECT sensor, score_date, count(x) FILTER (NOT today) AS training_values, count(x) FILTER (today) AS day_values,
    avg(x) FILTER (NOT today) AS training_mean, avg(x) FILTER (today) AS day_mean,
    avg((x IS NULL)::INT) FILTER (today) AS missing_share, max(gap) AS ks_distance,
    ks_distance > 1.63 * sqrt(1 / training_values + 1 / day_values) AS drifted
FROM gaps GROUP BY sensor, score_date"""

MAINTENANCE_COST_SAVINGS = f"""
WITH {PREDICTIONS_CTE}
SELECT {_FAILURE_COUNT} AS predicted_failures, {_HIGH_RISK_COUNT} AS high_risk, 50000 * predicted_failures AS cost_without,
    5000 * high_risk AS cost_with, cost_without - cost_with AS savings,
    coalesce(100 * savings / nullif(cost_with, 0), 0) AS roi_percent
FROM predictions"""

PREDICTION_CHECKS = f"""
WITH {PREDICTIONS_CTE}
SELECT count(*) FILTER ((p BETWEEN 0 AND 1) IS NOT TRUE) AS bad_probabilities,
    bad_probabilities = 0 AS probabilities_valid,
    count(*) FILTER ((falha_predita IN (0, 1)) IS NOT TRUE) AS bad_classes, bad_classes = 0 AS classes_valid,
    nullif(corr(p, falha_predita), 'NaN'::DOUBLE) AS correlation, avg(falha_predita) AS failure_rate,
    coalesce(failure_rate BETWEEN 0.005 AND 0.05, false) AS rate_realistic
FROM predictions"""

TOP_RISK_READINGS = f"""
WITH {PREDICTIONS_CTE}
SELECT row_number() OVER ({_ORDER_BY_RISK_DESC})::INT AS risk_rank, id, id_produto, tipo, probabilidade_falha,
    round_even(p * 10000, 0) / 100 AS risk_percent
FROM predictions WHERE p IS NOT NULL QUALIFY risk_rank <= 10"""

TOP_CRITICAL_READINGS = (
    f"SELECT * FROM ({TOP_RISK_READINGS}) WHERE probabilidade_falha > 0.7::DOUBLE"
)

PREVIEW_PREDICTIONS = f"""
WITH {PREDICTIONS_CTE}
SELECT row_number() OVER (ORDER BY id, scored_at)::INT AS row_no, id, tipo, falha_predita,
    p AS probabilidade_falha, {render_per_column("@_predito", MODES)}
FROM predictions QUALIFY row_no <= 10"""

DAILY_RISK_TREND = f"""
WITH {PREDICTIONS_CTE},
days AS (
    SELECT tipo, scored_at::DATE AS score_date, count(*) AS row_count, {_FAILURE_COUNT} AS predicted_failures,
        avg(falha_predita) AS failure_rate, avg(p) AS mean_probability, {_HIGH_RISK_COUNT} AS high_risk
    FROM predictions WHERE tipo IS NOT NULL GROUP BY tipo, score_date)
SELECT *, (
    SELECT avg(falha_predita) FROM predictions
    WHERE predictions.tipo = days.tipo AND scored_at::DATE BETWEEN score_date - 6 AND score_date) AS failure_rate_7d
FROM days"""

MACHINE_COMPARISON = f"""
WITH {LABELLED_CTES}, {PREDICTIONS_CTE},
observed AS (
    SELECT id_produto, count(falha_maquina) AS labelled, count(*) FILTER (falha_maquina = 1) AS failed
    FROM normalized WHERE id_produto IS NOT NULL GROUP BY id_produto),
predicted AS (
    SELECT id_produto, count(p) AS scored, avg(p) AS mean_probability, {_HIGH_RISK_COUNT} AS alerts
    FROM predictions WHERE id_produto IS NOT NULL GROUP BY id_produto)
SELECT id_produto, coalesce(labelled, 0) AS labelled_rows, coalesce(failed, 0) AS failures,
    failed / nullif(labelled, 0) AS observed_rate, coalesce(scored, 0) AS scored_rows, mean_probability,
    coalesce(alerts, 0) AS high_risk, rank() OVER (ORDER BY coalesce(alerts, 0) DESC) AS alert_rank
FROM observed FULL JOIN predicted USING (id_produto)"""
