"""DuckDB reference SQL for the queries in :mod:`wearwatch.plans.service`."""

from wearwatch.plans.shared_sql import (
    INVALID_FIELDS_EXPR,
    REQUESTS_CTES,
    FEATURES,
    RELEASES_CTES,
    advice_sql,
    band,
    render_per_column,
    risk_level_sql,
    parsed,
    scored,
    served,
)

_VALID_READINGS = (
    f"(SELECT * FROM {parsed('scoring_readings')} WHERE {INVALID_FIELDS_EXPR} IS NULL)"
)

PARSE_REQUEST_BODIES = f"WITH {REQUESTS_CTES} SELECT * FROM items"

VALIDATE_REQUESTS = (
    f"WITH {REQUESTS_CTES} SELECT * EXCLUDE (received_at, endpoint) FROM verdicts"
)

SERVE_SINGLE_REQUESTS = f"""
WITH {REQUESTS_CTES}, {RELEASES_CTES}
SELECT request_id, if(verdict = 'valid', 'ok', 'rejected') AS status, model_version,
    (p > 0.5)::INT AS falha_prevista, p AS probabilidade_falha, {risk_level_sql("p")} AS nivel_risco,
    {advice_sql("p")} AS recomendacao
FROM verdicts LEFT JOIN {scored("accepted_items")} USING (request_id) WHERE endpoint = '/predict'"""

# Covers every batch response column except the JSON payload.
BATCH_SUMMARIES = f"""
WITH {REQUESTS_CTES}, {RELEASES_CTES},
summaries AS (
    SELECT request_id, count(p) AS total_machines, count(*) FILTER (p > 0.5) AS total_failures_predicted,
        avg((p > 0.5)::INT) AS failure_rate, avg(p) AS average_probability,
        count(*) FILTER ({risk_level_sql("p")} = 'BAIXO') AS n_baixo, count(*) FILTER ({risk_level_sql("p")} = 'MÉDIO') AS n_medio,
        count(*) FILTER ({risk_level_sql("p")} = 'ALTO') AS n_alto
    FROM verdicts LEFT JOIN {scored("accepted_items")} USING (request_id)
    WHERE verdict IN ('valid', 'empty') GROUP BY request_id)
SELECT request_id, CASE verdict WHEN 'valid' THEN 'ok' WHEN 'empty' THEN 'empty' ELSE 'rejected' END AS status,
    summaries.* EXCLUDE (request_id)
FROM verdicts LEFT JOIN summaries USING (request_id) WHERE endpoint = '/predict/batch'"""

VALIDATE_SCORING_READINGS = f"""
SELECT id, bad_fields IS NULL AS is_valid, bad_fields
FROM (SELECT id, {INVALID_FIELDS_EXPR} AS bad_fields FROM {parsed("scoring_readings")})"""

SERVING_FEATURES = (
    f"SELECT id, {render_per_column('@', FEATURES)} FROM {served(_VALID_READINGS)}"
)

SCORE_WITH_CURRENT_RELEASE = f"""
WITH {RELEASES_CTES}
SELECT id, id_produto, tipo, model_version, (p > 0.5)::INT AS falha_predita, p AS probabilidade_falha
FROM {scored(_VALID_READINGS)}"""

QUICK_RISK_ESTIMATES = f"""
WITH {RELEASES_CTES}
SELECT id, model_version, p AS probabilidade_falha, {risk_level_sql("p")} AS nivel_risco, {advice_sql("p")} AS recomendacao
FROM {scored(_VALID_READINGS, stress="0.5::DOUBLE")}"""

RESCORE_RISK_MIGRATION = f"""
WITH {RELEASES_CTES},
latest AS (SELECT * FROM past_predictions QUALIFY row_number() OVER (PARTITION BY id ORDER BY scored_at DESC) = 1),
moves AS (
    SELECT id, if(isfinite(probabilidade_falha), {band("probabilidade_falha")}, 'none') AS old_band,
        if({INVALID_FIELDS_EXPR} IS NULL, {band("p")}, 'none') AS new_band
    FROM {scored(parsed("latest"))}),
cells AS (
    SELECT *, unnest(['low', 'medium', 'high', 'none']) AS new_band
    FROM (SELECT unnest(['low', 'medium', 'high', 'none']) AS old_band))
SELECT old_band, new_band, count(id) AS readings
FROM cells LEFT JOIN moves USING (old_band, new_band) GROUP BY old_band, new_band"""
