"""DuckDB reference SQL for the final output of the queries in :mod:`wearwatch.plans.streams`."""

from wearwatch.plans.shared_sql import (
    REQUESTS_CTES,
    PREDICTIONS_CTE,
    RELEASES_CTES,
    band,
    risk_level_sql,
    scored,
)

STREAM_SCORE_REQUESTS = f"""
WITH {REQUESTS_CTES}, {RELEASES_CTES}
SELECT request_id, item_no, machine_id, model_version, (p > 0.5)::INT AS falha_prevista,
    p AS probabilidade_falha, {risk_level_sql("p")} AS nivel_risco
FROM {scored("checked_items")} WHERE bad_fields IS NULL"""

STREAM_SCORE_WITH_RELOAD = f"""
WITH {REQUESTS_CTES}, {RELEASES_CTES}
SELECT request_id, item_no, received_at, model_version, (p > 0.5)::INT AS falha_prevista, p AS probabilidade_falha
FROM {scored("accepted_items", "(SELECT max(model_version) FROM loadable WHERE published_at <= received_at)")}"""

STREAM_RISK_MONITOR = f"""
WITH {PREDICTIONS_CTE}
SELECT count(*) AS total_rows, count(*) FILTER (p > 0.7::DOUBLE) AS active_alerts, avg(p) AS mean_risk
FROM predictions"""

STREAM_DAILY_SERVICE_STATS = f"""
WITH {PREDICTIONS_CTE}
SELECT scored_at::DATE AS score_date, count(*) AS predictions, count(DISTINCT id_produto) AS machines,
    count(*) FILTER (p > 0.7::DOUBLE) AS alerts
FROM (SELECT DISTINCT id, scored_at, id_produto, p FROM predictions) GROUP BY score_date"""

STREAM_LATEST_MACHINE_RISK = f"""
WITH {PREDICTIONS_CTE}
SELECT id_produto, id, tipo, scored_at, probabilidade_falha, {band("p")} AS risk_band
FROM predictions WHERE id_produto IS NOT NULL AND p IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_produto ORDER BY scored_at DESC, id DESC) = 1"""
