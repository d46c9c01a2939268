"""DuckDB reference SQL for the queries in :mod:`wearwatch.plans.evaluation`."""

from wearwatch.plans.shared_sql import MODES, render_per_column

_SCORED_CTE = """
scored AS (
    SELECT model_name, tipo, falha_maquina AS actual, falha_predita AS predicted, probabilidade_falha AS p
    FROM holdout_scores WHERE falha_maquina IN (0, 1) AND isfinite(probabilidade_falha))"""

_CLASS_PAIRS_CTE = """
pairs AS (
    SELECT model_name, falha_maquina AS actual, falha_predita AS predicted
    FROM holdout_scores WHERE falha_maquina IN (0, 1) AND falha_predita IN (0, 1))"""

_MODE_PAIR_TEMPLATE = (
    "SELECT model_name, '@' AS mode, @ AS actual, @_predito AS predicted FROM complete"
)
_MODE_PAIRS_CTES = f"""
complete AS (SELECT * FROM holdout_scores WHERE {render_per_column("@ IN (0, 1) AND @_predito IN (0, 1)", MODES, " AND ")}),
pairs AS ({render_per_column(_MODE_PAIR_TEMPLATE, MODES, " UNION ALL ")})"""

# ROC AUC via the Mann-Whitney U statistic, using mid-ranks for ties.
_AUC_EXPR = """(sum(mid_rank * actual) - sum(actual) * (sum(actual) + 1) / 2)
    / nullif(sum(actual) * sum(1 - actual), 0)"""


def _ranked(relation: str, partition_keys: str) -> str:
    return f"""(
    SELECT *, rank() OVER (PARTITION BY {partition_keys} ORDER BY p) + (count(*) OVER (PARTITION BY {partition_keys}, p) - 1) / 2
        AS mid_rank
    FROM {relation})"""


def _classification_report_sql(pairs_cte: str, group_keys: str) -> str:
    metrics = ("precision_score", "recall_score", "f1_score")
    return f"""
    WITH {pairs_cte},
    classes AS (
        SELECT {group_keys}, class::VARCHAR AS line,
            coalesce(avg((actual = class)::INT) FILTER (predicted = class), 0) AS precision_score,
            coalesce(avg((predicted = class)::INT) FILTER (actual = class), 0) AS recall_score,
            coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
            count(*) FILTER (actual = class) AS support,
            avg((actual = predicted)::INT) AS accuracy
        FROM (SELECT *, unnest([0, 1]) AS class FROM pairs) GROUP BY {group_keys}, class)
    SELECT * FROM classes
    UNION ALL
    SELECT {group_keys}, 'macro', {render_per_column("avg(@)", metrics)}, sum(support)::BIGINT, max(accuracy)
    FROM classes GROUP BY {group_keys}
    UNION ALL
    SELECT {group_keys}, 'weighted', {render_per_column("sum(@ * support) / sum(support)", metrics)}, sum(support)::BIGINT, max(accuracy)
    FROM classes GROUP BY {group_keys}"""


ROC_AUC_BY_MODEL = f"""
WITH {_SCORED_CTE}
SELECT model_name, count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives,
    {_AUC_EXPR} AS auc
FROM (SELECT DISTINCT model_name FROM holdout_scores) LEFT JOIN {_ranked("scored", "model_name")} USING (model_name)
GROUP BY model_name"""

ROC_CURVE_POINTS = f"""
WITH {_SCORED_CTE},
steps AS (
    SELECT model_name, p AS threshold, sum(actual) AS positives, sum(1 - actual) AS negatives
    FROM scored GROUP BY model_name, p
    UNION ALL SELECT DISTINCT model_name, NULL, 0, 0 FROM scored)
SELECT model_name, row_number() OVER falling - 1 AS point_no, threshold,
    (sum(positives) OVER falling)::BIGINT AS true_pos, (sum(negatives) OVER falling)::BIGINT AS false_pos,
    true_pos / nullif(sum(positives) OVER (PARTITION BY model_name), 0) AS tpr,
    false_pos / nullif(sum(negatives) OVER (PARTITION BY model_name), 0) AS fpr
FROM steps WINDOW falling AS (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST)"""

CONFUSION_COUNTS = """
SELECT model_name, actual, predicted,
    count(*) FILTER (falha_maquina = actual AND falha_predita = predicted) AS row_count
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM holdout_scores)
GROUP BY model_name, actual, predicted"""

CLASS_METRICS_REPORT = _classification_report_sql(_CLASS_PAIRS_CTE, "model_name")

PER_MODE_REPORT = _classification_report_sql(_MODE_PAIRS_CTES, "model_name, mode")

MODE_HAMMING_AND_JACCARD = f"""
WITH {_MODE_PAIRS_CTES},
modes AS (
    SELECT model_name, count(*) AS n, count(*) FILTER (actual <> predicted) AS wrong,
        coalesce(avg(actual * predicted) FILTER (actual + predicted > 0), 0) AS jaccard
    FROM pairs GROUP BY model_name, mode)
SELECT model_name, max(n) AS row_count, sum(wrong)::BIGINT AS wrong_cells,
    wrong_cells / (5 * row_count) AS hamming_loss, avg(jaccard) AS jaccard_macro
FROM modes GROUP BY model_name"""

MODEL_QUALITY_BY_TYPE = f"""
WITH {_SCORED_CTE}, counted AS (SELECT * FROM scored WHERE tipo IS NOT NULL AND predicted IN (0, 1))
SELECT model_name, tipo, count(*) AS row_count, sum(actual)::BIGINT AS failures, {_AUC_EXPR} AS auc,
    coalesce(avg(actual) FILTER (predicted = 1), 0) AS precision_score,
    coalesce(avg(predicted) FILTER (actual = 1), 0) AS recall_score
FROM {_ranked("counted", "model_name, tipo")} GROUP BY model_name, tipo"""

ALERT_THRESHOLD_COSTS = f"""
WITH {_SCORED_CTE},
outcomes AS (
    SELECT model_name, percent::INT AS threshold_percent,
        count(*) FILTER (p > percent / 100) AS alerts,
        count(*) FILTER (p > percent / 100 AND actual = 1) AS caught,
        count(*) FILTER (actual = 1) - caught AS missed,
        40000 * caught - 5000 * alerts AS savings
    FROM (SELECT *, unnest(range(101)) AS percent FROM scored) GROUP BY model_name, percent)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY savings DESC, threshold_percent DESC) = 1 AS is_best
FROM outcomes"""
