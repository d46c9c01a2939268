"""DuckDB reference SQL for the queries in :mod:`wearwatch.plans.preparation`."""

from wearwatch.plans.shared_sql import (
    INVALID_FIELDS_EXPR,
    DERIVED_FEATURES,
    SUMMARY_STATS,
    FEATURES,
    LABELLED_CTES,
    LABELS,
    PHYSICAL_FEATURES,
    SENSORS,
    STRESS_INPUTS,
    cleaned,
    render_per_column,
    filled,
    parsed,
    unpivot_sensors_sql,
    served,
)

_NON_NULL_SENSOR_COUNT = render_per_column("(@ IS NOT NULL)::INT", SENSORS, " + ")


def _z_score_sql(fit_relation: str) -> str:
    stddev_expr = "if(min(@) = max(@), 1, stddev_pop(@))"
    return f"(@ - (SELECT avg(@) FROM {fit_relation})) / (SELECT {stddev_expr} FROM {fit_relation})"


def _derived_features_sql(relation: str, fit_relation: str) -> str:
    return f"""(
    SELECT *, {PHYSICAL_FEATURES},
        coalesce(desgaste_da_ferramenta > (SELECT quantile_cont(desgaste_da_ferramenta, 0.75) FROM {fit_relation}),
            false)::INT AS desgaste_alto,
        ({render_per_column(_z_score_sql(fit_relation), STRESS_INPUTS, " + ")}) / 4 AS stress_operacional
    FROM {relation})"""


_PREPARED_CTES = f"""{LABELLED_CTES},
new_cleaned AS (SELECT *, {_NON_NULL_SENSOR_COUNT} AS measured FROM {cleaned("scoring_readings")}),
new_filled_overall AS (
    SELECT * REPLACE ({render_per_column("coalesce(@, (SELECT median(@) FROM filled)) AS @", SENSORS)}) FROM new_cleaned),
known_types AS (
    SELECT tipo, (row_number() OVER (ORDER BY tipo) - 1)::INT AS tipo_encoded,
        {render_per_column("median(@) AS median_@", SENSORS)}
    FROM cleaned WHERE tipo IS NOT NULL GROUP BY tipo),
new_filled AS (
    SELECT * REPLACE ({render_per_column("coalesce(@, median_@, (SELECT median(@) FROM filled)) AS @", SENSORS)})
    FROM new_cleaned JOIN known_types USING (tipo)),
training AS (
    SELECT id, {render_per_column("@", FEATURES)}, {render_per_column("@", LABELS)}
    FROM {_derived_features_sql("filled", "filled")} LEFT JOIN known_types USING (tipo)
    WHERE {render_per_column("@ IS NOT NULL", LABELS, " AND ")}),
scoring AS (SELECT id, {render_per_column("@", FEATURES)} FROM {_derived_features_sql("new_filled", "filled")})"""

NORMALIZE_LABELS = (
    f"WITH {LABELLED_CTES} SELECT id, {render_per_column('@', LABELS)} FROM normalized"
)

PARSE_SENSOR_VALUES = (
    f"SELECT id, {render_per_column('@', SENSORS)} FROM {parsed('labelled_readings')}"
)

CLEAN_SENSOR_VALUES = (
    f"SELECT id, {render_per_column('@', SENSORS)} FROM {cleaned('labelled_readings')}"
)

IMPUTE_BY_TYPE_MEDIAN = f"""
WITH counted AS (SELECT *, {_NON_NULL_SENSOR_COUNT} AS measured FROM {cleaned("labelled_readings")})
SELECT id, tipo, {render_per_column("@", SENSORS)}, {_NON_NULL_SENSOR_COUNT} - measured AS filled_cells FROM {filled("counted")}"""

IMPUTE_FROM_TRAINING = f"""
WITH {_PREPARED_CTES}
SELECT id, {render_per_column("@", SENSORS)}, {_NON_NULL_SENSOR_COUNT} - measured AS filled_cells FROM new_filled_overall"""

CLEAN_AND_DROP_SPARSE_ROWS = f"WITH {LABELLED_CTES} SELECT * FROM kept"

DERIVE_FEATURES = f"""
WITH batch AS {filled(cleaned("scoring_readings"))}
SELECT id, {render_per_column("@", DERIVED_FEATURES)} FROM {_derived_features_sql("batch", "batch")}"""

_MIN_MAX_TEMPLATE = "(@ - (SELECT min(@) FROM filled)) / (SELECT if(min(@) = max(@), 1, max(@) - min(@)) FROM filled)"

STRESS_MINMAX = f"""
WITH {_PREPARED_CTES}
SELECT source, id, ({render_per_column(_MIN_MAX_TEMPLATE, STRESS_INPUTS, " + ")}) / 4 AS stress_operacional
FROM (
    SELECT 'labelled' AS source, * FROM filled
    UNION ALL BY NAME SELECT 'scoring' AS source, * FROM new_filled_overall)"""

ENCODE_MACHINE_TYPE = f"""
WITH {_PREPARED_CTES}
SELECT id, tipo, tipo_encoded,
    CASE WHEN tipo IS NULL THEN 'missing' WHEN tipo_encoded IS NULL THEN 'unseen' ELSE 'known' END AS status
FROM scoring_readings LEFT JOIN known_types USING (tipo)"""

PREPARE_TRAINING_TABLE = f"WITH {_PREPARED_CTES} SELECT * FROM training"

DESCRIBE_DERIVED_FEATURES = f"""
WITH {_PREPARED_CTES}
SELECT sensor AS feature, {SUMMARY_STATS} FROM {unpivot_sensors_sql("training", DERIVED_FEATURES)} GROUP BY sensor"""

PREPARE_SCORING_TABLE = f"WITH {_PREPARED_CTES} SELECT * FROM scoring"

STANDARDIZE_FEATURES = f"""
WITH {_PREPARED_CTES}, complete AS (SELECT * FROM training WHERE {render_per_column("@ IS NOT NULL", FEATURES, " AND ")})
SELECT source, id, {render_per_column(_z_score_sql("complete") + " AS @", FEATURES)}
FROM (SELECT 'labelled' AS source, * FROM complete UNION ALL BY NAME SELECT 'scoring' AS source, * FROM scoring)"""

_FEATURE_GAP_TEMPLATE = """
    SELECT '@' AS feature, count(*) AS row_count, count(*) FILTER (gap > 0.000001) AS differing_rows,
        avg(gap) AS mean_gap, max(gap) AS max_gap
    FROM (SELECT abs(fitted.@ - fixed.@)::DOUBLE AS gap FROM fixed JOIN fitted USING (id))"""

TRAINING_SERVING_FEATURE_GAP = f"""
WITH {_PREPARED_CTES},
fitted AS (SELECT DISTINCT * FROM scoring),
fixed AS (SELECT * FROM {served(parsed("scoring_readings"))} WHERE {INVALID_FIELDS_EXPR} IS NULL)
{render_per_column(_FEATURE_GAP_TEMPLATE, ("desgaste_alto", "stress_operacional", "tipo_encoded"), " UNION ALL ")}"""
