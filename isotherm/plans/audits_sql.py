"""DuckDB SQL for the audits."""

from isotherm.metrics import TOPIC_CODES
from isotherm.plans.layers_sql import (
    cells,
    curated,
    topic_rows_sql,
    layer_table_sql,
    union_all,
)
from isotherm.schemas import RAW_SCHEMAS

_PLACE_TABLES = ("city", "country", "state")


def _primary_key_check_sql(layer: str, table: str) -> str:
    key = "dt" if table == "globe" else f"dt, {table}"
    return f"""
        SELECT '{layer}' AS layer, '{table}' AS table_name,
               coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS key_count,
               count(*) FILTER (n > 1) AS repeated_keys, row_count = key_count AS key_holds
        FROM (SELECT count(*) AS n FROM {layer_table_sql(layer, table)} GROUP BY {key})
    """


def _foreign_key_check_sql(layer: str, table: str, column: str) -> str:
    parent_layer = "staging" if layer == "staging" else "modeled"
    parent_sql = layer_table_sql(parent_layer, "globe" if column == "dt" else "country")
    return f"""
        SELECT '{layer}' AS layer, '{table}' AS table_name, '{column}' AS column_name,
               count(*) AS row_count,
               count(*) FILTER (NOT EXISTS (FROM {parent_sql} p WHERE p.{column} = c.{column}))
                   AS unmatched_count
        FROM {layer_table_sql(layer, table)} c
    """


def _topic_check_sql(layer: str, topic: str) -> str:
    def topic_table_sql(name: str) -> str:
        return (
            topic_rows_sql(name) if layer == "modeled" else cells(topic_rows_sql(name))
        )

    key = "country_name, metric_code" + (", dt" if layer == "curated" else "")
    is_orphan = f"NOT EXISTS (FROM {topic_table_sql('population')} p WHERE p.country_name = c.country_name)"
    unmatched_count_sql = (
        "NULL::BIGINT" if topic == "population" else f"count(*) FILTER ({is_orphan})"
    )
    return f"""
        SELECT '{layer}' AS layer, '{topic}' AS topic, count(*) AS row_count,
               count(DISTINCT ({key})) AS key_count, {unmatched_count_sql} AS unmatched_count
        FROM {topic_table_sql(topic)} c
    """


AUDIT_TEMPERATURE_KEYS = union_all(
    [_primary_key_check_sql("modeled", table) for table in (*_PLACE_TABLES, "globe")]
    + [_primary_key_check_sql("curated", table) for table in _PLACE_TABLES]
)

AUDIT_TEMPERATURE_REFERENCES = union_all(
    [
        _foreign_key_check_sql("staging", table, "dt")
        for table in (*_PLACE_TABLES, "major_city")
    ]
    + [
        _foreign_key_check_sql(layer, table, column)
        for layer in ("modeled", "curated")
        for table in _PLACE_TABLES
        for column in ("dt", "country")
        if table != column
    ]
)

AUDIT_INDICATOR_KEYS = union_all(
    _topic_check_sql(layer, topic)
    for layer in ("modeled", "curated")
    for topic in TOPIC_CODES
)

AUDIT_SHARED_COUNTRIES = f"""
WITH t AS (SELECT country, count(*) AS n FROM {curated("country")} GROUP BY ALL),
i AS (SELECT DISTINCT country_name AS country, true AS listed FROM indicators),
c AS (SELECT country_name AS country, count(*) AS n FROM {cells()} GROUP BY ALL)
SELECT country, coalesce(t.n, 0) AS temperature_rows, coalesce(c.n, 0) AS indicator_cells,
       CASE WHEN t.n IS NULL THEN 'indicators_only'
            WHEN listed THEN 'both' ELSE 'temperatures_only' END AS status
FROM t FULL JOIN i USING (country) LEFT JOIN c USING (country)
WHERE country IS NOT NULL
"""

RECONCILE_MAJOR_CITIES = """
WITH everywhere AS (SELECT dt, city, count(*) AS n FROM city_temps GROUP BY ALL),
major AS (
    SELECT dt, city, count(*) AS n,
           bool_and(EXISTS (
               FROM city_temps c
               WHERE c.dt = m.dt AND c.city = m.city
                 AND c.average_temperature IS NOT DISTINCT FROM m.average_temperature)) AS confirmed
    FROM major_city_temps m GROUP BY dt, city
)
SELECT dt, city, coalesce(everywhere.n, 0) AS city_rows, coalesce(major.n, 0) AS major_rows,
       CASE WHEN major.n IS NULL THEN 'city_only' WHEN everywhere.n IS NULL THEN 'major_only'
            WHEN confirmed THEN 'agree' ELSE 'differ' END AS status
FROM everywhere FULL JOIN major USING (dt, city)
WHERE dt IS NOT NULL AND city IS NOT NULL
"""

PROFILE_STAGING_COLUMNS = union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(DISTINCT {column}) AS distinct_count,
           count(*) FILTER ({column} IS NULL) AS null_count, distinct_count = row_count AS is_key
    FROM {table}
    """
    for table, schema in RAW_SCHEMAS.items()
    if table.endswith("_temps")
    for column in schema.names
)
