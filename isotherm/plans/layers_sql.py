"""DuckDB SQL for the layers and other inputs shared by multiple jobs.

Each ``*_sql`` module defines the expected output of the corresponding Spark jobs as unoptimized
reference queries: whole-table joins, all-pairs comparisons and one window per group. The tests
compare Spark results against them. The queries read each raw table through a view of the same name.
"""

from isotherm.metrics import MEASURE_CODES, TOPIC_CODES
from isotherm.schemas import GLOBE_TEXT_MEASURES

AFTER_CUTOFF = "dt > DATE '1755-09-01'"


def modeled(table: str) -> str:
    """Return a subquery for a modeled temperature table, without the major-city flag."""
    if table == "globe":
        casts = ", ".join(
            f"CAST({m} AS DECIMAL(38, 9)) AS {m}" for m in GLOBE_TEXT_MEASURES
        )
        return f"""(
            SELECT * REPLACE ({casts}) FROM globe_temps WHERE land_average_temperature IS NOT NULL
        )"""
    return (
        f"(SELECT DISTINCT * FROM {table}_temps WHERE average_temperature IS NOT NULL)"
    )


def curated(table: str) -> str:
    """Return a subquery for a curated temperature table, without the major-city flag."""
    if table != "city":
        return f"(SELECT * FROM {modeled(table)} WHERE {AFTER_CUTOFF})"
    return f"""(
        SELECT * FROM {modeled("city")} WHERE {AFTER_CUTOFF}
        QUALIFY row_number() OVER (
            PARTITION BY dt, city
            ORDER BY country NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
                     average_temperature, average_temperature_uncertainty NULLS FIRST) = 1
    )"""


def layer_table_sql(layer: str, table: str) -> str:
    """Return the table name or subquery for a temperature table in the given layer."""
    if layer == "staging":
        return f"{table}_temps"
    return modeled(table) if layer == "modeled" else curated(table)


def flag_major_cities_sql(city_table: str) -> str:
    """Return a subquery that adds the major-city flag to city rows."""
    return f"""(
        SELECT c.*,
               CASE WHEN EXISTS (FROM major_city_temps m WHERE m.dt = c.dt AND m.city = c.city)
                    THEN 1::BIGINT END AS major_city
        FROM {city_table} c
    )"""


def topic_rows_sql(topic: str, table: str = "indicators") -> str:
    """Return a subquery that filters indicator rows to one topic."""
    return f"(SELECT * FROM {table} WHERE metric_code IN {TOPIC_CODES[topic]})"


def cells(wide_table: str = "indicators") -> str:
    """Return a subquery that unpivots the year columns to one row per non-null value."""
    return f"""(
        SELECT make_date(substr(year_label, 4)::INTEGER, 1, 1) AS dt,
               country_name, country_code, metric, metric_code, statistic
        FROM (UNPIVOT {wide_table} ON COLUMNS('^yr_') INTO NAME year_label VALUE statistic)
    )"""


def yearly_measure_sql(measure: str) -> str:
    """Return a subquery that averages the given measure by country and year."""
    return f"""(
        SELECT country_name AS country, year(dt)::INTEGER AS yr, avg(statistic) AS {measure}
        FROM {cells()}
        WHERE metric_code = '{MEASURE_CODES[measure]}' AND country_name IS NOT NULL
        GROUP BY ALL
    )"""


def union_all(queries) -> str:
    """Combine queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(queries)


YEARLY_TEMPERATURES = f"""(
    SELECT country, year(dt)::INTEGER AS yr, avg(average_temperature) AS avg_temp,
           count(DISTINCT dt) AS month_count
    FROM {modeled("country")} GROUP BY ALL
)"""

SERIES_READINGS = """(
    SELECT * FROM city_temps
    WHERE city IS NOT NULL AND country IS NOT NULL
      AND dt IS NOT NULL AND average_temperature IS NOT NULL
)"""

MONTHLY_VALUES = f"""(
    SELECT city, country, dt, avg(average_temperature) AS temperature
    FROM {SERIES_READINGS} GROUP BY ALL
)"""
