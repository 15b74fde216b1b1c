"""DuckDB SQL for the temperature extremes reports."""

from isotherm.plans.layers_sql import curated, modeled


def _hottest_readings_sql(city_table: str, country_table: str) -> str:
    return f"""
        SELECT city, c.average_temperature AS city_temp, n.average_temperature AS country_temp,
               country, dt
        FROM {city_table} c JOIN {country_table} n USING (dt, country)
        WHERE country_temp IS NOT NULL
        ORDER BY city_temp DESC NULLS LAST, city NULLS FIRST, country_temp, country, dt
        LIMIT 12
    """


HOTTEST_MAJOR_CITIES = _hottest_readings_sql("major_city_temps", "country_temps")
HOTTEST_CITIES = _hottest_readings_sql(modeled("city"), modeled("country"))

COLDEST_MAJOR_CITIES = """
SELECT city, m.average_temperature AS major_city_temp, c.average_temperature AS city_temp, dt
FROM major_city_temps m JOIN city_temps c USING (dt, city)
WHERE major_city_temp IS NOT NULL
ORDER BY major_city_temp, city, city_temp NULLS FIRST, dt
LIMIT 12
"""

COLDEST_CITY_MONTHS = f"""
SELECT city, c.average_temperature AS city_temp, avg(n.average_temperature) AS country_temp,
       country, dt
FROM {curated("city")} c JOIN {curated("country")} n USING (dt, country)
GROUP BY ALL
ORDER BY city_temp, dt, city NULLS FIRST
LIMIT 12
"""

STATE_MAX_SINCE_2000 = """
SELECT dt, state, country, max(average_temperature) AS max_temp,
       max(average_temperature_uncertainty) AS max_temp_uncertainty
FROM state_temps WHERE average_temperature IS NOT NULL AND year(dt) >= 2000 GROUP BY ALL
"""

ABOVE_US_MEAN = f"""
SELECT dt, average_temperature FROM {curated("state")}
QUALIFY average_temperature > avg(average_temperature) FILTER (country = 'United States') OVER ()
"""

HOTTER_THAN_INDIA_MAX = f"""
SELECT city, average_temperature, longitude, latitude
FROM {curated("city")}
WHERE average_temperature > (
    SELECT max(average_temperature) FROM {curated("country")} WHERE country = 'India')
"""

LEAST_UNCERTAIN_CITIES = f"""
WITH best AS (
    SELECT * FROM {curated("city")}
    QUALIFY average_temperature_uncertainty = min(average_temperature_uncertainty) OVER ()
)
SELECT city, n.country,
       best.average_temperature_uncertainty AS city_temp_uncertainty,
       n.average_temperature_uncertainty AS country_temp_uncertainty
FROM best LEFT JOIN {curated("country")} n ON n.country = best.country
"""
