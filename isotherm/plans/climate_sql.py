"""DuckDB SQL for the climate statistics."""

from isotherm.plans.layers_sql import MONTHLY_VALUES, SERIES_READINGS, curated

_COMPLETE_YEARS = f"""(
    SELECT city, country, year(dt)::INTEGER AS yr, avg(temperature) AS temperature
    FROM {MONTHLY_VALUES} GROUP BY ALL HAVING count(*) = 12
)"""

CITY_TEMPERATURE_ANOMALIES = f"""
SELECT *, avg(temperature) OVER (PARTITION BY city, country, month(dt)) AS normal_temp,
       temperature - normal_temp AS anomaly
FROM {MONTHLY_VALUES}
"""

CITY_WARMING_TRENDS = f"""
SELECT city, country, count(*) AS year_count, min(yr) AS first_year, max(yr) AS last_year,
       10 * covar_pop(temperature, yr) / var_pop(yr) AS degrees_per_decade
FROM {_COMPLETE_YEARS} GROUP BY city, country HAVING count(*) >= 10
"""

COUNTRY_MOVING_AVERAGE = """
WITH monthly AS (
    SELECT country, dt, avg(average_temperature) AS temperature
    FROM country_temps WHERE average_temperature IS NOT NULL GROUP BY ALL
)
SELECT m.country, m.dt, m.temperature, count(*) AS month_count, avg(w.temperature) AS moving_average
FROM monthly m
JOIN monthly w ON w.country = m.country AND w.dt BETWEEN m.dt - INTERVAL 119 MONTH AND m.dt
GROUP BY ALL
"""

CITY_HOT_SPELLS = f"""
WITH monthly AS (
    SELECT city, country, dt, month(dt) AS season, max(average_temperature) AS temperature
    FROM {SERIES_READINGS} GROUP BY ALL
), thresholds AS (
    SELECT city, country, season,
           list_sort(list(temperature))[(9 * count(*) + 9) // 10] AS threshold
    FROM monthly GROUP BY city, country, season
), hot AS (
    SELECT *, lag(dt) OVER (PARTITION BY city, country ORDER BY dt)
                  IS DISTINCT FROM (dt - INTERVAL 1 MONTH)::DATE AS opens
    FROM monthly JOIN thresholds USING (city, country, season) WHERE temperature > threshold
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city, country ORDER BY dt) AS spell
    FROM hot
)
SELECT city, country, min(dt) AS spell_start, max(dt) AS spell_end,
       count(*)::INTEGER AS month_count, max(temperature) AS peak_temp
FROM numbered GROUP BY city, country, spell HAVING count(*) >= 2
"""

_ITERATION_CTES = ",".join(f"""
    levels_{n} AS MATERIALIZED (
        SELECT country, yr, count(*) AS series_count, avg(temperature - shift) AS level
        FROM yearly JOIN shifts_{n - 1} USING (city, country) GROUP BY ALL
    ), shifts_{n} AS MATERIALIZED (
        SELECT city, country, avg(temperature - level) AS shift
        FROM yearly JOIN levels_{n} USING (country, yr) GROUP BY ALL
    )""" for n in range(1, 11))

COMBINE_CITY_SERIES = f"""
WITH yearly AS MATERIALIZED {_COMPLETE_YEARS},
shifts_0 AS (SELECT DISTINCT city, country, 0 AS shift FROM yearly),
{_ITERATION_CTES}
SELECT country, yr, levels_1.series_count, levels_1.level AS plain_temp,
       levels_10.level AS combined_temp
FROM levels_1 JOIN levels_10 USING (country, yr)
"""

TEMPERATURE_ROLLUP = f"""
SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'world' END
           AS grain,
       country, city, decade_start, count(*) AS reading_count,
       favg(average_temperature) AS mean_temp,
       min(average_temperature) AS min_temp, max(average_temperature) AS max_temp
FROM (SELECT *, (year(dt) // 10 * 10)::INTEGER AS decade_start FROM {curated("city")})
GROUP BY decade_start, ROLLUP (country, city)
"""
