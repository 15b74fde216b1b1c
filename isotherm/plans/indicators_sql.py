"""DuckDB SQL for the indicator analyses."""

from isotherm.plans.layers_sql import YEARLY_TEMPERATURES, cells, yearly_measure_sql

_SERIES_VALUES = f"""(
    SELECT country_name, metric_code, year(dt)::INTEGER AS yr, avg(statistic) AS statistic
    FROM {cells()} WHERE country_name IS NOT NULL AND metric_code IS NOT NULL GROUP BY ALL
)"""


def _measures_with_temperature_sql(measure_a: str, measure_b: str) -> str:
    return f"""
        SELECT country, yr, {measure_a}, {measure_b}, avg_temp
        FROM {yearly_measure_sql(measure_a)}
        JOIN {yearly_measure_sql(measure_b)} USING (country, yr)
        JOIN {YEARLY_TEMPERATURES} USING (country, yr)
    """


INDICATOR_YEAR_RECORDS = """
SELECT country_name, country_code, metric, metric_code,
       [{'dt': make_date(1959 + n, 1, 1), 'statistic': years[n]}
        FOR n IN range(1, 57) IF years[n] IS NOT NULL] AS records,
       len(records)::INTEGER AS record_count
FROM (SELECT *, list_value(*COLUMNS('^yr_')) AS years FROM indicators)
"""

UNPIVOT_YEARS = f"SELECT * FROM {cells()}"

FILL_INDICATOR_GAPS = f"""
WITH known AS {_SERIES_VALUES},
years AS (
    SELECT country_name, metric_code, unnest(range(min(yr), max(yr) + 1))::INTEGER AS yr
    FROM known GROUP BY country_name, metric_code
)
SELECT y.country_name, y.metric_code, y.yr,
       CASE WHEN a.yr = b.yr THEN a.statistic
            ELSE a.statistic + (b.statistic - a.statistic) * (y.yr - a.yr) / (b.yr - a.yr)
       END AS statistic,
       a.yr <> b.yr AS is_filled
FROM years y
ASOF JOIN known a
    ON a.country_name = y.country_name AND a.metric_code = y.metric_code AND y.yr >= a.yr
ASOF JOIN known b
    ON b.country_name = y.country_name AND b.metric_code = y.metric_code AND y.yr <= b.yr
"""

LIFE_EXPECTANCY_VS_MALNUTRITION = _measures_with_temperature_sql(
    "life_expectancy", "malnutrition"
)
URBAN_GROWTH_VS_MORTALITY = _measures_with_temperature_sql("urban_growth", "death_rate")

POPULATION_GROWTH_VS_GLOBE = f"""
SELECT year(i.dt)::INTEGER AS yr, favg(statistic) AS avg_growth,
       favg(land_average_temperature) AS avg_land_temp
FROM {cells()} i JOIN globe_temps g ON year(g.dt) = year(i.dt)
WHERE metric_code = 'SP.POP.GROW' AND land_average_temperature IS NOT NULL
GROUP BY ALL
"""

POPULATION_WEIGHTED_TEMPERATURE = f"""
SELECT yr, count(*) AS country_count, sum(p.population) AS population,
       sum(p.population * avg_temp) / sum(p.population) AS weighted_temp,
       avg(avg_temp) AS unweighted_temp
FROM {yearly_measure_sql("population")} p JOIN {YEARLY_TEMPERATURES} USING (country, yr)
WHERE p.population > 0 GROUP BY yr
"""

COUNTRY_YEAR_PANEL = f"""
SELECT country, yr, population, life_expectancy, death_rate, fertility, urban_share,
       health_spending, avg_temp
FROM {yearly_measure_sql("population")}
FULL JOIN {yearly_measure_sql("life_expectancy")} USING (country, yr)
FULL JOIN {yearly_measure_sql("death_rate")} USING (country, yr)
FULL JOIN {yearly_measure_sql("fertility")} USING (country, yr)
FULL JOIN {yearly_measure_sql("urban_share")} USING (country, yr)
FULL JOIN {yearly_measure_sql("health_spending")} USING (country, yr)
LEFT JOIN {YEARLY_TEMPERATURES} USING (country, yr)
"""

INDICATOR_TEMPERATURE_CORRELATION = f"""
SELECT country, metric_code, count(*) AS year_count,
       CASE WHEN least(max(statistic) - min(statistic), max(avg_temp) - min(avg_temp)) >= 1e-9
            THEN corr(statistic, avg_temp) END AS correlation
FROM {_SERIES_VALUES} v JOIN {YEARLY_TEMPERATURES} t ON country = country_name AND t.yr = v.yr
WHERE month_count = 12
GROUP BY country, metric_code HAVING count(*) >= 10
"""

INDICATOR_PAIR_CORRELATION = f"""
WITH pairs AS (
    SELECT country_name AS country, a.metric_code AS metric_code_a, b.metric_code AS metric_code_b,
           a.statistic AS x, b.statistic AS y
    FROM {_SERIES_VALUES} a JOIN {_SERIES_VALUES} b USING (country_name, yr)
    WHERE a.metric_code < b.metric_code
)
SELECT country, metric_code_a, metric_code_b, count(*) AS year_count,
       CASE WHEN max(x) - min(x) > 1e-9 * max(abs(x)) AND max(y) - min(y) > 1e-9 * max(abs(y))
            THEN corr(x, y) END AS correlation
FROM pairs GROUP BY country, metric_code_a, metric_code_b HAVING count(*) >= 10
"""
