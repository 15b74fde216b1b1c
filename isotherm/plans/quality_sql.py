"""DuckDB SQL for the data quality jobs."""

from isotherm.plans.layers_sql import (
    AFTER_CUTOFF,
    MONTHLY_VALUES,
    SERIES_READINGS,
    modeled,
    union_all,
)

CITY_DUPLICATE_GROUPS = f"""
SELECT dt, city, count(*) AS record_count, count(DISTINCT country) AS country_count,
       list(struct_pack(country, latitude, longitude,
                        average_temperature, average_temperature_uncertainty)
            ORDER BY country NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
                     average_temperature, average_temperature_uncertainty NULLS FIRST) AS records
FROM {modeled("city")} WHERE {AFTER_CUTOFF}
GROUP BY dt, city HAVING count(*) > 1
"""

DROP_ORPHAN_READINGS = union_all(f"""
    SELECT '{table}' AS table_name, {table} AS place, country, dt,
           average_temperature, average_temperature_uncertainty
    FROM {modeled(table)} WHERE dt IN (SELECT dt FROM {modeled("globe")})
    """ for table in ("city", "country", "state"))

ORPHAN_READINGS = union_all(f"""
    SELECT '{table}' AS table_name, {table} AS place, country, t.dt,
           average_temperature, average_temperature_uncertainty
    FROM {modeled(table)} t LEFT JOIN {modeled("globe")} g ON g.dt = t.dt WHERE g.dt IS NULL
    """ for table in ("city", "country", "state"))

CITY_SERIES_GAPS = f"""
SELECT city, country, (dt + INTERVAL 1 MONTH)::DATE AS gap_start,
       (next_dt - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', dt, next_dt) - 1)::INTEGER AS month_count
FROM (
    SELECT *, lead(dt) OVER (PARTITION BY city, country ORDER BY dt) AS next_dt
    FROM {MONTHLY_VALUES}
)
WHERE month_count > 0
"""

CLIP_OUTLIER_READINGS = f"""
WITH RECURSIVE judged AS (
    SELECT DISTINCT city, country, dt, average_temperature, 0 AS round_no, false AS removed
    FROM {SERIES_READINGS}
    UNION ALL
    SELECT city, country, dt, average_temperature, round_no + 1,
           abs(average_temperature - mean) > 3 * spread + 1e-9 AS far
    FROM (
        SELECT *, avg(average_temperature) OVER season AS mean,
               stddev_pop(average_temperature) OVER season AS spread
        FROM judged WHERE NOT removed
        WINDOW season AS (PARTITION BY city, country, month(dt))
    )
    QUALIFY bool_or(far) OVER (PARTITION BY city, country, month(dt))
)
SELECT * EXCLUDE (removed) FROM judged WHERE removed
"""

REPAIR_CITY_READINGS = f"""
WITH seasons AS (
    SELECT city, country, month(dt) AS season, median(temperature) AS middle,
           greatest(quantile_cont(temperature, 0.75) - quantile_cont(temperature, 0.25), 1) AS iqr
    FROM {MONTHLY_VALUES} GROUP BY city, country, season HAVING count(*) >= 8
), readings AS (
    SELECT DISTINCT city, country, dt, month(dt) AS season, average_temperature FROM city_temps
), explained AS (
    SELECT *, 'fahrenheit' AS fault, (average_temperature - 32) / 1.8 AS repaired_temp FROM readings
    UNION ALL
    SELECT *, 'sign', -average_temperature FROM readings
)
SELECT city, country, dt, average_temperature, fault, repaired_temp
FROM explained JOIN seasons USING (city, country, season)
WHERE abs(average_temperature - middle) / iqr > 5 AND abs(repaired_temp - middle) / iqr <= 2.5
QUALIFY row_number() OVER (
    PARTITION BY city, country, dt, average_temperature
    ORDER BY abs(repaired_temp - middle), fault) = 1
UNION ALL
SELECT DISTINCT city, country, dt, average_temperature, 'unexamined', NULL
FROM (SELECT *, month(dt) AS season FROM {SERIES_READINGS})
ANTI JOIN seasons USING (city, country, season)
"""

CITY_NAME_VARIANTS = """
SELECT city, country, count(*) AS row_count,
       first(city) OVER spellings AS usual_city, first(country) OVER spellings AS usual_country
FROM city_temps WHERE city IS NOT NULL AND country IS NOT NULL GROUP BY city, country
WINDOW spellings AS (
    PARTITION BY trim(lower(strip_accents(city)), ' '), trim(lower(strip_accents(country)), ' ')
    ORDER BY count(*) DESC, city, country)
QUALIFY city <> usual_city OR country <> usual_country
"""

# DuckDB measures edit distance in bytes, so each pair's characters are first mapped to ASCII.
MATCH_COUNTRY_NAMES = """
WITH known AS (
    SELECT DISTINCT country, trim(lower(strip_accents(country)), ' ') AS plain
    FROM country_temps WHERE country IS NOT NULL
), unknown AS (
    SELECT DISTINCT country_name, trim(lower(strip_accents(country_name)), ' ') AS plain
    FROM indicators
    WHERE country_name IS NOT NULL AND country_name NOT IN (SELECT country FROM known)
), pairs AS (
    SELECT country_name, country,
           array_to_string(list_distinct(string_split(u.plain || k.plain, '')), '') AS alphabet,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS codes,
           levenshtein(translate(u.plain, alphabet, codes), translate(k.plain, alphabet, codes))
               AS distance
    FROM unknown u JOIN known k ON abs(length(u.plain) - length(k.plain)) <= 2
), nearest AS (
    SELECT * FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY distance, country) = 1
)
SELECT country_name, country AS matched_country, distance::INTEGER AS edit_distance
FROM unknown LEFT JOIN nearest USING (country_name)
"""
