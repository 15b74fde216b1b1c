"""DuckDB SQL for the comparisons. Unlike the jobs, it forms every pair before summarizing."""

from isotherm.plans.layers_sql import modeled

STATE_VS_COUNTRY = f"""
SELECT dt, state, s.average_temperature AS state_temp, n.average_temperature AS country_temp
FROM {modeled("state")} s JOIN {modeled("country")} n USING (dt, country)
"""

PRECISE_CITIES = f"""
SELECT city, n.country,
       c.average_temperature_uncertainty AS city_temp_uncertainty,
       n.average_temperature_uncertainty AS country_temp_uncertainty
FROM {modeled("city")} c LEFT JOIN {modeled("country")} n ON n.dt = c.dt AND n.country = c.country
WHERE c.average_temperature_uncertainty < 1
"""

CITY_VS_COUNTRY_UNCERTAINTY = f"""
SELECT dt, city, country,
       c.average_temperature_uncertainty AS city_temp_uncertainty,
       n.average_temperature_uncertainty AS country_temp_uncertainty
FROM {modeled("city")} c JOIN {modeled("country")} n USING (dt, country)
"""

COUNTRY_VS_GLOBE_MAX = f"""
SELECT dt, country, average_temperature AS country_temp, land_max_temperature
FROM {modeled("country")} JOIN {modeled("globe")} USING (dt)
"""

RAW_COUNTRY_VS_GLOBE_MAX = """
SELECT dt, country, average_temperature AS country_temp, land_max_temperature
FROM country_temps JOIN globe_temps USING (dt) WHERE country_temp IS NOT NULL
"""

STATE_VS_GLOBE = f"""
SELECT dt, state, average_temperature AS state_temp, land_average_temperature AS global_temp
FROM {modeled("state")} JOIN {modeled("globe")} USING (dt)
"""

RAW_STATE_VS_GLOBE = """
SELECT dt, state, average_temperature AS state_temp, land_average_temperature AS global_temp
FROM state_temps JOIN globe_temps USING (dt) WHERE state_temp IS NOT NULL
"""

STATE_GLOBE_MAX = f"""
SELECT dt, state, max(state_temp) AS state_temp, max(global_temp) AS global_temp
FROM ({STATE_VS_GLOBE}) GROUP BY dt, state
"""

STATE_COUNTRY_MEANS = f"""
SELECT dt, state, avg(state_temp) AS avg_state_temp, avg(country_temp) AS avg_country_temp
FROM ({STATE_VS_COUNTRY}) GROUP BY dt, state
"""

STATE_VS_ALL_COUNTRIES = """
SELECT dt, state, s.average_temperature AS state_temp, count(*) AS pair_count,
       avg(n.average_temperature) AS mean_country_temp,
       sum((n.average_temperature < s.average_temperature)::INTEGER)::BIGINT AS colder_count
FROM (SELECT *, row_number() OVER () AS id FROM state_temps) s JOIN country_temps n USING (dt)
WHERE n.average_temperature IS NOT NULL
GROUP BY id, dt, state, s.average_temperature
"""

PRECISE_CITIES_VS_COUNTRY_HISTORY = """
SELECT city, n.country, count(*) AS pair_count,
       favg(c.average_temperature_uncertainty) AS city_temp_uncertainty,
       favg(n.average_temperature_uncertainty) AS country_temp_uncertainty
FROM city_temps c LEFT JOIN country_temps n ON n.country = c.country
WHERE c.average_temperature_uncertainty < 1
GROUP BY city, n.country
"""
