"""DuckDB SQL for the exploratory queries on the staging tables."""

NORTH_AMERICA_CITY_MEANS = """
SELECT city, country, avg(average_temperature) AS total_avg
FROM city_temps WHERE country IN ('United States', 'Mexico', 'Canada') GROUP BY ALL
"""

COUNTRY_COUNT = "SELECT count(DISTINCT country) AS num_countries FROM country_temps"

WARM_COUNTRY_MONTHS = """
SELECT dt, country, average_temperature FROM country_temps WHERE average_temperature > 15
"""

UNCERTAIN_MAJOR_CITY_MONTHS = """
SELECT dt, average_temperature_uncertainty, city
FROM major_city_temps WHERE average_temperature_uncertainty > 1
"""

US_STATE_UNCERTAINTY = """
SELECT avg(average_temperature_uncertainty) AS temperature_uncertainty, state, country
FROM state_temps WHERE country = 'United States' GROUP BY ALL
"""

US_STATES = "SELECT DISTINCT state FROM state_temps WHERE country = 'United States'"

GLOBE_SINCE_1830 = """
SELECT dt, land_average_temperature, land_and_ocean_average_temperature
FROM globe_temps WHERE year(dt) >= 1830
"""

FERTILITY_1972 = """
SELECT country_name, metric, yr_1972 FROM indicators WHERE metric_code = 'SP.DYN.TFRT.IN'
"""
