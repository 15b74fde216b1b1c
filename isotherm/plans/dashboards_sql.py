"""DuckDB SQL for the dashboard queries and view row counts."""

from isotherm.plans.layers_sql import cells, curated, topic_rows_sql, modeled, union_all
from isotherm.plans.revisions_sql import UPSERT_CITY_READINGS, revised_topic_sql

# (topic, metric column, filter condition) for each view comparing an indicator with temperature.
_INDICATOR_VIEWS = {
    "v_male_survival_to_65_percentage": (
        "health",
        "male_survival_to_65_percent",
        "metric = 'Survival to age 65, male (% of cohort)'",
    ),
    "v_crude_death_rate": (
        "life",
        "crude_death_rate",
        "metric = 'Death rate, crude (per 1,000 people)'",
    ),
    "v_population_and_temp_india": (
        "population",
        "total_population",
        "metric = 'Population, total' AND country = 'India'",
    ),
}


def _indicator_temperature_sql(view: str, revised: bool = False) -> str:
    topic, column, condition = _INDICATOR_VIEWS[view]
    indicators_sql = (
        revised_topic_sql(topic) if revised else cells(topic_rows_sql(topic))
    )
    return f"""
        SELECT country, i.dt, favg(statistic) AS {column}, favg(average_temperature) AS avg_temp
        FROM {indicators_sql} i JOIN {curated("country")} ON country = country_name
        WHERE {condition} GROUP BY ALL
    """


def _major_cities_sql(city_sql: str) -> str:
    return f"""
        SELECT city, dt, average_temperature AS avg_temp,
               average_temperature_uncertainty AS avg_temp_uncertainty
        FROM {city_sql} SEMI JOIN major_city_temps USING (dt, city)
    """


def _view_diff_sql(view: str, before_sql: str, after_sql: str) -> str:
    return f"""
        SELECT '{view}' AS view_name, place, dt, old_value, new_value
        FROM ({before_sql}) a(place, dt, old_value)
        FULL JOIN ({after_sql}) b(place, dt, new_value) USING (place, dt)
        WHERE old_value IS NULL OR new_value IS NULL
           OR abs(new_value - old_value) > 1e-9 * greatest(1, abs(old_value))
    """


GLOBE_EXTREMES = f"""
SELECT dt, land_average_temperature AS land_temp,
       land_max_temperature AS land_max_temp, land_min_temperature AS land_min_temp
FROM {modeled("globe")} WHERE land_max_temp IS NOT NULL AND land_min_temp IS NOT NULL
"""

MAJOR_CITY_MEANS = _major_cities_sql(curated("city"))

MORE_UNCERTAIN_THAN_TEXAS = f"""
WITH uncertain AS (
    SELECT * FROM {modeled("state")}
    QUALIFY average_temperature_uncertainty
        > max(average_temperature_uncertainty) FILTER (state = 'Texas') OVER ()
)
SELECT dt, state, max(average_temperature) AS state_temp, land_average_temperature AS global_temp
FROM uncertain JOIN {modeled("globe")} USING (dt) GROUP BY ALL
"""

MALE_SURVIVAL_VS_TEMP = _indicator_temperature_sql("v_male_survival_to_65_percentage")
DEATH_RATE_VS_TEMP = _indicator_temperature_sql("v_crude_death_rate")
INDIA_POPULATION_VS_TEMP = _indicator_temperature_sql("v_population_and_temp_india")

_CORRECTED_MAJOR_CITIES = _major_cities_sql(f"({UPSERT_CITY_READINGS})")

REFRESH_DASHBOARDS = union_all(
    [
        _view_diff_sql(
            "v_major_city_temperature", MAJOR_CITY_MEANS, _CORRECTED_MAJOR_CITIES
        )
    ]
    + [
        _view_diff_sql(
            v, _indicator_temperature_sql(v), _indicator_temperature_sql(v, True)
        )
        for v in _INDICATOR_VIEWS
    ]
)

PUBLISH_VIEWS = union_all(
    f"SELECT '{view}' AS view_name, count(*) AS row_count FROM ({query})"
    for view, query in {
        "v_global_land_temperature_variations": GLOBE_EXTREMES,
        "v_major_city_temperature": MAJOR_CITY_MEANS,
        "v_higher_uncertainty_than_texas": MORE_UNCERTAIN_THAN_TEXAS,
        "v_male_survival_to_65_percentage": MALE_SURVIVAL_VS_TEMP,
        "v_crude_death_rate": DEATH_RATE_VS_TEMP,
        "v_population_and_temp_india": INDIA_POPULATION_VS_TEMP,
    }.items()
)
