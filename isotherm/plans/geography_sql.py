"""DuckDB SQL for the geospatial analyses. Distances use the haversine formula."""


def _parse_coordinates_sql(query: str) -> str:
    return f"""(
        SELECT *,
               TRY_CAST(latitude[:-2] AS DOUBLE) * if(latitude LIKE '%S', -1, 1) AS north,
               TRY_CAST(longitude[:-2] AS DOUBLE) * if(longitude LIKE '%W', -1, 1) AS east
        FROM ({query})
        WHERE regexp_full_match(latitude, '[0-9]+([.][0-9]+)?[NS]') AND abs(north) <= 90
          AND regexp_full_match(longitude, '[0-9]+([.][0-9]+)?[EW]') AND abs(east) <= 180
    )"""


def _distinct_sites_sql(table: str) -> str:
    return _parse_coordinates_sql(f"""
        SELECT DISTINCT city, country, latitude, longitude
        FROM {table} WHERE city IS NOT NULL AND country IS NOT NULL
    """)


_HAVERSINE_DISTANCE = """2 * 6371 * asin(least(1, sqrt(
    sin(radians(a.north - b.north) / 2) ** 2
    + cos(radians(a.north)) * cos(radians(b.north)) * sin(radians(a.east - b.east) / 2) ** 2)))"""

_READINGS = _parse_coordinates_sql(
    "SELECT DISTINCT * FROM city_temps WHERE dt IS NOT NULL AND average_temperature IS NOT NULL"
)

GRIDDED_LAND_TEMPERATURE = f"""
WITH cells AS (
    SELECT dt, least(floor(north / 5) * 5, 85) AS south_edge,
           if(east = 180, -180, floor(east / 5) * 5) AS west_edge,
           avg(average_temperature) AS temperature
    FROM {_READINGS} GROUP BY ALL
)
SELECT dt, count(*) AS cell_count,
       weighted_avg(temperature, cos(radians(south_edge + 2.5))) AS gridded_temp,
       any_value(land_average_temperature) AS global_temp
FROM cells LEFT JOIN globe_temps USING (dt) GROUP BY dt
"""

NEAREST_MAJOR_CITY = f"""
WITH pairs AS (
    SELECT a.city, a.country, a.latitude, a.longitude,
           b.city AS nearest_city, b.country AS nearest_country,
           CASE WHEN b.city IS NOT NULL THEN {_HAVERSINE_DISTANCE} END AS km
    FROM {_distinct_sites_sql("city_temps")} a LEFT JOIN {_distinct_sites_sql("major_city_temps")} b ON true
), ties AS (
    SELECT *, min(km) OVER (PARTITION BY city, country, latitude, longitude) AS distance_km
    FROM pairs QUALIFY km IS NULL OR km <= distance_km + 0.001
)
SELECT * EXCLUDE (km) FROM ties
QUALIFY row_number() OVER (
    PARTITION BY city, country, latitude, longitude ORDER BY nearest_city, nearest_country) = 1
"""

CITY_PROXIMITY_GROUPS = f"""
WITH RECURSIVE sites AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY latitude, longitude) AS id FROM {_distinct_sites_sql("city_temps")}
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM sites a JOIN sites b ON {_HAVERSINE_DISTANCE} <= 30
), reachable AS (
    SELECT id, id AS other FROM sites
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
), groups AS (
    SELECT id, min(other) AS leader, count(*) AS group_size FROM reachable GROUP BY id
)
SELECT s.city, s.country, s.latitude, s.longitude,
       l.latitude AS group_latitude, l.longitude AS group_longitude, group_size
FROM groups JOIN sites s USING (id) JOIN sites l ON l.id = leader
"""
