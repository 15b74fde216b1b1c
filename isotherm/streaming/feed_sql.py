"""DuckDB SQL for the expected output of the feed streams once all input is processed."""

from isotherm.plans.revisions_sql import LATEST_DELIVERIES

STREAM_CURATE_CITY = (
    f"SELECT * FROM {LATEST_DELIVERIES} WHERE average_temperature IS NOT NULL"
)

STREAM_COUNTRY_MONTH_STATS = """
WITH winners AS (
    SELECT * FROM city_feed WHERE dt IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dt, city, country ORDER BY sent_at DESC, delivery_id DESC) = 1
)
SELECT country, dt, count(*) AS city_count, avg(average_temperature) AS mean_temp,
       min(average_temperature) AS min_temp, max(average_temperature) AS max_temp
FROM winners WHERE average_temperature IS NOT NULL GROUP BY country, dt
"""

STREAM_RECORD_ALERTS = """
WITH compared AS (
    SELECT delivery_id, f.dt, f.city, f.country, f.average_temperature,
           min(a.average_temperature) AS low, max(a.average_temperature) AS high
    FROM city_feed f
    JOIN city_temps a ON a.city = f.city AND a.country = f.country AND month(a.dt) = month(f.dt)
    GROUP BY ALL
)
SELECT * EXCLUDE (low, high), if(average_temperature > high, 'high', 'low') AS record_kind,
       if(average_temperature > high, high, low) AS record_temp
FROM compared WHERE average_temperature NOT BETWEEN low AND high
"""

STREAM_FEED_LATENESS = """
SELECT country, sent_day, count(*) AS delivery_count,
       count(*) FILTER (date_diff('month', dt, sent_day) >= 2) AS late_count,
       count(*) FILTER (average_temperature IS NULL) AS withdrawn_count,
       count(*) FILTER (dt IS NULL OR city IS NULL) AS keyless_count
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_day FROM city_feed)
GROUP BY country, sent_day
"""
