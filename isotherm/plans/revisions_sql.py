"""DuckDB SQL for the upsert and revision history jobs."""

from isotherm.plans.layers_sql import AFTER_CUTOFF, cells, curated, topic_rows_sql

LATEST_DELIVERIES = f"""(
    SELECT * FROM city_feed WHERE city IS NOT NULL AND {AFTER_CUTOFF}
    QUALIFY row_number() OVER (PARTITION BY dt, city ORDER BY sent_at DESC, delivery_id DESC) = 1
)"""

_CELL_KEY = "country_name, metric_code, dt"
_CELL_KEY_NOT_NULL = (
    "country_name IS NOT NULL AND metric_code IS NOT NULL AND dt IS NOT NULL"
)


def revised_topic_sql(topic: str) -> str:
    """Return a subquery for a long-format topic table with the latest revision per cell applied."""
    return f"""(
        WITH winners AS (
            SELECT * FROM {topic_rows_sql(topic, "indicator_revisions")} WHERE {_CELL_KEY_NOT_NULL}
            QUALIFY row_number() OVER (
                PARTITION BY {_CELL_KEY} ORDER BY released_at DESC, revision_id DESC) = 1
        )
        SELECT * FROM {cells(topic_rows_sql(topic))} ANTI JOIN winners USING ({_CELL_KEY})
        UNION ALL BY NAME
        SELECT * FROM winners WHERE statistic IS NOT NULL
    )"""


UPSERT_CITY_READINGS = f"""
WITH winners AS {LATEST_DELIVERIES}
SELECT *, NULL::BIGINT AS delivery_id FROM {curated("city")} ANTI JOIN winners USING (dt, city)
UNION ALL BY NAME
SELECT * EXCLUDE (sent_at) FROM winners WHERE average_temperature IS NOT NULL
"""

UPSERT_INDICATOR_REVISIONS = f"""
WITH published AS (
    SELECT {_CELL_KEY}, max(statistic) AS statistic FROM {cells()} WHERE {_CELL_KEY_NOT_NULL} GROUP BY ALL
), winners AS (
    SELECT {_CELL_KEY}, statistic, revision_id FROM indicator_revisions WHERE {_CELL_KEY_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY {_CELL_KEY} ORDER BY released_at DESC, revision_id DESC) = 1
)
SELECT *, NULL::BIGINT AS revision_id FROM published ANTI JOIN winners USING ({_CELL_KEY})
UNION ALL
SELECT * FROM winners WHERE statistic IS NOT NULL
"""

INDICATOR_VALUE_HISTORY = f"""
WITH counted AS (
    SELECT * FROM indicator_revisions WHERE {_CELL_KEY_NOT_NULL}
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY {_CELL_KEY}, released_at)
), openings AS (
    SELECT * FROM counted
    WINDOW timeline AS (PARTITION BY {_CELL_KEY} ORDER BY released_at)
    QUALIFY row_number() OVER timeline = 1
         OR statistic IS DISTINCT FROM lag(statistic) OVER timeline
)
SELECT {_CELL_KEY}, statistic, released_at AS valid_from,
       lead(released_at) OVER (PARTITION BY {_CELL_KEY} ORDER BY released_at) AS valid_to
FROM openings
"""

INDICATOR_VALUES_AS_OF = f"""
WITH versions AS (
    SELECT {_CELL_KEY}, statistic FROM {cells()}
    UNION ALL BY NAME
    SELECT {_CELL_KEY}, statistic, released_at, revision_id
    FROM indicator_revisions WHERE released_at < TIMESTAMPTZ '2018-01-01 00:00:00+00'
)
SELECT * FROM versions WHERE {_CELL_KEY_NOT_NULL}
QUALIFY statistic IS NOT NULL AND row_number() OVER (
    PARTITION BY {_CELL_KEY}
    ORDER BY released_at DESC NULLS LAST, revision_id DESC, statistic DESC) = 1
"""
