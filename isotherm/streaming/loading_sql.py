"""DuckDB SQL for the expected output of the loading streams once all input is processed."""

from isotherm.metrics import TOPIC_CODES
from isotherm.plans.ingest_sql import validated_lines_sql
from isotherm.plans.layers_sql import topic_rows_sql, union_all
from isotherm.schemas import CITY_SCHEMA

STREAM_LOAD_CITY_CSV = f"""
SELECT file_name, count(line_id) FILTER (reason IS NULL) AS loaded_count,
       count(reason) AS rejected_count,
       max(TRY_CAST(fields[1] AS DATE)) FILTER (reason IS NULL) AS last_dt
FROM (SELECT DISTINCT file_name FROM city_csv_lines)
LEFT JOIN {validated_lines_sql("city_csv_lines", CITY_SCHEMA)} USING (file_name)
GROUP BY file_name
"""

STREAM_INDICATOR_TOPICS = union_all(
    f"SELECT '{topic}' AS topic, * FROM {topic_rows_sql(topic, 'indicator_revisions')}"
    for topic in TOPIC_CODES
)
