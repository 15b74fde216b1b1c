"""DuckDB SQL for the audit findings of the indicator build."""

from isotherm.metrics import TOPIC_CODES
from isotherm.plans.layers_sql import cells, curated, topic_rows_sql, union_all


def _failed_check_queries(layer: str, topic: str) -> list[str]:
    topic_sql = topic_rows_sql(topic)
    population_sql = topic_rows_sql("population")
    key = "country_name, metric_code"
    if layer == "curated":
        topic_sql = cells(topic_sql)
        population_sql = cells(population_sql)
        key = f"{key}, dt"
    failure_queries = {
        "key": f"SELECT * FROM {topic_sql} QUALIFY count(*) OVER (PARTITION BY {key}) > 1",
        "country": f"SELECT * FROM {topic_sql} ANTI JOIN {curated('country')} ON country = country_name",
    }
    if topic != "population":
        failure_queries["population"] = (
            f"SELECT * FROM {topic_sql} ANTI JOIN {population_sql} USING (country_name)"
        )
    return [
        f"""SELECT '{layer}' AS layer, '{topic}' AS topic, '{check}' AS check_name, country_name,
                   count(*) AS failed_count
            FROM ({query}) GROUP BY country_name"""
        for check, query in failure_queries.items()
    ]


AUDITED_INDICATOR_BUILD = union_all(
    query
    for layer in ("modeled", "curated")
    for topic in TOPIC_CODES
    for query in _failed_check_queries(layer, topic)
)
