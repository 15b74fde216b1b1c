"""DuckDB SQL for the output of the curation jobs."""

from isotherm.plans.layers_sql import (
    cells,
    curated,
    flag_major_cities_sql,
    topic_rows_sql,
)

CURATE_CITY = f"SELECT * FROM {flag_major_cities_sql(curated('city'))}"
CURATE_COUNTRY = f"SELECT * FROM {curated('country')}"
CURATE_STATE = f"SELECT * FROM {curated('state')}"
CURATE_HEALTH = f"SELECT * FROM {cells(topic_rows_sql('health'))}"
CURATE_LIFE = f"SELECT * FROM {cells(topic_rows_sql('life'))}"
CURATE_POPULATION = f"SELECT * FROM {cells(topic_rows_sql('population'))}"
CURATE_URBAN = f"SELECT * FROM {cells(topic_rows_sql('urban'))}"
