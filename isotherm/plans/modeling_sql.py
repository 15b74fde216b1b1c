"""DuckDB SQL for the expected output of the modeling jobs."""

from isotherm.plans.layers_sql import flag_major_cities_sql, topic_rows_sql, modeled

MODEL_CITY = f"SELECT * FROM {flag_major_cities_sql(modeled('city'))}"
MODEL_COUNTRY = f"SELECT * FROM {modeled('country')}"
MODEL_STATE = f"SELECT * FROM {modeled('state')}"
MODEL_GLOBE = f"SELECT * FROM {modeled('globe')}"
MODEL_HEALTH = f"SELECT * FROM {topic_rows_sql('health')}"
MODEL_LIFE = f"SELECT * FROM {topic_rows_sql('life')}"
MODEL_POPULATION = f"SELECT * FROM {topic_rows_sql('population')}"
MODEL_URBAN = f"SELECT * FROM {topic_rows_sql('urban')}"
