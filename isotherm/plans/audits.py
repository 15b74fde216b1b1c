"""Audits of key uniqueness, referential integrity and cross-source consistency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from isotherm.metrics import TOPIC_CODES
from isotherm.operators import audits, reshape
from isotherm.operators.audits import ForeignKey
from isotherm.operators.rows import (
    prepend_literal_columns,
    union_dataframes,
    drop_null_rows,
)
from isotherm.plans.layers import TEMPERATURE_TABLES, Dataset, open_dataset
from isotherm.schemas import (
    CITY_KEY,
    INDICATOR_CELL_KEY,
    INDICATOR_SERIES_KEY,
    STAGING_SOURCES,
    TEMPERATURE,
    TEMPERATURE_KEYS,
)

INDICATOR_KEYS = {"modeled": INDICATOR_SERIES_KEY, "curated": INDICATOR_CELL_KEY}


def check_primary_keys(dataset: Dataset, layer: str) -> DataFrame:
    """Check the primary key of each temperature table in a layer."""
    counts = union_dataframes(
        prepend_literal_columns(
            audits.key_counts(
                dataset.table(f"{layer}.{table}"), TEMPERATURE_KEYS[table], monthly=True
            ),
            layer=layer,
            table_name=table,
        )
        for table in TEMPERATURE_TABLES[layer]
    )
    return counts.withColumn("key_holds", col("row_count") == col("key_count"))


def get_temperature_foreign_keys(layer: str, parent_layer: str) -> list[ForeignKey]:
    """Return a layer's foreign keys to the global series and, after staging, the country table."""
    parent_tables = {
        "dt": f"{parent_layer}.globe",
        "country": f"{parent_layer}.country",
    }
    child_columns = [(table, "dt") for table in TEMPERATURE_TABLES[layer]]
    if layer != "staging":
        child_columns += [("city", "country"), ("state", "country")]
    foreign_keys = [
        ForeignKey(f"{layer}.{table}", name, parent_tables[name])
        for table, name in child_columns
    ]
    return [fk for fk in foreign_keys if fk.child != fk.parent]


def check_foreign_keys(
    dataset: Dataset, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count the total and orphaned child rows for each foreign key."""
    return audits.unmatched_counts(dataset.table, foreign_keys).selectExpr(
        "split_part(child, '.', 1) AS layer",
        "split_part(child, '.', 2) AS table_name",
        "column_name",
        "row_count",
        "unmatched_count",
    )


def audit_temperature_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that (location, month) is unique in each modeled and curated temperature table.

    Returns row, distinct key and duplicate key counts per table. Null is treated as a key value.
    """
    dataset = open_dataset(spark, data_dir)
    return check_primary_keys(dataset, "modeled").union(
        check_primary_keys(dataset, "curated")
    )


def audit_temperature_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that an inner join to the global series or country table would drop.

    Returns one row per layer, table and foreign key column. Staging is checked against staging, and
    later layers against the modeled layer. A null foreign key always counts as unmatched.
    """
    foreign_keys = [
        *get_temperature_foreign_keys("staging", parent_layer="staging"),
        *get_temperature_foreign_keys("modeled", parent_layer="modeled"),
        *get_temperature_foreign_keys("curated", parent_layer="modeled"),
    ]
    return check_foreign_keys(open_dataset(spark, data_dir), foreign_keys)


def audit_indicator_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that topic tables have unique keys and contain only countries with population data.

    The key is country and metric code, plus year in the curated layer. The population topic is the
    parent table, so its own ``unmatched_count`` is null.
    """
    dataset = open_dataset(spark, data_dir)
    key_counts = union_dataframes(
        prepend_literal_columns(
            audits.key_counts(dataset.table(f"{layer}.{topic}"), key),
            layer=layer,
            topic=topic,
        )
        for layer, key in INDICATOR_KEYS.items()
        for topic in TOPIC_CODES
    )
    foreign_keys = [
        ForeignKey(f"{layer}.{topic}", "country_name", f"{layer}.population")
        for layer in INDICATOR_KEYS
        for topic in TOPIC_CODES
        if topic != "population"
    ]
    unmatched_counts = check_foreign_keys(dataset, foreign_keys).selectExpr(
        "layer", "table_name AS topic", "unmatched_count"
    )
    return key_counts.drop("repeated_keys").join(
        unmatched_counts, ["layer", "topic"], "left"
    )


def audit_shared_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the temperature rows and indicator values for every country name.

    Temperatures and indicators join on the exact name, so countries with any ``status`` other than
    ``both`` are excluded from the combined analyses.
    """
    dataset = open_dataset(spark, data_dir)
    temperatures = dataset.table("curated.country").select(
        "country", lit(1).alias("reading")
    )
    indicators = reshape.nest_years(dataset.table("staging.indicators")).select(
        col("country_name").alias("country"), size("records").alias("cells")
    )
    return (
        drop_null_rows(
            temperatures.unionByName(indicators, allowMissingColumns=True), "country"
        )
        .groupBy("country")
        .agg(
            count("reading").alias("temperature_rows"),
            coalesce(F.sum("cells"), lit(0)).alias("indicator_cells"),
            when(count("cells") == 0, "temperatures_only")
            .when(count("reading") == 0, "indicators_only")
            .otherwise("both")
            .alias("status"),
        )
    )


def reconcile_major_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two city sources by key, since major cities should be a subset of all cities.

    A key present in both is ``agree`` if each of its major-city temperatures also occurs in the city
    source, otherwise ``differ``. The sources are unioned and aggregated rather than joined, so
    duplicate keys on both sides cannot cause join fan-out.
    """
    dataset = open_dataset(spark, data_dir)
    readings = union_dataframes(
        drop_null_rows(dataset.table(f"staging.{table}"), *CITY_KEY).select(
            *CITY_KEY, TEMPERATURE, lit(table == "major_city").alias("major")
        )
        for table in ("city", "major_city")
    )
    value_counts = readings.groupBy(*CITY_KEY, TEMPERATURE).agg(
        count_if(~col("major")).alias("city_rows"),
        count_if("major").alias("major_rows"),
    )
    key_counts = value_counts.groupBy(*CITY_KEY).agg(
        F.sum("city_rows").alias("city_rows"),
        F.sum("major_rows").alias("major_rows"),
        bool_and(col("city_rows") > 0).alias("confirmed"),
    )
    status = (
        when(col("major_rows") == 0, "city_only")
        .when(col("city_rows") == 0, "major_only")
        .when(col("confirmed"), "agree")
        .otherwise("differ")
    )
    return key_counts.select(
        "dt", "city", "city_rows", "major_rows", status.alias("status")
    )


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct and null counts per raw temperature column to find candidate keys."""
    dataset = open_dataset(spark, data_dir)
    return union_dataframes(
        prepend_literal_columns(
            audits.profile_columns(dataset.table(f"staging.{table}")),
            table_name=STAGING_SOURCES[table],
        )
        for table in TEMPERATURE_TABLES["staging"]
    )


def approx_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of the raw readings in a single scan, with about 1% error.

    Each table has one row per column, plus a ``(key)`` row for its composite (location, month) key.
    """
    dataset = open_dataset(spark, data_dir)
    return union_dataframes(
        prepend_literal_columns(
            audits.estimate_cardinalities(
                dataset.table(f"staging.{table}"), {"(key)": TEMPERATURE_KEYS[table]}
            ),
            table_name=STAGING_SOURCES[table],
        )
        for table in ("city", "major_city", "country", "state")
    )
