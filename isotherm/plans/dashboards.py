"""Dashboard queries and the jobs that publish them as views.

The queries use Spark SQL because catalog views are defined in SQL. The same query runs directly
on any dataset, so a report and its view cannot drift apart.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from isotherm.operators.rows import prepend_literal_columns, union_dataframes
from isotherm.plans.layers import Dataset, open_dataset, ensure_tables
from isotherm.plans.revisions import merge_deliveries, merge_revisions
from isotherm.session import run_concurrently
from isotherm.sources.scratch import materialize
from isotherm.sources.warehouse import Warehouse


@dataclass(frozen=True)
class View:
    """A SQL query template whose ``{placeholders}`` map to source tables."""

    name: str
    tables: dict[str, str]
    query: str

    def run(self, data: Dataset, **overrides: DataFrame) -> DataFrame:
        """Run the query without publishing a view, optionally overriding its source tables."""
        tables = {
            key: data.table(name)
            for key, name in self.tables.items()
            if key not in overrides
        }
        return data.spark.sql(self.query, **tables, **overrides)

    def publish(self, warehouse: Warehouse) -> DataFrame:
        """Create or replace ``dashboards.<name>`` over the stored tables and return its rows."""
        catalog_names = {
            key: warehouse.catalog_name(table) for key, table in self.tables.items()
        }
        return warehouse.create_view(
            f"dashboards.{self.name}", self.query.format(**catalog_names)
        )


def _build_indicator_temperature_view(
    name: str, topic: str, column: str, condition: str
) -> View:
    """Build a view joining yearly indicator means to each country's all-time mean temperature."""
    return View(
        name,
        {"indicators": f"curated.{topic}", "country": "curated.country"},
        f"""
        WITH yearly AS (
            SELECT country_name AS country, dt, avg(statistic) AS {column}
            FROM {{indicators}}
            WHERE {condition}
            GROUP BY country_name, dt
        ), climate AS (
            SELECT country, avg(average_temperature) AS avg_temp FROM {{country}} GROUP BY country
        )
        SELECT country, dt, {column}, avg_temp
        FROM yearly JOIN climate USING (country)
        ORDER BY dt, country
        """,
    )


GLOBE_EXTREMES = View(
    "v_global_land_temperature_variations",
    {"globe": "modeled.globe"},
    """
    SELECT dt,
           land_average_temperature AS land_temp,
           land_max_temperature AS land_max_temp,
           land_min_temperature AS land_min_temp
    FROM {globe}
    WHERE land_max_temperature IS NOT NULL AND land_min_temperature IS NOT NULL
    ORDER BY land_temp, dt
    """,
)

MAJOR_CITIES = View(
    "v_major_city_temperature",
    {"city": "curated.city"},
    """
    SELECT city,
           dt,
           average_temperature AS avg_temp,
           average_temperature_uncertainty AS avg_temp_uncertainty
    FROM {city}
    WHERE major_city = 1
    ORDER BY dt, city
    """,
)

UNCERTAIN_STATES = View(
    "v_higher_uncertainty_than_texas",
    {"state": "modeled.state", "globe": "modeled.globe"},
    """
    WITH texas AS (
        SELECT max(average_temperature_uncertainty) AS worst FROM {state} WHERE state = 'Texas'
    ), uncertain AS (
        SELECT dt, state, max(average_temperature) AS state_temp
        FROM {state}
        WHERE average_temperature_uncertainty > (SELECT worst FROM texas)
        GROUP BY dt, state
    )
    SELECT /*+ BROADCAST(months) */ dt, state, state_temp, land_average_temperature AS global_temp
    FROM uncertain JOIN {globe} AS months USING (dt)
    ORDER BY dt, state
    """,
)

MALE_SURVIVAL = _build_indicator_temperature_view(
    "v_male_survival_to_65_percentage",
    "health",
    "male_survival_to_65_percent",
    "metric = 'Survival to age 65, male (% of cohort)'",
)

DEATH_RATE = _build_indicator_temperature_view(
    "v_crude_death_rate",
    "life",
    "crude_death_rate",
    "metric = 'Death rate, crude (per 1,000 people)'",
)

INDIA_POPULATION = _build_indicator_temperature_view(
    "v_population_and_temp_india",
    "population",
    "total_population",
    "metric = 'Population, total' AND country_name = 'India'",
)

VIEWS = (
    GLOBE_EXTREMES,
    MAJOR_CITIES,
    UNCERTAIN_STATES,
    MALE_SURVIVAL,
    DEATH_RATE,
    INDIA_POPULATION,
)

# Views that corrections can affect, as (view, location column, main metric column).
FIGURES = (
    (MAJOR_CITIES, "city", "avg_temp"),
    (MALE_SURVIVAL, "country", "male_survival_to_65_percent"),
    (DEATH_RATE, "country", "crude_death_rate"),
    (INDIA_POPULATION, "country", "total_population"),
)

# Changes within this relative or absolute tolerance are treated as rounding error.
_ROUNDING = 1e-9


def publish_views(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the dashboard views and return the row count of each.

    Tables missing from the warehouse are built from ``data_dir`` first. The views are not
    materialized, so they reflect any later rebuild.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    ensure_tables(
        warehouse, data_dir, [table for view in VIEWS for table in view.tables.values()]
    )
    return union_dataframes(
        prepend_literal_columns(
            view.publish(warehouse).agg(count("*").alias("row_count")),
            view_name=view.name,
        )
        for view in VIEWS
    )


def refresh_dashboards(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the feed and revisions into the curated tables and return changed dashboard values.

    Four views are read before and after the merge, without being republished in between. Inserted
    values have a null ``old_value``, and deleted values have a null ``new_value``. Rerunning with
    the same changes returns no rows.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    views = [view for view, _, _ in FIGURES]
    ensure_tables(
        warehouse, data_dir, [table for view in views for table in view.tables.values()]
    )
    for view in views:
        view.publish(warehouse)
    before_df = materialize(_read_dashboard_values(warehouse, "old_value"))
    merges = [
        partial(merge, warehouse, data_dir)
        for merge in (merge_deliveries, merge_revisions)
    ]
    run_concurrently(spark, merges)
    joined_df = before_df.join(
        _read_dashboard_values(warehouse, "new_value"),
        ["view_name", "place", "dt"],
        "full",
    )
    is_unchanged = (
        f"abs(new_value - old_value) <= {_ROUNDING} * greatest(1, abs(old_value))"
    )
    return joined_df.filter(f"({is_unchanged}) IS NOT TRUE")


def _read_dashboard_values(warehouse: Warehouse, name: str) -> DataFrame:
    return union_dataframes(
        warehouse.spark.table(
            warehouse.catalog_name(f"dashboards.{view.name}")
        ).selectExpr(
            f"'{view.name}' AS view_name",
            f"{location_col} AS place",
            "dt",
            f"{metric_col} AS {name}",
        )
        for view, location_col, metric_col in FIGURES
    )


def globe_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average, maximum and minimum global land temperature for months with all three."""
    return GLOBE_EXTREMES.run(open_dataset(spark, data_dir))


def major_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated monthly readings for major cities."""
    data = open_dataset(spark, data_dir)
    return MAJOR_CITIES.run(data, city=data.curated_major_cities())


def more_uncertain_than_texas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state readings whose uncertainty exceeds the all-time maximum for Texas.

    Keeps the highest such temperature per state and month and adds the global land average.
    """
    return UNCERTAIN_STATES.run(open_dataset(spark, data_dir))


def male_survival_vs_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's yearly male survival rate to 65 and all-time mean temperature."""
    return MALE_SURVIVAL.run(open_dataset(spark, data_dir))


def death_rate_vs_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's yearly deaths per 1,000 people and all-time mean temperature."""
    return DEATH_RATE.run(open_dataset(spark, data_dir))


def india_population_vs_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return India's yearly population and the mean of all its curated temperature readings."""
    return INDIA_POPULATION.run(open_dataset(spark, data_dir))
