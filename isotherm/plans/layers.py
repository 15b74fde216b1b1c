"""Unified read access to the staging, modeled and curated layers, materialized or not."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from isotherm.metrics import TOPIC_CODES
from isotherm.operators import cleaning, reshape
from isotherm.operators.joins import prefilter
from isotherm.operators.stretches import apply_by_time_bucket
from isotherm.schemas import CITY_KEY, STAGING_SOURCES
from isotherm.session import run_concurrently
from isotherm.sources.raw import read_raw
from isotherm.sources.warehouse import TableNotFoundError, Warehouse

LAYERS = ("staging", "modeled", "curated")
TEMPERATURE_TABLES = {
    "staging": ("city", "major_city", "country", "state", "globe"),
    "modeled": ("city", "country", "state", "globe"),
    "curated": ("city", "country", "state"),
}


class Dataset:
    """The tables of a data folder, by names such as ``curated.city``.

    A table is read if it is stored there, and otherwise derived from the layer below, down to the
    raw Parquet tables. A report's filters and column choices then reach through the cleaning steps
    into the scan. Each table is looked up once, so a job sees one version of it throughout.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return the named table, deriving it if it is not materialized."""
        if name not in self._tables:
            is_materialized = self._warehouse.exists(name)
            self._tables[name] = (
                self._warehouse.table(name) if is_materialized else self.derive(name)
            )
        return self._tables[name]

    def derive(self, name: str) -> DataFrame:
        """Derive a table from its upstream layer, ignoring any materialized copy of the table."""
        match name.split("."):
            case ["staging", table] if table in STAGING_SOURCES:
                return read_raw(
                    self.spark, self._warehouse.root, STAGING_SOURCES[table]
                )
            case ["modeled", "city"]:
                return self._flagged(
                    cleaning.distinct_readings, self.table("staging.city")
                )
            case ["modeled", "country" | "state" as table]:
                return apply_by_time_bucket(
                    cleaning.distinct_readings, table, self.table(f"staging.{table}")
                )
            case ["modeled", "globe"]:
                return cleaning.clean_global_temperatures(self.table("staging.globe"))
            case ["modeled", topic] if topic in TOPIC_CODES:
                return reshape.filter_by_topic(self.table("staging.indicators"), topic)
            case ["curated", "city"]:
                return self._curate_cities(lambda df: df)
            case ["curated", "country" | "state" as table]:
                return cleaning.filter_after_cutoff(self.table(f"modeled.{table}"))
            case ["curated", topic] if topic in TOPIC_CODES:
                return reshape.unpivot_years(self.table(f"modeled.{topic}"))
            case ["curated", "indicator_cells"]:
                series_df = reshape.aggregate_by_series(
                    self.table("staging.indicators"), "max"
                )
                return reshape.unpivot_years(series_df)
        raise TableNotFoundError(f"{name} is not a table of any layer")

    def source_rows(self, name: str) -> DataFrame:
        """Return a temperature table's nearest materialized or raw source, needing only a scan."""
        layer, table = name.split(".")
        if layer == LAYERS[0] or self._warehouse.exists(name):
            return self.table(name)
        return self.source_rows(f"{LAYERS[LAYERS.index(layer) - 1]}.{table}")

    def curated_cities_where(self, condition: Column) -> DataFrame:
        """Return the curated city rows that match a highly selective predicate.

        Pushing the predicate below deduplication would change which rows are retained. Instead,
        only keys with at least one matching reading are deduplicated.
        """
        city_df = self._curated_cities(
            lambda df: prefilter(df, df.filter(condition), CITY_KEY)
        )
        return city_df.filter(condition)

    def curated_major_cities(self) -> DataFrame:
        """Return the curated rows flagged as major cities, without deduplicating all other cities."""

        def filter_by_major_city_name(df: DataFrame) -> DataFrame:
            names_df = self.table("staging.major_city").select("city").distinct()
            return prefilter(df, names_df, ["city"])

        return self._curated_cities(filter_by_major_city_name).filter(
            col("major_city") == 1
        )

    def _curated_cities(
        self, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if self._warehouse.exists("curated.city"):
            return self.table("curated.city")
        return self._curate_cities(key_filter)

    def _curate_cities(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        if self._warehouse.exists("modeled.city"):
            city_df = key_filter(
                cleaning.filter_after_cutoff(self.table("modeled.city"))
            )
            return apply_by_time_bucket(cleaning.one_per_city_month, "city", city_df)
        # Deduplicating by key also removes exact duplicates, so one shuffle covers both layers.
        city_df = cleaning.filter_after_cutoff(
            cleaning.drop_null_temperatures(self.table("staging.city"))
        )
        return self._flagged(cleaning.one_per_city_month, key_filter(city_df))

    def _flagged(
        self, deduplicate: Callable[[DataFrame], DataFrame], city_df: DataFrame
    ) -> DataFrame:
        """Deduplicate city readings and flag major cities, shuffling each source only once."""

        def deduplicate_and_flag(
            readings_df: DataFrame, major_city_df: DataFrame
        ) -> DataFrame:
            return cleaning.flag_major_cities(deduplicate(readings_df), major_city_df)

        return apply_by_time_bucket(
            deduplicate_and_flag, "city", city_df, self.table("staging.major_city")
        )


def open_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Open a warehouse or a directory of raw Parquet tables as a ``Dataset``."""
    return Dataset(Warehouse(spark, data_dir))


def read_or_derive_table(warehouse: Warehouse, data_dir: str, name: str) -> DataFrame:
    """Read a table from the warehouse, falling back to reading or deriving it from ``data_dir``."""
    if warehouse.exists(name):
        return warehouse.table(name)
    return open_dataset(warehouse.spark, data_dir).table(name)


def ensure_tables(warehouse: Warehouse, data_dir: str, names: Iterable[str]) -> None:
    """Register tables in the warehouse catalog, materializing missing ones from ``data_dir``."""
    dataset = open_dataset(warehouse.spark, data_dir)

    def ensure_table(name: str) -> None:
        if warehouse.exists(name):
            warehouse.publish(name)
        else:
            warehouse.store(name, dataset.table(name))

    run_concurrently(
        warehouse.spark, [partial(ensure_table, name) for name in sorted(set(names))]
    )
