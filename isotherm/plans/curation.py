"""Jobs that write the curated layer.

Each job reads its modeled table from ``warehouse`` (temporary by default), first building it from
``data_dir`` if it is missing. It overwrites the curated table and returns the stored rows.
If ``snapshots`` is enabled, it also writes each stage as JSON Lines to a timestamped run folder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count

from isotherm import schemas
from isotherm.metrics import TOPIC_CODES
from isotherm.operators import cleaning, reshape
from isotherm.operators.joins import lookup_join
from isotherm.operators.stretches import (
    apply_by_time_bucket,
    is_time_bucketed,
    get_time_bucket_keys,
)
from isotherm.plans.layers import Dataset, open_dataset
from isotherm.session import run_concurrently
from isotherm.sources.scratch import MaterializationScope
from isotherm.sources.snapshots import new_run_folder, write_snapshot
from isotherm.sources.warehouse import Warehouse

CURATED_SCHEMAS = {
    "city": schemas.FLAGGED_CITY_SCHEMA,
    "country": schemas.COUNTRY_SCHEMA,
    "state": schemas.STATE_SCHEMA,
    **dict.fromkeys(TOPIC_CODES, schemas.LONG_INDICATORS_SCHEMA),
}


def store_curated(
    warehouse: Warehouse, table: str, *, snapshots: bool = False
) -> DataFrame:
    """Overwrite a curated table with rows derived from its stored modeled table."""
    name = f"curated.{table}"
    store = partial(warehouse.store, name, schema=CURATED_SCHEMAS[table], replace=True)
    if not snapshots:
        return store(Dataset(warehouse).derive(name))
    run_folder = new_run_folder(warehouse, name)
    modeled_df = warehouse.table(f"modeled.{table}")
    with MaterializationScope(warehouse.spark) as scope:
        stages = {"input": modeled_df}
        if table in TOPIC_CODES:
            stages["year_lists"] = reshape.nest_years(modeled_df)
        if table == "city":
            filtered_df = cleaning.filter_after_cutoff(modeled_df)
            grouped_df = scope.store(
                apply_by_time_bucket(_with_record_count, "city", filtered_df)
            )
            stages |= {"filtered": filtered_df, "grouped": grouped_df}
            curated_df = _deduplicate_records(grouped_df)
        else:
            curated_df = Dataset(warehouse).derive(name)

        def store_output() -> None:
            store(curated_df)
            write_snapshot(warehouse.as_built(name), run_folder, "output")

        snapshot_writes = [
            partial(write_snapshot, df, run_folder, stage)
            for stage, df in stages.items()
        ]
        run_concurrently(warehouse.spark, [store_output, *snapshot_writes])
    return warehouse.table(name)


def trial_curation(table: str, warehouse: Warehouse, *, rows: int = 20) -> DataFrame:
    """Curate a few rows of a stored modeled table, with snapshots, in a folder named ``trial``."""
    trial_warehouse = Warehouse(
        warehouse.spark, f"{warehouse.root}/trial", f"{warehouse.prefix}trial_"
    )
    trial_warehouse.store(
        f"modeled.{table}",
        warehouse.table(f"modeled.{table}").limit(rows),
        replace=True,
    )
    return store_curated(trial_warehouse, table, snapshots=True)


def _with_record_count(records: DataFrame) -> DataFrame:
    """Add the per-key ``record_count`` to each record, using one schema for groups of any size."""
    key_cols = get_time_bucket_keys(records, schemas.CITY_KEY)
    if is_time_bucketed(records):
        return records.withColumn(
            "record_count", count("*").over(Window.partitionBy(*key_cols))
        )
    counts_df = records.groupBy(*key_cols).agg(count("*").alias("record_count"))
    return lookup_join(records, counts_df, key_cols, match_nulls=True)


def _deduplicate_records(grouped: DataFrame) -> DataFrame:
    """Keep one record per key. Only records with duplicate keys are reshuffled."""
    unique_df, duplicates_df = (
        grouped.filter(condition).drop("record_count")
        for condition in ("record_count = 1", "record_count > 1")
    )
    return unique_df.unionByName(
        apply_by_time_bucket(cleaning.one_per_city_month, "city", duplicates_df)
    )


def _curate_table(
    table: str,
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    snapshots: bool,
) -> DataFrame:
    warehouse = warehouse or Warehouse.temporary(spark)
    modeled_table = f"modeled.{table}"
    if not warehouse.exists(modeled_table):
        warehouse.store(
            modeled_table, open_dataset(spark, data_dir).table(modeled_table)
        )
    return store_curated(warehouse, table, snapshots=snapshots)


def curate_city(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    snapshots: bool = True,
) -> DataFrame:
    """Store one intact row per city and month after the cutoff, so the city key is unique."""
    return _curate_table("city", spark, data_dir, warehouse, snapshots)


def curate_country(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    snapshots: bool = True,
) -> DataFrame:
    """Store the modeled country readings after the cutoff, where the global series begins."""
    return _curate_table("country", spark, data_dir, warehouse, snapshots)


def curate_state(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    snapshots: bool = True,
) -> DataFrame:
    """Store the modeled state readings after the cutoff, where the global series begins."""
    return _curate_table("state", spark, data_dir, warehouse, snapshots)


def curate_health(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    snapshots: bool = True,
) -> DataFrame:
    """Store the health spending, nutrition and survival indicators with one row per year."""
    return _curate_table("health", spark, data_dir, warehouse, snapshots)


def curate_life(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    snapshots: bool = True,
) -> DataFrame:
    """Store the mortality and life expectancy indicators with one row per year."""
    return _curate_table("life", spark, data_dir, warehouse, snapshots)


def curate_population(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    snapshots: bool = True,
) -> DataFrame:
    """Store the population, birth and fertility indicators with one row per year."""
    return _curate_table("population", spark, data_dir, warehouse, snapshots)


def curate_urban(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    snapshots: bool = True,
) -> DataFrame:
    """Store the urban growth indicators with one row per year."""
    return _curate_table("urban", spark, data_dir, warehouse, snapshots)
