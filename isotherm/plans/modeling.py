"""Jobs that materialize the modeled layer.

Each job reads its staging tables from ``data_dir`` (a warehouse or a directory of raw Parquet
tables), writes one table to ``warehouse`` (temporary by default) and returns the written rows.
An existing table is overwritten only if ``replace`` is set.
"""

from pyspark.sql import DataFrame, SparkSession

from isotherm.plans.layers import open_dataset
from isotherm.sources.warehouse import Warehouse


def _model(
    table: str,
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    replace: bool,
) -> DataFrame:
    name = f"modeled.{table}"
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.store(
        name, open_dataset(spark, data_dir).derive(name), replace=replace
    )


def model_city(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    replace: bool = False,
) -> DataFrame:
    """Write deduplicated city readings with a non-null temperature, flagging major cities."""
    return _model("city", spark, data_dir, warehouse, replace)


def model_country(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    replace: bool = False,
) -> DataFrame:
    """Write deduplicated country readings with a non-null temperature."""
    return _model("country", spark, data_dir, warehouse, replace)


def model_state(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    replace: bool = False,
) -> DataFrame:
    """Write deduplicated state readings with a non-null temperature."""
    return _model("state", spark, data_dir, warehouse, replace)


def model_globe(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    replace: bool = False,
) -> DataFrame:
    """Write the global series (the parent table for all dates), casting string measures to decimal.

    If a measure is not numeric, the job fails without writing anything.
    """
    return _model("globe", spark, data_dir, warehouse, replace)


def model_health(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    replace: bool = False,
) -> DataFrame:
    """Write the health spending, nutrition and survival indicators in wide format."""
    return _model("health", spark, data_dir, warehouse, replace)


def model_life(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    replace: bool = False,
) -> DataFrame:
    """Write the mortality and life expectancy indicators in wide format."""
    return _model("life", spark, data_dir, warehouse, replace)


def model_population(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    replace: bool = False,
) -> DataFrame:
    """Write the population, birth and fertility indicators in wide format."""
    return _model("population", spark, data_dir, warehouse, replace)


def model_urban(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    replace: bool = False,
) -> DataFrame:
    """Write the urban growth indicators in wide format."""
    return _model("urban", spark, data_dir, warehouse, replace)
