"""Warehouse-wide ad hoc SQL queries and maintenance."""

from pyspark.sql import DataFrame

from isotherm.plans.dashboards import VIEWS
from isotherm.sources.live_tables import LIVE_TABLES
from isotherm.sources.parts import list_superseded_parts
from isotherm.sources.warehouse import Warehouse


def query_warehouse(
    query: str,
    warehouse: Warehouse,
    *,
    store_as: str | None = None,
    replace: bool = False
) -> DataFrame:
    """Run a Spark SQL query against the stored tables, optionally saving the result as a table.

    Reference tables by name, such as ``curated.city``, and views as ``dashboards.<view>``. Streaming
    tables are temporary views with the dot replaced by an underscore: ``live_feed_volume``.
    """
    _register_stored_tables(warehouse)
    result_df = warehouse.spark.sql(query)
    return (
        warehouse.store(store_as, result_df, replace=replace) if store_as else result_df
    )


def superseded_folders(warehouse: Warehouse) -> list[str]:
    """List superseded data folders, which are safe to delete once running queries have finished."""
    folders = [warehouse.folder(name) for name in warehouse.table_names()]
    return [
        part.path
        for folder in folders
        for part in list_superseded_parts(warehouse.spark, folder)
    ]


def _register_stored_tables(warehouse: Warehouse) -> None:
    """Register the stored tables and their views in the session catalog, which may be empty."""
    table_names = warehouse.table_names()
    for name in table_names:
        if name in LIVE_TABLES:
            live_df = warehouse.table(name)
            live_df.createOrReplaceTempView(
                warehouse.catalog_name(name).replace(".", "_")
            )
        else:
            warehouse.publish(name)
    for view in VIEWS:
        if all(table in table_names for table in view.tables.values()):
            view.publish(warehouse)
