"""Jobs that upsert corrections into stored tables or track their revision history."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from isotherm.functions.dates import date_literal, utc_date
from isotherm.metrics import TOPIC_CODES
from isotherm.operators.cleaning import CUTOFF_DATE, flag_major_cities
from isotherm.operators.grouping import last_per_key
from isotherm.operators.history import build_validity_intervals
from isotherm.operators.reshape import filter_by_topic
from isotherm.operators.rows import drop_null_rows
from isotherm.plans.layers import open_dataset, ensure_tables, read_or_derive_table
from isotherm.schemas import CITY_SCHEMA, INDICATOR_CELL_KEY
from isotherm.session import run_concurrently
from isotherm.sources.live_tables import (
    CELL_CORRECTIONS,
    CITY_CORRECTIONS,
    REJECTED_DELIVERIES,
)
from isotherm.sources.raw import read_raw
from isotherm.sources.warehouse import Warehouse

CITIES = "curated.city"
CELLS = "curated.indicator_cells"


def has_curated_key() -> Column:
    """Return a predicate for deliveries with a city and a month after the cutoff. Never null."""
    is_after_cutoff = col("dt").isNotNull() & (col("dt") > date_literal(CUTOFF_DATE))
    return col("city").isNotNull() & is_after_cutoff


def merge_deliveries(warehouse: Warehouse, data_dir: str) -> None:
    """Merge the feed in ``data_dir`` into the city table and quarantine rows with invalid keys."""
    deliveries = read_raw(warehouse.spark, data_dir, "city_feed")
    major_cities = read_or_derive_table(warehouse, data_dir, "staging.major_city")
    valid_deliveries = flag_major_cities(
        deliveries.filter(has_curated_key()), major_cities
    )
    merges = [
        lambda: warehouse.correct(CITIES, valid_deliveries),
        lambda: warehouse.keyed(REJECTED_DELIVERIES).merge(
            deliveries.filter(~has_curated_key())
        ),
    ]
    run_concurrently(warehouse.spark, merges)


def merge_revisions(warehouse: Warehouse, data_dir: str) -> None:
    """Merge the revisions in ``data_dir`` into each stored long-format table covering their metric."""
    revisions = _read_revisions(warehouse.spark, data_dir)
    changes = {
        CELLS: revisions,
        **{f"curated.{t}": filter_by_topic(revisions, t) for t in TOPIC_CODES},
    }
    existing_tables = filter(warehouse.exists, changes)
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.correct, n, changes[n]) for n in existing_tables],
    )


def upsert_city_readings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest feed delivery per city and month into the curated city readings.

    The latest delivery replaces the entire row for its key, or deletes it if the temperature is
    null. Deliveries without a city or a month after the cutoff go to ``rejected.deliveries``.

    ``curated.city`` is created first if it is missing; otherwise only the changes are written.
    They are visible to all reports and views. ``delivery_id`` is null for rows that did not come
    from the feed.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    ensure_tables(warehouse, data_dir, [CITIES])
    merge_deliveries(warehouse, data_dir)
    merged = warehouse.keyed(CITY_CORRECTIONS).applied_to(warehouse.as_built(CITIES))
    return merged.select(*CITY_SCHEMA.names, "delivery_id")


def _read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_null_rows(
        read_raw(spark, data_dir, "indicator_revisions"), *INDICATOR_CELL_KEY
    )


def upsert_indicator_revisions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Upsert the latest revision per cell into the yearly indicators, treating nulls as deletes.

    ``curated.indicator_cells`` holds the originally published values of all metrics, deduplicated
    by taking the maximum. It is written if missing, on ``rebuild``, and by every indicator build.
    Otherwise only the changes are written, both to it and to any existing topic tables.
    ``revision_id`` is null for unrevised rows.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    if rebuild or not warehouse.exists(CELLS):
        warehouse.store(
            CELLS, open_dataset(spark, data_dir).derive(CELLS), replace=True
        )
    merge_revisions(warehouse, data_dir)
    merged = warehouse.keyed(CELL_CORRECTIONS).applied_to(warehouse.as_built(CELLS))
    return merged.drop("released_at")


def indicator_value_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of revised indicator values.

    A revision with an unchanged value creates no new version, and a withdrawal creates one with a
    null value. ``valid_to`` is exclusive, and null for the current version. The job overwrites
    ``curated.indicator_history``, so reruns are idempotent.
    """
    releases = (
        _read_revisions(spark, data_dir)
        .groupBy(*INDICATOR_CELL_KEY, "released_at")
        .agg(max_by("statistic", "revision_id").alias("statistic"))
    )
    history = build_validity_intervals(
        releases, INDICATOR_CELL_KEY, "statistic", "released_at"
    )
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.store("curated.indicator_history", history, replace=True)


def indicator_values_as_of(
    spark: SparkSession, data_dir: str, *, day: date = date(2017, 12, 31)
) -> DataFrame:
    """Return the long-format indicator table as of the end of a UTC day, to reproduce an analysis."""
    columns = [*INDICATOR_CELL_KEY, "statistic"]
    released = _read_revisions(spark, data_dir).filter(
        utc_date("released_at") <= date_literal(day)
    )
    recency_cols = CELL_CORRECTIONS.recency
    revised = last_per_key(
        released.select(*columns, *recency_cols), INDICATOR_CELL_KEY, recency_cols
    )
    published = open_dataset(spark, data_dir).derive(CELLS)
    unrevised = published.join(revised, list(INDICATOR_CELL_KEY), "left_anti").select(
        *columns
    )
    return unrevised.unionByName(
        drop_null_rows(revised, "statistic"), allowMissingColumns=True
    )
