"""End-to-end builds, from CSV sources to every stored layer.

A build runs its steps sequentially and stops at the first failure; tables within a step are
written concurrently. Each table is replaced atomically, so a failed build can safely be rerun.
Pass ``from_layer`` to reuse the stored layers upstream of that layer.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from isotherm.metrics import TOPIC_CODES
from isotherm.operators.rows import prepend_literal_columns, union_dataframes
from isotherm.plans.build_audits import store_indicator_audit, store_temperature_audit
from isotherm.plans.curation import store_curated
from isotherm.plans.layers import (
    LAYERS,
    TEMPERATURE_TABLES,
    Dataset,
    open_dataset,
    read_or_derive_table,
)
from isotherm.plans.revisions import CELLS
from isotherm.schemas import RAW_SCHEMAS, STAGING_SOURCES, WIDE_INDICATORS_SCHEMA
from isotherm.session import run_concurrently
from isotherm.sources.csv_files import infer_schema, read_csv, read_schema_file
from isotherm.sources.scratch import materialize
from isotherm.sources.warehouse import Warehouse


def build_temperatures(
    source_dir: str,
    warehouse: Warehouse,
    *,
    from_layer: str = "staging",
    multiline: bool = False,
    snapshots: bool = False,
) -> DataFrame:
    """Build and audit the staging, modeled and curated layers from the five temperature sources.

    The sources are files or directories named ``city_temps.csv``, ``major_city_temps.csv``,
    ``country_temps.csv``, ``state_temps.csv`` and ``globe_temps.csv``. Violations do not fail the
    build; they are counted in ``audit.<layer>_temperatures``. Returns one row per stored table,
    with counts of rows, distinct keys, orphaned dates and major-city flags.
    """

    def read_source(table: str) -> DataFrame:
        source = STAGING_SOURCES[table]
        path = f"{source_dir}/{source}.csv"
        return read_csv(warehouse.spark, path, RAW_SCHEMAS[source], multiline=multiline)

    layers = _layers_from(from_layer)
    if "staging" in layers:
        warehouse.replace_all(
            {f"staging.{t}": read_source(t) for t in TEMPERATURE_TABLES["staging"]}
        )
    if "modeled" in layers:
        _model(warehouse, Dataset(warehouse), TEMPERATURE_TABLES["modeled"])
    countries = _get_country_names(warehouse.table("modeled.country"))
    audit_layer = partial(store_temperature_audit, warehouse, countries)
    run_concurrently(
        warehouse.spark,
        [partial(audit_layer, "staging"), partial(audit_layer, "modeled")],
    )
    _store_curated_tables(warehouse, TEMPERATURE_TABLES["curated"], snapshots)
    audit_layer("curated")
    counts = union_dataframes(
        warehouse.table(f"audit.{layer}_temperatures") for layer in LAYERS
    )
    return counts.drop("repeated_keys", "countryless_count")


def build_indicators(
    source: str,
    warehouse: Warehouse,
    *,
    schema_file: str | None = None,
    from_layer: str = "staging",
    multiline: bool = False,
    snapshots: bool = False,
) -> DataFrame:
    """Load the wide indicator CSV, split it by topic and unpivot its year columns.

    The header names differ, so columns are mapped by position to the JSON ``schema_file`` or the
    default schema. Returns the union of the four stored long-format tables, with a ``topic`` column.

    Both layers are audited as in ``audited_indicator_build``. Countries are checked against the
    temperature data only if it exists in the warehouse.
    """
    layers = _layers_from(from_layer)
    if "staging" in layers:
        schema = (
            read_schema_file(warehouse.spark, schema_file)
            if schema_file
            else WIDE_INDICATORS_SCHEMA
        )
        raw_df = read_csv(warehouse.spark, source, schema, multiline=multiline)
        warehouse.store("staging.indicators", raw_df, replace=True)
    dataset = Dataset(warehouse)
    if "modeled" in layers:
        _model(warehouse, dataset, TOPIC_CODES)
    temperatures = (
        dataset.table("curated.country")
        if warehouse.exists("curated.country")
        else None
    )
    _curate_and_audit_indicators(warehouse, dataset, temperatures, snapshots)
    return union_dataframes(
        prepend_literal_columns(warehouse.table(f"curated.{name}"), topic=name)
        for name in TOPIC_CODES
    )


def audited_indicator_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the wide and long topic tables, and return audit failure counts by country.

    A row fails ``key`` if its country and metric (plus year in the long layer) are duplicated. It
    fails ``population`` or ``country`` if its country is missing from the population topic or the
    curated temperatures, respectively. Failing rows are not dropped. Each layer's findings overwrite
    ``audit.<layer>_indicator_findings``, and its table counts overwrite ``audit.<layer>_indicators``.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    dataset = open_dataset(spark, data_dir)
    _model(warehouse, dataset, TOPIC_CODES)
    _curate_and_audit_indicators(
        warehouse, dataset, read_or_derive_table(warehouse, data_dir, "curated.country")
    )
    return union_dataframes(
        warehouse.table(f"audit.{layer}_indicator_findings") for layer in LAYERS[1:]
    )


def load_csv(
    source: str,
    warehouse: Warehouse,
    table: str,
    *,
    schema_file: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load any CSV source with a header into ``staging.<table>``.

    Columns are mapped by position to the JSON ``schema_file``. Without one, column names come from
    the header and types are inferred.
    """
    spark = warehouse.spark
    if schema_file:
        schema = read_schema_file(spark, schema_file)
    else:
        schema = infer_schema(spark, source, multiline=multiline)
    raw_df = read_csv(spark, source, schema, multiline=multiline)
    return warehouse.store(f"staging.{table}", raw_df, replace=True)


def _layers_from(layer: str) -> tuple[str, ...]:
    if layer not in LAYERS:
        raise ValueError(f"{layer!r} is not one of the layers {', '.join(LAYERS)}")
    return LAYERS[LAYERS.index(layer) :]


def _model(warehouse: Warehouse, dataset: Dataset, tables: Iterable[str]) -> None:
    warehouse.replace_all(
        {f"modeled.{name}": dataset.derive(f"modeled.{name}") for name in tables}
    )


def _store_curated_tables(
    warehouse: Warehouse, tables: Iterable[str], snapshots: bool
) -> None:
    write_jobs = [
        partial(store_curated, warehouse, table, snapshots=snapshots)
        for table in tables
    ]
    run_concurrently(warehouse.spark, write_jobs)


def _get_country_names(temperatures: DataFrame) -> DataFrame:
    return materialize(temperatures.select("country").distinct())


def _curate_and_audit_indicators(
    warehouse: Warehouse,
    dataset: Dataset,
    temperatures: DataFrame | None,
    snapshots: bool = False,
) -> None:
    """Audit the modeled topic tables, unpivot them into the curated layer, and audit the result."""
    countries = None if temperatures is None else _get_country_names(temperatures)
    store_indicator_audit(warehouse, countries, "modeled")
    _store_curated_tables(warehouse, TOPIC_CODES, snapshots)
    store_indicator_audit(warehouse, countries, "curated")
    if warehouse.exists(CELLS):
        warehouse.store(CELLS, dataset.derive(CELLS), replace=True)
