"""Warehouse tables: Parquet on shared storage, registered in the Spark catalog."""

import re
import uuid
from collections.abc import Mapping
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from isotherm.operators.rows import conform_to_schema
from isotherm.session import run_concurrently
from isotherm.sources import files
from isotherm.sources.keyed_table import KeyedLayout, KeyedTable
from isotherm.sources.live_tables import CORRECTIONS, LIVE_TABLES
from isotherm.sources.parts import (
    BATCH,
    VERSION,
    Part,
    list_committed_parts,
    write_part_if_absent,
    write_part,
)
from isotherm.sources.scratch import create_scratch_folder

_TABLE_NAME = re.compile(r"[a-z][a-z0-9_]*\.[a-z][a-z0-9_]*")


class TableExistsError(RuntimeError):
    """Raised when an existing table would be overwritten without an explicit request."""


class TableNotFoundError(LookupError):
    """Raised when reading a table that has not been written yet."""


class Warehouse:
    """Manages the tables under one root folder, each named ``layer.table``.

    A table is either written in full as a new version, appended to in numbered batches, or merged
    into by key. Every write is atomic. The files are the source of truth; the catalog entry, in
    the ``prefix + layer`` namespace, exposes them to SQL users and views.

    A curated table may also have corrections. They are stored separately and merged on read, both
    in jobs and through the catalog, so they survive a rebuild of the table.

    Each table supports concurrent readers but only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse with unique namespaces for the lifetime of the application."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"run_{uuid.uuid4().hex[:12]}_",
        )

    def folder(self, name: str) -> str:
        """Return the table's storage location."""
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(f"{name!r} is not a table name of the form layer.table")
        return f"{self.root}/{name.replace('.', '/')}"

    def catalog_name(self, name: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return self.prefix + name

    def exists(self, name: str) -> bool:
        """Return whether the table has at least one committed write."""
        if name in LIVE_TABLES:
            return bool(self.keyed(LIVE_TABLES[name]).parts())
        return bool(self._versions(name) or self._batches(name))

    def table_names(self) -> list[str]:
        """List the names of all tables with a committed write, including keyed tables."""
        markers = files.glob(self.spark, f"{self.root}/*/*/*-*/_SUCCESS")
        return sorted({".".join(marker.split("/")[-4:-2]) for marker in markers})

    def table(self, name: str) -> DataFrame:
        """Read the table's current state. Later writes do not affect the returned DataFrame."""
        if name in LIVE_TABLES and self.exists(name):
            return self.keyed(LIVE_TABLES[name]).read()
        base_df = self.as_built(name)
        corrections = self._corrections(name)
        return (
            corrections.applied_to(base_df).select(base_df.columns)
            if corrections
            else base_df
        )

    def as_built(self, name: str) -> DataFrame:
        """Read the base table without applying corrections."""
        parts = self._versions(name)[-1:] or self._batches(name)
        if not parts:
            raise TableNotFoundError(f"{name} is not stored in {self.root}")
        schema = self._schema(parts[-1])
        return self.spark.read.schema(schema).parquet(*[part.path for part in parts])

    def table_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist yet."""
        return (
            self.table(name)
            if self.exists(name)
            else self.spark.createDataFrame([], schema)
        )

    def store(
        self,
        name: str,
        df: DataFrame,
        *,
        schema: StructType | None = None,
        replace: bool = False,
    ) -> DataFrame:
        """Write a new full version of the table, conformed to ``schema`` if given, and read it."""
        versions = self._versions(name)
        if versions and not replace:
            raise TableExistsError(f"{name} is already stored in {self.root}")
        if schema is not None:
            df = conform_to_schema(df, schema)
        next_version = versions[-1].number + 1 if versions else 1
        part = write_part(df, self.folder(name), VERSION, next_version)
        self._schemas[part.path] = df.schema
        self._publish_version(name, part)
        return self.table(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace several independent tables concurrently."""
        write_tasks = [
            partial(self.store, name, df, replace=True) for name, df in tables.items()
        ]
        run_concurrently(self.spark, write_tasks)

    def append(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping the write if ``batch_id`` is already committed.

        In the catalog each batch is a partition, so SQL users see an extra ``batch_id`` column.
        """
        part = write_part_if_absent(df, self.folder(name), BATCH, batch_id)
        self._publish_batches(name, df.schema, [part])

    def keyed(self, layout: KeyedLayout) -> KeyedTable:
        """Return a keyed table, which supports inserts, updates and deletes."""
        return KeyedTable(self.spark, self.folder(layout.name), layout)

    def correct(self, name: str, changes_df: DataFrame) -> None:
        """Apply inserts, updates and deletes to a stored curated table, without reading it."""
        self.keyed(CORRECTIONS[name]).merge(changes_df)
        self.publish(name)

    def publish(self, name: str) -> None:
        """Register a stored table in the catalog, e.g. for a session whose catalog is empty."""
        if versions := self._versions(name):
            self._publish_version(name, versions[-1])
        else:
            self._publish_batches(name, self.table(name).schema, self._batches(name))

    def create_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view from a query over catalog names and return it as a DataFrame."""
        self._create_namespace(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(name)} AS {query}")
        return self.spark.table(self.catalog_name(name))

    def _corrections(self, name: str) -> KeyedTable | None:
        corrections = self.keyed(CORRECTIONS[name]) if name in CORRECTIONS else None
        return corrections if corrections and corrections.parts() else None

    def _versions(self, name: str) -> list[Part]:
        return list_committed_parts(self.spark, self.folder(name), VERSION)

    def _batches(self, name: str) -> list[Part]:
        return list_committed_parts(self.spark, self.folder(name), BATCH)

    def _schema(self, part: Part) -> StructType:
        if part.path not in self._schemas:
            self._schemas[part.path] = self.spark.read.parquet(part.path).schema
        return self._schemas[part.path]

    def _create_namespace(self, name: str) -> None:
        layer = name.partition(".")[0]
        namespace = self.catalog_name(layer)
        location = _quote_sql_string(f"{self.root}/{layer}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {location}")

    def _publish_version(self, name: str, part: Part) -> None:
        corrections = self._corrections(name)
        if not corrections:
            self._publish_files(name, self._schema(part), part.path)
            return
        layout = corrections.layout
        base_table = f"{name}_as_built"
        folders = ",".join(
            change_part.path.rpartition("/")[2] for change_part in corrections.parts()
        )
        self._publish_files(base_table, self._schema(part), part.path)
        self._publish_files(
            layout.name, layout.schema, f"{self.folder(layout.name)}/{{{folders}}}"
        )
        if self._catalog_kind(name) == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.catalog_name(name)}")
        tables = {
            "built": self.catalog_name(base_table),
            "changes": self.catalog_name(layout.name),
        }
        self.create_view(name, corrections.overlay_query().format(**tables))

    def _publish_files(self, name: str, schema: StructType, location: str) -> None:
        self._create_namespace(name)
        table = self.catalog_name(name)
        columns_ddl = _columns_ddl(schema)
        if table_type := self._catalog_kind(name):
            if table_type != "EXTERNAL":
                raise TableExistsError(
                    f"the catalog name {table} belongs to another table"
                )
            if _columns_ddl(self.spark.table(table).schema) == columns_ddl:
                self.spark.sql(
                    f"ALTER TABLE {table} SET LOCATION {_quote_sql_string(location)}"
                )
                return
            # Dropping an external table does not delete its files.
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet "
            f"OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_string(location)}"
        )

    def _catalog_kind(self, name: str) -> str | None:
        catalog = self.spark.catalog
        table = self.catalog_name(name)
        return catalog.getTable(table).tableType if catalog.tableExists(table) else None

    def _publish_batches(
        self, name: str, schema: StructType, parts: list[Part]
    ) -> None:
        self._create_namespace(name)
        table = self.catalog_name(name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_columns_ddl(schema)}, batch_id BIGINT) "
            f"USING parquet PARTITIONED BY (batch_id) LOCATION {_quote_sql_string(self.folder(name))}"
        )
        partitions = " ".join(
            f"PARTITION (batch_id = {part.number}) LOCATION {_quote_sql_string(part.path)}"
            for part in parts
        )
        self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
