"""Ingestion jobs for raw, unvalidated supplier files, stored as one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from isotherm.operators import csv_lines
from isotherm.schemas import CITY_SCHEMA, WIDE_INDICATORS_SCHEMA
from isotherm.sources.raw import read_raw
from isotherm.sources.scratch import cached
from isotherm.sources.warehouse import Warehouse


def load_lines(
    lines_df: DataFrame, schema: StructType, warehouse: Warehouse, table: str
) -> DataFrame:
    """Parse valid lines into ``staging.<table>`` and write invalid lines to ``rejected.<table>``.

    Both tables are overwritten, so reruns are idempotent. Returns the loaded, typed rows.
    """
    with cached(csv_lines.validate_lines(lines_df, schema)) as validated_df:
        warehouse.replace_all(
            {
                f"staging.{table}": csv_lines.select_valid_rows(validated_df),
                f"rejected.{table}": csv_lines.select_rejected_lines(validated_df),
            }
        )
    return warehouse.table(f"staging.{table}")


def _find_validation_errors(lines_df: DataFrame, schema: StructType) -> DataFrame:
    return csv_lines.find_invalid_lines(lines_df, schema).drop("raw_line")


def load_city_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse supplier city files into typed rows without failing the load on invalid lines.

    Valid lines are written to ``staging.city_files`` and returned with their ``line_id``. Invalid
    lines are written to ``rejected.city_files``. Headers are skipped and duplicates are preserved.
    """
    lines_df = read_raw(spark, data_dir, "city_csv_lines")
    return load_lines(
        lines_df, CITY_SCHEMA, warehouse or Warehouse.temporary(spark), "city_files"
    )


def load_indicator_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse supplier indicator files into typed rows, mapping their 61 fields by position.

    Valid lines are written to ``staging.indicator_files`` and returned. Invalid lines are written
    to ``rejected.indicator_files``.
    """
    lines_df = read_raw(spark, data_dir, "indicator_csv_lines")
    warehouse = warehouse or Warehouse.temporary(spark)
    return load_lines(lines_df, WIDE_INDICATORS_SCHEMA, warehouse, "indicator_files")


def validate_city_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file, line number and error for each invalid city line. Writes nothing.

    ``reason`` is the first failed check: ``quotes``, ``fields``, ``date`` or ``number``.
    """
    return _find_validation_errors(
        read_raw(spark, data_dir, "city_csv_lines"), CITY_SCHEMA
    )


def validate_indicator_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file, line number and error for each invalid indicator line. Writes nothing."""
    return _find_validation_errors(
        read_raw(spark, data_dir, "indicator_csv_lines"), WIDE_INDICATORS_SCHEMA
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each raw city file to help detect schema drift.

    A column is a date, bigint or double if all its values parse as that type, and a string
    otherwise. Lines whose field count differs from their file's header are ignored.
    """
    return csv_lines.infer_column_types(read_raw(spark, data_dir, "city_csv_lines"))
