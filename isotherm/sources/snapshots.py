"""Human-readable snapshots of job stages, for debugging where a record was dropped or changed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from isotherm.sources.warehouse import Warehouse


def new_run_folder(warehouse: Warehouse, table: str) -> str:
    """Return the snapshot path for a new run, named after its target table and UTC timestamp."""
    return f"{warehouse.root}/snapshots/{table}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"


def write_snapshot(rows: DataFrame, run_folder: str, stage: str) -> None:
    """Write a stage's output as JSON Lines, including null fields.

    The files are gzipped, as plain text would be forty times the size of the input.
    """
    rows.write.json(f"{run_folder}/{stage}", compression="gzip", ignoreNullFields=False)
