"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from isotherm.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without one uses the system's temporary folder. A cluster has to name its own,
    since its executors share no local disk.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that exists for the lifetime of the application."""
    return files.TemporaryFolder(
        spark, get_shared_folder(spark), f"isotherm-{purpose}"
    ).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates lineage like a checkpoint. It also gives the optimizer accurate size statistics
    and enables column pruning for each reader.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "stage"))


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


class MaterializationScope(AbstractContextManager):
    """Context manager that materializes DataFrames and deletes their files on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, files.TemporaryFolder] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame for the lifetime of this scope. See ``materialize``."""
        folder = files.TemporaryFolder(
            self._spark, get_shared_folder(self._spark), "isotherm-stage"
        )
        materialized_df = _write_and_read(rows, folder.path)
        self._folders[materialized_df] = folder
        return materialized_df

    def replace(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's result, then delete the files of ``previous_df``."""
        next_df = self.store(rows)
        self._folders.pop(previous_df).remove()
        return next_df

    def __exit__(self, *_: object) -> None:
        while self._folders:
            self._folders.popitem()[1].remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action instead of waiting for garbage collection.

    The setting applies to the whole session until the context exits.
    """
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, original_setting or "true")
    try:
        yield
    finally:
        if original_setting is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes. Lineage is kept to recompute lost blocks."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
