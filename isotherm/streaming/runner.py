"""Helpers for reading raw tables as streams and writing streams to a warehouse."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from isotherm.schemas import RAW_SCHEMAS
from isotherm.sources import files
from isotherm.sources.warehouse import TableExistsError, Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a file stream.

    Without ``interval``, the stream processes all available files and stops, and the next run
    resumes from its checkpoint. With one, such as ``"5 minutes"``, it polls for new files until
    stopped.
    """

    interval: str | None = None
    max_files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, data_dir: str, source: str, trigger_config: Pace
) -> DataFrame:
    """Stream ``<data_dir>/<source>.parquet`` (a file or folder) with its declared schema."""
    return stream_parquet(
        spark, f"{data_dir}/{source}.parquet", RAW_SCHEMAS[source], trigger_config
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, trigger_config: Pace
) -> DataFrame:
    """Stream a single Parquet file or a folder that receives new files."""
    reader = spark.readStream.schema(schema)
    # By default Spark skips files that are a week older than the newest it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if trigger_config.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.max_files_per_batch)
    if files.is_file(spark, path):
        # The streaming file source accepts a single file only as a glob pattern.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    return reader.parquet(path)


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    tables: Sequence[str],
    trigger_config: Pace,
    output_mode: str = "append",
) -> None:
    """Run a stream until it terminates, calling ``write_batch`` to write each batch to ``tables``.

    On restart, Spark replays the last micro-batch with the same ID and the warehouse skips writes
    that are already committed. A stream that has lost its checkpoint would reuse batch IDs for
    different rows, so it refuses to start if any target table already exists.
    """
    checkpoint_dir = f"{warehouse.root}/progress/{tables[0]}"
    if not files.glob(warehouse.spark, f"{checkpoint_dir}/offsets/*"):
        if existing_tables := sorted(set(tables) & set(warehouse.table_names())):
            raise TableExistsError(
                f"{existing_tables[0]} is already stored, but {checkpoint_dir} is missing"
            )
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    (
        stream_df.writeStream.queryName(warehouse.catalog_name(tables[0]))
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_kwargs)
        .foreachBatch(write_batch)
        .start()
        .awaitTermination()
    )
