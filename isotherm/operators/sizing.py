"""Derive partition counts from input size to bound the amount of data per task.

Spark sizes partitions by compressed bytes and never exceeds the session's partition count. A
reading takes about five bytes in Parquet but well over a hundred in a sort or hash table.
"""

import math

from pyspark.sql import DataFrame

from isotherm.session import get_shuffle_partitions
from isotherm.sources import files

# Target on-disk bytes per task, roughly one million readings.
TASK_BYTES = 4 << 20

# Maximum number of files to sample when estimating the input size.
_MEASURED_FILES = 64


def task_count(rows: DataFrame) -> int:
    """Return a partition count based on input file size, and at least the default parallelism."""
    spark = rows.sparkSession
    input_bytes = _estimate_input_bytes(rows)
    num_partitions = (
        get_shuffle_partitions(spark)
        if input_bytes is None
        else math.ceil(input_bytes / TASK_BYTES)
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def is_small(rows: DataFrame) -> bool:
    """Return whether the input is file-backed and small enough for a single task."""
    input_bytes = _estimate_input_bytes(rows)
    return input_bytes is not None and input_bytes <= 2 * TASK_BYTES


def _estimate_input_bytes(rows: DataFrame) -> float | None:
    paths = sorted(map(files.from_uri, rows.inputFiles()))
    if not paths:
        return None
    sampled_paths = paths[:: math.ceil(len(paths) / _MEASURED_FILES)]
    sampled_bytes = sum(
        files.size_in_bytes(rows.sparkSession, path) for path in sampled_paths
    )
    return sampled_bytes * len(paths) / len(sampled_paths)
