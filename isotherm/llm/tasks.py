"""Helpers for running NumPy code on blocks of text inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, sha2, unhex

from isotherm.llm.arrays import BLOCK_BYTES, binary_array, iter_blocks
from isotherm.llm.corpus import text_or_empty
from isotherm.shipping import ship_library

Batches = Iterator[pa.RecordBatch]

# Vectors are summed in slices of this length to distribute the reduction across executors.
_SLICE_LENGTH = 4096
# Approximate number of keys a task buffers before emitting partial counts.
_KEY_BATCH_SIZE = 4_500_000


def utf8(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def sha256(column: Column) -> Column:
    """Return the 32-byte SHA-256 digest of each binary value."""
    return unhex(sha2(column, 256))


def map_blocks(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply a function to a non-null binary column in blocks of bounded size."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in iter_blocks(batch, block_bytes)]
        )

    ship_library(SparkSession.active())
    return arrow_udf(apply, return_type)(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Ship this library to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def count_keys(
    df: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Count the 64-bit keys extracted from a single binary column, returning ``key`` and ``count``."""

    def aggregate_keys(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique_counts(np.concatenate(buffer).view(np.int64))
        return pa.record_batch([keys, counts], ["key", "count"])

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.extend(map(extract_keys, iter_blocks(batch.column(0))))
            if sum(map(len, buffer)) >= _KEY_BATCH_SIZE:
                yield aggregate_keys(buffer)
                buffer = []
        if buffer:
            yield aggregate_keys(buffer)

    partial_counts = map_batches(df, count_partition, "key bigint, count bigint")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def sum_over_tasks(
    df: DataFrame, compute_vector: Callable[[Batches], np.ndarray], length: int
) -> np.ndarray:
    """Compute one vector per partition and sum them, collecting only the total to the driver."""

    def emit_slices(batches: Batches) -> Batches:
        vector = compute_vector(batches).astype(np.float64)
        if vector.any():
            starts = np.arange(0, length, _SLICE_LENGTH)
            parts = binary_array(vector, np.append(starts, length))
            yield pa.record_batch([starts, parts], ["start", "part"])

    def sum_slices(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for start, part in zip(*batch.to_pydict().values(), strict=True):
                sums[start] = sums.get(start, 0) + np.frombuffer(part)
        for start, part in sums.items():
            yield pa.record_batch([[start], [part.tobytes()]], ["start", "part"])

    schema = "start bigint, part binary"
    slices = map_batches(df, emit_slices, schema).repartition("start")
    total = np.zeros(length)
    for start, part in slices.mapInArrow(sum_slices, schema).collect():
        total[start : start + _SLICE_LENGTH] = np.frombuffer(part)
    return total
