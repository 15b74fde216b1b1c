"""Shuffle a table uniformly at random into equal-sized shards using a single exchange.

Under a uniform shuffle, the row counts sent from each partition to each shard follow a multivariate
hypergeometric distribution, so these counts are sampled first. Each partition then randomly assigns
its rows to shards, and each shard permutes the rows it receives (Gustedt, "Efficient sampling of
random permutations", 2008).
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    floor,
    lit,
    pmod,
    row_number,
)

from isotherm.llm.arrays import sizes_to_offsets, run_starts
from isotherm.llm.corpus import unique_column_name
from isotherm.llm.locators import ensure_parquet_backed, locator
from isotherm.session import get_shuffle_partitions
from isotherm.shipping import ship_library

# Consecutive rows of one file per logical partition, independent of how Spark splits its scans.
PARTITION_ROWS = 1 << 18

_TICKET = ("shard", "lot", "serial")


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous position in its shard. Both are zero-based.

    Shard sizes differ by at most one row. The result depends on the seed and the storage order of
    the rows, not their values: nulls, long texts and duplicates are treated like any other row.
    Existing ``shard`` or ``slot`` columns are replaced. Empty input produces empty output.

    Each shard is permuted in several blocks, so no task holds a whole shard. Collected and
    broadcast data has one row per file or block, comparable to Spark's own file and task lists.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    df = ensure_parquet_backed(df)
    assignment_col, block_col, offset_col = (
        unique_column_name(df, name) for name in ("ticket", "block", "first")
    )
    blocks_per_shard = ceil(4 * get_shuffle_partitions(df.sparkSession) / shards)
    assigned = df.withColumn(
        assignment_col, _assign_shards(df, shards, seed)
    ).withColumns(
        {
            "shard": col(assignment_col).shard,
            block_col: pmod(col(assignment_col).lot, lit(blocks_per_shard)),
        }
    )
    # This pass reads only row positions, not data columns.
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(block_col))
    block_sizes = assigned.groupBy("shard", block_col).count()
    offsets = block_sizes.select(
        "shard", block_col, (running_count - col("count")).alias(offset_col)
    )
    rank = row_number().over(
        Window.partitionBy("shard", block_col).orderBy(assignment_col)
    )
    sharded = assigned.join(broadcast(offsets), ["shard", block_col])
    sharded = sharded.withColumn("slot", col(offset_col) + rank - 1)
    input_columns = [
        df[i]
        for i, name in enumerate(df.columns)
        if name.lower() not in ("shard", "slot")
    ]
    return sharded.select(*input_columns, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a new directory ``<path>/shard=<n>``, with every file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def partition_shard_counts(
    bounds: np.ndarray, partition: int, shards: int, seed: int
) -> np.ndarray:
    """Return how many rows a partition sends to each shard, given all partitions' row offsets.

    Shard capacity is split between the two halves of the partition range, then recursively within
    the half containing this partition. Each split has its own seed, so every task computes its row
    of the same communication matrix in a few steps without materializing the full matrix.
    """
    capacities = bounds[-1] // shards + (np.arange(shards) < bounds[-1] % shards)
    start, stop = 0, len(bounds) - 1
    while stop - start > 1:
        mid = (start + stop) // 2
        rng = np.random.default_rng([seed, start, stop])
        left_counts = _sample_multivariate_hypergeometric(
            capacities, int(bounds[mid] - bounds[start]), rng
        )
        if partition < mid:
            capacities, stop = left_counts, mid
        else:
            capacities, start = capacities - left_counts, mid
    return capacities


def _sample_multivariate_hypergeometric(
    capacities: np.ndarray, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    counts, remaining = [], int(capacities.sum())
    for capacity in capacities.tolist():
        remaining -= capacity
        counts.append(hypergeometric(capacity, remaining, n_draws, rng))
        n_draws -= counts[-1]
    return np.array(counts)


def hypergeometric(
    n_good: int, n_bad: int, n_draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of good items in ``n_draws`` draws without replacement.

    NumPy's sampler is limited to a billion items. This one uses inverse transform sampling over
    all outcomes whose probability is non-negligible in double precision.
    """
    mean = n_draws * n_good // max(n_good + n_bad, 1)
    radius = 5 * isqrt(min(n_draws, n_good, n_bad)) + 10
    lower = max(0, n_draws - n_bad, mean - radius)
    upper = min(n_draws, n_good, mean + radius)
    k = np.arange(lower, upper, dtype=np.float64)
    pmf_ratios = (n_good - k) * (n_draws - k) / ((k + 1) * (n_bad - n_draws + k + 1))
    log_weights = np.append(0, np.cumsum(np.log(pmf_ratios)))
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return lower + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))


def _assign_shards(df: DataFrame, shards: int, seed: int) -> Column:
    """Return a struct of each row's ``shard``, random sort key ``lot`` and tiebreaker ``serial``."""
    spark = df.sparkSession
    row_locator = locator(df)
    partition_rows = PARTITION_ROWS
    partitions = sorted(
        df.groupBy(row_locator.file, floor(row_locator.row / partition_rows))
        .count()
        .collect()
    )
    partition_ids = {(file, part): i for i, (file, part, _) in enumerate(partitions)}
    plan_broadcast = spark.sparkContext.broadcast(
        (partition_ids, sizes_to_offsets([size for *_, size in partitions]))
    )

    def assign_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        partition_lookup, bounds = plan_broadcast.value
        get_assignments = lru_cache(maxsize=1)(
            partial(_assign_partition_shards, bounds, shards, seed)
        )
        for paths, positions in batches:
            paths, (parts, offsets) = paths.dictionary_encode(), np.divmod(
                positions, partition_rows
            )
            starts = np.flatnonzero(run_starts(paths.indices.to_numpy(), parts))
            yield pa.concat_arrays(
                get_assignments(
                    partition_lookup[paths[start].as_py(), parts[start]]
                ).take(run_offsets)
                for start, run_offsets in zip(
                    starts, np.split(offsets, starts[1:]), strict=True
                )
            )

    ship_library(spark)
    return arrow_udf(assign_batches, "shard int, lot bigint, serial bigint")(
        row_locator.file, row_locator.row
    )


def _assign_partition_shards(
    bounds: np.ndarray, shards: int, seed: int, partition: int
) -> pa.Array:
    """Expand a partition's per-shard counts into randomly permuted per-row shard assignments."""
    rng = np.random.default_rng([seed, partition, partition + 1])
    shard_ids = np.repeat(
        np.arange(shards, dtype=np.int32),
        partition_shard_counts(bounds, partition, shards, seed),
    )
    sort_keys = rng.integers(1 << 63, size=len(shard_ids))
    row_ids = np.arange(*bounds[partition:][:2])
    return pa.StructArray.from_arrays(
        [rng.permutation(shard_ids), sort_keys, row_ids], _TICKET
    )
