"""Skew-resistant deduplication, aggregation and ranking of rows per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from isotherm.operators.joins import lookup_join
from isotherm.sources.scratch import materialize

# Each group is shuffled into up to 2**10 buckets, each covering a range of key hashes.
_HASH_BUCKET_BITS = 10
# Enough sampled rows that a key far above the limit is almost certain to be detected.
_EXPECTED_SAMPLES_AT_LIMIT = 20


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key, sorted by ``order`` and then the other columns, nulls first.

    ``extra_aggs`` are additional aggregates over all rows of the key, computed in the same shuffle.
    """
    return _pick_per_key(df, keys, order, F.min, **extra_aggs)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key, sorted by ``order`` and then the other columns."""
    return _pick_per_key(df, keys, order, F.max)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    **extra_aggs: Column,
) -> DataFrame:
    # With partial aggregation, each task shuffles only one row per key.
    other_cols = [column for column in df.columns if column not in (*keys, *order)]
    aggregates = {"_row": agg_func(struct(*order, *other_cols)), **extra_aggs}
    aggregated = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    output_cols = [name if name in keys else f"_row.{name}" for name in df.columns]
    return aggregated.select(*output_cols, *extra_aggs)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of at most ``limit`` rows and larger groups (None if none exist)."""
    large_groups = materialize(df.groupBy(*keys).count().filter(col("count") > limit))
    if large_groups.isEmpty():
        return df, None
    return (
        lookup_join(df, large_groups, keys, "left_anti", match_nulls=True),
        lookup_join(df, large_groups, keys, "left_semi", match_nulls=True),
    )


def collect_sorted_records(fields: Sequence[str]) -> Column:
    """Collect a group's rows into an array of structs, sorted ascending with nulls first."""
    return sort_array(collect_list(struct(*fields)))


def find_skewed_keys(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Estimate from a sample which keys exceed ``limit`` rows. Use only to choose a query plan."""
    fraction = min(_EXPECTED_SAMPLES_AT_LIMIT / limit, 1.0)
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return sample_counts.filter(col("count") > fraction * limit).select(*keys)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    weight: Column,
    bucket: Column,
) -> DataFrame:
    """Add ``weight_before`` (sum over a group's preceding rows) and ``group_weight`` (its total).

    A plain window would sort a whole group in one task. Instead, ``bucket`` splits the group into
    buckets that are sorted independently and combined through their totals. It must be
    non-decreasing along ``order`` and have bounded cardinality. ``order`` must be unique within a
    group.
    """
    bucketed = df.withColumns({"_band": bucket, "_weight": weight})
    bucket_keys = [*group_cols, "_band"]
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *bucket_keys,
            _sum_preceding_weights(group_window.orderBy("_band")).alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_weight"),
        )
    )
    local_sums = bucketed.withColumn(
        "_within",
        _sum_preceding_weights(Window.partitionBy(*bucket_keys).orderBy(*order)),
    )
    return lookup_join(local_sums, offsets, bucket_keys, match_nulls=True).select(
        *df.columns,
        (col("_offset") + col("_within")).alias("weight_before"),
        "group_weight",
    )


def with_random_rank(
    df: DataFrame, keys: Sequence[str], group_cols: Sequence[str] = (), seed: int = 0
) -> DataFrame:
    """Add each row's zero-based ``position`` in a reproducible random order and its ``group_size``.

    ``keys`` must uniquely identify a row. Rows are ordered by key hash, so the order depends only
    on the seed and the set of keys.
    """
    hashed = df.withColumn("_ticket", xxhash64(lit(seed).cast("long"), *keys))
    bucket = shiftright("_ticket", 64 - _HASH_BUCKET_BITS)
    return with_running_totals(
        hashed, group_cols, ["_ticket", *keys], lit(1), bucket
    ).select(
        *df.columns,
        col("weight_before").alias("position"),
        col("group_weight").alias("group_size"),
    )


def _sum_preceding_weights(window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("_weight").over(cumulative_window) - col("_weight")
