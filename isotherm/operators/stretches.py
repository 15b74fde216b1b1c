"""Partition readings by time bucket, co-locating a location's rows for several consecutive years.

These rows repeat the same location names, so they compress well in shuffle and output files.
Partitioning by month would degrade compression as the number of partitions grows.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from isotherm.operators.grouping import find_skewed_keys
from isotherm.operators.sizing import is_small, task_count

SPAN = "_span"

# Skew threshold: a time bucket with more rows than this is not assigned to a single task.
CROWDED_ROWS = 1_000_000


def apply_by_time_bucket(
    transform: Callable[..., DataFrame],
    location_col: str,
    *dfs: DataFrame,
    years: int = 10,
    crowded: Collection[int] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Apply a transform that only combines rows of one location and date, with bounded task size.

    The transform receives co-partitioned inputs with an extra ``SPAN`` column, and needs no shuffle
    if it groups by ``get_time_bucket_keys``. Skewed buckets (``crowded``, by default detected in the
    first input) are processed separately without repartitioning, so Spark can distribute them.
    """
    if crowded is None:
        crowded = find_skewed_time_buckets(dfs[0], location_col, years)
    tasks = tasks or max(map(task_count, dfs))
    bucketed_dfs = [_with_time_bucket(df, years) for df in dfs]
    if not crowded:
        return transform(
            *[df.repartition(tasks, location_col, SPAN) for df in bucketed_dfs]
        ).drop(SPAN)
    is_skewed = expr(
        f"xxhash64(`{location_col}`, {SPAN}) IN ({', '.join(f'{h}L' for h in crowded)})"
    )
    non_skewed_df = transform(
        *[
            df.filter(~is_skewed).repartition(tasks, location_col, SPAN)
            for df in bucketed_dfs
        ]
    )
    skewed_df = transform(*[df.filter(is_skewed).drop(SPAN) for df in bucketed_dfs])
    return non_skewed_df.drop(SPAN).unionByName(skewed_df)


def find_skewed_time_buckets(
    df: DataFrame, location_col: str, years: int, max_rows: int | None = None
) -> set[int]:
    """Return hashes of time buckets estimated to exceed ``max_rows``. Use only for plan selection."""
    if is_small(df):
        return set()
    skewed_keys = find_skewed_keys(
        _with_time_bucket(df, years), [location_col, SPAN], max_rows or CROWDED_ROWS
    )
    return {
        bucket_hash
        for (bucket_hash,) in skewed_keys.select(xxhash64(location_col, SPAN)).collect()
    }


def is_time_bucketed(df: DataFrame) -> bool:
    """Return whether ``apply_by_time_bucket`` has partitioned the DataFrame by time bucket."""
    return SPAN in df.columns


def get_time_bucket_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return grouping keys equivalent to location and ``dt`` that avoid reshuffling bucketed rows."""
    return [*keys, SPAN] if is_time_bucketed(df) else list(keys)


def _with_time_bucket(df: DataFrame, years: int) -> DataFrame:
    return df.withColumn(SPAN, expr(f"year(dt) div {years}"))
