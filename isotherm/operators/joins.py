"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

# Maximum number of keys ``prefilter`` broadcasts. Each is hashed to 8 bytes regardless of length.
MAX_BROADCAST_KEYS = 1_000_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table that has few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution (AQE)
    splits the skewed partitions, but only if each side of the join has its own shuffle, which a
    lookup just grouped by the same keys lacks. Also joining on a key's hash forces that shuffle.

    The result has the columns of ``rows`` in their order, then the lookup's other columns.
    """
    _require_matching_key_types(rows, lookup, keys)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    equality_op = "<=>" if match_nulls else "="
    conditions = [f"`{key}` {equality_op} `{key_aliases[key]}`" for key in keys]
    conditions.append(f"hash(`{keys[-1]}`) = hash(`{key_aliases[keys[-1]]}`)")
    joined = rows.join(
        lookup.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def skew_aware_left_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a right side that may also be skewed, which Spark splits only in inner joins."""
    unmatched = lookup_join(rows, right.select(*keys).distinct(), keys, "left_anti")
    return lookup_join(rows, right, keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def join_on_month(
    rows: DataFrame, monthly_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast join on ``dt`` to a table with one row per month, which bounds its size."""
    return rows.join(broadcast(monthly_lookup), "dt", how)


def prefilter(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    *,
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Drop rows whose key is not in ``wanted`` during the scan, to reduce a later shuffle.

    Every row with a key in ``wanted`` is kept, using null-safe matching. False positives are
    possible, and nothing is filtered if there are too many distinct keys to broadcast their
    hashes. ``wanted`` is evaluated once.
    """
    _require_matching_key_types(rows, wanted, keys)
    hashes = wanted.select(xxhash64(*keys).alias("_wanted")).distinct()
    hashes = hashes.limit(max_keys + 1).toArrow()
    if len(hashes) > max_keys:
        return rows
    hashes = broadcast(rows.sparkSession.createDataFrame(hashes))
    return rows.join(hashes, xxhash64(*keys) == col("_wanted"), "left_semi")


def _require_matching_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if key types differ, since equal values would hash differently and silently not match."""
    for key in keys:
        types = {df.schema[key].dataType.simpleString() for df in (left, right)}
        if len(types) > 1:
            raise TypeError(
                f"the key {key} has different types: {' and '.join(sorted(types))}"
            )
