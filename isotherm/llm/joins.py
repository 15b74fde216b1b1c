"""Join helpers for tables with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from isotherm.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Expects a narrow, materialized DataFrame."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Left-join to a lookup table with one row per key, salting the keys to mitigate skew.

    The salt is a hash of ``salt_by``. Lookup rows are replicated only for the salts that occur with
    their key, so a rare key needs one copy. ``df`` is read twice and should be materialized.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    df = df.withColumn("lane", pmod(xxhash64(salt_by), lit(num_salts)))
    salted_lookup = df.select(*keys, "lane").distinct().join(lookup_df, list(keys))
    return df.join(salted_lookup, [*keys, "lane"], "left").drop("lane")
