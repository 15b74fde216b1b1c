"""Reproducible stratified sampling of whole series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from isotherm.operators.grouping import with_random_rank
from isotherm.operators.joins import lookup_join
from isotherm.sources.scratch import materialize


def sample_series(
    df: DataFrame,
    series_keys: Sequence[str],
    strata: Sequence[str],
    one_in: int,
    seed: int,
) -> DataFrame:
    """Sample exactly ``ceiling(n / one_in)`` of each stratum's n series, keeping all their rows.

    Series are sampled by key, so the result is independent of row order and series length.
    ``strata`` must be a subset of ``series_keys``. Key matching is null-safe.
    """
    ranked = with_random_rank(
        df.select(*series_keys).distinct(), series_keys, strata, seed
    )
    sampled_keys = ranked.filter(col("position") * one_in < col("group_size")).select(
        *series_keys
    )
    return lookup_join(
        df, materialize(sampled_keys), series_keys, "left_semi", match_nulls=True
    )
