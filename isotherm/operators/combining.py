"""Combine city series that cover different years into one series per country."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    map_from_entries,
    struct,
)

from isotherm.operators.grouping import split_by_group_size
from isotherm.operators.joins import lookup_join
from isotherm.schemas import CITY_SERIES_KEY
from isotherm.sources.scratch import materialize

_LEVELS_SCHEMA = "country string, yr int, series_count bigint, plain_temp double, combined_temp double"


def combine_series(
    yearly: DataFrame, iterations: int, *, task_limit: int = 500_000
) -> DataFrame:
    """Fit ``temperature = level(country, yr) + offset(city)`` by alternating means.

    Offsets start at zero, so the initial level, ``plain_temp``, is the unadjusted mean across
    cities. ``combined_temp`` is the level after ``iterations``.

    A country with at most ``task_limit`` yearly values is fitted in a single task. Larger countries
    use a distributed fit, where each iteration shuffles only partial sums per year.
    """
    small_groups, large_groups = split_by_group_size(
        materialize(yearly), ["country"], task_limit
    )
    levels = _fit_with_arrow(small_groups, iterations)
    return (
        levels
        if large_groups is None
        else levels.union(_fit_distributed(large_groups, iterations))
    )


def _fit_with_arrow(yearly: DataFrame, iterations: int) -> DataFrame:
    def fit_country(table: pa.Table) -> pa.Table:
        values = table["temperature"].to_numpy()
        city_idx = table["city"].combine_chunks().dictionary_encode().indices.to_numpy()
        years, year_idx = np.unique(table["yr"].to_numpy(), return_inverse=True)
        levels, offsets = [], 0.0
        for _ in range(iterations):
            levels.append(
                np.bincount(year_idx, values - offsets) / np.bincount(year_idx)
            )
            offsets = (
                np.bincount(city_idx, values - levels[-1][year_idx])
                / np.bincount(city_idx)
            )[city_idx]
        return pa.table(
            {
                "country": table["country"][: len(years)],
                "yr": years,
                "series_count": np.bincount(year_idx),
                "plain_temp": levels[0],
                "combined_temp": levels[-1],
            }
        )

    return yearly.groupBy("country").applyInArrow(fit_country, _LEVELS_SCHEMA)


def _fit_distributed(yearly: DataFrame, iterations: int) -> DataFrame:
    years = collect_list(struct("yr", "temperature")).alias("years")
    cities = materialize(yearly.groupBy(*CITY_SERIES_KEY).agg(years).drop("city"))
    offsets = cities.withColumn("offset", lit(0.0))
    for _ in range(iterations - 1):
        offsets = _estimate_offsets(cities, _estimate_levels(offsets))
    return _estimate_levels(offsets)


def _estimate_levels(cities: DataFrame) -> DataFrame:
    return (
        cities.select("country", "offset", inline("years"))
        .groupBy("country", "yr")
        .agg(
            count("*").alias("series_count"),
            avg("temperature").alias("plain_temp"),
            avg(col("temperature") - col("offset")).alias("combined_temp"),
        )
    )


def _estimate_offsets(cities: DataFrame, levels: DataFrame) -> DataFrame:
    level_by_year = map_from_entries(collect_list(struct("yr", "combined_temp"))).alias(
        "by_year"
    )
    level_maps = levels.groupBy("country").agg(
        level_by_year, expr("sequence(min(yr), max(yr)) AS span")
    )
    # Map lookups are linear scans in Spark, so store the levels in an array.
    level_arrays = level_maps.selectExpr(
        "country",
        "span[0] AS first_year",
        "transform(span, yr -> by_year[yr]) AS level",
    )
    residual_sum_sql = "aggregate(years, 0D, (total, y) -> total + y.temperature - level[y.yr - first_year])"
    return lookup_join(
        cities, materialize(level_arrays), ["country"], "left"
    ).selectExpr("country", "years", f"{residual_sum_sql} / size(years) AS offset")
