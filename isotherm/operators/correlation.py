"""Pearson correlations between yearly series, each stored as an array with one element per year."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, ceil, count, inline_outer

from isotherm.operators.joins import lookup_join
from isotherm.operators.rows import repartition_for_parallelism
from isotherm.schemas import YEARS
from isotherm.shipping import ship_library

# Approximate number of series on each side of a tile in the per-country self-join.
TILE_SERIES = 256

_STATISTICS = ("correlation", "x_span", "y_span", "x_magnitude", "y_magnitude")


def to_yearly_matrix(series: pa.Array) -> np.ndarray:
    """Convert arrays of yearly values to a matrix with one row per series and NaN for nulls."""
    return series.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(YEARS))


def with_correlation(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """Replace two array columns with statistics computed over their overlapping years.

    Adds ``year_count``, ``correlation`` (null if either series is constant), and each series' range
    and maximum absolute value. Values are scaled first, so any finite magnitude is supported.
    """
    ship_library(pairs.sparkSession)
    schema = ", ".join(
        ["year_count bigint", *[f"{name} double" for name in _STATISTICS]]
    )
    other_columns = [name for name in pairs.columns if name not in (x, y)]
    stats = pairs.select(
        *other_columns, arrow_udf(_correlate, schema)(x, y).alias("found")
    )
    return stats.select(*other_columns, inline_outer(array("found")))


def generate_series_pairs(series: DataFrame) -> DataFrame:
    """Self-join materialized series to produce every unordered pair within each ``country``.

    ``metric_code`` and ``cells`` get the suffixes ``_a`` and ``_b``. Countries with many series are
    split into tiles to distribute the join across tasks.
    """
    grid_sizes = series.groupBy("country").agg(
        ceil(count("*") / TILE_SERIES).alias("side")
    )
    replicated = lookup_join(series, grid_sizes, ["country"]).selectExpr(
        "country",
        "metric_code",
        "cells",
        "pmod(xxhash64(metric_code), side)",
        "explode(sequence(0L, side - 1))",
    )
    tile_key = ["country", "row", "column"]
    left = repartition_for_parallelism(
        replicated.toDF("country", "metric_code_a", "cells_a", "row", "column"),
        *tile_key,
    )
    right = replicated.toDF("country", "metric_code_b", "cells_b", "column", "row")
    return (
        left.join(right, tile_key)
        .filter("metric_code_a < metric_code_b")
        .drop("row", "column")
    )


def _correlate(first: pa.Array, second: pa.Array) -> pa.Array:
    values = np.stack([to_yearly_matrix(first), to_yearly_matrix(second)])
    overlap_mask = np.isfinite(values).all(axis=0)
    values = np.where(overlap_mask, values, 0)
    year_counts = overlap_mask.sum(axis=1)
    magnitudes = np.abs(values).max(axis=2)
    with np.errstate(all="ignore"):
        spans = values.max(axis=2, where=overlap_mask, initial=-np.inf)
        spans -= values.min(axis=2, where=overlap_mask, initial=np.inf)
        values = np.ldexp(values, -np.frexp(magnitudes)[1][..., None])
        x, y = (values - (values.sum(axis=2) / year_counts)[..., None]) * overlap_mask
        pearson = np.vecdot(x, y) / np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))
    pearson = pa.array(np.clip(pearson, -1, 1), mask=~(spans > 0).all(axis=0))
    return pa.StructArray.from_arrays(
        [year_counts, pearson, *spans, *magnitudes], ["year_count", *_STATISTICS]
    )
