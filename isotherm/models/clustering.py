"""Climate types: k-means over the cities' seasonal temperature profiles."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_min,
    col,
    count_if,
    desc,
    expr,
    lit,
    struct,
    transform,
)

from isotherm.operators.series import MONTHS, compute_seasonal_profiles
from isotherm.plans.layers import open_dataset
from isotherm.schemas import CITY_SERIES_KEY
from isotherm.sources.scratch import materialize

Profile = Sequence[float]

# Distances up to this (in squared degrees) are rounding error and never seed a separate cluster.
_SAME_PROFILE = 1e-18


def climate_types(spark: SparkSession, data_dir: str, *, types: int = 6) -> DataFrame:
    """Cluster cities into climate types by k-means on their twelve monthly mean temperatures.

    Cities missing a calendar month are dropped.
    """
    profiles = materialize(
        compute_seasonal_profiles(open_dataset(spark, data_dir).table("staging.city"))
    )
    return cluster_profiles(profiles, types).select(
        *CITY_SERIES_KEY, "mean_temp", "climate_type"
    )


def cluster_profiles(
    profiles: DataFrame, types: int, *, tolerance: float = 0.01
) -> DataFrame:
    """Add a ``climate_type`` cluster label to rows with ``profile`` and ``mean_temp`` columns.

    Lloyd's algorithm is initialized from quantile bins of mean temperature, which MLlib's k-means
    does not support. The result is therefore reproducible and never fits worse than those bins.
    It stops once the fraction of rows that would change cluster is at most ``tolerance``. Each
    iteration is one aggregation that returns ``types`` rows.
    """
    total = profiles.count()
    labels = _temperature_bands(profiles, total, types)
    summary = _summarize_clusters(profiles, labels, labels)
    while summary:
        centroids = _reseed_empty_clusters(
            profiles, [row["centre"] for row in summary], types
        )
        new_labels = _nearest_centroid(centroids)
        same_cluster_ids = len(centroids) == len(summary) == summary[-1]["type"] + 1
        summary = _summarize_clusters(profiles, new_labels, labels)
        if (
            same_cluster_ids
            and sum(row["moved"] for row in summary) <= tolerance * total
        ):
            break
        labels = new_labels
    return profiles.withColumn("climate_type", labels)


def _temperature_bands(profiles: DataFrame, total: int, types: int) -> Column:
    sizes = [total // types + (band < total % types) for band in range(types)]
    quantiles = [(end - 0.5) / total for end in accumulate(sizes) if end < total]
    bin_edges = (
        profiles.approxQuantile("mean_temp", quantiles, 1e-4) if quantiles else []
    )
    return sum(((col("mean_temp") > edge).cast("int") for edge in bin_edges), lit(0))


def _summarize_clusters(
    profiles: DataFrame, labels: Column, before: Column
) -> list[Row]:
    """Return each non-empty cluster's centroid and count of reassigned rows, sorted by label."""
    centroid = expr(
        f"array({', '.join(f'avg(profile[{month - 1}])' for month in MONTHS)})"
    )
    clusters = profiles.withColumns({"type": labels, "before": before}).groupBy("type")
    reassigned = count_if(col("type") != col("before"))
    return sorted(
        clusters.agg(centroid.alias("centre"), reassigned.alias("moved")).collect()
    )


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: list[Profile], types: int
) -> list[Profile]:
    """Reseed each empty cluster with the profile farthest from all centroids, if one remains."""
    while len(centroids) < types:
        distances = profiles.select(
            array_min(_squared_distances(centroids)).alias("distance"), "profile"
        )
        farthest = distances.orderBy(desc("distance"), "profile").first()
        if farthest["distance"] <= _SAME_PROFILE:
            break
        centroids = [*centroids, farthest["profile"]]
    return centroids


def _squared_distances(centroids: Sequence[Profile]) -> Column:
    """Return the squared distance from a row's profile to each centroid."""
    arrays = [
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    ]
    return expr(
        f"transform(array({', '.join(arrays)}), centre -> aggregate("
        "zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, d) -> total + d))"
    )


def _nearest_centroid(centroids: Sequence[Profile]) -> Column:
    indexed = transform(
        _squared_distances(centroids), lambda d, i: struct(d.alias("d"), i.alias("i"))
    )
    return array_min(indexed)["i"]
