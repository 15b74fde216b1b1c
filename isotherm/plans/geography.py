"""Geospatial analyses based on city coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, count, floor, pmod, radians, struct

from isotherm.operators.grouping import first_per_key
from isotherm.operators.joins import join_on_month, lookup_join
from isotherm.operators.neighbours import TARGET_POSITION, find_nearest_neighbours
from isotherm.operators.proximity import cluster_by_proximity
from isotherm.operators.rows import drop_null_rows
from isotherm.operators.sites import (
    POSITION_COLUMNS,
    SITE_KEY,
    get_distinct_sites,
    with_decimal_degrees,
)
from isotherm.plans.layers import open_dataset
from isotherm.schemas import LAND_TEMPERATURE, TEMPERATURE

GRID_DEGREES = 5

# Major cities whose distances differ by at most one metre are treated as tied.
_TIE_KM = 0.001


def gridded_land_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly global land temperature from city data to validate the published series.

    Distinct readings with valid coordinates are averaged per grid cell, then the cells are
    weighted by area, so regions with many cities are not overrepresented.
    """
    dataset = open_dataset(spark, data_dir)
    lat, lon = col("north"), col("east")
    grid_row = floor(lat / GRID_DEGREES) - (lat == 90).cast("int")
    grid_column = pmod(floor(lon / GRID_DEGREES), 360 // GRID_DEGREES)
    grid_df = (
        with_decimal_degrees(drop_null_rows(dataset.table("modeled.city"), "dt"))
        .groupBy("dt", grid_row.alias("row"), grid_column.alias("column"))
        .agg(avg(TEMPERATURE).alias("value"))
    )
    area_weight = cos(radians((col("row") + 0.5) * GRID_DEGREES))
    monthly_df = grid_df.groupBy("dt").agg(
        count("*").alias("cell_count"),
        (F.sum(area_weight * col("value")) / F.sum(area_weight)).alias("gridded_temp"),
    )
    global_df = dataset.table("modeled.globe").select(
        "dt", col(LAND_TEMPERATURE).alias("global_temp")
    )
    return join_on_month(monthly_df, global_df, "left")


def nearest_major_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's nearest major city and great-circle distance, with no distance limit.

    A site is a distinct city, country and valid coordinate pair. Ties are broken by city name,
    then country, in ascending order.
    """
    dataset = open_dataset(spark, data_dir)
    sites_df = get_distinct_sites(dataset.table("staging.city"))
    major_sites_df = get_distinct_sites(dataset.table("staging.major_city"))
    names_df = major_sites_df.select(*POSITION_COLUMNS, struct("city", "country")).toDF(
        *TARGET_POSITION, "name"
    )
    candidates_df = find_nearest_neighbours(sites_df, major_sites_df, slack_km=_TIE_KM)
    nearest_df = (
        lookup_join(
            candidates_df,
            first_per_key(names_df, TARGET_POSITION, ["name"]),
            TARGET_POSITION,
        )
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min("name").alias("name"), F.min("distance_km").alias("distance_km"))
    )
    return lookup_join(sites_df, nearest_df, POSITION_COLUMNS, "left").selectExpr(
        *SITE_KEY,
        "name.city AS nearest_city",
        "name.country AS nearest_country",
        "distance_km"
    )


def city_proximity_groups(
    spark: SparkSession, data_dir: str, *, radius_km: float = 30.0
) -> DataFrame:
    """Cluster nearby sites, which share the same weather, into connected components.

    A site is a distinct city, country and valid coordinate pair. Two sites are connected if they
    are at most ``radius_km`` apart. Each cluster is identified by its minimum coordinate pair,
    and an isolated site forms its own cluster.
    """
    sites_df = get_distinct_sites(open_dataset(spark, data_dir).table("staging.city"))
    clustered_df = cluster_by_proximity(sites_df, radius_km)
    cluster_summary_df = clustered_df.groupBy("group").agg(
        F.min(struct("latitude", "longitude")).alias("name"),
        count("*").alias("group_size"),
    )
    return lookup_join(clustered_df, cluster_summary_df, ["group"]).selectExpr(
        *SITE_KEY,
        "name.latitude AS group_latitude",
        "name.longitude AS group_longitude",
        "group_size"
    )
