"""Climate time-series statistics: anomalies, trends, hot spells and summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    percentile_approx,
    regr_slope,
    when,
)

from isotherm.functions.dates import decade_start
from isotherm.operators import series
from isotherm.operators.cleaning import drop_null_temperatures
from isotherm.operators.combining import combine_series
from isotherm.plans.layers import open_dataset
from isotherm.schemas import CITY_SERIES_KEY, TEMPERATURE


def city_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove seasonality from each city's series so that months and locations are comparable.

    A month's value is the mean of its readings. Its normal is the mean of the city's values for
    that calendar month over all years.
    """
    city_df = open_dataset(spark, data_dir).table("staging.city")
    return series.compute_anomalies(
        series.pivot_monthly_temperatures(city_df), CITY_SERIES_KEY
    )


def city_warming_trends(
    spark: SparkSession, data_dir: str, *, min_years: int = 10
) -> DataFrame:
    """Fit a linear regression to each city's yearly means and return the slope per decade.

    Only years with all twelve months are used, and a city needs at least ``min_years`` of them.
    """
    return (
        series.aggregate_complete_years(
            open_dataset(spark, data_dir).table("staging.city")
        )
        .groupBy(*CITY_SERIES_KEY)
        .agg(
            count("*").alias("year_count"),
            F.min("yr").alias("first_year"),
            F.max("yr").alias("last_year"),
            (regr_slope("temperature", "yr") * 10).alias("degrees_per_decade"),
        )
        .filter(col("year_count") >= min_years)
    )


def country_moving_average(
    spark: SparkSession, data_dir: str, *, years: int = 10
) -> DataFrame:
    """Compute a trailing moving average per country and month to smooth seasonality and noise.

    The window spans ``years`` years of calendar time; ``month_count`` counts its non-null months.
    """
    country_df = open_dataset(spark, data_dir).table("staging.country")
    return series.compute_moving_averages(
        series.pivot_monthly_temperatures(country_df, ["country"]), ["country"], years
    )


def city_hot_spells(
    spark: SparkSession, data_dir: str, *, percentile: int = 90, min_months: int = 2
) -> DataFrame:
    """Find each city's hot spells: runs of at least ``min_months`` consecutive hot months.

    A month is hot if its highest reading is strictly above the city's ``percentile`` for that
    calendar month. A month without a reading ends a spell.
    """
    city_df = open_dataset(spark, data_dir).table("staging.city")
    hot_months_df = series.find_hot_months(
        series.pivot_monthly_temperatures(city_df, aggregate="max"),
        CITY_SERIES_KEY,
        percentile,
    )
    return series.find_spells(hot_months_df, CITY_SERIES_KEY).filter(
        col("month_count") >= min_months
    )


def combine_city_series(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Estimate each country's yearly temperature from its cities, adjusting for city baselines.

    ``plain_temp``, the simple mean, shifts whenever a warm or cold city enters or leaves the sample.
    ``combined_temp`` does not. Only a city's years with all twelve months are used.
    """
    city_df = open_dataset(spark, data_dir).table("staging.city")
    return combine_series(series.aggregate_complete_years(city_df), iterations)


def temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up curated city readings by decade at city, country and world grain.

    Readings are pre-aggregated by city, so they are not replicated for each grouping set.
    """
    city_stats_df = (
        open_dataset(spark, data_dir)
        .table("curated.city")
        .groupBy("country", "city", decade_start("dt").alias("decade_start"))
        .agg(
            count("*").alias("readings"),
            F.sum(TEMPERATURE).alias("total"),
            F.min(TEMPERATURE).alias("lowest"),
            F.max(TEMPERATURE).alias("highest"),
        )
    )
    keys = ["country", "city", "decade_start"]
    grain = (
        when(grouping("country") == 1, "world")
        .when(grouping("city") == 1, "country")
        .otherwise("city")
    )
    rollup_df = city_stats_df.groupingSets(
        [keys, ["country", "decade_start"], ["decade_start"]], *keys
    ).agg(
        grain.alias("grain"),
        F.sum("readings").alias("reading_count"),
        (F.sum("total") / F.sum("readings")).alias("mean_temp"),
        F.min("lowest").alias("min_temp"),
        F.max("highest").alias("max_temp"),
    )
    return rollup_df.select(
        "grain", *keys, "reading_count", "mean_temp", "min_temp", "max_temp"
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each country's raw city readings.

    Each task shuffles one small quantile sketch per country. The rank error is at most about 0.1%.
    """
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    approx_percentiles = percentile_approx(
        TEMPERATURE, list(quantiles.values()), accuracy=1000
    )
    estimates = [approx_percentiles[i].alias(name) for i, name in enumerate(quantiles)]
    city_df = drop_null_temperatures(
        open_dataset(spark, data_dir).table("staging.city")
    )
    return city_df.groupBy("country").agg(count("*").alias("reading_count"), *estimates)
