"""Exploratory queries on the raw, uncleaned staging tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_distinct, desc, spark_partition_id

from isotherm.functions.dates import date_literal
from isotherm.metrics import MEASURE_CODES
from isotherm.operators.sampling import sample_series
from isotherm.plans.layers import open_dataset
from isotherm.schemas import (
    CITY_SERIES_KEY,
    LAND_TEMPERATURE,
    TEMPERATURE,
    UNCERTAINTY,
    YEAR_COLUMNS,
)

UNITED_STATES = "United States"
NORTH_AMERICA = (UNITED_STATES, "Mexico", "Canada")


def _read_staging_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return open_dataset(spark, data_dir).table(f"staging.{table}")


def _sort_with_split_tiebreaker(df: DataFrame, order: Column) -> DataFrame:
    """Sort scanned rows, breaking ties by input split to spread skewed values across tasks."""
    return df.orderBy(order, spark_partition_id())


def preview_city_rows(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return up to ``count`` arbitrary raw city rows to preview the loaded data."""
    return _read_staging_table(spark, data_dir, "city").limit(count)


def sample_city_series(
    spark: SparkSession, data_dir: str, *, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` cities, stratified by country, as a small but realistic input.

    Sampled cities keep all their rows. The sample size is rounded up, so every country is present.
    The sample is deterministic for a given seed.
    """
    return sample_series(
        _read_staging_table(spark, data_dir, "city"),
        CITY_SERIES_KEY,
        ["country"],
        one_in,
        seed,
    )


def north_america_city_means(
    spark: SparkSession, data_dir: str, *, countries: Sequence[str] = NORTH_AMERICA
) -> DataFrame:
    """Return the mean raw temperature per city in the given countries, coldest first."""
    return (
        _read_staging_table(spark, data_dir, "city")
        .filter(col("country").isin(*countries))
        .groupBy(*CITY_SERIES_KEY)
        .agg(avg(TEMPERATURE).alias("total_avg"))
        .orderBy("total_avg", *CITY_SERIES_KEY)
    )


def country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct country names in the raw country readings."""
    country_df = _read_staging_table(spark, data_dir, "country")
    return country_df.agg(count_distinct("country").alias("num_countries"))


def warm_country_months(
    spark: SparkSession, data_dir: str, *, above: float = 15.0
) -> DataFrame:
    """Return raw country readings strictly above a temperature threshold, hottest first."""
    warm_df = _read_staging_table(spark, data_dir, "country").filter(
        col(TEMPERATURE) > above
    )
    return _sort_with_split_tiebreaker(
        warm_df.select("dt", "country", TEMPERATURE), desc(TEMPERATURE)
    )


def uncertain_major_city_months(
    spark: SparkSession, data_dir: str, *, above: float = 1.0
) -> DataFrame:
    """Return raw major-city rows whose uncertainty exceeds a threshold, highest first."""
    uncertain_df = _read_staging_table(spark, data_dir, "major_city").filter(
        col(UNCERTAINTY) > above
    )
    return _sort_with_split_tiebreaker(
        uncertain_df.select("dt", UNCERTAINTY, "city"), desc(UNCERTAINTY)
    )


def us_state_uncertainty(
    spark: SparkSession, data_dir: str, *, country: str = UNITED_STATES
) -> DataFrame:
    """Return the mean uncertainty per state in a country, lowest first."""
    return (
        _read_staging_table(spark, data_dir, "state")
        .filter(col("country") == country)
        .groupBy("state", "country")
        .agg(avg(UNCERTAINTY).alias("temperature_uncertainty"))
        .select("temperature_uncertainty", "state", "country")
        .orderBy("temperature_uncertainty", "state")
    )


def us_states(
    spark: SparkSession, data_dir: str, *, country: str = UNITED_STATES
) -> DataFrame:
    """Return a country's distinct states, to help spot missing or unexpected values."""
    state_df = _read_staging_table(spark, data_dir, "state").filter(
        col("country") == country
    )
    return state_df.select("state").distinct()


def globe_since_1830(
    spark: SparkSession, data_dir: str, *, year: int = 1830
) -> DataFrame:
    """Return raw global monthly readings from ``year`` onward, ordered by land average."""
    return (
        _read_staging_table(spark, data_dir, "globe")
        .filter(col("dt") >= date_literal(date(year, 1, 1)))
        .select("dt", LAND_TEMPERATURE, "land_and_ocean_average_temperature")
        .orderBy(LAND_TEMPERATURE, "dt")
    )


def fertility_1972(
    spark: SparkSession, data_dir: str, *, year: int = 1972
) -> DataFrame:
    """Order countries by fertility rate in the given year, descending with nulls last."""
    indicators_df = _read_staging_table(spark, data_dir, "indicators")
    fertility_df = indicators_df.filter(
        col("metric_code") == MEASURE_CODES["fertility"]
    )
    year_col = YEAR_COLUMNS[year]
    return _sort_with_split_tiebreaker(
        fertility_df.select("country_name", "metric", year_col), desc(year_col)
    )
