"""Cleaning rules that build the modeled and curated layers from staged temperatures."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit

from isotherm.functions.dates import date_literal
from isotherm.functions.text import cast_or_fail
from isotherm.operators.grouping import first_per_key
from isotherm.operators.joins import lookup_join
from isotherm.operators.stretches import SPAN, is_time_bucketed, get_time_bucket_keys
from isotherm.schemas import (
    CITY_KEY,
    EXACT_DECIMAL,
    GLOBE_TEXT_MEASURES,
    LAND_TEMPERATURE,
    TEMPERATURE,
    UNCERTAINTY,
)

# Curated tables hold the months strictly after this one, where the global series begins.
CUTOFF_DATE = date(1755, 9, 1)

# Deduplication keeps the first row per city and month, sorted ascending by these columns.
DEDUP_ORDER = ("country", "latitude", "longitude", TEMPERATURE, UNCERTAINTY)


def drop_null_temperatures(readings: DataFrame) -> DataFrame:
    """Drop rows with a null temperature."""
    return readings.filter(col(TEMPERATURE).isNotNull())


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Drop exact duplicates and rows with a null temperature."""
    return drop_null_temperatures(readings).distinct()


def filter_after_cutoff(readings: DataFrame, cutoff: date = CUTOFF_DATE) -> DataFrame:
    """Keep the months strictly after the cutoff. Rows with a null date are dropped."""
    return readings.filter(col("dt") > date_literal(cutoff))


def one_per_city_month(city: DataFrame, **totals: Column) -> DataFrame:
    """Deduplicate to one whole row per month and city name, even across different countries."""
    return first_per_key(
        city, get_time_bucket_keys(city, CITY_KEY), DEDUP_ORDER, **totals
    )


def get_major_city_keys(major_city: DataFrame) -> DataFrame:
    """Return the distinct keys of the major-city source, with ``major_city`` set to 1."""
    return (
        major_city.select(*CITY_KEY)
        .distinct()
        .withColumn("major_city", lit(1).cast("long"))
    )


def flag_major_cities(city: DataFrame, major_city: DataFrame) -> DataFrame:
    """Add ``major_city``: 1 where the major-city source has that name and month, else null."""
    if not is_time_bucketed(city):
        return lookup_join(city, get_major_city_keys(major_city), CITY_KEY, "left")
    major_city_months = major_city.groupBy("city", SPAN).agg(
        collect_set("dt").alias("months")
    )
    flag = expr("if(array_contains(months, dt), 1L, NULL) AS major_city")
    joined = city.join(major_city_months.hint("shuffle_hash"), ["city", SPAN], "left")
    return joined.select(*city.columns, flag)


def clean_global_temperatures(readings: DataFrame) -> DataFrame:
    """Keep distinct rows that have a land average, and cast string measures to exact decimals.

    Non-numeric strings fail the job instead of becoming null.
    """
    decimal_columns = {
        name: cast_or_fail(name, EXACT_DECIMAL) for name in GLOBE_TEXT_MEASURES
    }
    return (
        readings.filter(col(LAND_TEMPERATURE).isNotNull())
        .distinct()
        .withColumns(decimal_columns)
    )
