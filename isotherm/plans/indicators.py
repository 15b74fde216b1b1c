"""Analyses of yearly indicators, on their own and joined with yearly temperatures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    count,
    expr,
    least,
    size,
    when,
)

from isotherm.metrics import MEASURE_CODES
from isotherm.operators import reshape
from isotherm.operators.correlation import generate_series_pairs, with_correlation
from isotherm.operators.country_years import (
    COUNTRY_YEAR_KEY,
    join_measures_with_temperature,
    join_series_with_temperature,
    pivot_yearly_measures,
    aggregate_yearly_temperatures,
)
from isotherm.plans.layers import open_dataset
from isotherm.schemas import LAND_TEMPERATURE
from isotherm.sources.scratch import materialize
from isotherm.sources.warehouse import Warehouse

PANEL_MEASURES = (
    "population",
    "life_expectancy",
    "death_rate",
    "fertility",
    "urban_share",
    "health_spending",
)

# A series with a range below this tolerance is treated as constant, so its correlation is undefined.
_CONSTANT_SPAN = 1e-9


def _load_measures_with_temperature(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    dataset = open_dataset(spark, data_dir)
    return join_measures_with_temperature(
        dataset.table("staging.indicators"), dataset.table("modeled.country"), measures
    )


def indicator_year_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each indicator row's year columns in a ``records`` array for consumers of full series.

    Null values are omitted, so a row with no values gets an empty array.
    """
    nested_df = reshape.nest_years(
        open_dataset(spark, data_dir).table("staging.indicators")
    )
    return nested_df.withColumn("record_count", size("records"))


def unpivot_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all indicators, including those outside the four topics, to one row per year."""
    return reshape.unpivot_years(
        open_dataset(spark, data_dir).table("staging.indicators")
    )


def fill_indicator_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing years in each indicator series, flagged by ``is_filled``.

    Multiple values for the same series and year are averaged. Series are not extrapolated.
    """
    indicators_df = open_dataset(spark, data_dir).table("staging.indicators")
    return reshape.interpolate_years(reshape.aggregate_by_series(indicators_df))


def life_expectancy_vs_malnutrition(
    spark: SparkSession, data_dir: str, *, countries: Sequence[str] | None = None
) -> DataFrame:
    """Join life expectancy, malnutrition and temperature, optionally filtered to ``countries``.

    Only country-years with all three values are returned.
    """
    country_years_df = _load_measures_with_temperature(
        spark, data_dir, "life_expectancy", "malnutrition"
    )
    return (
        country_years_df
        if countries is None
        else country_years_df.filter(col("country").isin(*countries))
    )


def urban_growth_vs_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join urban growth, death rate and temperature for country-years that have all three."""
    return _load_measures_with_temperature(
        spark, data_dir, "urban_growth", "death_rate"
    )


def population_growth_vs_globe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join global population growth with global land temperature by year.

    Growth is the unweighted mean of all reported rates, including those for groups of countries.
    """
    dataset = open_dataset(spark, data_dir)
    year = F.year("dt").alias("yr")
    is_growth_metric = col("metric_code") == MEASURE_CODES["population_growth"]
    rates_df = reshape.unpivot_years(
        dataset.table("staging.indicators").filter(is_growth_metric)
    )
    growth_df = rates_df.groupBy(year).agg(avg("statistic").alias("avg_growth"))
    temps_by_year = dataset.table("modeled.globe").groupBy(year)
    return growth_df.join(
        temps_by_year.agg(avg(LAND_TEMPERATURE).alias("avg_land_temp")), "yr"
    )


def population_weighted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly population-weighted temperature to reflect the climate people experience.

    Only country-years with both a temperature and a positive population are included.
    """
    population = col("population")
    return (
        _load_measures_with_temperature(spark, data_dir, "population")
        .filter(population > 0)
        .groupBy("yr")
        .agg(
            count("*").alias("country_count"),
            F.sum(population).alias("population"),
            (F.sum(population * col("avg_temp")) / F.sum(population)).alias(
                "weighted_temp"
            ),
            avg("avg_temp").alias("unweighted_temp"),
        )
    )


def country_year_panel(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    measures: Sequence[str] = PANEL_MEASURES,
) -> DataFrame:
    """Write a wide table of the main indicators and temperature for downstream analysis.

    ``analysis.country_year_panel`` has one row per country-year with at least one of the measures.
    """
    dataset = open_dataset(spark, data_dir)
    measures_df = pivot_yearly_measures(dataset.table("staging.indicators"), measures)
    temperatures_df = aggregate_yearly_temperatures(
        dataset.table("modeled.country")
    ).drop("month_count")
    panel_df = measures_df.join(temperatures_df, COUNTRY_YEAR_KEY, "left")
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.store("analysis.country_year_panel", panel_df, replace=True)


def indicator_temperature_correlation(
    spark: SparkSession, data_dir: str, *, min_years: int = 10
) -> DataFrame:
    """Compute each indicator series' Pearson correlation with its country's yearly temperature.

    Only years with all twelve months are used, because a partial year's mean is seasonally biased.
    A series needs at least ``min_years`` such years. The correlation is null for constant series.
    """
    dataset = open_dataset(spark, data_dir)
    series_df = join_series_with_temperature(
        dataset.table("staging.indicators"), dataset.table("modeled.country")
    )
    has_variance = least("x_span", "y_span") >= _CONSTANT_SPAN
    correlations_df = with_correlation(series_df, "statistic", "avg_temp")
    return _select_correlations(
        correlations_df, ["country", "metric_code"], has_variance, min_years
    )


def indicator_pair_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    min_years: int = 10,
    codes: Sequence[str] | None = None,
) -> DataFrame:
    """Compute pairwise Pearson correlations of indicators per country, over overlapping years.

    Each pair with at least ``min_years`` overlapping years appears once, with its codes in
    ascending order. The correlation is null if either series is constant to nine significant
    digits. ``codes`` restricts the indicators compared: for example, SP.URB.GROW and
    SP.DYN.CDRT.IN correlate urban growth with mortality.
    """
    indicators_df = open_dataset(spark, data_dir).table("staging.indicators")
    if codes is not None:
        indicators_df = indicators_df.filter(col("metric_code").isin(*codes))
    series_df = reshape.aggregate_by_series(indicators_df).select(
        col("country_name").alias("country"),
        "metric_code",
        reshape.year_values_array().alias("cells"),
    )
    series_df = materialize(series_df.filter(size(array_compact("cells")) >= min_years))
    has_variance = expr(
        " AND ".join(
            f"{axis}_span > {_CONSTANT_SPAN} * {axis}_magnitude" for axis in "xy"
        )
    )
    correlations_df = with_correlation(
        generate_series_pairs(series_df), "cells_a", "cells_b"
    )
    return _select_correlations(
        correlations_df,
        ["country", "metric_code_a", "metric_code_b"],
        has_variance,
        min_years,
    )


def _select_correlations(
    df: DataFrame, key: list[str], has_variance: Column, min_years: int
) -> DataFrame:
    correlation = when(has_variance, col("correlation")).alias("correlation")
    return df.filter(col("year_count") >= min_years).select(
        *key, "year_count", correlation
    )
