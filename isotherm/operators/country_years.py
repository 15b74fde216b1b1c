"""Aggregate monthly temperatures and yearly indicators to a common country-year grain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    expr,
    map_from_entries,
    struct,
    when,
    year,
)

from isotherm.functions.dates import in_years
from isotherm.metrics import MEASURE_CODES
from isotherm.operators.joins import lookup_join
from isotherm.operators.reshape import (
    aggregate_by_series,
    unpivot_years,
    year_values_array,
)
from isotherm.operators.rows import drop_null_rows
from isotherm.schemas import TEMPERATURE, YEARS

COUNTRY_YEAR_KEY = ["country", "yr"]


def aggregate_yearly_temperatures(country: DataFrame) -> DataFrame:
    """Compute ``avg_temp`` and distinct ``month_count`` per modeled country and indicator year."""
    return (
        drop_null_rows(country, "country")
        .filter(in_years("dt", YEARS))
        .groupBy("country", year("dt").alias("yr"))
        .agg(
            avg(TEMPERATURE).alias("avg_temp"),
            expr("bit_count(bit_or(shiftleft(1, month(dt))))").alias("month_count"),
        )
    )


def pivot_yearly_measures(indicators: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pivot ``measures`` into columns, with one row per country and year that has any of them.

    Uses one scan and one shuffle for all measures. Duplicate entries are averaged.
    """
    codes = {measure: MEASURE_CODES[measure] for measure in measures}
    metric_code = col("metric_code")
    filtered = drop_null_rows(indicators, "country_name").filter(
        metric_code.isin(*codes.values())
    )
    return (
        unpivot_years(filtered)
        .groupBy(col("country_name").alias("country"), year("dt").alias("yr"))
        .agg(
            *[
                avg(when(metric_code == code, col("statistic"))).alias(measure)
                for measure, code in codes.items()
            ]
        )
    )


def join_measures_with_temperature(
    indicators: DataFrame, country: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Inner-join ``avg_temp`` to the country-years that have all the given measures."""
    complete_rows = drop_null_rows(
        pivot_yearly_measures(indicators, measures), *measures
    )
    return complete_rows.join(
        aggregate_yearly_temperatures(country).drop("month_count"), COUNTRY_YEAR_KEY
    )


def join_series_with_temperature(
    indicators: DataFrame, country: DataFrame
) -> DataFrame:
    """Return yearly ``statistic`` and ``avg_temp`` arrays per ``country`` and ``metric_code``.

    Temperature is null for years with fewer than twelve months, because a partial year's mean is
    seasonally biased.
    """
    temperature_array_sql = (
        f"transform(sequence({YEARS[0]}, {YEARS[-1]}), yr -> by_year[yr]) AS avg_temp"
    )
    temperatures = (
        aggregate_yearly_temperatures(country)
        .filter(col("month_count") == 12)
        .groupBy("country")
        .agg(map_from_entries(collect_list(struct("yr", "avg_temp"))).alias("by_year"))
        .selectExpr("country", temperature_array_sql)
    )
    series = aggregate_by_series(indicators).select(
        col("country_name").alias("country"),
        "metric_code",
        year_values_array().alias("statistic"),
    )
    return lookup_join(series, temperatures, ["country"])
