"""Time-series operations on monthly readings.

Readings are first pivoted to one row per series and year, with one column per month. Map-side
partial aggregation reduces the shuffled rows by up to a factor of twelve. After the pivot, a series
has at most one row per year, so window functions over it are safe regardless of its raw row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    first,
    inline,
    lead,
    lit,
    posexplode,
    struct,
)

from isotherm.functions.dates import month_index, month_start
from isotherm.operators.rows import drop_null_rows
from isotherm.schemas import CITY_SERIES_KEY, TEMPERATURE

MONTHS = range(1, 13)
MONTH_COLUMNS = tuple(f"month_{month}" for month in MONTHS)


def filter_valid_readings(
    readings: DataFrame, series_key: Sequence[str] = CITY_SERIES_KEY
) -> DataFrame:
    """Drop rows with a null in the series key, date or temperature."""
    return drop_null_rows(readings, *series_key, "dt", TEMPERATURE)


def with_calendar_month(city_df: DataFrame) -> DataFrame:
    """Filter to valid city readings and add a calendar ``month`` column."""
    return filter_valid_readings(city_df).withColumn("month", F.month("dt"))


def _pivot_months(
    readings: DataFrame, group_cols: Sequence[Column | str], aggregate: str
) -> DataFrame:
    agg_exprs = [
        F.expr(f"{aggregate}({TEMPERATURE}) FILTER (WHERE month = {month}) AS {column}")
        for month, column in zip(MONTHS, MONTH_COLUMNS, strict=True)
    ]
    return (
        readings.withColumn("month", F.month("dt")).groupBy(*group_cols).agg(*agg_exprs)
    )


def _mean_of_months() -> Column:
    """Return the unweighted mean of the twelve month columns, or null if any is null."""
    return F.expr(f"({' + '.join(MONTH_COLUMNS)}) / {len(MONTHS)}")


def pivot_monthly_temperatures(
    readings: DataFrame,
    series_key: Sequence[str] = CITY_SERIES_KEY,
    aggregate: str = "avg",
) -> DataFrame:
    """Pivot temperatures to one row per series and year (``yr``), with a SQL aggregate per month."""
    year = F.year("dt").alias("yr")
    return _pivot_months(
        filter_valid_readings(readings, series_key), [*series_key, year], aggregate
    )


def unpivot_months(pivoted_df: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null month, adding ``month``, ``dt`` and ``temperature``."""
    exploded = posexplode(array(*MONTH_COLUMNS)).alias("position", "temperature")
    monthly_df = drop_null_rows(pivoted_df.select("*", exploded), "temperature")
    return monthly_df.selectExpr(
        "*", "position + 1 AS month", "make_date(yr, month, 1) AS dt"
    )


def _element_at_month(array_col: str) -> Column:
    """Look up the row's ``month`` in an array with one element per calendar month."""
    return element_at(array_col, col("month"))


def aggregate_complete_years(city_df: DataFrame) -> DataFrame:
    """Compute the mean ``temperature`` per city series and year (``yr``) with all twelve months."""
    yearly_df = pivot_monthly_temperatures(city_df).select(
        *CITY_SERIES_KEY, "yr", _mean_of_months().alias("temperature")
    )
    return drop_null_rows(yearly_df, "temperature")


def compute_seasonal_profiles(city_df: DataFrame) -> DataFrame:
    """Compute monthly means (``profile``) and their mean per city series with all twelve months."""
    profiles = _pivot_months(
        filter_valid_readings(city_df), CITY_SERIES_KEY, "avg"
    ).select(
        *CITY_SERIES_KEY,
        array(*MONTH_COLUMNS).alias("profile"),
        _mean_of_months().alias("mean_temp"),
    )
    return drop_null_rows(profiles, "mean_temp")


def compute_seasonal_quartiles(
    pivoted_df: DataFrame, series_key: Sequence[str]
) -> DataFrame:
    """Compute the quartiles and non-null count (``years``) per series and calendar ``month``."""
    month_stats_sql = ", ".join(
        f"struct({month} AS month, count({name}) AS years, "
        f"percentile({name}, array(0.25, 0.5, 0.75)) AS q)"
        for month, name in zip(MONTHS, MONTH_COLUMNS, strict=True)
    )
    return (
        pivoted_df.groupBy(*series_key)
        .agg(F.expr(f"array({month_stats_sql}) AS seasons"))
        .select(*series_key, inline("seasons"))
        .selectExpr(
            *series_key,
            "month",
            "years",
            "q[0] AS lower",
            "q[1] AS median",
            "q[2] AS upper",
        )
    )


def find_gaps(readings: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Find the ranges of missing months between two observed months of each series."""
    coverage_df = (
        filter_valid_readings(readings, series_key)
        .groupBy(*series_key, F.year("dt").alias("yr"))
        .agg(F.expr("bit_or(shiftleft(1, month(dt))) AS covered"))
    )
    monthly_df = coverage_df.withColumn("month", explode(lit(list(MONTHS)))).selectExpr(
        *series_key,
        "yr * 12 + month - 1 AS index",
        "getbit(covered, month - 1) = 1 AS has_previous",
        "getbit(covered, month) = 1 AS is_covered",
        "getbit(covered, month + 1) = 1 AS has_next",
    )
    # Only the first and last month of each contiguous run within a year can border a gap.
    boundaries_df = monthly_df.filter("is_covered AND NOT (has_previous AND has_next)")
    next_index = lead("index").over(Window.partitionBy(*series_key).orderBy("index"))
    return (
        boundaries_df.withColumn("month_count", next_index - col("index") - 1)
        .filter("month_count > 0 AND NOT has_next")
        .select(
            *series_key,
            month_start(col("index") + 1).alias("gap_start"),
            month_start(col("index") + col("month_count")).alias("gap_end"),
            "month_count",
        )
    )


def compute_anomalies(pivoted_df: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Compute the calendar-month mean (``normal_temp``) and ``anomaly`` per series and month."""
    series_window = Window.partitionBy(*series_key)
    normals = array(*[avg(column).over(series_window) for column in MONTH_COLUMNS])
    return unpivot_months(pivoted_df.withColumn("normals", normals)).select(
        *series_key,
        "dt",
        "temperature",
        _element_at_month("normals").alias("normal_temp"),
        (col("temperature") - _element_at_month("normals")).alias("anomaly"),
    )


def compute_moving_averages(
    pivoted_df: DataFrame, series_key: Sequence[str], window_years: int
) -> DataFrame:
    """Compute the count and mean over the trailing ``window_years`` years per series and month.

    Each window consists of the year to date, the preceding full years, and the remainder of the
    year in which it starts. Windowing over yearly totals is far cheaper than over monthly rows.
    """
    year_window = Window.partitionBy(*series_key).orderBy("yr")

    def sum_non_null(exprs: Sequence[str]) -> Column:
        return F.expr(" + ".join(f"coalesce({expr}, 0D)" for expr in exprs))

    def count_non_null(exprs: Sequence[str]) -> Column:
        return F.expr(" + ".join(f"if({expr} IS NULL, 0L, 1L)" for expr in exprs))

    def sum_over_full_years(yearly_value: Column) -> Column:
        if window_years == 1:
            return lit(0)
        return coalesce(
            F.sum(yearly_value).over(year_window.rangeBetween(1 - window_years, -1)),
            lit(0),
        )

    windowed_df = pivoted_df.withColumns(
        {
            "total": sum_over_full_years(sum_non_null(MONTH_COLUMNS)),
            "count": sum_over_full_years(count_non_null(MONTH_COLUMNS)),
            "start": first(array(*MONTH_COLUMNS)).over(
                year_window.rangeBetween(-window_years, -window_years)
            ),
        }
    )
    partial_year_exprs = [
        f"if(month > {i}, {column}, start[{i}])"
        for i, column in enumerate(MONTH_COLUMNS)
    ]
    monthly_df = unpivot_months(windowed_df).withColumn(
        "month_count", col("count") + count_non_null(partial_year_exprs)
    )
    mean = (col("total") + sum_non_null(partial_year_exprs)) / col("month_count")
    return monthly_df.select(
        *series_key, "dt", "temperature", "month_count", mean.alias("moving_average")
    )


def find_hot_months(
    pivoted_df: DataFrame, series_key: Sequence[str], percentile: int
) -> DataFrame:
    """Find months strictly above the nearest-rank percentile of their series and calendar month."""
    thresholds_sql = ", ".join(
        f"get(sort_array(collect_list({name})), int((count({name}) * {percentile} - 1) div 100))"
        for name in MONTH_COLUMNS
    )
    history_df = pivoted_df.groupBy(*series_key).agg(
        F.expr(f"array({thresholds_sql}) AS thresholds"),
        collect_list(struct("yr", *MONTH_COLUMNS)).alias("years"),
    )
    monthly_df = unpivot_months(
        history_df.select(*series_key, "thresholds", inline("years"))
    )
    hot_months_df = monthly_df.filter(
        col("temperature") > _element_at_month("thresholds")
    )
    return hot_months_df.select(*series_key, "dt", "temperature")


def find_spells(monthly_df: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Group the input into maximal runs of consecutive months, each with its peak temperature."""
    # Gaps and islands: month index minus row number is constant within a run, so it is the run ID.
    row_number = F.row_number().over(Window.partitionBy(*series_key).orderBy("dt"))
    return (
        monthly_df.withColumn("run", month_index("dt") - row_number)
        .groupBy(*series_key, "run")
        .agg(
            F.min("dt").alias("spell_start"),
            F.max("dt").alias("spell_end"),
            count("*").cast("int").alias("month_count"),
            F.max("temperature").alias("peak_temp"),
        )
        .drop("run")
    )
