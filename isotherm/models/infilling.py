"""Impute monthly city temperatures from the city's normal and other cities' anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    make_date,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from isotherm.functions.numbers import clamp
from isotherm.operators.joins import lookup_join
from isotherm.operators.series import MONTH_COLUMNS, pivot_monthly_temperatures
from isotherm.operators.sizing import task_count
from isotherm.operators.stretches import (
    apply_by_time_bucket,
    is_time_bucketed,
    get_time_bucket_keys,
)
from isotherm.plans.layers import open_dataset
from isotherm.schemas import CITY_CALENDAR_MONTH_KEY, CITY_SERIES_KEY, COUNTRY_KEY
from isotherm.sources.scratch import materialize

# Sum anomalies as decimals so that subtracting a city's own anomaly leaves no rounding error.
_EXACT = "decimal(28, 12)"
_LARGEST_ANOMALY = 1e15


def infill_city_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a leave-one-out temperature estimate for every month of each city's record.

    ``estimate`` is the city's normal (its mean for that calendar month over all other years) plus
    that month's mean anomaly for the other cities in its country. It is null without a normal.
    Missing months have a null ``temperature``; observed months can be used to evaluate accuracy.
    """
    city = open_dataset(spark, data_dir).table("staging.city")
    num_partitions = task_count(city)
    years = pivot_monthly_temperatures(city).repartition(
        num_partitions, *CITY_SERIES_KEY
    )
    months = materialize(_with_normals(_expand_to_all_months(years)))
    return apply_by_time_bucket(
        _estimate_temperatures, "country", months, years=1, tasks=num_partitions
    )


def _estimate_temperatures(months: DataFrame) -> DataFrame:
    anomaly = clamp(col("temperature") - col("normal"), _LARGEST_ANOMALY).cast(_EXACT)
    months = months.withColumn("anomaly", anomaly)
    aggregates = {"total": F.sum("anomaly"), "cities": count("anomaly")}
    if is_time_bucketed(months):
        country_window = Window.partitionBy(*get_time_bucket_keys(months, COUNTRY_KEY))
        months = months.withColumns(
            {name: expr.over(country_window) for name, expr in aggregates.items()}
        )
    else:
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        months = lookup_join(
            months, months.groupBy(*COUNTRY_KEY).agg(*agg_exprs), COUNTRY_KEY
        )
    total = col("total").cast("decimal(37, 12)")
    other_city_count = col("cities") - isnotnull("anomaly").cast("int")
    mean_anomaly = try_divide(
        (total - zeroifnull("anomaly")).cast("double"), other_city_count
    )
    estimate = clamp(col("normal") + zeroifnull(mean_anomaly)).alias("estimate")
    return months.select(*CITY_SERIES_KEY, "dt", "temperature", estimate)


def _expand_to_all_months(years: DataFrame) -> DataFrame:
    """Generate one row per ``yr`` and ``month`` from each series' first observation to its last."""
    series_window = Window.partitionBy(*CITY_SERIES_KEY).orderBy("yr")
    observed_indices = array(
        *[when(isnotnull(name), i) for i, name in enumerate(MONTH_COLUMNS)]
    )
    end_offset = 12 * (lead("yr").over(series_window) - col("yr")) - 1
    month_ranges = years.select(
        *CITY_SERIES_KEY,
        "yr",
        array(*MONTH_COLUMNS).alias("values"),
        when(lag("yr").over(series_window).isNull(), array_min(observed_indices))
        .otherwise(0)
        .alias("first"),
        coalesce(end_offset, array_max(observed_indices)).alias("last"),
    )
    return month_ranges.withColumn(
        "step", explode(sequence("first", "last"))
    ).selectExpr(
        *CITY_SERIES_KEY,
        "yr + int(step / 12) AS yr",
        "step % 12 + 1 AS month",
        "get(values, step) AS temperature",
    )


def _with_normals(months: DataFrame) -> DataFrame:
    """Add a leave-one-out ``normal`` by summing earlier and later years in separate windows."""
    month_window = Window.partitionBy(*CITY_CALENDAR_MONTH_KEY)
    windows = [
        month_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("yr"), desc("yr"))
    ]
    total = sum(zeroifnull(F.sum("temperature").over(window)) for window in windows)
    other_year_count = sum(count("temperature").over(window) for window in windows)
    normal = try_divide(total, other_year_count).alias("normal")
    dt = make_date("yr", "month", lit(1)).alias("dt")
    return months.select(*CITY_SERIES_KEY, dt, "temperature", normal)
