"""Monthly temperature forecasts for every city."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    try_divide,
    when,
)

from isotherm.functions.dates import date_literal
from isotherm.operators.series import pivot_monthly_temperatures, unpivot_months
from isotherm.plans.layers import open_dataset
from isotherm.schemas import CITY_CALENDAR_MONTH_KEY, CITY_SERIES_KEY

# Prior standard deviation of the trend, in degrees per year. Noisier estimates shrink towards zero.
PLAUSIBLE_TREND = 0.02


def forecast_city_temperatures(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2011, 1, 1),
    min_years: int = 5
) -> DataFrame:
    """Fit each city's seasonality and trend on data before ``start`` and forecast later months.

    A month is forecast only if it has an actual reading to compare with and at least ``min_years``
    training values for that calendar month.
    """
    readings = open_dataset(spark, data_dir).table("staging.city")
    is_holdout = col("dt") >= date_literal(start)
    model = fit_seasonal_trends(
        pivot_monthly_temperatures(readings.filter(~is_holdout))
    )
    holdout = unpivot_months(pivot_monthly_temperatures(readings.filter(is_holdout)))
    holdout = holdout.join(
        model.filter(col("years") >= min_years), list(CITY_CALENDAR_MONTH_KEY)
    )
    predicted = col("normal") + col("trend") * (col("yr") - col("mean_year"))
    return holdout.select(
        *CITY_SERIES_KEY, "dt", "temperature", predicted.alias("predicted")
    )


def fit_seasonal_trends(packed: DataFrame) -> DataFrame:
    """Fit one intercept per city and calendar month, and one ridge-regularized trend per city.

    The fit has a closed form in sums of squares, so all cities are fitted by one aggregation.
    """
    city_window = Window.partitionBy(*CITY_SERIES_KEY)
    monthly = unpivot_months(packed.repartition(*CITY_SERIES_KEY))
    monthly_stats = monthly.groupBy(*CITY_CALENDAR_MONTH_KEY).agg(
        count("*").alias("years"),
        avg("temperature").alias("normal"),
        avg("yr").alias("mean_year"),
        regr_sxx("temperature", "yr").alias("xx"),
        regr_sxy("temperature", "yr").alias("xy"),
        regr_syy("temperature", "yr").alias("yy"),
    )
    n_obs, sxx, sxy, syy = (
        F.sum(name).over(city_window) for name in ("years", "xx", "xy", "yy")
    )
    residual_variance = greatest(syy - try_divide(sxy * sxy, sxx), lit(0.0)) / n_obs
    slope = try_divide(sxy, sxx + residual_variance / PLAUSIBLE_TREND**2)
    trend = when(F.abs(slope) < math.inf, slope).otherwise(0.0)
    return monthly_stats.select(
        *CITY_CALENDAR_MONTH_KEY, "years", "normal", "mean_year", trend.alias("trend")
    )
