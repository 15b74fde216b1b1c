"""Detection of repairable data errors: wrong units, flipped signs and spelling variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, when

from isotherm.functions.text import plain_name
from isotherm.operators.joins import lookup_join
from isotherm.operators.rows import drop_null_rows
from isotherm.operators.series import (
    pivot_monthly_temperatures,
    compute_seasonal_quartiles,
    with_calendar_month,
)
from isotherm.schemas import CITY_CALENDAR_MONTH_KEY, CITY_SERIES_KEY, TEMPERATURE
from isotherm.sources.scratch import materialize

# Thresholds in interquartile ranges (IQRs) from the seasonal median. A reading is implausible
# beyond the first, and a repair is accepted within the second.
IMPLAUSIBLE_SPREADS = 5
PLAUSIBLE_SPREADS = 2.5
# Minimum years of data needed to use the IQR, and its lower bound in degrees.
MIN_YEARS = 8
MIN_SPREAD = 1.0


def find_unit_and_sign_errors(city_df: DataFrame) -> DataFrame:
    """Find distinct implausible readings that a Fahrenheit conversion or sign flip makes plausible.

    ``fault`` names the better-fitting error type, and ``repaired_temp`` is the corrected value. In
    seasons with under ``MIN_YEARS`` of data, every reading is returned with fault ``unexamined``.
    Seasonal baselines use quartiles because, unlike the mean, they are robust to these errors.
    """
    quartiles = compute_seasonal_quartiles(
        pivot_monthly_temperatures(city_df), CITY_SERIES_KEY
    )
    iqr = greatest(col("upper") - col("lower"), lit(MIN_SPREAD))

    def iqrs_from_median(value: Column) -> Column:
        return F.abs(value - col("median")) / iqr

    reading = col(TEMPERATURE)
    celsius = (reading - 32) / 1.8
    is_fahrenheit = iqrs_from_median(celsius) <= iqrs_from_median(-reading)
    repaired = when(is_fahrenheit, celsius).otherwise(-reading)
    fault = when(is_fahrenheit, "fahrenheit").otherwise("sign")
    is_repairable = (iqrs_from_median(reading) > IMPLAUSIBLE_SPREADS) & (
        iqrs_from_median(repaired) <= PLAUSIBLE_SPREADS
    )
    has_enough_years = col("years") >= MIN_YEARS
    return (
        lookup_join(
            with_calendar_month(city_df),
            materialize(quartiles),
            CITY_CALENDAR_MONTH_KEY,
        )
        .filter(~has_enough_years | is_repairable)
        .select(
            *CITY_SERIES_KEY,
            "dt",
            reading,
            when(has_enough_years, fault).otherwise("unexamined").alias("fault"),
            when(has_enough_years, repaired).alias("repaired_temp"),
        )
        .distinct()
    )


def find_spelling_variants(city_df: DataFrame) -> DataFrame:
    """Find series whose key differs from a larger series' only in case, accents or outer spaces.

    Each is returned with its ``row_count`` and the canonical spelling, which has the most rows.
    """
    spellings = materialize(
        drop_null_rows(city_df, *CITY_SERIES_KEY)
        .groupBy(*CITY_SERIES_KEY)
        .agg(count("*").alias("row_count"))
        .withColumns({f"plain_{name}": plain_name(name) for name in CITY_SERIES_KEY})
    )
    normalized_keys = [f"plain_{name}" for name in CITY_SERIES_KEY]
    sort_key = struct(-col("row_count"), *CITY_SERIES_KEY)
    canonical = spellings.groupBy(*normalized_keys).agg(F.min(sort_key).alias("usual"))
    return (
        lookup_join(spellings, canonical, normalized_keys)
        .filter("city <> usual.city OR country <> usual.country")
        .selectExpr(
            *CITY_SERIES_KEY,
            "row_count",
            "usual.city AS usual_city",
            "usual.country AS usual_country",
        )
    )
