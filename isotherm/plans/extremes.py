"""Reports on the hottest, coldest and most precise readings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from isotherm.functions.dates import date_literal
from isotherm.operators.cleaning import drop_null_temperatures
from isotherm.operators.joins import skew_aware_left_join, lookup_join, prefilter
from isotherm.operators.ranking import Ranking, find_top_k_candidates, top_k_join
from isotherm.operators.rows import drop_null_rows
from isotherm.plans.layers import Dataset, open_dataset
from isotherm.schemas import CITY_KEY, COUNTRY_KEY, TEMPERATURE, UNCERTAINTY
from isotherm.sources.scratch import materialize

REPORT_LENGTH = 12


def _select_temperature(df: DataFrame, alias: str, *columns: str) -> DataFrame:
    return df.select(*columns, col(TEMPERATURE).alias(alias))


def _get_hottest_readings(
    data: Dataset, city_table: str, country_table: str, count: int
) -> DataFrame:
    sort_cols = ("city_temp", "city", "country_temp", "country", "dt")
    ranking = Ranking(sort_cols, count, descending=True)
    country_df = drop_null_temperatures(data.table(country_table))
    country_df = _select_temperature(country_df, "country_temp", *COUNTRY_KEY)

    def build_candidates(is_hot: Column) -> DataFrame:
        city_df = _select_temperature(
            data.table(city_table).filter(is_hot), "city_temp", "city", *COUNTRY_KEY
        )
        return top_k_join(
            city_df, prefilter(country_df, city_df, COUNTRY_KEY), COUNTRY_KEY, ranking
        )

    candidates_df = find_top_k_candidates(
        data.source_rows(city_table), TEMPERATURE, ranking, build_candidates
    )
    return ranking.first(candidates_df).select(
        "city", "city_temp", "country_temp", "country", "dt"
    )


def hottest_major_cities(
    spark: SparkSession, data_dir: str, *, count: int = REPORT_LENGTH
) -> DataFrame:
    """Return the hottest raw major-city readings with their country's reading for that month.

    Each reading counts once per matching country row, and unmatched readings are dropped.
    """
    return _get_hottest_readings(
        open_dataset(spark, data_dir), "staging.major_city", "staging.country", count
    )


def hottest_cities(
    spark: SparkSession, data_dir: str, *, count: int = REPORT_LENGTH
) -> DataFrame:
    """Return the hottest modeled city readings with their country's reading for that month.

    Each reading counts once per matching country row, and unmatched readings are dropped. Outliers
    are not filtered, so the result also exposes readings in the wrong unit.
    """
    return _get_hottest_readings(
        open_dataset(spark, data_dir), "modeled.city", "modeled.country", count
    )


def coldest_major_cities(
    spark: SparkSession, data_dir: str, *, count: int = REPORT_LENGTH
) -> DataFrame:
    """Return the coldest raw major-city readings with the matching readings from the city table.

    The join key is city name and month, so same-named cities in other countries also match.
    """
    data = open_dataset(spark, data_dir)
    ranking = Ranking(("major_city_temp", "city", "city_temp", "dt"), count)
    major_city_df = drop_null_temperatures(data.table("staging.major_city"))
    city_df = _select_temperature(data.table("staging.city"), "city_temp", *CITY_KEY)

    def build_candidates(is_cold: Column) -> DataFrame:
        cold_major_df = _select_temperature(
            major_city_df.filter(is_cold), "major_city_temp", *CITY_KEY
        )
        return top_k_join(
            prefilter(city_df, cold_major_df, CITY_KEY),
            cold_major_df,
            CITY_KEY,
            ranking,
        )

    candidates_df = find_top_k_candidates(
        major_city_df, TEMPERATURE, ranking, build_candidates
    )
    return ranking.first(candidates_df).select(
        "city", "major_city_temp", "city_temp", "dt"
    )


def coldest_city_months(
    spark: SparkSession, data_dir: str, *, count: int = REPORT_LENGTH
) -> DataFrame:
    """Return the coldest curated city readings with their country's mean for that month.

    Readings with no matching country row are dropped. Ties go to the earlier month.
    """
    data = open_dataset(spark, data_dir)
    readings_df = data.source_rows("curated.city")

    def build_candidates(is_cold: Column) -> DataFrame:
        city_df = _select_temperature(
            data.curated_cities_where(is_cold), "city_temp", "city", *COUNTRY_KEY
        )
        city_df = materialize(city_df)
        country_df = prefilter(data.table("curated.country"), city_df, COUNTRY_KEY)
        means_df = country_df.groupBy(*COUNTRY_KEY).agg(
            avg(TEMPERATURE).alias("country_temp")
        )
        return lookup_join(city_df, means_df, COUNTRY_KEY)

    ranking = Ranking(("city_temp", "dt", "city"), count)
    candidates_df = find_top_k_candidates(
        readings_df, TEMPERATURE, ranking, build_candidates
    )
    return ranking.first(candidates_df).select(
        "city", "city_temp", "country_temp", "country", "dt"
    )


def state_max_since_2000(
    spark: SparkSession, data_dir: str, *, year: int = 2000
) -> DataFrame:
    """Return the maximum temperature and uncertainty per state and month from ``year`` onward.

    The two maxima may come from different readings.
    """
    return (
        open_dataset(spark, data_dir)
        .table("curated.state")
        .filter(col("dt") >= date_literal(date(year, 1, 1)))
        .groupBy("dt", "state", "country")
        .agg(
            F.max(TEMPERATURE).alias("max_temp"),
            F.max(UNCERTAINTY).alias("max_temp_uncertainty"),
        )
        .orderBy("dt", "state", "country")
    )


def above_us_mean(
    spark: SparkSession, data_dir: str, *, country: str = "United States"
) -> DataFrame:
    """Return curated state readings worldwide that exceed the given country's state mean."""
    state_df = open_dataset(spark, data_dir).table("curated.state")
    mean_df = state_df.filter(col("country") == country).agg(avg(TEMPERATURE))
    return state_df.filter(col(TEMPERATURE) > mean_df.scalar()).select(
        "dt", TEMPERATURE
    )


def hotter_than_india_max(
    spark: SparkSession, data_dir: str, *, country: str = "India"
) -> DataFrame:
    """Return curated city readings worldwide that exceed a country's highest monthly temperature.

    The result is empty if that country has no curated readings.
    """
    data = open_dataset(spark, data_dir)
    country_df = data.table("curated.country").filter(col("country") == country)
    (max_temp,) = country_df.agg(F.max(TEMPERATURE)).first()
    hotter_df = data.curated_cities_where(col(TEMPERATURE) > lit(max_temp))
    return hotter_df.select("city", TEMPERATURE, "longitude", "latitude")


def least_uncertain_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the lowest-uncertainty curated city readings to all their country's uncertainty values.

    All readings tied for the minimum are included. ``country`` comes from the country table, so it
    is null for a country that has no readings.
    """
    data = open_dataset(spark, data_dir)

    def build_candidates(is_precise: Column) -> DataFrame:
        city_df = data.curated_cities_where(is_precise).select(
            *CITY_KEY, "country", UNCERTAINTY
        )
        return drop_null_rows(city_df, UNCERTAINTY)

    readings_df = data.source_rows("curated.city")
    candidates_df = find_top_k_candidates(
        readings_df, UNCERTAINTY, Ranking((UNCERTAINTY,), 1), build_candidates
    )
    (min_uncertainty,) = candidates_df.agg(F.min(UNCERTAINTY)).first()
    least_uncertain_df = candidates_df.filter(col(UNCERTAINTY) == lit(min_uncertainty))
    country_history_df = prefilter(
        data.table("curated.country"), least_uncertain_df, ["country"]
    ).selectExpr(
        "country", "country AS matched", f"{UNCERTAINTY} AS country_temp_uncertainty"
    )
    return (
        skew_aware_left_join(least_uncertain_df, country_history_df, ["country"])
        .orderBy("city", "dt", "country_temp_uncertainty")
        .selectExpr(
            "city",
            "matched AS country",
            f"{UNCERTAINTY} AS city_temp_uncertainty",
            "country_temp_uncertainty",
        )
    )
