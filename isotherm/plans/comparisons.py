"""Reports that compare temperature readings across geographic levels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    try_divide,
    when,
    width_bucket,
)

from isotherm.operators.cleaning import drop_null_temperatures
from isotherm.operators.grouping import find_skewed_keys, with_running_totals
from isotherm.operators.joins import skew_aware_left_join, join_on_month, lookup_join
from isotherm.operators.rows import drop_null_rows
from isotherm.operators.stretches import (
    SPAN,
    apply_by_time_bucket,
    find_skewed_time_buckets,
    is_time_bucketed,
)
from isotherm.plans.layers import Dataset, open_dataset
from isotherm.schemas import COUNTRY_KEY, LAND_TEMPERATURE, TEMPERATURE, UNCERTAINTY

# Each month's temperatures are ranked in separate 0.25-degree buckets over this range,
# plus one overflow bucket at each end.
_BANDED_RANGE = (-100.0, 150.0)
_BAND_COUNT = 1000

# Rows per (country, month) key above which a skew-aware join is worth its extra pass.
HOT_KEY_ROWS = 50_000

# Approximate cap on the country-year rows scanned per city reading to find the matching month.
_MAX_YEAR_ROWS = 2000


def _read_prefixed_measures(dataset: Dataset, name: str) -> DataFrame:
    """Read a table, prefixing measures with its level (``city_temp``) to disambiguate joins."""
    level = name.partition(".")[2]
    return dataset.table(name).withColumnsRenamed(
        {TEMPERATURE: f"{level}_temp", UNCERTAINTY: f"{level}_temp_uncertainty"}
    )


def _mean_from_partials(total: Column, weight: Column) -> Column:
    """Compute a group's mean from partial sums and counts, or null if it has no values."""
    return try_divide(F.sum(total), F.sum(weight))


def _join_city_with_country(
    dataset: Dataset, city: DataFrame, country: DataFrame, how: str
) -> DataFrame:
    """Join modeled city and country rows on country and month, partitioned by country and year."""

    def join_readings(city_df: DataFrame, country_df: DataFrame) -> DataFrame:
        if not is_time_bucketed(city_df):
            return lookup_join(city_df, country_df, COUNTRY_KEY, how)
        key_aliases = {name: f"_partner_{name}" for name in (*COUNTRY_KEY, SPAN)}
        # Use datediff because an equi-join on the date would reshuffle both sides by month.
        conditions = [f"{name} = {key_aliases[name]}" for name in ("country", SPAN)]
        conditions.append(f"datediff(dt, {key_aliases['dt']}) = 0")
        country_df = country_df.withColumnsRenamed(key_aliases).hint("shuffle_hash")
        return city_df.join(country_df, expr(" AND ".join(conditions)), how).drop(
            *key_aliases.values()
        )

    skewed_buckets = find_skewed_time_buckets(
        dataset.source_rows("modeled.city"), "country", 1
    )
    skewed_buckets |= find_skewed_time_buckets(
        dataset.source_rows("modeled.country"), "country", 1, _MAX_YEAR_ROWS
    )
    return apply_by_time_bucket(
        join_readings,
        "country",
        city.drop("major_city"),
        country,
        years=1,
        crowded=skewed_buckets,
    )


def state_vs_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join modeled state readings to their country's readings for the same month.

    Unmatched readings are dropped, and readings with multiple matches produce one row per match.
    """
    dataset = open_dataset(spark, data_dir)
    state_df = _read_prefixed_measures(dataset, "modeled.state")
    country_df = _read_prefixed_measures(dataset, "modeled.country")
    joined_df = state_df.join(country_df, list(COUNTRY_KEY))
    return joined_df.select("dt", "state", "state_temp", "country_temp")


def precise_cities(
    spark: SparkSession, data_dir: str, *, below: float = 1.0
) -> DataFrame:
    """Return low-uncertainty modeled city readings with their country's uncertainty that month.

    ``country`` comes from the country table, so it is null when that table has no matching month.
    """
    dataset = open_dataset(spark, data_dir)
    city_df = _read_prefixed_measures(dataset, "modeled.city").filter(
        col("city_temp_uncertainty") < below
    )
    country_df = _read_prefixed_measures(dataset, "modeled.country").withColumn(
        "matched", col("country")
    )
    if find_skewed_keys(
        dataset.source_rows("modeled.country"), COUNTRY_KEY, HOT_KEY_ROWS
    ).isEmpty():
        joined_df = _join_city_with_country(dataset, city_df, country_df, "left")
    else:
        joined_df = skew_aware_left_join(city_df, country_df, COUNTRY_KEY)
    return joined_df.selectExpr(
        "city",
        "matched AS country",
        "city_temp_uncertainty",
        "country_temp_uncertainty",
    )


def city_vs_country_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the uncertainty of modeled city readings with their country's for the same month.

    Unmatched readings are dropped, and readings with multiple matches produce one row per match.
    """
    dataset = open_dataset(spark, data_dir)
    city_df = _read_prefixed_measures(dataset, "modeled.city")
    country_df = _read_prefixed_measures(dataset, "modeled.country")
    return _join_city_with_country(dataset, city_df, country_df, "inner").select(
        "dt", "city", "country", "city_temp_uncertainty", "country_temp_uncertainty"
    )


def _join_with_globe(
    dataset: Dataset, layer: str, level: str, measure: Column | str
) -> DataFrame:
    readings_df = drop_null_temperatures(dataset.table(f"{layer}.{level}"))
    return join_on_month(readings_df, dataset.table(f"{layer}.globe")).select(
        "dt", level, col(TEMPERATURE).alias(f"{level}_temp"), measure
    )


def country_vs_globe_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the monthly global land maximum, as a decimal, to the modeled country readings."""
    dataset = open_dataset(spark, data_dir)
    return _join_with_globe(dataset, "modeled", "country", "land_max_temperature")


def raw_country_vs_globe_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the monthly global land maximum, as an unparsed string, to the raw country readings."""
    dataset = open_dataset(spark, data_dir)
    return _join_with_globe(dataset, "staging", "country", "land_max_temperature")


def state_vs_globe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join modeled state readings to the monthly global land average, dropping unmatched rows."""
    dataset = open_dataset(spark, data_dir)
    return _join_with_globe(
        dataset, "modeled", "state", col(LAND_TEMPERATURE).alias("global_temp")
    )


def raw_state_vs_globe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw state readings to the monthly global land average, keeping null averages."""
    dataset = open_dataset(spark, data_dir)
    return _join_with_globe(
        dataset, "staging", "state", col(LAND_TEMPERATURE).alias("global_temp")
    )


def state_globe_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum temperature per state name and month, with the global land average."""
    dataset = open_dataset(spark, data_dir)
    grouped_states = dataset.table("modeled.state").groupBy("dt", "state")
    globe_df = dataset.table("modeled.globe").select(
        "dt", col(LAND_TEMPERATURE).alias("global_temp")
    )
    state_max_df = grouped_states.agg(F.max(TEMPERATURE).alias("state_temp"))
    return join_on_month(state_max_df, globe_df).orderBy("dt", "state")


def state_country_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean state and country temperatures per state name and month.

    The means cover all matching pairs of state and country rows. Each state row is weighted by
    its match count to avoid join fan-out.
    """
    dataset = open_dataset(spark, data_dir)
    country_stats_df = (
        dataset.table("modeled.country")
        .groupBy(*COUNTRY_KEY)
        .agg(count("*").alias("pairs"), F.sum(TEMPERATURE).alias("country_sum"))
    )
    pair_count = col("pairs")
    return (
        lookup_join(dataset.table("modeled.state"), country_stats_df, COUNTRY_KEY)
        .groupBy("dt", "state")
        .agg(
            _mean_from_partials(col(TEMPERATURE) * pair_count, pair_count).alias(
                "avg_state_temp"
            ),
            _mean_from_partials(col("country_sum"), pair_count).alias(
                "avg_country_temp"
            ),
        )
        .orderBy("dt", "state")
    )


def state_vs_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw state reading with all country readings for the same month.

    Adds the count and mean of the country readings and the number that are strictly colder,
    without materializing the pairs. The count and mean are monthly aggregates, and the colder
    count is a running total over the month's distinct temperatures.
    """
    dataset = open_dataset(spark, data_dir)
    state_df = dataset.table("staging.state")
    key_cols = ["dt", TEMPERATURE]
    country_df = drop_null_rows(dataset.table("staging.country"), *key_cols)

    state_keys_df = drop_null_rows(state_df, *key_cols).select(
        *key_cols, lit(0).alias("partners")
    )
    temp_counts_df = (
        state_keys_df.union(country_df.select(*key_cols, lit(1)))
        .groupBy(*key_cols)
        .agg(F.sum("partners").alias("partners"))
    )
    bucket = width_bucket(col(TEMPERATURE), *map(lit, _BANDED_RANGE), _BAND_COUNT)
    colder_counts_df = with_running_totals(
        temp_counts_df, ["dt"], [TEMPERATURE], col("partners"), bucket
    ).select(*key_cols, col("weight_before").alias("colder_count"))
    monthly_stats_df = country_df.groupBy("dt").agg(
        count("*").alias("pair_count"), avg(TEMPERATURE).alias("mean_country_temp")
    )
    return lookup_join(
        join_on_month(state_df, monthly_stats_df), colder_counts_df, key_cols, "left"
    ).select(
        "dt",
        "state",
        col(TEMPERATURE).alias("state_temp"),
        "pair_count",
        "mean_country_temp",
        "colder_count",
    )


def precise_cities_vs_country_history(
    spark: SparkSession, data_dir: str, *, below: float = 1.0
) -> DataFrame:
    """Compare each city's mean uncertainty with its country's all-time mean, using raw readings.

    Only city readings with uncertainty under ``below`` are included. The means cover all pairs of
    such a reading and a row of its country, and are derived from each side's counts and sums.
    Readings with no matching country count as one pair each and are reported under a null country.
    """
    dataset = open_dataset(spark, data_dir)

    def build_partial_aggs(side: str) -> list[Column]:
        return [
            count("*").alias(f"{side}_rows"),
            count(UNCERTAINTY).alias(f"{side}_values"),
            F.sum(UNCERTAINTY).alias(f"{side}_sum"),
        ]

    def build_weighted_mean(side: str, weight: Column) -> Column:
        mean = _mean_from_partials(
            col(f"{side}_sum") * weight, col(f"{side}_values") * weight
        )
        return mean.alias(f"{side}_temp_uncertainty")

    low_uncertainty_df = dataset.table("staging.city").filter(col(UNCERTAINTY) < below)
    city_stats_df = low_uncertainty_df.groupBy("city", "country").agg(
        *build_partial_aggs("city")
    )
    country_stats_df = (
        dataset.table("staging.country")
        .groupBy("country")
        .agg(*build_partial_aggs("country"))
    )
    city_row_count = col("city_rows")
    country_row_count = coalesce("country_rows", lit(1))
    matched_country = when(col("country_rows").isNotNull(), col("country"))
    return (
        lookup_join(city_stats_df, country_stats_df, ["country"], "left")
        .groupBy("city", matched_country.alias("country"))
        .agg(
            F.sum(city_row_count * country_row_count).alias("pair_count"),
            build_weighted_mean("city", country_row_count),
            build_weighted_mean("country", city_row_count),
        )
    )
