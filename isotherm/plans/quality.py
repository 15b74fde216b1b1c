"""Data quality jobs that detect, report or remove invalid readings and names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, size

from isotherm.operators import cleaning, repairs, series
from isotherm.operators.grouping import collect_sorted_records
from isotherm.operators.joins import join_on_month, lookup_join
from isotherm.operators.name_matching import fuzzy_match_names
from isotherm.operators.outliers import clip_outliers
from isotherm.operators.rows import prepend_literal_columns, union_dataframes
from isotherm.plans.layers import Dataset, open_dataset
from isotherm.schemas import CITY_KEY, CITY_SERIES_KEY, TEMPERATURE, UNCERTAINTY
from isotherm.sources.scratch import materialize
from isotherm.sources.warehouse import Warehouse


def city_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conflicting readings that curation deduplicates, grouped by city name and month.

    Each key has one row, whose ``records`` holds the full records with the retained one first.
    Unique keys and exact duplicates are filtered out up front, so only distinct rows are collected.
    """
    city_df = open_dataset(spark, data_dir).table("staging.city")
    readings = cleaning.filter_after_cutoff(cleaning.drop_null_temperatures(city_df))
    duplicate_keys = materialize(
        readings.groupBy(*CITY_KEY).count().filter(col("count") > 1)
    )
    records = lookup_join(
        readings, duplicate_keys, CITY_KEY, "left_semi", match_nulls=True
    ).distinct()
    groups = records.groupBy("dt", "city").agg(
        count("*").alias("record_count"),
        size(collect_set("country")).cast("long").alias("country_count"),
        collect_sorted_records(cleaning.DEDUP_ORDER).alias("records"),
    )
    return groups.filter("record_count > 1")


def _join_readings_to_global_months(dataset: Dataset, how: str) -> dict[str, DataFrame]:
    """Semi- or anti-join each modeled place table to the months of the global series."""
    months = dataset.table("modeled.globe").select("dt").distinct()
    return {
        table: join_on_month(
            dataset.table(f"modeled.{table}").drop("major_city"), months, how
        )
        for table in ("city", "country", "state")
    }


def _union_place_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_dataframes(
        prepend_literal_columns(df, table_name=table).select(
            "table_name",
            col(table).alias("place"),
            "country",
            "dt",
            TEMPERATURE,
            UNCERTAINTY,
        )
        for table, df in tables.items()
    )


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the modeled readings whose month is missing from the modeled global series."""
    return _union_place_tables(
        _join_readings_to_global_months(open_dataset(spark, data_dir), "left_anti")
    )


def drop_orphan_readings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Filter the modeled readings to the months present in the modeled global series.

    The curated layer's cutoff date only approximates this constraint. Valid rows are written to
    ``enforced.<table>`` and orphan counts per table to ``audit.orphans``.
    """
    dataset = open_dataset(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    valid_dfs = _join_readings_to_global_months(dataset, "left_semi")
    orphan_counts = union_dataframes(
        prepend_literal_columns(
            orphans.agg(count("*").alias("orphan_count")), table_name=table
        )
        for table, orphans in _join_readings_to_global_months(
            dataset, "left_anti"
        ).items()
    )
    outputs = {f"enforced.{table}": df for table, df in valid_dfs.items()}
    warehouse.replace_all({**outputs, "audit.orphans": orphan_counts})
    return _union_place_tables(
        {table: warehouse.table(f"enforced.{table}") for table in valid_dfs}
    )


def city_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date range and length in months of each gap in a city's time series.

    Null temperatures count as missing. Months before the first reading or after the last are ignored.
    """
    return series.find_gaps(
        open_dataset(spark, data_dir).table("staging.city"), CITY_SERIES_KEY
    )


def clip_outlier_readings(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0
) -> DataFrame:
    """List outlier readings per city and calendar month, using iterative sigma clipping.

    An extreme outlier inflates the standard deviation and masks smaller ones, so the test is
    repeated on the remaining rows. ``round_no`` is the iteration that flagged the reading.
    """
    return clip_outliers(
        open_dataset(spark, data_dir).table("staging.city"), deviations
    )


def repair_city_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a repair for each city reading recorded in Fahrenheit or with the wrong sign.

    Readings whose calendar month has too few years of data are marked ``unexamined`` and get no
    repair. Any usable reading absent from the result has therefore passed both checks.
    """
    return repairs.find_unit_and_sign_errors(
        open_dataset(spark, data_dir).table("staging.city")
    )


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the canonical spelling for each name variant that splits a city's time series."""
    return repairs.find_spelling_variants(
        open_dataset(spark, data_dir).table("staging.city")
    )


def match_country_names(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match indicator country names that have no exact match in the temperature data.

    Matching ignores case, accents and surrounding spaces. The name with the lowest edit distance
    is chosen, with ties broken alphabetically. The match is null if none is within ``max_edits``.
    """
    dataset = open_dataset(spark, data_dir)
    indicator_names = dataset.table("staging.indicators").select(
        col("country_name").alias("name")
    )
    reference_names = dataset.table("staging.country").select(
        col("country").alias("name")
    )
    matches = fuzzy_match_names(indicator_names, reference_names, max_edits)
    return matches.toDF("country_name", "matched_country", "edit_distance")
