"""Normalize the temperature sources into a place dimension and a readings fact table."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from isotherm.operators.joins import lookup_join
from isotherm.operators.rows import prepend_literal_columns, union_dataframes
from isotherm.plans.layers import Dataset, open_dataset
from isotherm.schemas import TEMPERATURE, UNCERTAINTY
from isotherm.sources.scratch import MaterializationScope
from isotherm.sources.warehouse import Warehouse

PLACE = ("place_kind", "place", "country", "latitude", "longitude")


class BrokenHierarchyError(RuntimeError):
    """Raised when the stored places and readings violate referential integrity."""


def build_place_hierarchy(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a dimension table of countries, states and cities, and a fact table of their readings.

    A city is identified by name, country and coordinates. The parent of a state or city is its
    country, even if that country has no readings. Each place records the count and date range of
    its own distinct readings. Readings with a null date, place or country go to
    ``rejected.readings``.

    ``normalized.places`` and ``normalized.readings`` are overwritten. IDs are only guaranteed to
    be stable within one build.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    with MaterializationScope(spark) as scope:
        readings_df = scope.store(_union_readings(open_dataset(spark, data_dir)))
        is_valid = isnotnull("dt") & isnotnull("place") & isnotnull("country")
        places_df = scope.store(_build_place_dimension(readings_df.filter(is_valid)))
        place_id = _build_surrogate_key(places_df).alias("place_id")
        places_df = places_df.select(place_id, "*")
        valid_df = readings_df.filter(is_valid).select(place_id, "*")
        warehouse.replace_all(
            {
                "normalized.places": _with_parent_ids(places_df),
                "normalized.readings": valid_df.select(
                    "place_id", "dt", TEMPERATURE, UNCERTAINTY
                ),
                "rejected.readings": readings_df.filter(~is_valid).drop("major_city"),
            }
        )
    places_df = warehouse.table("normalized.places")
    validate_referential_integrity(places_df, warehouse.table("normalized.readings"))
    return places_df


def validate_referential_integrity(
    places_df: DataFrame, readings_df: DataFrame
) -> None:
    """Raise unless each reading references exactly one place and each state or city one country."""
    is_country = "place_kind = 'country'"
    reference_dfs = [
        places_df.selectExpr(
            "place_id", "1", f"int({is_country})", "0", "reading_count"
        ),
        places_df.filter(f"NOT {is_country}").selectExpr(
            "parent_id", "0", "0", "1", "0"
        ),
        readings_df.selectExpr("place_id", "0", "0", "0", "-1"),
    ]
    count_columns = ("places", "countries", "children", "unaccounted")
    counts_by_id = union_dataframes(
        df.toDF("id", *count_columns) for df in reference_dfs
    ).groupBy("id")
    counts_by_id = counts_by_id.agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    is_violation = "places <> 1 OR unaccounted <> 0 OR (children > 0 AND countries = 0)"
    if violation_count := counts_by_id.filter(is_violation).count():
        raise BrokenHierarchyError(
            f"{violation_count} ids are missing, repeated or wrongly referred to"
        )


def _union_readings(dataset: Dataset) -> DataFrame:
    def select_readings(kind: str) -> DataFrame:
        city_columns = ("latitude", "longitude", "major_city")
        city_columns = (
            city_columns
            if kind == "city"
            else [f"NULL AS {name}" for name in city_columns]
        )
        readings_df = dataset.table(f"modeled.{kind}").selectExpr(
            f"{kind} AS place", "country", *city_columns, "dt", TEMPERATURE, UNCERTAINTY
        )
        return prepend_literal_columns(readings_df, place_kind=kind)

    return union_dataframes(map(select_readings, ("city", "state", "country")))


def _build_place_dimension(readings_df: DataFrame) -> DataFrame:
    countries_df = readings_df.selectExpr(
        "'country' AS place_kind", "country AS place", "country"
    )
    return (
        readings_df.unionByName(countries_df, allowMissingColumns=True)
        .groupBy(*PLACE)
        .agg(
            F.max("major_city").alias("major_city"),
            count("dt").alias("reading_count"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )


def _build_surrogate_key(places_df: DataFrame) -> Column:
    """Return a collision-free hash for these places, so readings get their ID without a join."""
    hash_exprs = map(_hashed_place, itertools.count())
    return next(
        expr
        for expr in hash_exprs
        if places_df.groupBy(expr).count().filter("count > 1").isEmpty()
    )


def _hashed_place(seed: int) -> Column:
    # xxhash64 skips nulls, so include a null indicator for each column.
    place_hash = xxhash64(lit(seed), *PLACE, *map(isnull, PLACE))
    return shiftrightunsigned(place_hash, 1)


def _with_parent_ids(places_df: DataFrame) -> DataFrame:
    is_country = col("place_kind") == "country"
    countries_df = places_df.filter(is_country).selectExpr(
        "country", "place_id AS country_id"
    )
    parent_id = when(~is_country, col("country_id")).alias("parent_id")
    joined_df = lookup_join(places_df, countries_df, ["country"])
    return joined_df.select("place_id", parent_id, *places_df.drop("place_id").columns)
