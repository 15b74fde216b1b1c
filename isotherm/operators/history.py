"""Conversion of timestamped observations into validity intervals (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
)

from isotherm.functions.dates import utc_date


def build_validity_intervals(
    changes: DataFrame, keys: Sequence[str], value_col: str, time_col: str
) -> DataFrame:
    """Return one row per key and run of equal values, with ``valid_from`` and ``valid_to``.

    ``changes`` must have at most one row per key and timestamp. Value comparison is null-safe.
    ``valid_to`` is exclusive, and the last interval of each key is open-ended.

    Changes are first collapsed within each day. Only a day's first and last intervals can merge
    across days, so the window over a whole key processes at most two rows per day.
    """
    day_window = Window.partitionBy(*keys, "day").orderBy("valid_from")
    is_first_of_day = row_number().over(day_window) == 1
    has_changed = ~col(value_col).eqNullSafe(lag(value_col).over(day_window))
    daily_intervals = (
        changes.select(
            *keys,
            value_col,
            col(time_col).alias("valid_from"),
            utc_date(time_col).alias("day")
        )
        .withColumns({"opens_day": is_first_of_day, "differs": has_changed})
        .filter("opens_day OR differs")
        .withColumn("valid_to", lead("valid_from").over(day_window))
    )
    is_boundary = col("opens_day") | col("valid_to").isNull()
    columns = [*keys, value_col, "valid_from", "valid_to"]
    merged = _merge_intervals_across_days(
        daily_intervals.filter(is_boundary).select(*columns), keys, value_col
    )
    return merged.unionByName(daily_intervals.filter(~is_boundary).select(*columns))


def _merge_intervals_across_days(
    boundary_intervals: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    previous_is_open = lag("valid_to").over(key_window).isNull()
    continues_run = previous_is_open & col(value_col).eqNullSafe(
        lag(value_col).over(key_window)
    )
    interval_end = coalesce("valid_to", lead("valid_from").over(key_window))
    return (
        boundary_intervals.withColumns(
            {"continues": continues_run, "until": interval_end}
        )
        .withColumn("run", count_if(~col("continues")).over(key_window))
        .groupBy(*keys, "run")
        .agg(
            min_by(value_col, "valid_from").alias(value_col),
            F.min("valid_from").alias("valid_from"),
            max_by("until", "valid_from").alias("valid_to"),
        )
        .drop("run")
    )
