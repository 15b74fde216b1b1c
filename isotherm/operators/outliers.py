"""Iterative sigma clipping of city readings."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    greatest,
    least,
    lit,
    month,
    stddev_pop,
    struct,
)

from isotherm.operators.grouping import split_by_group_size
from isotherm.operators.joins import lookup_join
from isotherm.operators.rows import union_dataframes
from isotherm.operators.series import filter_valid_readings
from isotherm.schemas import CITY_CALENDAR_MONTH_KEY, CITY_SERIES_KEY, TEMPERATURE
from isotherm.sources.scratch import materialize

_READING_COLUMNS = (*CITY_SERIES_KEY, "dt", TEMPERATURE)

# Added to the threshold so that rounding error cannot remove a reading that lies exactly on it.
_TOLERANCE = 1e-9


def clip_outliers(
    city_df: DataFrame, num_stddevs: float = 3.0, *, list_limit: int = 20_000
) -> DataFrame:
    """Return the outliers removed by sigma clipping each city and calendar month to convergence.

    Each iteration removes all distinct readings more than ``num_stddevs`` standard deviations from
    the mean of those remaining; ``round_no`` is the iteration that removed a reading.

    A series of at most ``list_limit`` rows is shuffled once, as an array, and fully clipped in one
    task. Larger series stay distributed and require one scan per iteration.
    """
    readings = filter_valid_readings(city_df).select(*_READING_COLUMNS)
    small_series, large_series = split_by_group_size(
        readings, CITY_SERIES_KEY, list_limit
    )
    outliers = _clip_with_arrow(small_series, num_stddevs)
    return (
        outliers
        if large_series is None
        else union_dataframes([outliers, *_clip_distributed(large_series, num_stddevs)])
    )


def _clip_with_arrow(readings: DataFrame, num_stddevs: float) -> DataFrame:
    def compute_removal_rounds(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the iteration in which each value is removed from its group, or 0 if retained."""
        rounds = np.zeros(len(values), dtype=np.int32)
        active_idx = np.arange(len(values))
        for round_no in count(1):
            group_id = group_ids[active_idx]
            value = values[active_idx]
            group_size = np.bincount(group_id)[group_id]
            deviation = np.abs(
                value - np.bincount(group_id, value)[group_id] / group_size
            )
            stddev = np.sqrt(np.bincount(group_id, deviation**2)[group_id] / group_size)
            is_outlier = deviation > stddev * num_stddevs + _TOLERANCE
            if not is_outlier.any():
                return rounds
            rounds[active_idx[is_outlier]] = round_no
            active_idx = active_idx[
                ~is_outlier & np.isin(group_id, group_id[is_outlier])
            ]

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series_idx = batch["readings"].value_parent_indices().to_numpy()
            dates, values = batch["readings"].flatten().flatten()
            months = np.asarray(dates).astype("datetime64[M]").astype(np.int64) % 12
            rounds = compute_removal_rounds(series_idx * 12 + months, values.to_numpy())
            outlier_idx = np.flatnonzero(rounds)
            key_arrays = [
                batch[column].take(series_idx[outlier_idx])
                for column in CITY_SERIES_KEY
            ]
            columns = [
                *key_arrays,
                dates.take(outlier_idx),
                values.take(outlier_idx),
                rounds[outlier_idx],
            ]
            yield pa.record_batch(columns, [*_READING_COLUMNS, "round_no"])

    # Adding zero normalizes -0.0 to 0.0, which collect_set would otherwise treat as distinct.
    reading = struct("dt", col(TEMPERATURE) + 0.0)
    collected = readings.groupBy(*CITY_SERIES_KEY).agg(
        collect_set(reading).alias("readings")
    )
    return collected.mapInArrow(
        clip_batches, f"{readings.schema.toDDL()}, round_no int"
    )


def _clip_distributed(readings: DataFrame, num_stddevs: float) -> Iterator[DataFrame]:
    """Yield each iteration's outliers, tracking a group's remaining readings by their bounds."""
    deduplicated = materialize(readings.distinct().withColumn("month", month("dt")))
    mean = avg(TEMPERATURE)
    threshold = stddev_pop(TEMPERATURE) * num_stddevs + _TOLERANCE
    in_bounds = col(TEMPERATURE).between(col("low"), col("high"))
    remaining = deduplicated
    for round_no in count(1):
        stats = remaining.groupBy(*CITY_CALENDAR_MONTH_KEY).agg(
            greatest(F.min(TEMPERATURE), mean - threshold).alias("low"),
            least(F.max(TEMPERATURE), mean + threshold).alias("high"),
            F.min(TEMPERATURE).alias("lowest"),
            F.max(TEMPERATURE).alias("highest"),
        )
        bounds = materialize(stats.filter("lowest < low OR highest > high"))
        if bounds.isEmpty():
            return
        with_bounds = lookup_join(remaining, bounds, CITY_CALENDAR_MONTH_KEY)
        yield with_bounds.filter(~in_bounds).select(
            *_READING_COLUMNS, lit(round_no).alias("round_no")
        )
        remaining = (
            lookup_join(deduplicated, bounds, CITY_CALENDAR_MONTH_KEY)
            .filter(in_bounds)
            .select(*deduplicated.columns)
        )
