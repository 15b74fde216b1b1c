"""Detect and correct artificial jumps caused by instrument relocation or replacement."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    first,
    flatten,
    floor,
    inline,
    lit,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from isotherm.functions.dates import month_start
from isotherm.models import change_points
from isotherm.operators.grouping import last_per_key
from isotherm.operators.joins import lookup_join, prefilter
from isotherm.operators.neighbours import TARGET_POSITION, find_nearest_neighbours
from isotherm.operators.rows import drop_null_rows
from isotherm.operators.series import (
    MONTH_COLUMNS,
    pivot_monthly_temperatures,
    filter_valid_readings,
)
from isotherm.operators.sites import (
    POSITION_COLUMNS,
    SITE_KEY,
    with_normalized_position,
)
from isotherm.operators.sizing import task_count
from isotherm.plans.layers import open_dataset
from isotherm.schemas import CITY_SERIES_KEY
from isotherm.shipping import ship_library
from isotherm.sources.scratch import MaterializationScope, materialize

# To cover a decade, a series needs this fraction of the highest month count in that decade.
COVERAGE = 0.8

# Years of neighbour data to include on each side of the decades it was selected for.
_MARGIN_YEARS = change_points.WINDOW // 12
_JUMPS = "array<struct<month:int,shift:double,score:double,witnesses:int>>"
_SEARCH = ["decade", "strict"]
# Width, in degrees, of the latitude bands used to partition series into regions.
_BAND_DEGREES = 10


def homogenize_city_series(
    spark: SparkSession, data_dir: str, *, max_passes: int = 10
) -> DataFrame:
    """Correct each city's monthly series for artificial jumps, so trends reflect only climate.

    Months before a jump are adjusted to the level after it, leaving the latest readings unchanged.
    Every series and month is returned. ``witnesses`` counts the neighbours available to detect a
    jump at that month. A value of 0 means untested rather than clean; this applies to a series'
    first and last year, and to series without valid coordinates. ``is_settled`` is false if the
    series' neighbours had not converged after ``max_passes``.
    """
    city = open_dataset(spark, data_dir).table("staging.city")
    series = find_series_jumps(city, max_passes=max_passes)
    monthly_values = posexplode(flatten("years.months")).alias(
        "position", "temperature"
    )
    months = drop_null_rows(
        series.select("*", monthly_values), "temperature"
    ).withColumn("month", expr("years[int(position / 12)].yr * 12 + position % 12"))
    adjustment_sql = (
        "aggregate(jumps, 0D, (total, j) -> total + if(j.month > month, j.shift, 0D))"
    )
    return months.withColumn("adjustment", expr(adjustment_sql)).select(
        "series.*",
        month_start(col("month")).alias("dt"),
        "temperature",
        "adjustment",
        (col("temperature") + col("adjustment")).alias("homogenized_temp"),
        expr("coalesce(witnesses[position], 0) AS witnesses"),
        "is_settled",
    )


def city_series_jumps(
    spark: SparkSession, data_dir: str, *, max_passes: int = 10
) -> DataFrame:
    """List the artificial jumps in the city series for validation against station histories.

    ``dt`` is the first month at the new level and ``shift`` is the new level minus the old one.
    """
    city = open_dataset(spark, data_dir).table("staging.city")
    series = find_series_jumps(city, max_passes=max_passes)
    jumps = series.select("series", "is_settled", inline("jumps"))
    first_month = month_start(col("month")).alias("dt")
    return jumps.select(
        "series.*", first_month, "shift", "score", "witnesses", "is_settled"
    )


def find_series_jumps(
    city: DataFrame, *, neighbours: int = 6, max_passes: int = 10
) -> DataFrame:
    """Return ``years``, ``jumps``, ``witnesses`` and ``is_settled`` for each city ``series``.

    Each pass tests the raw series against their neighbours, adjusted for the jumps found so far.
    A series is retested only if a neighbour's jump count changed in their shared years, until
    convergence or ``max_passes``. Each test needs just one series and a few neighbours, so a dense
    area never has to be collected into a single task.
    """
    year = struct("yr", array(*MONTH_COLUMNS).alias("months"))
    num_partitions = task_count(city)
    years = pivot_monthly_temperatures(city).select(
        struct(*CITY_SERIES_KEY).alias("series"), year.alias("year")
    )
    years = years.repartition(num_partitions, "series").groupBy("series")
    series = materialize(years.agg(sort_array(collect_list("year")).alias("years")))
    initial_columns = {
        "jumps": array().cast(_JUMPS),
        "witnesses": lit(None).cast("array<int>"),
    }
    with MaterializationScope(city.sparkSession) as scope:
        links = pending_links = scope.store(
            _neighbour_links(
                _summarize_decades(city, series, num_partitions), neighbours
            )
        )
        results = series.select("series").withColumns(initial_columns)
        for _ in range(max_passes):
            active_series = (
                series
                if pending_links is links
                else _filter_linked_series(series, pending_links)
            )
            state = scope.store(
                _upsert_results(
                    results,
                    _test_against_neighbours(
                        active_series, pending_links, results, num_partitions
                    ),
                )
            )
            results, affected = state.drop("before"), scope.store(
                _find_affected_series(links, state)
            )
            pending_links = prefilter(links, affected, ["series"]).join(
                affected, "series", "left_semi"
            )
            if affected.isEmpty():
                break
        unconverged = pending_links.select(
            "series", lit(False).alias("is_settled")
        ).distinct()
        results = materialize(results.join(unconverged, "series", "left"))
    return series.join(results, "series").fillna({"is_settled": True})


def _summarize_decades(
    city: DataFrame, series: DataFrame, num_regions: int
) -> DataFrame:
    """Count ``months`` per ``decade`` for each series with a position and enough data to test.

    Each series is located at its most frequent valid coordinates and assigned a ``region``.
    Regions contain roughly equal numbers of series.
    """
    sites = with_normalized_position(
        filter_valid_readings(city).groupBy(*SITE_KEY).count()
    )
    sites = sites.select(
        struct(*CITY_SERIES_KEY).alias("series"), "count", *POSITION_COLUMNS
    )
    month_count = size(array_compact(flatten("years.months")))
    decades = (
        series.where(month_count >= 2 * change_points.MIN_OVERLAP)
        .select("series", inline("years"))
        .groupBy("series", expr("yr - pmod(yr, 10) AS decade"))
        .agg(F.sum(size(array_compact("months"))).alias("months"))
    )
    positions = last_per_key(sites, ["series"], ["count"]).drop("count")
    latitude_band = floor(col("north") / _BAND_DEGREES)
    positions = positions.repartitionByRange(
        num_regions, latitude_band, "east", "series"
    )
    positions = materialize(positions.withColumn("region", spark_partition_id()))
    return materialize(decades.join(positions, "series"))


def _neighbour_links(decades: DataFrame, count: int) -> DataFrame:
    """Link each ``series`` to every ``neighbour`` that it needs from ``first_yr`` to ``last_yr``.

    For each decade, select the nearest series with any data and the nearest that meet ``COVERAGE``,
    regardless of country. This prevents short nearby records from displacing the long ones.
    """
    max_months = decades.groupBy("decade").agg(F.max("months").alias("fullest"))
    queries = decades.withColumn("strict", explode(lit([False, True])))
    eligible = queries.join(broadcast(max_months), "decade").where(
        f"NOT strict OR months >= {COVERAGE} * fullest"
    )
    sort_order = [desc("months"), "neighbour"]
    location_key = [*_SEARCH, *TARGET_POSITION]
    candidates = eligible.select(*_SEARCH, *POSITION_COLUMNS, "series", "months")
    # Only the top count + 1 series at a location can be selected as nearest neighbours.
    candidates = _top_n_per_group(
        candidates.toDF(*location_key, "neighbour", "months"),
        location_key,
        sort_order,
        count + 1,
    )
    nearest = find_nearest_neighbours(
        queries, eligible, neighbours=count + 1, within=_SEARCH
    )
    candidate_struct = struct(
        *_SEARCH, "distance_km", (-col("months")).alias("brevity"), "neighbour"
    )
    ranked_candidates = (
        lookup_join(nearest, candidates, location_key)
        .groupBy(*POSITION_COLUMNS)
        .agg(sort_array(collect_list(candidate_struct)).alias("offers"))
    )
    match_condition = (
        "o.decade = decade AND o.strict = strict AND o.neighbour <> series"
    )
    selected = expr(
        f"slice(filter(offers, o -> {match_condition}), 1, {count}).neighbour"
    )
    return (
        lookup_join(queries, ranked_candidates, POSITION_COLUMNS)
        .select("region", "series", "decade", explode(selected).alias("neighbour"))
        .groupBy("region", "series", "neighbour")
        .agg(
            (F.min("decade") - _MARGIN_YEARS).alias("first_yr"),
            (F.max("decade") + 9 + _MARGIN_YEARS).alias("last_yr"),
        )
    )


def _top_n_per_group(
    df: DataFrame, group_keys: list[str], order: list[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group. Spark also applies this limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= count).drop("place")


def _filter_linked_series(series: DataFrame, links: DataFrame) -> DataFrame:
    """Prefilter to the series referenced by ``links`` to avoid shuffling the rest on each pass."""
    linked_keys = links.select(explode(array("series", "neighbour")).alias("series"))
    return prefilter(series, linked_keys, ["series"])


def _test_against_neighbours(
    series: DataFrame, links: DataFrame, previous_results: DataFrame, num_regions: int
) -> DataFrame:
    """Test each linked series against its neighbours, adjusted for their known jumps.

    To reduce shuffle size, neighbour data is sliced to the required years and cast to float. Each
    region runs in one task, so copies of a neighbour share a shuffle partition and compress well.
    """
    ship_library(series.sparkSession)

    @pandas_udf(f"jumps {_JUMPS}, witnesses array<int>")
    def find_jumps(targets: pd.DataFrame, neighbours: pd.Series) -> pd.DataFrame:
        results = map(change_points.find_jumps, targets.to_dict("records"), neighbours)
        return pd.DataFrame(results, columns=["jumps", "witnesses"])

    records = series.selectExpr(
        "series AS neighbour",
        "years.yr AS years",
        "flatten(years.months) AS temperatures",
    )
    self_links = links.selectExpr("region", "series", "series AS neighbour").distinct()
    links = lookup_join(
        links,
        previous_results.selectExpr("series AS neighbour", "jumps"),
        ["neighbour"],
    )
    slice_columns = {
        "skipped": expr("size(filter(years, yr -> yr < first_yr))"),
        "taken": expr("size(filter(years, yr -> yr BETWEEN first_yr AND last_yr))"),
    }
    temperatures = expr("slice(temperatures, 12 * skipped + 1, 12 * taken)").cast(
        "array<float>"
    )
    years = expr("slice(years, skipped + 1, taken)")
    neighbour_struct = struct(
        years.alias("years"), temperatures.alias("temperatures"), "jumps"
    )
    target_struct = struct("years", "temperatures")
    is_self_link = col("series") == col("neighbour")
    payload_columns = when(is_self_link, target_struct).alias("own"), when(
        ~is_self_link, neighbour_struct
    ).alias("other")
    return (
        lookup_join(
            links.unionByName(self_links, allowMissingColumns=True),
            records,
            ["neighbour"],
        )
        .withColumns(slice_columns)
        .select("region", "series", *payload_columns)
        .repartitionById(num_regions, "region")
        .groupBy("region", "series")
        .agg(
            first("own", ignorenulls=True).alias("own"),
            collect_list("other").alias("others"),
        )
        .select("series", find_jumps("own", "others").alias("result"))
        .select("series", "result.*")
    )


def _upsert_results(previous_results: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge this pass's results by series, retaining the previous jumps in ``before``."""
    joined = previous_results.toDF("series", "before", "earlier_witnesses").join(
        updates, "series", "left"
    )
    return joined.selectExpr(
        "series",
        "coalesce(jumps, before) AS jumps",
        "coalesce(witnesses, earlier_witnesses) AS witnesses",
        "before",
    )


def _find_affected_series(links: DataFrame, state: DataFrame) -> DataFrame:
    """Return the series with a neighbour whose jump count just changed in the linked year range."""
    current_count, previous_count = (
        f"size(filter({column}, j -> j.month div 12 BETWEEN first_yr AND last_yr))"
        for column in ("jumps", "before")
    )
    changed = state.where("size(jumps) <> size(before)").withColumnRenamed(
        "series", "neighbour"
    )
    return (
        lookup_join(links, changed, ["neighbour"])
        .where(f"{current_count} <> {previous_count}")
        .select("series")
    )
