"""Streaming jobs over the change feed of new, corrected and withdrawn city readings.

Corrections can apply to any month and duplicates can arrive at any time, so these streams use no
watermark. Their results are independent of arrival order, batch boundaries and restarts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, lit, when

from isotherm.functions.dates import month_index, utc_date
from isotherm.operators.joins import lookup_join
from isotherm.operators.rows import thin_out_copies, drop_null_rows
from isotherm.operators.series import with_calendar_month
from isotherm.plans.layers import read_or_derive_table
from isotherm.plans.revisions import has_curated_key
from isotherm.schemas import (
    CITY_CALENDAR_MONTH_KEY,
    CITY_SERIES_KEY,
    COUNTRY_KEY,
    TEMPERATURE,
)
from isotherm.sources.live_tables import (
    ARCHIVE_RECORDS,
    COUNTRY_MONTH_STATS,
    COUNTRY_READINGS,
    FEED_READINGS,
    FEED_VOLUME,
    RECORD_ALERTS,
)
from isotherm.sources.scratch import cached
from isotherm.sources.warehouse import Warehouse
from isotherm.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

# Maximum distinct values in a batch's IN filter, which is pushed down so scans can skip other data.
MAX_NAMED_VALUES = 200


def stream_curate_city(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest delivery per city name and month into ``live.city_readings``.

    A delivery with a null temperature is a tombstone: it deletes the reading and also overrides
    older deliveries that arrive late. Deliveries are ignored unless they have a city and a month
    after the cutoff.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    table = warehouse.keyed(FEED_READINGS)
    deliveries_df = read_stream(spark, data_dir, "city_feed", pace).filter(
        has_curated_key()
    )
    run_stream(deliveries_df, table.merge, warehouse, [FEED_READINGS.name], pace)
    return table.read()


def stream_country_month_stats(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Follow the feed into ``live.country_month_stats``, a summary of the current city readings.

    A correction may take back a minimum or maximum, which arithmetic cannot undo. Each batch
    therefore updates the current readings, and summarizes again the countries and months that it
    touched. It reads only the partitions of those months.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    readings_table = warehouse.keyed(COUNTRY_READINGS)
    stats_table = warehouse.keyed(COUNTRY_MONTH_STATS)

    def write_batch(deliveries_df: DataFrame, batch_id: int) -> None:
        affected_keys_df = (
            readings_table.merge(deliveries_df, batch_id)
            .select(*COUNTRY_KEY)
            .distinct()
        )
        month_filter = _build_batch_filter(affected_keys_df, "dt")

        def filter_to_affected_keys(df: DataFrame) -> DataFrame:
            return lookup_join(
                df.filter(month_filter), affected_keys_df, COUNTRY_KEY, "left_semi"
            )

        stats_df = (
            readings_table.winners(
                readings_table.periods_of(affected_keys_df), filter_to_affected_keys
            )
            .groupBy(*COUNTRY_KEY)
            .agg(
                count(TEMPERATURE).alias("city_count"),
                avg(TEMPERATURE).alias("mean_temp"),
                F.min(TEMPERATURE).alias("min_temp"),
                F.max(TEMPERATURE).alias("max_temp"),
            )
        )
        stats_table.merge(stats_df.withColumn("batch_id", lit(batch_id)), batch_id)

    stream_df = drop_null_rows(
        read_stream(spark, data_dir, "city_feed", pace), *COUNTRY_READINGS.key
    )
    tables = [COUNTRY_MONTH_STATS.name, COUNTRY_READINGS.name]
    run_stream(stream_df, write_batch, warehouse, tables, pace)
    return stats_table.read().drop("batch_id")


def stream_record_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit one alert per delivery outside its city's historical range for the calendar month.

    Record highs and lows are aggregated from the archive once, partitioned by calendar month and
    sorted by city. Each batch reads only the extremes it needs, and deduplicates against existing
    alerts for only the years it covers.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    extremes_table = warehouse.keyed(ARCHIVE_RECORDS)
    alerts_table = warehouse.keyed(RECORD_ALERTS)
    if not extremes_table.parts():
        archive_df = with_calendar_month(
            read_or_derive_table(warehouse, data_dir, "staging.city")
        )
        min_max_aggs = F.min(TEMPERATURE).alias("low"), F.max(TEMPERATURE).alias("high")
        extremes_table.merge(
            archive_df.groupBy(*CITY_CALENDAR_MONTH_KEY).agg(*min_max_aggs)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as deliveries_df:
            extremes_df = extremes_table.winners(
                extremes_table.periods_of(deliveries_df)
            )
            alerts_df = _find_record_alerts(
                deliveries_df,
                extremes_df.filter(_build_batch_filter(deliveries_df, "city")),
            )
            existing_ids_df = alerts_table.winners(
                alerts_table.periods_of(deliveries_df)
            ).select("delivery_id")
            alerts_table.merge(
                lookup_join(alerts_df, existing_ids_df, ["delivery_id"], "left_anti"),
                batch_id,
            )

    stream_df = with_calendar_month(read_stream(spark, data_dir, "city_feed", pace))
    run_stream(stream_df, write_batch, warehouse, [RECORD_ALERTS.name], pace)
    return alerts_table.read()


def _build_batch_filter(batch_df: DataFrame, column: str) -> Column:
    """Build an IN filter on a batch column's distinct values, or true if there are too many."""
    values = (
        batch_df.select(col(column).cast("string"))
        .distinct()
        .take(MAX_NAMED_VALUES + 1)
    )
    if len(values) > MAX_NAMED_VALUES:
        return lit(True)
    return col(column).isin(
        [lit(value).cast(batch_df.schema[column].dataType) for (value,) in values]
    )


def _find_record_alerts(deliveries_df: DataFrame, extremes_df: DataFrame) -> DataFrame:
    is_record_high = col(TEMPERATURE) > col("high")
    return (
        lookup_join(deliveries_df, extremes_df, CITY_CALENDAR_MONTH_KEY)
        .filter(is_record_high | (col(TEMPERATURE) < col("low")))
        .select(
            "delivery_id",
            "dt",
            *CITY_SERIES_KEY,
            TEMPERATURE,
            when(is_record_high, "high").otherwise("low").alias("record_kind"),
            when(is_record_high, col("high"))
            .otherwise(col("low"))
            .alias("record_temp"),
        )
    )


def stream_feed_lateness(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count total, late, withdrawn and null-key deliveries per country and day.

    A reading is due the month after it was measured, and is late if sent two or more months after.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    table = warehouse.keyed(FEED_VOLUME)
    counts_df = (
        read_stream(spark, data_dir, "city_feed", pace)
        .withColumn("sent_day", utc_date("sent_at"))
        .select(
            "delivery_id",
            *FEED_VOLUME.key,
            (month_index("sent_day") - month_index("dt") >= 2).alias("late"),
            isnull(TEMPERATURE).alias("withdrawn"),
            (isnull("dt") | isnull("city")).alias("keyless"),
        )
        .transform(thin_out_copies)
        .dropDuplicates(["delivery_id"])
        .groupBy(*FEED_VOLUME.key)
        .agg(
            count("*").alias("delivery_count"),
            *[
                count_if(flag).alias(f"{flag}_count")
                for flag in ("late", "withdrawn", "keyless")
            ],
        )
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.merge(updates_df.withColumn("batch_id", lit(batch_id)), batch_id)

    run_stream(
        counts_df,
        write_batch,
        warehouse,
        [FEED_VOLUME.name],
        pace,
        output_mode="update",
    )
    return table.read().drop("batch_id")
