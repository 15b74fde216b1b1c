"""Schemas, keys and recency ordering of the tables that support upserts."""

from pyspark.sql.types import StructType

from isotherm.metrics import TOPIC_CODES
from isotherm.schemas import (
    CITY_FEED_SCHEMA,
    CITY_KEY,
    CITY_CALENDAR_MONTH_KEY,
    CITY_SERIES_KEY,
    FLAGGED_CITY_SCHEMA,
    INDICATOR_CELL_KEY,
    INDICATOR_REVISIONS_SCHEMA,
    TEMPERATURE,
)
from isotherm.sources.keyed_table import KeyedLayout

_BY_DELIVERY = ("sent_at", "delivery_id")
_BY_REVISION = ("released_at", "revision_id")
_BY_BATCH = ("batch_id",)


def _select_fields(schema: StructType, *names: str) -> StructType:
    return StructType([schema[name] for name in names])


def _period_expr(date_col: str = "dt") -> str:
    """Return SQL to partition by year from 2000 on, and by decade before, where changes are rare."""
    return (
        f"year({date_col}) - if(year({date_col}) < 2000, pmod(year({date_col}), 10), 0)"
    )


def _revision_layout(table: str, schema: StructType) -> KeyedLayout:
    name = f"corrections.{table}"
    return KeyedLayout(
        name, schema, INDICATOR_CELL_KEY, _BY_REVISION, "statistic", _period_expr()
    )


CITY_CORRECTIONS = KeyedLayout(
    "corrections.city",
    StructType([*CITY_FEED_SCHEMA.fields, FLAGGED_CITY_SCHEMA["major_city"]]),
    key=CITY_KEY,
    recency=_BY_DELIVERY,
    value=TEMPERATURE,
    period=_period_expr(),
)

CELL_CORRECTIONS = _revision_layout(
    "indicator_cells",
    _select_fields(
        INDICATOR_REVISIONS_SCHEMA, *INDICATOR_CELL_KEY, "statistic", *_BY_REVISION
    ),
)

# Curated tables whose corrections are always applied on read, even after a rebuild.
CORRECTIONS = {
    "curated.city": CITY_CORRECTIONS,
    "curated.indicator_cells": CELL_CORRECTIONS,
    **{
        f"curated.{topic}": _revision_layout(topic, INDICATOR_REVISIONS_SCHEMA)
        for topic in TOPIC_CODES
    },
}

# Deliveries that could not be merged, deduplicated by delivery ID.
REJECTED_DELIVERIES = KeyedLayout(
    "rejected.deliveries",
    CITY_FEED_SCHEMA,
    key=("delivery_id",),
    recency=("sent_at",),
    value="sent_at",
)

# The feed's latest reading per city name and month.
FEED_READINGS = KeyedLayout(
    "live.city_readings",
    CITY_FEED_SCHEMA,
    CITY_KEY,
    _BY_DELIVERY,
    value=TEMPERATURE,
    period=_period_expr(),
)

# The feed's latest temperature per month, country and city.
COUNTRY_READINGS = KeyedLayout(
    "live.country_readings",
    _select_fields(
        CITY_FEED_SCHEMA, "dt", "country", "city", TEMPERATURE, *_BY_DELIVERY
    ),
    key=("dt", "country", "city"),
    recency=_BY_DELIVERY,
    value=TEMPERATURE,
    period=_period_expr(),
)

# COUNTRY_READINGS aggregated by country and month. Months with no readings are deleted.
COUNTRY_MONTH_STATS = KeyedLayout(
    "live.country_month_stats",
    StructType()
    .add("country", "string")
    .add("dt", "date")
    .add("city_count", "long")
    .add("mean_temp", "double")
    .add("min_temp", "double")
    .add("max_temp", "double")
    .add("batch_id", "long"),
    key=("country", "dt"),
    recency=_BY_BATCH,
    value="mean_temp",
    period=_period_expr(),
)

# The archive's record low and high temperatures per city and calendar month.
ARCHIVE_RECORDS = KeyedLayout(
    "live.archive_records",
    _select_fields(CITY_FEED_SCHEMA, *CITY_SERIES_KEY)
    .add("month", "integer")
    .add("low", "double")
    .add("high", "double"),
    key=CITY_CALENDAR_MONTH_KEY,
    recency=(),
    value="high",
    period="month",
)

# Deliveries that broke a record low or high in ARCHIVE_RECORDS.
RECORD_ALERTS = KeyedLayout(
    "live.record_alerts",
    _select_fields(CITY_FEED_SCHEMA, "delivery_id", "dt", *CITY_SERIES_KEY, TEMPERATURE)
    .add("record_kind", "string")
    .add("record_temp", "double"),
    key=("delivery_id",),
    recency=(),
    value="record_kind",
    period=_period_expr(),
)

# The feed's daily delivery counts per country.
FEED_VOLUME = KeyedLayout(
    "live.feed_volume",
    StructType()
    .add("country", "string")
    .add("sent_day", "date")
    .add("delivery_count", "long")
    .add("late_count", "long")
    .add("withdrawn_count", "long")
    .add("keyless_count", "long")
    .add("batch_id", "long"),
    key=("country", "sent_day"),
    recency=_BY_BATCH,
    value="delivery_count",
    period=_period_expr("sent_day"),
)

_LAYOUTS = (
    *CORRECTIONS.values(),
    REJECTED_DELIVERIES,
    FEED_READINGS,
    COUNTRY_READINGS,
    COUNTRY_MONTH_STATS,
    ARCHIVE_RECORDS,
    RECORD_ALERTS,
    FEED_VOLUME,
)
LIVE_TABLES = {layout.name: layout for layout in _LAYOUTS}
