"""Schema and key definitions for all tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEMPERATURE = "average_temperature"
UNCERTAINTY = "average_temperature_uncertainty"
LAND_TEMPERATURE = "land_average_temperature"

# The wide indicator table has one column for each of these years.
YEARS = range(1960, 2016)
YEAR_COLUMNS = {year: f"yr_{year}" for year in YEARS}
INDICATOR_LABELS = ("country_name", "country_code", "metric", "metric_code")

# Global series measures that are ingested as strings and cast to decimals in the modeled layer.
GLOBE_TEXT_MEASURES = (
    "land_max_temperature",
    "land_max_temperature_uncertainty",
    "land_min_temperature",
    "land_min_temperature_uncertainty",
    "land_and_ocean_average_temperature",
    "land_and_ocean_average_temperature_uncertainty",
)
EXACT_DECIMAL = DecimalType(38, 9)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_DATE_FIELDS = _fields(DateType(), "dt")
_READING_FIELDS = _DATE_FIELDS + _fields(DoubleType(), TEMPERATURE, UNCERTAINTY)
_LAND_FIELDS = _DATE_FIELDS + _fields(
    DoubleType(), LAND_TEMPERATURE, "land_average_temperature_uncertainty"
)

CITY_SCHEMA = StructType(
    _READING_FIELDS + _fields(StringType(), "city", "country", "latitude", "longitude")
)
COUNTRY_SCHEMA = StructType(_READING_FIELDS + _fields(StringType(), "country"))
STATE_SCHEMA = StructType(_READING_FIELDS + _fields(StringType(), "state", "country"))
GLOBE_SCHEMA = StructType(_LAND_FIELDS + _fields(StringType(), *GLOBE_TEXT_MEASURES))
FLAGGED_CITY_SCHEMA = StructType(CITY_SCHEMA.fields + _fields(LongType(), "major_city"))

# Each line of an indicator file has a trailing comma, hence the empty last field.
WIDE_INDICATORS_SCHEMA = StructType(
    _fields(StringType(), *INDICATOR_LABELS)
    + _fields(DoubleType(), *YEAR_COLUMNS.values(), "empty_field")
)
LONG_INDICATORS_SCHEMA = StructType(
    _DATE_FIELDS
    + _fields(StringType(), *INDICATOR_LABELS)
    + _fields(DoubleType(), "statistic")
)

CSV_LINES_SCHEMA = StructType(
    _fields(LongType(), "line_id")
    + _fields(StringType(), "file_name")
    + _fields(LongType(), "line_no")
    + _fields(StringType(), "raw_line")
)
CITY_FEED_SCHEMA = StructType(
    _fields(LongType(), "delivery_id")
    + _fields(TimestampType(), "sent_at")
    + CITY_SCHEMA.fields
)
INDICATOR_REVISIONS_SCHEMA = StructType(
    _fields(LongType(), "revision_id")
    + _fields(TimestampType(), "released_at")
    + LONG_INDICATORS_SCHEMA.fields
)

RAW_SCHEMAS = {
    "city_temps": CITY_SCHEMA,
    "major_city_temps": CITY_SCHEMA,
    "country_temps": COUNTRY_SCHEMA,
    "state_temps": STATE_SCHEMA,
    "globe_temps": GLOBE_SCHEMA,
    "indicators": WIDE_INDICATORS_SCHEMA,
    "city_csv_lines": CSV_LINES_SCHEMA,
    "indicator_csv_lines": CSV_LINES_SCHEMA,
    "city_feed": CITY_FEED_SCHEMA,
    "indicator_revisions": INDICATOR_REVISIONS_SCHEMA,
}

# The raw source that each staging table is loaded from.
STAGING_SOURCES = {
    "city": "city_temps",
    "major_city": "major_city_temps",
    "country": "country_temps",
    "state": "state_temps",
    "globe": "globe_temps",
    "indicators": "indicators",
}

# Primary keys are audited but not enforced. The place column comes first because the sources are
# clustered by place, which makes sorting on these keys cheap.
TEMPERATURE_KEYS = {
    "city": ("city", "dt"),
    "major_city": ("city", "dt"),
    "country": ("country", "dt"),
    "state": ("state", "dt"),
    "globe": ("dt",),
}
CITY_KEY = TEMPERATURE_KEYS["city"]
COUNTRY_KEY = TEMPERATURE_KEYS["country"]

CITY_SERIES_KEY = ("city", "country")
CITY_CALENDAR_MONTH_KEY = (*CITY_SERIES_KEY, "month")
INDICATOR_SERIES_KEY = ("country_name", "metric_code")
INDICATOR_CELL_KEY = (*INDICATOR_SERIES_KEY, "dt")
