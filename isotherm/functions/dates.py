"""Date arithmetic for monthly and yearly time series."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    month,
    pmod,
    unix_micros,
    year,
)

_MICROSECONDS_PER_DAY = 86_400_000_000


def date_literal(day: date) -> Column:
    """Return a date literal that is unaffected by time zones and legacy calendar rebasing."""
    return lit(day.isoformat()).cast("date")


def in_years(dt: str, years: range) -> Column:
    """Return a date range predicate for the given years that can be pushed down to the scan."""
    start_date = date(years[0], 1, 1)
    end_date = date(years[-1], 12, 31)
    return col(dt).between(date_literal(start_date), date_literal(end_date))


def month_index(dt: Column | str) -> Column:
    """Return a sequential month index that is continuous across year boundaries."""
    return year(dt) * 12 + month(dt) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a ``month_index``."""
    return make_date(floor(index / 12).cast("int"), pmod(index, 12) + 1, lit(1))


def decade_start(dt: Column | str) -> Column:
    """Return the year of a date, rounded down to a multiple of ten."""
    return year(dt) - pmod(year(dt), 10)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, _MICROSECONDS_PER_DAY)
    return date_from_unix_date((midnight_micros / _MICROSECONDS_PER_DAY).cast("int"))
