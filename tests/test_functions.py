import csv
import math
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from isotherm.functions import dates, geo, text
from isotherm.functions.csv_records import split_record
from tests.support import make_timestamp, collect_rows


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(function(col("value"))))]


def reference_csv_split(line: str) -> list[str] | None:
    """Split a line with Python's strict CSV reader, returning None if it is malformed.

    Also reject quotes inside unquoted fields, which the reader allows but RFC 4180 does not.
    """
    try:
        fields = next(csv.reader([line], strict=True)) or [""]
    except csv.Error:
        return None
    quoting_variants = [
        ['"' + field.replace('"', '""') + '"'] + [field] * ('"' not in field)
        for field in fields
    ]
    return fields if line in map(",".join, product(*quoting_variants)) else None


def test_split_record_matches_strict_reader_on_all_short_lines(spark):
    lines = [
        "".join(chars) for length in range(8) for chars in product('a,"', repeat=length)
    ]
    assert apply_column_function(spark, split_record, lines) == [
        reference_csv_split(line) for line in lines
    ]


def test_split_record_handles_very_long_line(spark):
    line = '"' + 'a""' * 100_000 + '"' + ",b" * 50_000
    assert apply_column_function(spark, split_record, [line]) == [
        ['a"' * 100_000] + ["b"] * 50_000
    ]


# The invalid inputs are synthetic and intentionally close to valid.
@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (
            text.parse_date,
            {"1743-11-01": date(1743, 11, 1), "2000-02-29": date(2000, 2, 29)},
            [
                "1900-02-29",
                "2000-1-1",
                "2000-01-01 ",
                "2000-01-01\n",
                "01/02/2000",
                "2000",
                "",
            ],
        ),
        (
            text.parse_number,
            {
                "-0.5": -0.5,
                "007": 7.0,
                "2E+3": 2000.0,
                "0.30000000000000004": 0.1 + 0.2,
            },
            [
                "+1",
                " 1",
                ".5",
                "5.",
                "1,5",
                "NaN",
                "Infinity",
                "1e999",
                "1d",
                "0x10",
                "",
            ],
        ),
        (
            text.parse_integer,
            {"-12": -12, "9" * 18: int("9" * 18)},
            ["1" * 19, "1.0", "-", ""],
        ),
    ],
)
def test_parsers_accept_only_strict_formats(spark, parse, good, bad):
    assert apply_column_function(spark, parse, [*good, *bad, None]) == [
        *good.values()
    ] + [None] * (len(bad) + 1)


def test_plain_name_lowercases_strips_accents_and_trims(spark):
    names = [" CÔTE d'Or ", "Co\u0302te d'Or", "Йорк", "", None]
    assert apply_column_function(spark, text.plain_name, names) == [
        "cote d'or",
        "cote d'or",
        "иорк",
        "",
        None,
    ]


def test_distance_is_correct_across_antimeridian(spark):
    west, east = (
        geo.to_cartesian(lit(0.0), lit(longitude)) for longitude in (179.5, -179.5)
    )
    (distance,) = (
        spark.range(1).select(geo.chord_to_arc(geo.chord_km(west, east))).first()
    )
    assert distance == pytest.approx(math.radians(1) * geo.EARTH_RADIUS_KM)


def test_month_index_is_contiguous_across_year_boundary(spark):
    months = [date(1743, 11, 1), date(1999, 12, 1)]
    next_months = apply_column_function(
        spark, lambda dt: dates.month_start(dates.month_index(dt) + 1), months, "date"
    )
    assert next_months == [date(1743, 12, 1), date(2000, 1, 1)]


def test_utc_date_ignores_session_time_zone(spark):
    before_1970 = make_timestamp(-24 * 16801 - 0.5)
    utc_dates = apply_column_function(
        spark,
        dates.utc_date,
        [make_timestamp(23.9), make_timestamp(24), before_1970],
        "timestamp",
    )
    assert utc_dates == [date(2016, 1, 1), date(2016, 1, 2), date(1969, 12, 31)]
