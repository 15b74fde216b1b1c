import json
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from isotherm.schemas import COUNTRY_SCHEMA, WIDE_INDICATORS_SCHEMA
from isotherm.sources import csv_files
from tests.support import assert_same_rows, make_df, month, collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a,"b"',
    "\\",
    '\\"',
    "\\N",
    "#a",
    "null",
    "Жук",
]
EDGE_CASE_TEXTS += ["\t", "\0", "\ufeffa", "x" * 100_000]
LINE_BREAKS = ["a\nb", "a\r\nb", "a\rb", "\n"]


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_round_trip_preserves_rows(spark, tmp_path, multiline):
    texts = EDGE_CASE_TEXTS + LINE_BREAKS * multiline
    rows = [(month(1743, 11), 0.1 + 0.2, -1e-300, text) for text in texts] + [
        (None,) * 4
    ]
    path = str(tmp_path / "country.csv")
    csv_files.write_csv(make_df(spark, "country_temps", rows), path)
    assert_same_rows(
        csv_files.read_csv(spark, path, COUNTRY_SCHEMA, multiline=multiline), rows, 0
    )


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_fields_map_to_schema_by_position(spark, tmp_path, line_end, multiline):
    path = tmp_path / "country.csv"
    path.write_text(
        'Month,Mean,Error,Name\n1743-11-01,,"","Åland, The"\n,1,,B\n', newline=line_end
    )
    rows = collect_rows(
        csv_files.read_csv(spark, str(path), COUNTRY_SCHEMA, multiline=multiline)
    )
    assert rows == [
        (date(1743, 11, 1), None, None, "Åland, The"),
        (None, 1.0, None, "B"),
    ]


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    "line", ["2000-01-01,warm,1,A", "2000-13-01,1,1,A", ",1,1", ",1,1,A,B"]
)
def test_malformed_line_fails_load(spark, tmp_path, line):
    path = tmp_path / "country.csv"
    path.write_text(f"a,b,c,d\n2000-01-01,1,1,A\n{line}\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="not a d|MALFORMED"):
        csv_files.read_csv(spark, str(path), COUNTRY_SCHEMA).collect()


def test_infers_column_names_and_types(spark, tmp_path):
    path = tmp_path / "unknown.csv"
    path.write_text(
        "dt,MeanTemperature,Station Count,name\n1743-11-01,6,3,Århus\n,6.5,,7\n"
    )
    schema = csv_files.infer_schema(spark, str(path)).simpleString()
    assert (
        schema
        == "struct<dt:date,mean_temperature:double,station_count:int,name:string>"
    )


def test_schema_file_round_trip(spark, tmp_path):
    path = str(tmp_path / "fields.json")
    csv_files.write_schema_file(spark, WIDE_INDICATORS_SCHEMA, path)
    assert csv_files.read_schema_file(spark, path) == WIDE_INDICATORS_SCHEMA


def test_read_schema_file_accepts_camel_case_and_rejects_unknown_types(spark, tmp_path):
    valid_path = tmp_path / "good.json"
    invalid_path = tmp_path / "bad.json"
    valid_path.write_text(json.dumps([{"name": "metricCode", "type": "string"}]))
    invalid_path.write_text(json.dumps([{"name": "place", "type": "POINT"}]))
    assert csv_files.read_schema_file(spark, str(valid_path)).names == ["metric_code"]
    with pytest.raises(ValueError, match="unknown type POINT"):
        csv_files.read_schema_file(spark, str(invalid_path))
