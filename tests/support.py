"""Test helpers for building small tables and comparing results."""

import importlib
import importlib.util
import math
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from isotherm.jobs import JOBS
from isotherm.schemas import RAW_SCHEMAS, YEARS


def month(year: int, month_number: int = 1) -> date:
    """Return the first day of a month. Month numbers above 12 roll over into later years."""
    return date(year + (month_number - 1) // 12, (month_number - 1) % 12 + 1, 1)


def make_timestamp(hours: float = 0) -> datetime:
    return datetime(2016, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def reading(
    dt, temperature, city="Ash", country="Arden", at=("10.00N", "20.00E"), margin=0.5
):
    """Build a row for a city temperature table."""
    return (dt, temperature, margin, city, country, *at)


def make_indicator_row(country, code, values_by_year: dict[int, float], label="label"):
    """Build a row for the wide indicator table."""
    return (
        country,
        "XXX",
        label,
        code,
        *[values_by_year.get(year) for year in YEARS],
        None,
    )


def make_arrow_table(source: str, rows) -> pa.Table:
    schema = to_arrow_schema(RAW_SCHEMAS[source])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )


def make_df(spark, source: str, rows):
    return spark.createDataFrame(make_arrow_table(source, rows))


def write_tables(data_dir: Path, **tables) -> str:
    """Write all raw tables to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for source in RAW_SCHEMAS:
        pq.write_table(
            make_arrow_table(source, tables.get(source, [])),
            data_dir / f"{source}.parquet",
        )
    return str(data_dir)


def get_reference_sql(job: str) -> str | None:
    """Return a job's reference DuckDB SQL from its sibling `_sql` module, or None if absent."""
    module_name = f"{JOBS[job].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.upper(), None)


def run_sql(data_dir, query: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in a directory."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for source in RAW_SCHEMAS:
            path = Path(data_dir) / f"{source}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.sql(f"CREATE VIEW {source} AS SELECT * FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def collect_rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table into a list of tuples, preserving row order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def _sort_key(row: tuple):
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | datetime)
    ]
    timestamps = [value.timestamp() for value in row if isinstance(value, datetime)]
    return (
        exact_values,
        [value is None for value in row],
        timestamps,
        [v for v in row if isinstance(v, float)],
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results are equal as multisets of rows, with a tolerance for doubles."""
    actual, expected = (
        sorted(
            result if isinstance(result, list) else collect_rows(result), key=_sort_key
        )
        for result in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        pairs = zip(actual_row, expected_row, strict=True)
        assert actual_row == expected_row or all(
            _is_close(*pair, tolerance) for pair in pairs
        ), (actual_row, expected_row)


def assert_matches_sql(
    result_df, data_dir, query: str, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    expected = run_sql(data_dir, query)
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert result_df.schema.simpleString() == expected_schema, (
        result_df.dtypes,
        expected_schema,
    )
    assert_same_rows(result_df, expected, tolerance)


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stop_at_write(folder_name: str, *, after: bool = False):
    """Inject a failure at the first write to a table and assert that the job raises.

    The write's `_SUCCESS` marker is removed unless `after` is true.
    """
    original_write = DataFrameWriter.parquet

    def write_and_fail(writer, path):
        original_write(writer, path)
        if f"/{folder_name}/" in path:
            if not after:
                (Path(path.removeprefix("file:")) / "_SUCCESS").unlink()
            raise OSError("stopped for the test")

    with patch.object(DataFrameWriter, "parquet", write_and_fail):
        with pytest.raises(
            (OSError, StreamingQueryException), match="stopped for the test"
        ):
            yield


@contextmanager
def unreadable(warehouse, folders: str):
    """Temporarily corrupt the matching Parquet files so that any job reading them fails."""
    paths = Path(warehouse.root.removeprefix("file:")).glob(f"{folders}/*.parquet")
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def physical_plan(df) -> str:
    """Return the physical plan as text. After a collect, this is the final executed plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


@contextmanager
def recorded_writes():
    """Capture the physical plan of each Parquet write in the context, keyed by output path."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def record_and_write(writer, path):
        plans[path] = physical_plan(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans
