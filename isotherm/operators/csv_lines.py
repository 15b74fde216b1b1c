"""Validate, parse and profile raw CSV files loaded as one row per line.

Each line is validated independently, so file size does not dictate partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_and,
    coalesce,
    col,
    count,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from isotherm.functions.csv_records import FIELD, split_record
from isotherm.functions.text import parse_date, parse_integer, parse_number
from isotherm.operators.rows import with_columns_evaluated_once, drop_null_rows
from isotherm.schemas import CSV_LINES_SCHEMA

HEADER_LINE = 1

# Maps each non-string type to its parser and the rejection reason used when parsing fails.
# Type inference tries them in this order.
_PARSERS = {
    DateType(): (parse_date, "date"),
    LongType(): (parse_integer, "number"),
    DoubleType(): (parse_number, "number"),
}

# Stricter regexes for the most common format of each type. A match is guaranteed to be valid.
_FAST_PATH_PATTERNS = {
    DateType(): "(?:[12][0-9]{3}-(?:0[1-9]|1[0-2])-01)?",
    LongType(): "[0-9]{0,18}",
    DoubleType(): r"(?:-?[0-9]{1,18}(?:\.[0-9]++)?)?",
    StringType(): FIELD,
}


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", split_record(col("raw_line")))


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed columns of ``schema`` and a rejection ``reason`` to each line.

    The reason is the first failed check: ``quotes``, ``fields`` (wrong field count), ``date`` or
    ``number``. It is null for valid lines and headers. Values are not trimmed, and empty fields
    become null. Fields of the same type are parsed as one array, which keeps the query plan small
    enough to compile for wide schemas.
    """
    fields = col("fields")
    reason = (
        when(col("line_no") == HEADER_LINE, None)
        .when(fields.isNull(), "quotes")
        .when(size(fields) != len(schema), "fields")
    )
    field_exprs = {
        name: f"nullif(get(fields, {i}), '')" for i, name in enumerate(schema.names)
    }
    parsed_arrays = {}
    for data_type, (parse, error_reason) in _PARSERS.items():
        if names := [field.name for field in schema if field.dataType == data_type]:
            raw_values = F.expr(
                f"array({', '.join(field_exprs[name] for name in names)})"
            )
            array_name = f"_{data_type.simpleString()}s"
            parsed_arrays[array_name] = transform(raw_values, parse)
            reason = reason.when(
                _count_non_null(array_name) < _count_non_null(raw_values), error_reason
            )
            field_exprs |= {name: f"{array_name}[{i}]" for i, name in enumerate(names)}
    validated = with_columns_evaluated_once(
        _with_fields(lines).withColumns(parsed_arrays), reason=reason
    )
    typed_columns = [f"{expr} AS `{name}`" for name, expr in field_exprs.items()]
    return validated.selectExpr(*lines.columns, *typed_columns, "reason")


def _count_non_null(array: Column | str) -> Column:
    return size(array_compact(array))


def is_loadable() -> Column:
    """Return a predicate matching non-header lines that passed validation."""
    return col("reason").isNull() & (col("line_no") != HEADER_LINE)


def select_valid_rows(validated: DataFrame) -> DataFrame:
    """Return ``line_id`` and the typed columns for each valid data line."""
    return validated.filter(is_loadable()).drop(
        "file_name", "line_no", "raw_line", "reason"
    )


def select_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected raw lines with their rejection reasons."""
    return validated.filter(col("reason").isNotNull()).select(
        *CSV_LINES_SCHEMA.names, "reason"
    )


def find_invalid_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return invalid lines with their reasons. A regex fast path skips parsing most valid lines."""
    fast_path_pattern = ",".join(
        _FAST_PATH_PATTERNS[field.dataType] for field in schema
    )
    unmatched_lines = lines.filter(~col("raw_line").rlike(rf"\A{fast_path_pattern}\z"))
    return select_rejected_lines(validate_lines(unmatched_lines, schema))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return each column's name, value count and first type that parses all its values, per file.

    Values are first aggregated by field count and position. Only those aggregates are joined to the
    headers, which excludes lines whose field count does not match the header's.
    """

    def explode_fields(df: DataFrame) -> DataFrame:
        field_count = size("fields").alias("width")
        exploded = posexplode_outer("fields").alias("position", "text")
        return drop_null_rows(
            _with_fields(df).select("file_name", field_count, exploded), "text"
        )

    join_keys = ["file_name", "width", "position"]
    is_header = col("line_no") == HEADER_LINE
    parsers = {
        data_type.simpleString(): parse for data_type, (parse, _) in _PARSERS.items()
    }
    type_checks = [
        bool_and(parse(col("text")).isNotNull()).alias(f"fits_{name}")
        for name, parse in parsers.items()
    ]
    column_stats = (
        explode_fields(lines.filter(~is_header))
        .filter(col("text") != "")
        .groupBy(*join_keys)
        .agg(count("*").alias("value_count"), *type_checks)
    )
    candidate_types = [when(col(f"fits_{name}"), name) for name in parsers]
    return (
        explode_fields(lines.filter(is_header))
        .join(column_stats, join_keys, "left")
        .select(
            "file_name",
            (col("position") + 1).alias("column_no"),
            col("text").alias("column_name"),
            coalesce("value_count", lit(0)).alias("value_count"),
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        )
    )
