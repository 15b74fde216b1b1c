"""DuckDB SQL for loading, validating and profiling raw lines."""

from pyspark.sql.types import DateType, DoubleType, StructType

from isotherm.schemas import CITY_SCHEMA, WIDE_INDICATORS_SCHEMA

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _split_fields_sql(table: str) -> str:
    return f"""(
        SELECT *, CASE WHEN regexp_full_match(raw_line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(raw_line || ',', '{_FIELD_PATTERN},', 1)
        ] END AS fields
        FROM {table}
    )"""


def _is_date_sql(text: str) -> str:
    return f"""(regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND coalesce(TRY_CAST({text} AS DATE) >= DATE '0001-01-01', false))"""


def _is_number_sql(text: str) -> str:
    return f"""(regexp_full_match({text}, '-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                AND coalesce(isfinite(TRY_CAST({text} AS DOUBLE)), false))"""


def validated_lines_sql(table: str, schema: StructType) -> str:
    """Return a subquery of non-header lines with their fields and rejection reason, if any."""

    def any_invalid_sql(data_type, is_valid_sql) -> str:
        field_exprs = [
            f"fields[{i}]"
            for i, field in enumerate(schema, 1)
            if field.dataType == data_type
        ]
        return (
            " OR ".join(
                f"({expr} <> '' AND NOT {is_valid_sql(expr)})" for expr in field_exprs
            )
            or "false"
        )

    return f"""(
        SELECT *, CASE WHEN fields IS NULL THEN 'quotes'
                       WHEN len(fields) <> {len(schema)} THEN 'fields'
                       WHEN {any_invalid_sql(DateType(), _is_date_sql)} THEN 'date'
                       WHEN {any_invalid_sql(DoubleType(), _is_number_sql)} THEN 'number' END AS reason
        FROM {_split_fields_sql(table)} WHERE line_no <> 1
    )"""


def _valid_rows_sql(table: str, schema: StructType) -> str:
    columns = ", ".join(
        f"TRY_CAST(nullif(fields[{i}], '') AS {field.dataType.simpleString()}) AS {field.name}"
        for i, field in enumerate(schema, 1)
    )
    return f"SELECT line_id, {columns} FROM {validated_lines_sql(table, schema)} WHERE reason IS NULL"


def _validation_errors_sql(table: str, schema: StructType) -> str:
    return f"""
        SELECT line_id, file_name, line_no, reason
        FROM {validated_lines_sql(table, schema)} WHERE reason IS NOT NULL
    """


LOAD_CITY_CSV = _valid_rows_sql("city_csv_lines", CITY_SCHEMA)
LOAD_INDICATOR_CSV = _valid_rows_sql("indicator_csv_lines", WIDE_INDICATORS_SCHEMA)
VALIDATE_CITY_CSV = _validation_errors_sql("city_csv_lines", CITY_SCHEMA)
VALIDATE_INDICATOR_CSV = _validation_errors_sql(
    "indicator_csv_lines", WIDE_INDICATORS_SCHEMA
)

INFER_CSV_TYPES = f"""
WITH lines AS {_split_fields_sql("city_csv_lines")},
headers AS (
    SELECT file_name, len(fields) AS width, unnest(fields) AS column_name,
           generate_subscripts(fields, 1)::INTEGER AS column_no
    FROM lines WHERE line_no = 1
), texts AS (
    SELECT h.file_name, column_no, column_name, nullif(b.fields[column_no], '') AS v
    FROM headers h
    LEFT JOIN lines b ON b.file_name = h.file_name AND b.line_no <> 1 AND len(b.fields) = width
)
SELECT file_name, column_no, column_name, count(v) AS value_count,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN count(v) = count(v) FILTER ({_is_date_sql("v")}) THEN 'date'
            WHEN count(v) = count(v) FILTER (regexp_full_match(v, '-?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN count(v) = count(v) FILTER ({_is_number_sql("v")}) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM texts GROUP BY file_name, column_no, column_name
"""
