"""Read and write CSV files with a header row, and the JSON schema files that describe them."""

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from isotherm.schemas import EXACT_DECIMAL
from isotherm.sources import files

# Type names supported in schema files.
SCHEMA_FILE_TYPES = {
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "FLOAT": DoubleType(),
    "INTEGER": LongType(),
    "NUMERIC": EXACT_DECIMAL,
    "STRING": StringType(),
    "TIMESTAMP": TimestampType(),
}

# Follow RFC 4180: quotes are escaped by doubling and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An unquoted empty field is always read as null. Using a Unicode noncharacter as the null marker
# stops Spark from also reading quoted empty strings as null.
_UNUSED_NULL_MARKER = chr(0xFFFF)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = False
) -> DataFrame:
    """Read CSV with an explicit schema, matching columns by position rather than header name.

    A line with the wrong number of fields or a value of the wrong type fails the job. Set
    ``multiline`` if quoted fields may contain line breaks. Files are then not splittable, so the
    source should consist of many files to be read in parallel.
    """
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=StructType([StructField(name, StringType()) for name in schema.names]),
        mode="FAILFAST",
        multiLine=multiline,
        nullValue=_UNUSED_NULL_MARKER,
    )
    return raw_df.selectExpr(*[_cast_field_sql(field) for field in schema])


def _cast_field_sql(field: StructField) -> str:
    name = f"`{field.name}`"
    type_name = field.dataType.simpleString()
    if field.dataType == StringType():
        return name
    error_expr = f"raise_error(concat('not a {type_name}: ', {name}))"
    return f"if({name} <> '', coalesce(try_cast({name} AS {type_name}), {error_expr}), NULL) AS {name}"


def infer_schema(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> StructType:
    """Infer a CSV schema, with snake_case names from the header and types from a full scan."""
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path, inferSchema=True, multiLine=multiline
    )
    return StructType([StructField(column_name(f.name), f.dataType) for f in df.schema])


def column_name(label: str) -> str:
    """Convert a label such as ``countryName`` or ``Country Name`` to snake_case."""
    words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", " ", label)
    return "_".join(re.findall(r"[^\W_]+", words)).lower() or label


def write_csv(
    df: DataFrame, path: str, *, rows_per_file: int = 0, compression: str | None = None
) -> None:
    """Write a new directory of CSV files that round-trip losslessly through ``read_csv``."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.csv(path, compression=compression)


def read_schema_file(spark: SparkSession, path: str) -> StructType:
    """Read a schema from a JSON list of ``{"name": ..., "type": ...}`` objects in column order."""
    fields = []
    for entry in json.loads(files.read_text(spark, path)):
        data_type = SCHEMA_FILE_TYPES.get(entry["type"].upper())
        if data_type is None:
            raise ValueError(
                f"{path}: field {entry['name']} has unknown type {entry['type']}"
            )
        fields.append(StructField(column_name(entry["name"]), data_type))
    return StructType(fields)


def write_schema_file(spark: SparkSession, schema: StructType, path: str) -> None:
    """Write a schema in the JSON format that ``read_schema_file`` expects."""
    type_names = {data_type: name for name, data_type in SCHEMA_FILE_TYPES.items()}
    entries = [
        {"name": field.name, "type": type_names[field.dataType]} for field in schema
    ]
    files.write_text(spark, path, json.dumps(entries, indent=2) + "\n")
