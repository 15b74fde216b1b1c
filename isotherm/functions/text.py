"""Strict string parsing, and name normalization for matching."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    pandas_udf,
    raise_error,
    trim,
    when,
)
from pyspark.sql.types import DataType, StringType

# Accepted formats for typed values in source files. Padding, a leading plus and NaN are rejected.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_integer(text: Column) -> Column:
    """Parse an optional minus sign and up to 18 digits as a bigint, returning null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as the nearest double, returning null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def cast_or_fail(name: str, data_type: DataType) -> Column:
    """Cast a column, failing the job on any value that cannot be cast, regardless of ANSI mode."""
    value = col(name)
    message = concat(
        lit(f"{name} is not a {data_type.simpleString()}: "), value.cast("string")
    )
    return coalesce(
        value.try_cast(data_type), when(value.isNotNull(), raise_error(message))
    )


def plain_name(name: Column | str) -> Column:
    """Normalize a name by stripping accents, lowercasing and trimming spaces.

    Spark has no Unicode decomposition, so that step runs in a pandas UDF. Apply this to distinct
    names rather than to every reading.
    """

    def remove_combining_marks(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text)
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )

    @pandas_udf(StringType())
    def strip_accents(names: pd.Series) -> pd.Series:
        return names.map(remove_combining_marks, na_action="ignore")

    return trim(lower(strip_accents(name)))
