"""Parse single-line CSV records according to RFC 4180.

Spark's ``from_csv`` silently repairs stray quotes. These expressions detect malformed lines
instead, so that they can be returned to the data provider.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT = r'[^",]*+'
FIELD = rf'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_RECORD = rf"\A{FIELD}(?:,{FIELD})*+\z"
_TEXT_BEFORE_COMMA = rf'"?((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?,'


def split_record(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or return null if its quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_TEXT_BEFORE_COMMA), 1)
    unescaped = transform(fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD), unescaped
    )
