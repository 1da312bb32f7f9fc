"""Column expressions that parse raw text into typed values. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, DoubleType, TimestampType

from fleetwatt.functions import ColumnOrName, as_column
from fleetwatt.functions.numeric import finite

# Spark's casts accept "1f" as a number and "2024" as a timestamp, so validate the format first.
_NUMBER = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*$"
_MINUTE = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Possessive quantifiers avoid a regex stack overflow on very long fields.
_FIELD_AFTER_COMMA = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double."""
    text = as_column(text)
    return when(text.rlike(_NUMBER), finite(text.try_cast("double")))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with a space or ``T`` separator.

    Seconds are optional, and the offset defaults to UTC.
    """
    text = trim(text)
    normalized = (
        when(text.rlike(f"^{_MINUTE}{_SECONDS}{_OFFSET}$"), text)
        .when(text.rlike(f"^{_MINUTE}{_SECONDS}$"), concat(text, lit("Z")))
        .when(
            text.rlike(f"^{_MINUTE}{_OFFSET}$"), regexp_replace(text, _MINUTE, "$0:00")
        )
        .when(text.rlike(f"^{_MINUTE}$"), concat(text, lit(":00Z")))
    )
    return normalized.try_cast("timestamp")


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse the text as the given data type."""
    if isinstance(data_type, DoubleType):
        return parse_number(text)
    if isinstance(data_type, TimestampType):
        return parse_timestamp(text)
    return as_column(text).try_cast(data_type)


def split_csv_lines(text: ColumnOrName) -> Column:
    """Split file contents on LF or CRLF, dropping empty lines."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields.

    ``from_csv`` binds fields to a fixed schema by position, which doesn't work when column order
    varies between files.
    """
    line = as_column(line)
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    content = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)
