"""Native Spark SQL column expressions that run in generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Coerce a Column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value
