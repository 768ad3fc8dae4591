"""Three-way type category of a column: numeric, datetime or text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

NUMERIC = "numeric"
DATETIME = "datetime"
TEXT = "text"


def category_of(dtype: T.DataType) -> str:
    """Category by declared type only: integers, floats and decimals are numeric;
    timestamps and dates are datetime; everything else (strings, booleans,
    nested types) is text."""
    if isinstance(dtype, T.BooleanType):
        return TEXT
    if isinstance(dtype, T.NumericType):
        return NUMERIC
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return DATETIME
    return TEXT


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def columns_of(df: DataFrame, category: str) -> list[str]:
    return [f.name for f in df.schema.fields if category_of(f.dataType) == category]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_float(f.dataType)]


def type_name(dtype: T.DataType) -> str:
    """Declared type name in lower case, e.g. 'double', 'string', 'timestamp_ntz'."""
    return dtype.simpleString().lower()
