"""Missing-value tokens and NULL standardisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepline.functions.types import is_float

# Cell texts read as "missing" by the cleaning rules: matched exactly, no trimming
# and no case folding (so ' ', 'Null' and '-' are ordinary values).
MISSING_TOKENS = ("None", "NA", "N/A", "na", "n/a", "null", "NULL", "nan", "NaN", "")


def is_token(c: Column) -> Column:
    """True when the text is exactly one of the missing tokens (NULL stays NULL)."""
    return c.isin(*MISSING_TOKENS)


def null_tokens(c: Column) -> Column:
    """Text with missing tokens replaced by NULL."""
    return F.when(is_token(c), F.lit(None).cast("string")).otherwise(c)


def null_nan(c: Column) -> Column:
    """Floating value with NaN replaced by NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating columns."""
    c = F.col(name)
    if is_float(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    """The column's value, with NaN turned into NULL for floating columns."""
    c = F.col(name)
    if is_float(df.schema[name].dataType):
        return null_nan(c).cast(df.schema[name].dataType)
    return c


def standardize_missing(df: DataFrame) -> DataFrame:
    """Missing tokens in string columns and NaN in float columns become NULL.

    One projection over the whole row; idempotent.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = null_tokens(c)
        elif is_float(f.dataType):
            c = null_nan(c).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)
