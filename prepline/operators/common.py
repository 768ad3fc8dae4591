"""Small helpers shared by operators: one-row statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def one_row(stats: DataFrame) -> list:
    """The single row of a statistics aggregate as typed literal columns.  The row is
    a handful of numbers; attaching them as literals keeps the plan a plain
    projection (no join) and lets Catalyst fold them into the expressions."""
    row = stats.first()
    return [F.lit(None).cast(f.dataType).alias(f.name) if row is None or row[f.name] is None
            else F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in stats.schema.fields]


def with_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row statistics frame to every row as literal columns."""
    return df.select("*", *one_row(stats))


def side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two one-row frames as one row (the second attached as literals)."""
    return with_stats(a, b)
