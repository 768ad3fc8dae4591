"""Row filter conditions: (column, operator, value) rules.

A rule's value is text and is read in the column's type on the driver before
the plan is built (numbers as decimals, timestamps as 'yyyy-MM-dd HH:mm:ss'), so
an unreadable value never reaches an ANSI cast at run time.  A rule that cannot
be applied (missing or unknown column, unknown operator, missing or unreadable
value) keeps every row.
"""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepline.functions.text import java_pattern
from prepline.functions.types import is_float

COMPARISONS = {"eq", "neq", "gt", "gte", "lt", "lte"}
TEXT_OPS = {"contains", "not_contains", "starts_with", "ends_with"}
NULL_OPS = {"is_null", "is_not_null"}
LIST_OPS = {"in_list", "not_in_list"}
OPERATORS = COMPARISONS | TEXT_OPS | NULL_OPS | LIST_OPS

_DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


class Unreadable(ValueError):
    pass


def _read(value: str, dtype: T.DataType):
    """The rule value as a literal of the column's type."""
    text = value.strip()
    if isinstance(dtype, T.StringType):
        return F.lit(value)
    if isinstance(dtype, T.NumericType):
        if not _DECIMAL.match(text):
            raise Unreadable(value)
        try:
            number = Decimal(text)
        except InvalidOperation:
            raise Unreadable(value) from None
        if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) and abs(number) < 10 ** 38 and number == number.to_integral_value():
            return F.lit(int(number) if abs(number) < 2 ** 63 else Decimal(int(number)))
        # beyond the largest double this is infinity, which no whole number equals or passes
        return F.lit(float(number))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        try:
            ts = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            raise Unreadable(value) from None
        return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    if isinstance(dtype, T.BooleanType):
        if text.lower() not in ("true", "false"):
            raise Unreadable(value)
        return F.lit(text.lower() == "true")
    raise Unreadable(value)


def rule_predicate(df: DataFrame, column: str | None, operator: str | None, value: str | None) -> Column | None:
    """Predicate keeping the rule's rows, or None when the rule cannot be applied."""
    if column is None or column not in df.columns or operator not in OPERATORS:
        return None
    if value is None and operator not in NULL_OPS:
        return None
    dtype = df.schema[column].dataType
    c = F.col(column)
    nan = F.isnan(c) if is_float(dtype) else F.lit(False)
    missing = c.isNull() | nan
    try:
        if operator == "is_null":
            return missing
        if operator == "is_not_null":
            return ~missing
        if operator in COMPARISONS:
            v = _read(value, dtype)
            if operator == "neq":
                return missing | (c != v)
            cmp = {"eq": c == v, "gt": c > v, "gte": c >= v, "lt": c < v, "lte": c <= v}[operator]
            return F.coalesce(~missing & cmp, F.lit(False))
        text = c.cast("string")
        if operator in ("contains", "not_contains"):
            pattern = java_pattern(value)
            if pattern is None:
                return None
            hit = F.coalesce(text.rlike(pattern), F.lit(False))
            return hit if operator == "contains" else ~hit
        if operator == "starts_with":
            return F.coalesce(text.startswith(value), F.lit(False))
        if operator == "ends_with":
            return F.coalesce(text.endswith(value), F.lit(False))
        items = [x.strip() for x in value.split(",")]
        lits = [_read(x, dtype) for x in items]
        hit = F.coalesce(~missing & c.isin(*lits), F.lit(False))
        return hit if operator == "in_list" else ~hit
    except Unreadable:
        return None


def apply_filter(df: DataFrame, column: str | None, operator: str | None, value: str | None) -> DataFrame:
    """Rows kept by one condition (all rows when the condition cannot be applied)."""
    pred = rule_predicate(df, column, operator, value)
    return df if pred is None else df.where(pred)


def filter_summary(df: DataFrame, rules: list[tuple], id_column: str) -> DataFrame:
    """(rule_id, applied, kept_rows, id_sum) for every rule, in ONE pass over ``df``:
    each rule is a pair of conditional aggregates in the same ``agg``."""
    spark = df.sparkSession
    aggs, meta = [], []
    for rule_id, column, operator, value in rules:
        pred = rule_predicate(df, column, operator, value)
        applied = pred is not None
        pred = F.lit(True) if pred is None else pred
        aggs += [F.count_if(pred).alias(f"__k{rule_id}"),
                 F.sum(F.when(pred, F.col(id_column).cast("decimal(38,0)"))).alias(f"__s{rule_id}")]
        meta.append((rule_id, applied))
    if not aggs:
        return spark.createDataFrame([], "rule_id bigint, applied boolean, kept_rows bigint, id_sum decimal(38,0)")
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(rid).cast("bigint").alias("rule_id"), F.lit(applied).alias("applied"),
                        F.col(f"__k{rid}").alias("kept_rows"), F.col(f"__s{rid}").cast("decimal(38,0)").alias("id_sum"))
               for rid, applied in meta]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
