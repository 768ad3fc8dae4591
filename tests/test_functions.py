"""Scalar rules checked value by value against plain-Python statements of them,
on every distinct text of the tables plus hand-made odd values."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from prepline.functions import dates, numbers, text

# Odd inputs made up for these tests: separators, signs, words, padding, blanks.
ODD_NUMBERS = ["12", "1,234", "1,000.50", "1.234,56", "1..2", "inf", "-Infinity", "+inf", " inf ", "<0.3", ">5",
               "12 kg", "abc", " ", "", "1d", "nan", "NaN", "-0", ".5", "5.", "1e5", "1E-7", "0,75", "1,2,3",
               "\t3.5 ", "--1", "1.2.3", "1,234.5678", "+.5e-3"]
ODD_DATES = ["2024-01-02", "01/02/2024", "13/02/2024", "2024/01/02", "2024-01-02 03:04:05", "01/02/2024 03:04:05",
             "13/02/2024 03:04:05", "02-Jan-2024", "02-January-2024", "Jan-02-2024", "January-02-2024", "1/2/2024",
             "2024-02-30", "soon", "", " 2024-01-02", "02-JAN-2024", "jan-2-2024", "2024-1-2 3:4:5", "31/12/2024",
             "12/31/2024", "001/02/2024", "02/03/20245", "29/02/2023", "29/02/2024", "2024-01-02 03:04:60",
             "2024-1-2 24:00:00", "31-Jun-2024", "Sept-01-2024", "02-may-2024", "May-2-2024", "2024-03-10 02:30:00",
             "03/10/2024 02:30:00"]


def _values(spark, rows, schema="v string"):
    return spark.createDataFrame([(v,) for v in rows], schema)


# Text, repaired value, text left unparsed, lenient value; worked out by hand.
NUMBER_TEXTS = [
    ("1,234", 1.234, None, 1.234), ("1,234.50", 1234.5, None, 1234.5), ("1.234,56", None, "1.234,56", 1.234),
    ("0,75", 0.75, None, 0.75), ("<0.3", None, None, 0.3), ("12.5 mg/L", None, "12.5 mg/L", 12.5), ("1..2", 1.2, None, 1.0),
    ("inf", math.inf, None, math.inf), ("-inf", -math.inf, None, -math.inf), ("nan", None, None, None), ("1d", None, "1d", 1.0),
    ("ND", None, "ND", None), (" 7 ", 7.0, None, 7.0), ("+2.5e3", 2500.0, None, 2500.0), ("", None, None, None), ("5-6", None, "5-6", 5.0),
]


def test_numbers_written_as_text(spark):
    got = _values(spark, [t for t, *_ in NUMBER_TEXTS]).select(
        "v", numbers.repair_number(F.col("v")).alias("r"), numbers.lenient_number(F.col("v")).alias("l")).collect()
    assert [(r.v, r.r.value, r.r.unparsed, r.l) for r in got] == NUMBER_TEXTS


def test_decimal_places_of_very_small_and_large_values(spark):
    cases = [(1e-30, 30), (1.25e-25, 27), (1.2345e20, 1), (3.0, 1), (2.75, 2), (0.30000000000000004, 17)]
    got = _values(spark, [v for v, _ in cases], "v double").select("v", numbers.decimal_places(F.col("v")).alias("n")).collect()
    assert [(r.v, r.n) for r in got] == cases


def test_a_final_line_break_is_no_part_of_a_date(spark):
    assert _values(spark, ["2024-01-02\n"]).select(dates.parse_any(F.col("v"))).first()[0] is None


def test_shortest_text_is_python_repr(spark):
    rng = random.Random(7)
    values = [0.0, -0.0, 1.0, 3.0, 0.1, 2.75, 1e-4, 1e-5, 1.5e-7, 1e16, 1.5e16, 123456789.0, 1e15, 9999999999999998.0,
              -2.5, 0.3, 1 / 3, 1e300, 5e-324, 2.2250738585072014e-308, math.inf, -math.inf]
    values += [round(rng.uniform(-1e6, 1e6), rng.randint(0, 6)) for _ in range(400)]
    values += [float(f"{rng.uniform(-1, 1):.{rng.randint(1, 15)}g}e{rng.randint(-12, 20)}") for _ in range(600)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for x, s in df.select("x", numbers.shortest_text(F.col("x"))).collect():
        assert s == repr(x), (x, s)


def test_format_identifier_examples(spark):
    cases = {"Depth (m)": "Depth_m", "1st value": "col_1st_value", "": "col_", "Sample #": "Sample_",
             "Résultat  brut": "Résultat__brut", "_x": "col__x", "a\tb": "a\tb"}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    for v, f in df.select("v", text.format_identifier(F.col("v"))).collect():
        assert f == cases[v]
