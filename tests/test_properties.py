"""Laws: results do not depend on partitioning or row order; idempotent steps
are idempotent; row-preserving steps keep the row count."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prepline.functions import numbers, text
from prepline.functions.tokens import standardize_missing
from prepline.operators import charts, clean, profile, quality
from prepline.sources.tables import read_table


def _bag(df):
    """Rows as sortable text; doubles to 10 significant digits, since sums of
    doubles depend on the order partial results are combined."""
    def norm(x):
        return f"{x:.10g}" if isinstance(x, float) else str(x)
    return sorted(tuple(norm(x) for x in r) for r in df.collect())


def test_partitioning_does_not_change_results(spark, sf001):
    m = read_table(spark, sf001, "measurements")
    jobs = [lambda d: profile.column_statistics(d), lambda d: quality.missing_value_check(d),
            lambda d: charts.box_stats(d, "result", "analyte"), lambda d: profile.missing_patterns(d),
            lambda d: clean.keep_first(d, ["site_code", "analyte", "sampled_at"], ["received_at", "measurement_id"]),
            lambda d: profile.duplicate_check(d, "measurement_id")]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [_bag(j(m.coalesce(1))) for j in jobs]
        spark.conf.set("spark.sql.shuffle.partitions", "16")
        shuffled = m.repartition(16).orderBy(F.rand(seed=5))
        many = [_bag(j(shuffled)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


def test_idempotent_steps(spark, sf001):
    m = read_table(spark, sf001, "measurements")
    std = standardize_missing(m)
    assert _bag(standardize_missing(std)) == _bag(std)
    r = clean.round_half_even(m, ["result"], 2).select(*m.columns)
    assert _bag(clean.round_half_even(r, ["result"], 2).select(*m.columns)) == _bag(r)
    capped = clean.cap_outliers(m, ["result"], "iqr")
    assert capped.count() == m.count()
    kept = clean.keep_first(m, None, ["received_at", "measurement_id"])
    assert _bag(clean.keep_first(kept, None, ["received_at", "measurement_id"])) == _bag(kept)


def test_row_conservation(spark, sf001):
    m = read_table(spark, sf001, "measurements")
    n = m.count()
    for method in ("mean", "median", "zero"):
        assert clean.impute(m, ["result", "qualifier"], method).count() == n
    dropped = clean.drop_missing(m, ["result", "depth_m"]).count()
    missing_any = m.where("result IS NULL OR isnan(result) OR depth_m IS NULL OR isnan(depth_m)").count()
    assert dropped + missing_any == n
    assert sum(r["n"] for r in charts.histogram(m, "result", "analyte").collect()) == \
        m.where("result IS NOT NULL AND NOT isnan(result) AND abs(result) != double('inf')").count()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t abcXYZ-_1,.", max_size=12)), min_size=1, max_size=20))
def test_text_forms_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(text.clean_text(F.col("v")).alias("v"))
    twice = once.select(text.clean_text(F.col("v")).alias("v"))
    assert once.collect() == twice.collect()
    for r in once.collect():
        assert r.v == r.v.strip()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=30))
def test_rounding_idempotent_and_half_even(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r1 = [x for (x,) in clean.round_half_even(df, ["x"], 2).select("x").collect()]
    r2 = [x for (x,) in clean.round_half_even(spark.createDataFrame([(v,) for v in r1], "x double"), ["x"], 2)
          .select("x").collect()]
    for v, a, b in zip(values, r1, r2):
        if math.isfinite(v * 100):
            assert a == round(v * 100) / 100 and a == b
