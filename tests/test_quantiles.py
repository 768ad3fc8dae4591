"""Distributed exact quantiles equal Spark's exact percentile, also when the
brackets are forced through several refinement passes."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from prepline.operators import quantiles
from prepline.operators.quantiles import exact_quantiles
from prepline.sources.tables import read_table

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def _reference(df, col):
    return df.agg(F.percentile(col, F.array(*[F.lit(p) for p in PROBS]))).first()[0]


@pytest.mark.parametrize("max_rows", [5, 1000, 100_000])
def test_matches_percentile_on_measurements(spark, sf001, max_rows):
    m = read_table(spark, sf001, "measurements")
    cols = ["result", "detection_limit", "depth_m", "replicate", "measurement_id"]
    vals = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in cols}
    got = exact_quantiles(m, vals, PROBS, max_rows=max_rows, buckets=16)
    for c in cols:
        ref = _reference(m.select(vals[c].alias("x")), "x")
        assert got[c] == pytest.approx(ref, rel=1e-12, abs=1e-12), c


def test_ties_skew_and_nulls(spark):
    rng = random.Random(3)
    # made-up values: a hot zero, a far outlier, small spread and NULLs
    rows = [(float(rng.choice([0.0, 0.0, 0.0, 1.0, 2.5, -3.0, 1e12])),) for _ in range(3000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "x double")
    got = exact_quantiles(df, {"x": F.col("x")}, PROBS, max_rows=3, buckets=4)["x"]
    assert got == pytest.approx(_reference(df, "x"))


def test_empty_and_single(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_quantiles(df, {"x": F.col("x")}, [0.5])["x"] == [None]
    one = spark.createDataFrame([(4.0,)], "x double")
    assert exact_quantiles(one, {"x": F.col("x")}, [0.25, 0.5])["x"] == [4.0, 4.0]


@pytest.mark.parametrize("max_rows", [3, 100_000])
def test_grouped_matches_percentile(spark, sf001, max_rows):
    from prepline.operators.quantiles import grouped_quantiles
    m = read_table(spark, sf001, "measurements")
    v = F.nanvl(F.col("result"), F.lit(None).cast("double"))
    got = {r["analyte"]: [r["q0"], r["q1"], r["q2"]] for r in
           grouped_quantiles(m, "analyte", v, [0.25, 0.5, 0.75], buckets=8, max_rows=max_rows).collect()}
    ref = {r["analyte"]: r["q"] for r in m.where(v.isNotNull()).groupBy("analyte").agg(
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")).collect()}
    assert set(got) == set(ref)
    for k in ref:
        assert got[k] == pytest.approx(ref[k], rel=1e-12, abs=1e-12), k


def test_ranks_share_a_pass_over_the_values(spark, monkeypatch):
    """However many levels are asked for, a pass puts every value into one bucket."""
    calls, bucket_of = [], quantiles.bucket_of
    monkeypatch.setattr(quantiles, "bucket_of", lambda *a: calls.append(a) or bucket_of(*a))
    made_up = [None, float("nan"), math.inf, -math.inf, 0.0, -0.0] + [float(x % 40) for x in range(80)]
    df = spark.createDataFrame([(x,) for x in made_up], "x double")
    values = sorted(x for x in made_up if x is not None and not math.isnan(x))
    levels = [k / 20 for k in range(1, 20)]
    found = {r["p"]: r["value"] for r in quantiles.quantile_report(df, ["x"], levels, buckets=4, max_rows=30).collect()}
    assert found == {p: values[math.ceil(Fraction(str(p)) * len(values)) - 1] for p in levels}
    assert len(calls) <= 3
