"""Streaming jobs checked against a sequential replay of the rules in arrival
order, and for restart safety (a rerun over the same checkpoint adds nothing)."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest

from prepline.plans import jobs
from prepline.sources.tables import read_table
from prepline.streaming import jobs as streams
from prepline.streaming.lateness import mark_late

WEEK = dt.timedelta(days=7)


def _arrivals(spark, d):
    m = read_table(spark, d, "measurements").toPandas()
    m = m.sort_values(["received_at", "measurement_id"], kind="stable")
    return m[m.sampled_at.notna()]


def _kept(m: pd.DataFrame):
    kept, top = [], None
    for r in m.itertuples(index=False):
        t = r.sampled_at.to_pydatetime()
        if top is None or not (t < top - WEEK):
            kept.append(r)
        top = t if top is None else max(top, t)
    return kept


def _num(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def test_dedupe_replay(spark, sf001, tmp_path):
    seen, exp = set(), set()
    for r in _kept(_arrivals(spark, sf001)):
        key = (r.site_code, r.analyte, r.sampled_at.to_pydatetime())
        if key not in seen:
            seen.add(key)
            exp.add((r.measurement_id, *key))
    out = str(tmp_path / "dd")
    got = {(r.measurement_id, r.site_code, r.analyte, r.sampled_at)
           for r in streams.stream_dedupe_results(spark, sf001, out_dir=out).collect()}
    assert got == exp
    assert streams.stream_dedupe_results(spark, sf001, out_dir=out).count() == len(exp)


def test_outlier_cap_against_baseline(spark, sf001, tmp_path):
    m = read_table(spark, sf001, "measurements").toPandas()
    cut = pd.Timestamp("2025-01-01")
    hist = m[m.received_at < cut].copy()
    hist["r"] = hist.result.where(~hist.result.isna())
    base = hist.groupby(hist.analyte.fillna("\0null"), dropna=False).r.agg(["mean", "std", "count"])
    got = streams.stream_outlier_cap(spark, sf001, out_dir=str(tmp_path / "oc")).toPandas()
    assert len(got) == int((m.received_at >= cut).sum())
    for r in got.itertuples():
        key = "\0null" if r.analyte is None else r.analyte
        res = _num(r.result)
        if res is None or key not in base.index or base.loc[key, "count"] < 2:
            assert (_num(r.capped) == res) and not r.flagged
            continue
        lo = base.loc[key, "mean"] - 3 * base.loc[key, "std"]
        hi = base.loc[key, "mean"] + 3 * base.loc[key, "std"]
        assert r.capped == pytest.approx(min(max(res, lo), hi))
        assert r.flagged == (res < lo or res > hi)


def test_stream_ingest_equals_batch_staging(spark, sf001, tmp_path):
    jobs.ingest_upload_batch(spark, sf001, out_dir=str(tmp_path / "batch"))
    batch = {(r.file_id, r.row_index, tuple(r.cells), r.received_at)
             for r in jobs.staged_upload_rows(spark, sf001, out_dir=str(tmp_path / "batch")).collect()}
    out = str(tmp_path / "stream")
    got = {(r.file_id, r.row_index, tuple(r.cells), r.received_at)
           for r in streams.stream_ingest_upload_rows(spark, sf001, out_dir=out).collect()}
    unsupported = {r.file_id for r in read_table(spark, sf001, "uploads").collect()
                   if r.file_name.rsplit(".", 1)[-1].lower() not in ("csv", "xls", "xlsx", "xlsm")
                   or "." not in r.file_name}
    # batch staging also needs a header row; the stream keeps every supported file
    assert {x for x in got if x[0] not in unsupported} >= batch
    assert all(x[0] not in unsupported for x in got)
    assert streams.stream_ingest_upload_rows(spark, sf001, out_dir=out).count() == len(got)


def test_late_rows_of_a_bulk_load(spark):
    """Many arrivals within an hour, cut into small blocks, against a plain running maximum."""
    rng, noon = random.Random(6), dt.datetime(2024, 3, 1, 12)
    rows = [(noon + dt.timedelta(seconds=rng.randint(0, 300)), i, noon + dt.timedelta(days=rng.gauss(0, 5))) for i in range(3000)]
    rows += [(noon + dt.timedelta(days=rng.randint(1, 9)), 3000 + i, noon + dt.timedelta(days=rng.gauss(0, 9))) for i in range(300)]
    prior = noon - dt.timedelta(days=2)
    expected, top = set(), prior
    for _, i, at in sorted(rows):
        if at < top - WEEK:
            expected.add(i)
        top = max(top, at)
    df = spark.createDataFrame(rows, "arrived timestamp_ntz, id long, at timestamp_ntz").repartition(7)
    for bits in (4, 20):
        marked = mark_late(df, "at", ["arrived", "id"], WEEK, prior, block_bits=bits)
        assert {r["id"] for r in marked.where("__late").collect()} == expected
    assert marked.count() == len(rows)


def test_dedupe_over_many_batches(spark, sf0001, tmp_path):
    """A table that grows file by file keeps the same rows as one read at once."""
    m = read_table(spark, sf0001, "measurements").orderBy("received_at", "measurement_id").toPandas()
    whole = streams.stream_dedupe_results(spark, sf0001, out_dir=f"{tmp_path}/whole").collect()
    schema, size = read_table(spark, sf0001, "measurements").schema, -(-len(m) // 4)
    for start in range(0, len(m), size):
        part = [tuple(None if pd.isna(v) else v for v in r) for r in m.iloc[start:start + size].itertuples(index=False)]
        part = [tuple(v.to_pydatetime() if isinstance(v, pd.Timestamp) else int(v) if schema[k].dataType.typeName() == "integer" and v is not None else v
                      for k, v in enumerate(r)) for r in part]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/measurements.parquet")
        found = streams.stream_dedupe_results(spark, f"{tmp_path}/in", out_dir=f"{tmp_path}/parts").collect()
    assert {tuple(r)[:4] for r in found} == {tuple(r)[:4] for r in whole} and len(found) == len(whole)
