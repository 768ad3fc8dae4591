"""Header matching and compile checked against brute-force Python versions."""

from __future__ import annotations

import difflib
import re

import pytest

from prepline.plans import jobs, uploads
from prepline.sources.tables import read_table


def _targets(spark, d):
    t = read_table(spark, d, "header_templates").toPandas()
    sheet = t[(t.sheet_name == "Target header") & t.header.notna()]
    chosen = sheet.template_id.min()
    return sheet[sheet.template_id == chosen].sort_values("ordinal")[["ordinal", "header"]]


def _norm(h):
    return re.sub("[^a-z0-9]", "", h.lower())


def test_closest_mapping_matches_get_close_matches(spark, sf001):
    targets = list(_targets(spark, sf001).header)
    for r in uploads.closest_header_mapping(spark, sf001).collect():
        best = difflib.get_close_matches(r.header, targets, n=1, cutoff=0.6)
        assert r.target == (best[0] if best else r.header), r.header
        assert r.matched == bool(best)


def test_incremental_merge_equals_whole_compile(spark, sf0001, tmp_path):
    whole = {tuple(x) for x in jobs.compile_uploads(spark, sf0001).collect()}
    out = str(tmp_path / "merge")
    first = jobs.compile_incremental_merge(spark, sf0001, out_dir=out).collect()
    again = jobs.compile_incremental_merge(spark, sf0001, out_dir=out).collect()
    assert {tuple(x) for x in first} == whole
    assert len(again) == len(first)


def test_ingest_is_idempotent(spark, sf0001, tmp_path):
    out = str(tmp_path / "ingest")
    a = sorted(tuple(x) for x in jobs.ingest_upload_batch(spark, sf0001, out_dir=out).collect())
    b = sorted(tuple(x) for x in jobs.ingest_upload_batch(spark, sf0001, out_dir=out).collect())
    assert a == b
    staged = jobs.staged_upload_rows(spark, sf0001, out_dir=out)
    assert staged.count() == staged.select("file_id", "row_index").distinct().count()


def test_parse_mapping_sheet_last_wins(spark):
    # a made-up mapping sheet with loose column names, blanks and a repeated source
    sheet = spark.createDataFrame(
        [(1, "Sample ID", "sample_id"), (2, "Site", ""), (3, None, "x"), (4, "Sample ID", "sample"),
         (5, " ", "y"), (6, "Lab", "lab_name")], "row_no int, `Original Header` string, `Final Name` string")
    from prepline.operators.matching import parse_mapping_sheet
    got = dict(parse_mapping_sheet(sheet, ["row_no"]).collect())
    assert got == {"Sample ID": "sample", "Lab": "lab_name"}
