"""Dates read in each lab's own order, and filter rules with values and patterns of any kind."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from prepline.operators.filters import filter_summary
from prepline.plans.cleaning import date_order_by_lab
from test_linkage import TOKENS
from test_prepared import LAYOUTS


def real(text, layouts):
    for layout in layouts:
        try:
            return datetime.strptime(text, layout)
        except ValueError:
            continue
    return None


def by_lab(rows):
    """Counted (id, lab, date, ambiguous) of (id, lab_name, text) rows, and the evidence."""
    read, evidence = [], Counter()
    for i, lab, text in rows:
        lab = " ".join((lab or "").split()).lower()
        lab = None if lab in TOKENS else lab
        month, day = (real(text or "", [f"%{a}/%Y", f"%{a}/%Y %H:%M:%S"]) for a in ("m/%d", "d/%m"))
        evidence[lab] += (month is not None and day is None) - (day is not None and month is None)
        read.append((i, lab, month, day, real(text or "", LAYOUTS)))
    out = Counter()
    for i, lab, month, day, other in read:
        both = month is not None and day is not None and month != day
        lead = evidence[lab] if lab is not None else 0
        out[i, lab, (month if lead > 0 else day if lead < 0 else None) if both else month or day or other, both] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_tables(spark, sf001, odd, folder, tmp_path):
    data = odd if folder == "odd" else sf001
    rows = spark.read.parquet(f"{data}/measurements.parquet").select("measurement_id", "lab_name", "sampled_on_text").collect()
    assert Counter(map(tuple, date_order_by_lab(spark, data, f"{tmp_path}/out").collect())) == by_lab(map(tuple, rows))


def test_planted_labs(spark, sf0001, tmp_path):
    said = {"Days ": ["03/04/2024", "25/12/2024", "26/12/2024 10:00:00", "12/25/2024", "05/05/2024"], "months": ["03/04/2024 1:02:03", "12/25/2024"],
            "even": ["03/04/2024", "25/12/2024", "12/25/2024"], " NA ": ["03/04/2024", "25/12/2024"], "none": ["2024-03-04", "31/02/2024", "soon"]}
    rows = [(k, lab, text) for k, (lab, text) in enumerate((lab, t) for lab, texts in said.items() for t in texts)]
    full = spark.read.parquet(f"{sf0001}/measurements.parquet").drop("measurement_id", "lab_name", "sampled_on_text").limit(1)
    df = spark.createDataFrame(rows, "measurement_id long, lab_name string, sampled_on_text string").join(full)
    df.write.parquet(f"{tmp_path}/measurements.parquet")
    found = {r["measurement_id"]: r["sampled_on"] for r in date_order_by_lab(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert found[0] == datetime(2024, 4, 3) and found[5] == datetime(2024, 3, 4, 1, 2, 3) and found[7] is None and found[10] is None
    orders = {r["lab"]: (r["date_order"], r["undecided_dates"]) for r in spark.read.parquet(f"{tmp_path}/out/orders").collect()}
    assert orders == {"days": ("day first", 0), "months": ("month first", 0), "even": (None, 1), None: (None, 1)}


def test_filter_rules_of_any_kind(spark):
    df = spark.createDataFrame([(1, 5, "aa"), (2, 2**62, "ab"), (3, None, None)], "id long, n long, t string")
    rules = [(1, "n", "eq", "1e60"), (2, "n", "lt", "1e999"), (3, "n", "gt", str(-(2**63) - 5)), (4, "t", "contains", "(?P<x>a)(?P=x)"),
             (5, "t", "contains", "(?<x"), (6, "t", "not_contains", "b\\Z"), (7, "n", "in_list", "5, 1e60"), (8, "n", "neq", str(2**70)), (9, "n", "eq", "5.0")]
    found = {r["rule_id"]: (r["applied"], r["kept_rows"]) for r in filter_summary(df, rules, "id").collect()}
    assert found == {1: (True, 0), 2: (True, 2), 3: (True, 2), 4: (True, 1), 5: (False, 3), 6: (True, 2), 7: (True, 1), 8: (True, 3), 9: (True, 1)}
