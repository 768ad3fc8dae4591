"""The typed results table against a plain reading of the mapped rows."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

from prepline.plans import jobs, uploads
from prepline.plans.store import CommitLog

LAYOUTS = ["%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%Y/%m/%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M:%S", "%d/%m/%Y %H:%M:%S",
           "%d-%b-%Y", "%d-%B-%Y", "%b-%d-%Y", "%B-%d-%Y"]
NUMBERS = ("result", "detection_limit", "depth_m")


def read_date(text):
    for layout in LAYOUTS:
        try:
            return datetime.strptime(text, layout)
        except ValueError:
            continue
    return None


def read_number(text):
    text = text.strip()
    plain = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?(inf|infinity)", text, re.I | re.A)
    return float(text) + 0.0 if plain else None


def test_equals_plain_reading(spark, sf001, odd, tmp_path):
    for data in (sf001, odd):
        out = f"{tmp_path}/{data.rsplit('/', 1)[-1]}"
        mapped = [r.asDict() for r in uploads.mapped_upload_rows(spark, data).collect()]
        rows, aside = set(), Counter()
        used = 0
        for r in mapped:
            key = r.pop("file_id"), r.pop("row_index")
            used += 1
            for c, text in r.items():
                value = text if text is None else read_date(text) if c == "sampled_on" else read_number(text) if c in NUMBERS else text.lower()
                if text is not None and value is None:
                    aside[(*key, c, text)] += 1
                r[c] = value
            rows.add(tuple(r.values()))
        found = jobs.prepare_uploaded_results(spark, data, out).collect()
        # Files without any mapped header give rows of NULLs only in the mapped rows.
        empty = {r for r in rows if not any(v is not None for v in r)}
        assert len(found) == len({tuple(r) for r in found})
        assert {tuple(r) for r in found} - empty == rows - empty
        log = CommitLog(spark, out)
        assert Counter(map(tuple, log.read("quarantine").collect())) == aside
        counts = log.read("counts").first()
        assert counts["rows_read"] == counts["rows_kept"] + counts["duplicates_dropped"] <= used
        assert counts["rows_kept"] == len(found)
