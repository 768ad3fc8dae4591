"""Table-level helpers: renaming by a mapping, identifier formatting, the
restricted matching cascade and the chart dispatcher."""

from __future__ import annotations

import pytest

from prepline.operators import charts, matching
from prepline.sources.tables import read_table


def test_rename_columns(spark):
    # a made-up frame with two spellings of one field and an extra column
    df = spark.createDataFrame([(None, "S1", "x", 1.5)], "`Sample ID` string, sample_id string, notes string, v double")
    out = matching.rename_columns(df, {"Sample ID": "sample_id", "sample_id": "sample_id", "v": "result",
                                       "missing": "y"})
    assert out.columns == ["sample_id", "notes", "result"]
    assert out.first()["sample_id"] == "S1"
    dropped = matching.rename_columns(df, {"v": "result", "notes": ""}, drop_unmapped=True)
    assert dropped.columns == ["result"]


def test_format_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Depth (m)` int, `1st value` int, `Résultat brut` int")
    assert matching.format_columns(df).columns == ["Depth_m", "col_1st_value", "Résultat_brut"]


@pytest.mark.parametrize("kind,x,y,color", [("histogram", "result", None, "analyte"), ("box", "analyte", "result", None),
                                            ("box", "result", None, None), ("bar", "depth_m", "result", None),
                                            ("bar", "analyte", "result", "unit"), ("line", "sampled_at", "result", "analyte"),
                                            ("scatter", "depth_m", "result", None)])
def test_chart_dispatch(spark, sf001, kind, x, y, color):
    m = read_table(spark, sf001, "measurements")
    assert charts.chart_data(m, kind, x, y, color).count() > 0
