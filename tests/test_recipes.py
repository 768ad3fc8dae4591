"""Stored cleaning recipes against a replay with pandas."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from prepline.operators import clean, profile
from prepline.operators.audit import step_changes
from prepline.plans import jobs
from prepline.plans.store import CommitLog
from prepline.sources.tables import SCHEMAS, read_table
from test_history import quantile
from test_prepared import read_date, read_number


def outliers(values: pd.Series, method: str) -> tuple[pd.Series, float, float]:
    x = values.dropna()
    if method == "zscore":
        spread = 3 * x.std(ddof=1)
        return (values - x.mean()).abs() > 3 * x.std(ddof=0), x.mean() - spread, x.mean() + spread
    low, high = (quantile(sorted(x), p) for p in (0.25, 0.75))
    low, high = low - 1.5 * (high - low), high + 1.5 * (high - low)
    return (values < low) | (values > high), low, high


def apply(m: pd.DataFrame, step) -> pd.DataFrame | None:
    """The rows after a step; None if it cannot be applied."""
    columns = step.columns if step.columns is not None else list(m.columns)
    m = m.copy()
    if step.operation == "remove_duplicates":
        return m.drop_duplicates(columns)
    if step.operation == "correct_formats":
        for c in columns:
            m[c] = m[c].map(lambda t, read=read_date if "sampled" in c else read_number: None if t is None else read(t))
    elif step.operation == "handle_missing" and step.method == "drop":
        return m.dropna(subset=columns)
    elif step.operation == "handle_missing":
        for c in columns:
            number = m[c].dtype == float
            fill = {"mean": m[c].mean() if number else "N/A", "median": m[c].median() if number else "N/A", "zero": 0.0 if number else "0",
                    "custom": step.custom_value}[step.method]
            m[c] = m[c].fillna(float(fill)) if number and read_number(str(fill)) is not None else m[c].astype(object).where(m[c].notna(), fill)
    elif step.operation == "handle_outliers":
        for c in columns:
            out, low, high = outliers(m[c], step.method)
            if step.handling == "remove":
                m = m[~out]
            elif step.handling == "cap":
                m[c] = m[c].clip(low, high)
            else:
                m[c] = m[c].where(~out, getattr(m[c][~out], step.handling)())
    elif step.operation == "round":
        for c in columns:
            m[c] = (m[c] * 10 ** step.decimal_places).round() / 10 ** step.decimal_places
    else:
        return None
    return m


def test_recipes_equal_replay(spark, sf0001, tmp_path):
    source = read_table(spark, sf0001, "measurements").toPandas().sort_values(["received_at", "measurement_id"], kind="stable")
    source = source.astype({c: object for c in source.columns if source[c].dtype not in (float, "int64", "datetime64[ns]")})
    source = source.where(source.notna(), None).astype({"result": float, "depth_m": float, "detection_limit": float})
    found = {(r["recipe_id"], r["step_no"]): r for r in jobs.compare_cleaning_recipes(spark, sf0001, f"{tmp_path}/out").collect()}
    steps = read_table(spark, sf0001, "cleaning_steps").orderBy("recipe_id", "step_no").collect()
    assert len(found) == len(steps)
    recipe = None
    for step in steps:
        if step["recipe_id"] != recipe:
            recipe, m = step["recipe_id"], source
        after = apply(m, step)
        r = found[recipe, step["step_no"]]
        assert r["applied"] == (after is not None)
        m = m if after is None else after
        columns = list(m.columns) if step["columns"] is None else step["columns"]
        assert (r["rows"], r["missing_left"]) == (len(m), int(m[columns].isna().sum().sum())), step
        for mean, c in ((r["result_mean"], "result"), (r["depth_mean"], "depth_m")):
            assert mean is None if m[c].dtype == object else math.isclose(mean, m[c].mean(), rel_tol=1e-9), step
    log = CommitLog(spark, f"{tmp_path}/out")
    filled = log.read("history").where("params['method'] = 'median'").first()
    assert "0 values still missing" in filled["message"] and {s["column_name"] for s in filled["samples"]} <= {"result", "depth_m"}
    assert all(s["before"] is None for s in filled["samples"]) and 1 <= len(filled["samples"]) <= 6
    sections = log.read("history-sections").where("section LIKE 'recipe 1, step 3%'").collect()
    assert sum(r["key"].startswith("sample") for r in sections) == min(5, len(filled["samples"]))
    assert {"time", "columns", "method", "values_changed", "rows_affected"} <= {r["key"] for r in sections}


def test_steps_write_no_copy_of_the_rows(spark, tmp_path):
    """Steps on values leave statistics, not a table each; the statistics are those of the cleaned table."""
    fields = {f.split()[0]: f.split()[1] for f in SCHEMAS["measurements"].split(", ")}
    made_up = {"measurement_id": "id", "received_at": "timestamp_ntz'2024-01-01 00:00:00'", "result": "IF(id % 4 = 0, NULL, id / 3)", "depth_m": "id / 7",
               "site_code": "concat('s', id % 5)"}
    spark.range(40).selectExpr(*[f"CAST({made_up.get(n, 'NULL')} AS {t}) AS {n}" for n, t in fields.items()]).write.parquet(f"{tmp_path}/measurements.parquet")
    steps = [(1, 1, "handle_missing", ["result"], "zero", None, None, None), (1, 2, "round", ["result", "depth_m"], None, None, None, 1)]
    spark.createDataFrame(steps, SCHEMAS["cleaning_steps"]).write.parquet(f"{tmp_path}/cleaning_steps.parquet")
    history = {r["step_no"]: r for r in jobs.apply_cleaning_recipe(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert [history[1][c] for c in ("values_changed", "rows_affected", "missing_left")] == [10, 10, 0]
    assert [(s["measurement_id"], s["before"], s["after"]) for s in history[1]["samples"]] == [(0, None, "0.0"), (4, None, "0.0"), (8, None, "0.0")]
    log = CommitLog(spark, f"{tmp_path}/out")
    assert {u for u in log.units() if "stats" not in u} == {"recipe-000001-cleaned", "history", "history-sections"}
    found, expected = ({r["column_name"]: r.asDict() for r in df.collect()} for df in (
        log.read("recipe-000001-step-0002-stats"), profile.column_stats_snapshot(log.read("recipe-000001-cleaned"))))
    assert found.keys() == expected.keys()
    for column, row in expected.items():
        for name, value in row.items():
            # sums of floating-point numbers depend on their order
            close = name in ("mean", "std_dev") and value is not None
            assert math.isclose(found[column][name], value, rel_tol=1e-12) if close else found[column][name] == value


def test_dropped_rows_leave_exact_statistics(spark, tmp_path):
    """Repeated ids, missing values and a step whose column does not exist; all figures are those of the cleaned table."""
    fields = {f.split()[0]: f.split()[1] for f in SCHEMAS["measurements"].split(", ")}
    made_up = {"measurement_id": "id DIV 2", "received_at": "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, id)", "result": "IF(id % 4 = 0, 'NaN', id / 3)",
               "depth_m": "IF(id % 5 = 0, NULL, id % 7)", "site_code": "concat('s', id % 5)", "unit": "IF(id = 4, 'seen once', 'mg')"}
    spark.range(40).selectExpr(*[f"CAST({made_up.get(n, 'NULL')} AS {t}) AS {n}" for n, t in fields.items()]).write.parquet(f"{tmp_path}/measurements.parquet")
    steps = [(1, 1, "round", ["no_such_column"], None, None, None, 1), (1, 2, "handle_missing", ["result"], "drop", None, None, None)]
    spark.createDataFrame(steps, SCHEMAS["cleaning_steps"]).write.parquet(f"{tmp_path}/cleaning_steps.parquet")
    history = {r["step_no"]: r for r in jobs.apply_cleaning_recipe(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert [(history[n]["status"], history[n]["rows_after"], history[n]["missing_left"]) for n in (1, 2)] == [("skipped", 40, 0), ("applied", 30, 0)]
    log = CommitLog(spark, f"{tmp_path}/out")
    cleaned = log.read("recipe-000001-cleaned").toPandas()
    assert math.isclose(history[2]["result_mean"], cleaned["result"].mean()) and math.isclose(history[2]["depth_mean"], cleaned["depth_m"].mean())
    assert {r["column_name"]: r["unique_count"] for r in log.read("recipe-000001-step-0002-stats").collect()} == {c: cleaned[c].nunique() for c in cleaned}


def test_a_step_reads_no_column_again_without_need(spark):
    """Samples are taken of changed columns only, and columns of few values are counted in one scan."""
    df = spark.createDataFrame([(1, None, "a", 0.0), (2, "a", None, -0.0), (3, "a", "b", float("nan"))], "id int, x string, y string, z double")
    plan = lambda d: d._jdf.queryExecution().optimizedPlan().toString()
    changes = step_changes(df, [{c: (F.col(c), F.upper(c) if c == "x" else F.col(c)) for c in ("x", "y", "z")}], F.col("id"), [F.col("id")])
    assert plan(changes).count("GlobalLimit") == 1
    found = changes.first()
    assert (found["rows"], found["values_changed"], [s["key"] for s in found["samples"]]) == (3, 2, [2, 3])
    none = step_changes(df, [{"x": (F.col("x"), F.col("x"))}], F.col("id"), [F.col("id")])
    assert "GlobalLimit" not in plan(none) and none.first()["samples"] == []
    unique = profile.distinct_counts(df, few=["x", "y", "z"])
    assert plan(unique).count("LogicalRDD") + plan(unique).count("LocalRelation") == 2
    assert {r["column_name"]: r["unique"] for r in unique.collect()} == {"id": 3, "x": 1, "y": 2, "z": 1}


def test_no_step_shuffles_or_sorts_all_rows(spark):
    """Rows that repeat no other stay in place, samples are limits, and every column is counted by itself."""
    made_up = [(1, None, "a", 0.0), (2, "a", None, 0.5), (3, None, "a", -0.0), (4, "b", "b", float("nan")), (5, "b", "b", float("nan")), (6, "b", "b", None)]
    df = spark.createDataFrame(made_up, "id int, x string, y string, z double")
    plan = lambda d: d._jdf.queryExecution().executedPlan().toString()
    kept = clean.keep_first(df, ["x", "y", "z"], ["id"])
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 4, 6]
    assert "LeftAnti" in plan(kept)
    changes = step_changes(df, [{"x": (F.col("x"), F.upper("x")), "y": (F.col("y"), F.lit("b"))}], F.col("id"), [F.col("id")], samples=2)
    assert [(s["column_name"], s["key"], s["after"]) for s in changes.first()["samples"]] == [("x", 2, "A"), ("x", 4, "B"), ("y", 1, "b"), ("y", 2, "b")]
    assert "TakeOrderedAndProject" in plan(changes) and "Window" not in plan(changes)
    unique = profile.distinct_counts(df)
    assert {r["column_name"]: r["unique"] for r in unique.collect()} == {"id": 6, "x": 2, "y": 2, "z": 2}
    assert "Generate" not in plan(unique)


def test_many_repeated_keys_are_grouped_with_all_rows(spark, monkeypatch):
    monkeypatch.setattr(clean, "MOST_REPEATED", 1)
    df = spark.range(12).selectExpr("id", "id % 5 AS k")
    kept = clean.keep_first(df, ["k"], ["id"])
    assert sorted(r["id"] for r in kept.collect()) == [0, 1, 2, 3, 4]
