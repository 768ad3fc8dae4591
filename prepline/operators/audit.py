"""Audit of cleaning steps: what each step changed, with samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 3


def step_changes(df: DataFrame, steps: list[dict[str, tuple[Column, Column]]], key: Column, order: list[Column],
                 samples: int = SAMPLES) -> DataFrame:
    """What each of ``steps`` changed: (step_no, rows, values_changed, rows_affected, samples);
    ``rows`` is the number of all rows.

    A step names its columns, each with the value before and after it, both as expressions
    over ``df``.  Samples are the first changed rows of every column in ``order``, by column
    in the step's order, as (column_name, key, before, after).  Counting is one aggregate, run
    first: only columns with changes are read again for samples.
    The samples of a column are an ordered limit, for which a task holds only its first few
    rows and sorts no others, so a step that changes every row costs no more memory than one
    that changes none.
    """
    counts, firsts = [], []
    for number, columns in enumerate(steps, start=1):
        moved = [~before.eqNullSafe(after) for before, after in columns.values()]
        changed = sum((m.cast("int") for m in moved), F.lit(0))
        counts.append(F.struct(F.array(*map(F.count_if, moved)).alias("by_column"), F.count_if(changed > 0).alias("rows_affected")))
        for place, (m, (name, (before, after))) in enumerate(zip(moved, columns.items())):
            sample = F.struct(F.lit(name).alias("column_name"), key.alias("key"), before.alias("before"), after.alias("after"))
            changes = df.where(m).select(F.lit(number).alias("step"), F.lit(place).alias("place"), F.struct(*order).alias("order"), sample.alias("sample"))
            firsts.append(changes.orderBy("order", "sample").limit(samples))
    found = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*counts).alias("steps")).first()
    totals = df.sparkSession.createDataFrame([(number, found["rows"], sum(s["by_column"]), s["rows_affected"]) for number, s in enumerate(found["steps"], start=1)],
                                             "step_no int, rows bigint, values_changed bigint, rows_affected bigint")
    with_changes = [first for first, n in zip(firsts, (n for s in found["steps"] for n in s["by_column"])) if n]
    kept = reduce(DataFrame.union, with_changes or [first.limit(0) for first in firsts[:1]]).groupBy("step").agg(F.array_sort(F.collect_list(F.struct("place", "order", "sample"))).alias("samples"))
    sampled = totals.join(kept, totals["step_no"] == kept["step"], "left")
    filled = F.coalesce(F.transform("samples", lambda s: s["sample"]), F.array())
    return sampled.select("step_no", "rows", "values_changed", "rows_affected", filled.alias("samples"))


def history_sections(history: DataFrame, samples: int = 5) -> DataFrame:
    """The history as an export shows it: (section, key, value), one section per step with
    its time, columns, settings, counts and at most ``samples`` changes."""
    text = lambda name: F.col(name).cast("string")
    settings = F.transform(F.map_entries("params"), lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    shown = F.transform(F.slice("samples", 1, samples), lambda s, i: F.struct(
        F.concat(F.lit("sample "), i + 1).alias("key"),
        F.concat(s["column_name"], F.lit(": "), F.coalesce(s["before"], F.lit("missing")), F.lit(" -> "), F.coalesce(s["after"], F.lit("missing"))).alias("value")))
    facts = F.array(*[F.struct(F.lit(k).alias("key"), v.alias("value")) for k, v in {
        "time": text("recorded_at"), "columns": F.coalesce(F.array_join("columns", ", "), F.lit("all")), "message": F.col("message"),
        "values_changed": text("values_changed"), "rows_affected": text("rows_affected")}.items()])
    section = F.concat(F.lit("recipe "), text("recipe_id"), F.lit(", step "), text("step_no"), F.lit(": "), F.col("operation"))
    return history.select(section.alias("section"), F.inline(F.concat(facts, settings, shown)))
