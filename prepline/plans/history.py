"""Audited cleaning: a fixed run of steps with its history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepline.operators import profile
from prepline.operators.audit import step_changes
from prepline.operators.quantiles import exact_quantiles
from prepline.plans.store import CommitLog
from prepline.session import job_dir
from prepline.sources.tables import read_table

CLEANED = ["result", "depth_m"]
DECIMALS, FENCE = 2, 1.5
# A value this close to a limit, relative to it, is not moved to it.
TOLERANCE = 1e-9
OPERATIONS = [("rounding", {"decimal_places": str(DECIMALS)}), ("missing_values", {"method": "median"}),
              ("outlier_handling", {"method": "iqr", "handling": "cap"})]


def _capped(value: Column, low: float, high: float) -> Column:
    """``value`` moved to the limit it is beyond."""
    beyond = lambda limit: F.abs(value - limit) > TOLERANCE * abs(limit)
    return F.when((value < low) & beyond(low), low).when((value > high) & beyond(high), high).otherwise(value)


def cleaning_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round, fill and cap the measured values, and return the history of the three steps.

    Every step works on the previous one's values of ``CLEANED``.  As each only needs a few
    figures of a column (its median, its quartiles), all versions of a value are expressions
    over the same row: the measurements are never joined to themselves, and counts and
    samples of all steps come from two scans of the few columns they need.  Written: the
    cleaned table, the history with columns, settings and time, and column statistics.
    """
    log = CommitLog(spark, out_dir or job_dir(spark, "cleaning_history", data_dir))
    m = read_table(spark, data_dir, "measurements")
    given = {c: F.nanvl(c, F.lit(None).cast("double")) for c in CLEANED}
    scale = 10.0 ** DECIMALS
    rounded = {c: F.rint(v * scale) / scale for c, v in given.items()}
    middle = exact_quantiles(m, rounded, [0.5])
    filled = {c: F.coalesce(v, F.lit(middle[c][0]).cast("double")) for c, v in rounded.items()}
    quartiles = exact_quantiles(m, filled, [0.25, 0.75])
    capped = {}
    for c, v in filled.items():
        low, high = quartiles[c]
        capped[c] = v if low is None else _capped(v, low - FENCE * (high - low), high + FENCE * (high - low))

    versions = [given, rounded, filled, capped]
    steps = [{c: (before[c], after[c]) for c in CLEANED} for before, after in zip(versions, versions[1:])]
    changes = step_changes(m, steps, F.col("measurement_id"), [F.col("received_at"), F.col("measurement_id")])
    operation = F.create_map(*[F.lit(x) for n, (name, _) in enumerate(OPERATIONS, start=1) for x in (n, name)])
    settings = F.create_map(*[x for n, (_, given) in enumerate(OPERATIONS, start=1)
                              for x in (F.lit(n), F.create_map(*[F.lit(y) for kv in given.items() for y in kv]))])
    log.write("cleaned", m.withColumns(capped))
    log.write("history", changes.select(
        "step_no", operation[F.col("step_no")].alias("operation"), F.array(*map(F.lit, CLEANED)).alias("columns"), settings[F.col("step_no")].alias("settings"),
        "values_changed", "rows_affected", F.col("samples").cast("array<struct<column_name:string,measurement_id:bigint,before:double,after:double>>").alias("samples"),
        F.current_timestamp().alias("recorded_at")))
    log.write("column_statistics", profile.column_stats_snapshot(log.read("cleaned")))
    return log.read("history").select("step_no", "operation", "values_changed", "rows_affected", "samples")
