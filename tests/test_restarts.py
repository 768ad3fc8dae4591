"""Jobs run again after late rows, tables in several files, exact exports and edge values."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from prepline.operators import clean, matching, profile, quality
from prepline.plans import jobs, uploads
from prepline.plans.store import CommitLog
from prepline.sources.tables import read_table
from prepline.sources.uploads import loaded_files
from prepline.streaming import jobs as streams
from test_prepared import read_number


@pytest.fixture()
def growing(spark, sf0001, tmp_path):
    """A copy of the upload tables whose rows arrive in two parts."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("uploads", "upload_headers", "header_templates"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), folder)
    rows = read_table(spark, sf0001, "upload_rows")
    early = F.pmod("row_index", F.lit(3)) > 0
    rows.filter(early).write.parquet(f"{folder}/upload_rows.parquet")
    return str(folder), lambda: rows.filter(~early).write.mode("append").parquet(f"{folder}/upload_rows.parquet")


def test_late_rows_are_staged(spark, growing, tmp_path):
    folder, more = growing
    jobs.ingest_upload_batch(spark, folder, str(tmp_path / "a"))
    more()
    jobs.ingest_upload_batch(spark, folder, str(tmp_path / "a"))
    jobs.ingest_upload_batch(spark, folder, str(tmp_path / "b"))
    again, fresh = (jobs.staged_upload_rows(spark, folder, str(tmp_path / x)).select("file_id", "row_index") for x in "ab")
    assert sorted(again.collect()) == sorted(fresh.collect())


def test_late_rows_are_merged(spark, growing, tmp_path):
    folder, more = growing
    jobs.compile_incremental_merge(spark, folder, str(tmp_path / "a"))
    more()
    merged = jobs.compile_incremental_merge(spark, folder, str(tmp_path / "a"))
    assert sorted(map(str, merged.collect())) == sorted(map(str, jobs.compile_uploads(spark, folder, str(tmp_path / "b")).collect()))


def test_batches_are_merged_once(spark, growing, tmp_path):
    """Merging group by group, also after a stop, and then only what is new."""
    folder, more = growing
    log, runs = CommitLog(spark, f"{tmp_path}/a"), lambda: sum(u.startswith("merge-") for u in log.units())
    whole = lambda name: sorted(map(str, jobs.compile_uploads(spark, folder, f"{tmp_path}/{name}").collect()))
    merge = lambda: sorted(map(str, jobs.compile_incremental_merge(spark, folder, f"{tmp_path}/a", batches_per_commit=3).collect()))
    assert merge() == whole("b")
    first, batches = runs(), log.read_all("ledger-", jobs.LEDGER)
    assert first == -(-batches.count() // 3) > 1 and batches.count() == batches.select("batch_id").distinct().count()
    assert merge() == whole("b") and runs() == first
    more()
    # A stop between the merge of a group and its entry in the ledger.
    write = log.write
    with pytest.MonkeyPatch.context() as patch:
        def stop(self, unit, df, *rest, **options):
            if unit.startswith("ledger-"):
                raise KeyboardInterrupt
            return write(unit, df, *rest, **options)
        patch.setattr(CommitLog, "write", stop)
        with pytest.raises(KeyboardInterrupt):
            merge()
    assert merge() == whole("c")


def exact_profiles(spark, folder):
    """{(month, column): (rows, missing, sorted numbers, distinct texts)} of all rows up to each month."""
    mapped = [r.asDict() for r in uploads.mapped_upload_rows(spark, folder).collect()]
    files = {r["file_id"]: r for r in read_table(spark, folder, "uploads").collect()}
    loaded = {r["file_id"] for r in loaded_files(read_table(spark, folder, "uploads"), read_table(spark, folder, "upload_headers")).collect()}
    started = {}
    for i in loaded:
        b = files[i]["batch_id"]
        started[b] = min(started.get(b, files[i]["uploaded_at"]), files[i]["uploaded_at"])
    months = {b: at.date().replace(day=1) for b, at in started.items()}
    out = {}
    for month in set(months.values()):
        rows = [r for r in mapped if months[files[r["file_id"]]["batch_id"]] <= month]
        for c in set(mapped[0]) - {"file_id", "row_index"}:
            texts = [r[c] for r in rows if r[c] is not None]
            numbers = sorted(v for v in map(read_number, texts) if v is not None and math.isfinite(v))
            out[month, c] = len(rows), len(rows) - len(texts), numbers, len(set(texts))
    return out


@pytest.fixture
def one_file(spark, tmp_path):
    """A folder with a single, made-up upload of 2,000 rows, in a session that joins by shuffles."""
    for name, rows in {"uploads": "1L file_id, 1L batch_id, 'a.csv' file_name, '' sheet_name, '' uploaded_by, timestamp_ntz'2024-01-01 00:00:00' uploaded_at, 1L size_bytes",
                       "upload_headers": "1L file_id, 1 ordinal, 'unit' header",
                       "header_templates": "1L template_id, 't' template_file, 'Target header' sheet_name, 1 ordinal, 'unit' header"}.items():
        spark.sql(f"SELECT {rows}").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.range(2000).selectExpr("1L file_id", "id row_index", "array(concat('u', id)) cells", "timestamp_ntz'2024-01-01 00:00:00' received_at") \
        .write.parquet(f"{tmp_path}/upload_rows.parquet")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield str(tmp_path)
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def largest_task(rows) -> int:
    return max(r["count"] for r in rows.groupBy(F.spark_partition_id().alias("task")).count().collect())


def test_profiles_of_one_file_are_many_tasks(spark, one_file, monkeypatch):
    seen, profiles = [], jobs.batch_profiles
    monkeypatch.setattr(jobs, "batch_profiles", lambda mapped, *rest: seen.append(mapped) or profiles(mapped, *rest))
    r = jobs.upload_profile_history(spark, one_file, f"{one_file}/out").first()
    assert (r["rows"], r["missing"]) == (2000, 0)
    assert largest_task(seen[0]) < 1000


def test_profiles_of_all_uploads(spark, growing, tmp_path):
    folder, more = growing
    for _ in range(2):
        for _ in range(2):
            found = {(r["month"], r["column_name"]): r for r in jobs.upload_profile_history(spark, folder, f"{tmp_path}/p").collect()}
        expected = exact_profiles(spark, folder)
        assert found.keys() == expected.keys()
        for key, (rows, missing, numbers, distinct) in expected.items():
            r = found[key]
            assert (r["rows"], r["missing"], r["numbers"]) == (rows, missing, len(numbers))
            assert r["approx_distinct"] == pytest.approx(distinct, rel=0.05)
            if numbers:
                low, high = bisect_left(numbers, r["approx_median"]) + 1, bisect_right(numbers, r["approx_median"])
                middle, slack = (len(numbers) + 1) // 2, 0.01 * len(numbers)
                assert low <= high and low - slack <= middle <= high + slack
            else:
                assert r["approx_median"] is None
        more()
    runs = sum(u.startswith("profiles-") for u in CommitLog(spark, f"{tmp_path}/p").units())
    assert runs == 2


def test_streams_read_a_table_in_several_files(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "measurements").repartition(3).write.parquet(f"{tmp_path}/measurements.parquet")
    counts = []
    for folder in (sf0001, str(tmp_path)):
        seen = []
        query = (streams.read_stream(spark, folder, "measurements").writeStream.trigger(availableNow=True)
                 .foreachBatch(lambda batch, _, seen=seen: seen.append(batch.count())).start())
        query.awaitTermination()
        counts.append(sum(seen))
    assert counts[0] == counts[1] > 0


def test_export_reads_back_equal(spark, tmp_path):
    rows = [(1, "  padded ", dt.datetime(2024, 1, 2, 3, 4, 5, 123456), 0.1), (2, 'a "quoted", text', None, None),
            (3, "", dt.datetime(2024, 1, 2), 1e-9), (4, None, None, 2.0), (5, "back\\slash", None, 3.0)]
    schema = "id long, site string, at timestamp_ntz, value double"
    jobs.export_bundle(spark.createDataFrame(rows, schema), str(tmp_path / "out"), "test")
    back = spark.read.schema(schema).options(header=True, escape='"', nullValue="\x00", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                                             timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(f"{tmp_path}/out/data")
    assert sorted(map(tuple, back.collect())) == rows


def test_edge_values(spark):
    values = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (math.inf, None)], "a double, b double")
    assert [r.a for r in clean.cap_outliers(values, ["a"]).collect()] == [1.0, 2.0, 3.0, math.inf]
    assert {r.column_name for r in clean.outlier_bounds(values, ["a", "b"]).collect()} == {"a"}
    empty = spark.createDataFrame([], "t string, x double")
    assert quality.missing_value_check(empty).count() == quality.type_mismatch_check(empty).count() == 0
    assert not any(r.is_date for r in profile.infer_date_columns(empty).collect())
    sheet = spark.createDataFrame([("x", "a", "b")], "original_to string, source string, final string")
    assert [tuple(r) for r in matching.parse_mapping_sheet(sheet, ["source"]).collect()] == [("a", "b")]
