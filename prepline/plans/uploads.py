"""Upload, template, header-mapping and compile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepline.operators import compile as comp
from prepline.operators import matching
from prepline.plans.store import CommitLog
from prepline.session import job_dir
from prepline.sources import uploads as up
from prepline.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.target_headers(_t(spark, data_dir, "header_templates"))


def _auto(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.auto_mapping(_t(spark, data_dir, "upload_headers"), _targets(spark, data_dir))


def detect_file_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.detect_file_types(_t(spark, data_dir, "uploads"))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.file_manifest(_t(spark, data_dir, "uploads"), _t(spark, data_dir, "upload_headers"),
                            up.staged_rows(_t(spark, data_dir, "upload_rows")))


def extended_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.extended_manifest(_t(spark, data_dir, "upload_headers"),
                                up.staged_rows(_t(spark, data_dir, "upload_rows")))


def upload_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.batch_summary(_t(spark, data_dir, "uploads"), _t(spark, data_dir, "upload_headers"),
                            up.staged_rows(_t(spark, data_dir, "upload_rows")))


def header_comparison_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.header_matrix(_t(spark, data_dir, "uploads"), _t(spark, data_dir, "upload_headers"))


def file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return up.preview(up.staged_rows(_t(spark, data_dir, "upload_rows")))


def template_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.validate_templates(_t(spark, data_dir, "header_templates"))


def target_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _targets(spark, data_dir)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.normalized_headers(_t(spark, data_dir, "upload_headers"))


def header_similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.similarity_scores(_t(spark, data_dir, "upload_headers"), _targets(spark, data_dir))


def exact_header_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.exact_match(_t(spark, data_dir, "upload_headers"), _targets(spark, data_dir))


def case_insensitive_header_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.case_insensitive_match(_t(spark, data_dir, "upload_headers"), _targets(spark, data_dir))


def fuzzy_header_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.fuzzy_match(_t(spark, data_dir, "upload_headers"), _targets(spark, data_dir))


def closest_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.closest_mapping(_t(spark, data_dir, "upload_headers"), _targets(spark, data_dir))


def mapping_with_overrides(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the manual edits to the automatic mapping, write the final mapping table and
    return it read back."""
    log = CommitLog(spark, out_dir or job_dir(spark, "final_mapping", data_dir))
    log.write("mapping", matching.apply_overrides(_auto(spark, data_dir), _t(spark, data_dir, "header_overrides")))
    return log.read("mapping")


def mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.mapping_report(_auto(spark, data_dir))


def mapping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.mapping_summary(_auto(spark, data_dir))


def format_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.format_column_names(_t(spark, data_dir, "upload_headers"))


def parse_mapping_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header-override log read as a user mapping sheet (source/target pairs)."""
    return matching.parse_mapping_sheet(_t(spark, data_dir, "header_overrides"), ["set_at", "override_id"])


def strict_sheet_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact header matches overlaid by each file's ``set`` edits, read as a sheet in order."""
    sheets = _t(spark, data_dir, "header_overrides").where("action = 'set'").selectExpr(
        "file_id", "override_id AS row_no", "source_header AS source", "target_header AS target")
    return matching.strict_sheet_mapping(_t(spark, data_dir, "upload_headers"), _targets(spark, data_dir), sheets)


def duplicate_impact_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each uploaded file adds to the compiled table, and what it only repeats."""
    return comp.duplicate_impact(*(_t(spark, data_dir, n) for n in
                                   ("uploads", "upload_headers", "upload_rows", "header_templates")))


def combine_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed-in and uploaded results in one table, identical rows kept once."""
    uploaded = mapped_upload_rows(spark, data_dir).drop("file_id", "row_index")
    return comp.combine_tables([_t(spark, data_dir, "measurements"), uploaded])


def mapped_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    mapped, _ = comp.mapped_rows(_t(spark, data_dir, "uploads"), _t(spark, data_dir, "upload_headers"),
                                 _t(spark, data_dir, "upload_rows"), _t(spark, data_dir, "header_templates"))
    return mapped


# ---------------------------------------------------------------- reference SQL (DuckDB)

_EXT = "lower(CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '\\.([^.]*)$', 1) ELSE '' END)"
_LOADED = f"""(SELECT u.* FROM uploads u WHERE {_EXT.replace('file_name', 'u.file_name')} IN ('csv','xls','xlsx','xlsm')
              AND EXISTS (SELECT 1 FROM upload_headers h WHERE h.file_id = u.file_id))"""
_STAGED = """(SELECT file_id, row_index, arg_min(cells, received_at) AS cells, min(received_at) AS received_at
              FROM upload_rows GROUP BY file_id, row_index)"""

DETECT_FILE_TYPE_SQL = f"""
SELECT file_id, {_EXT} AS extension,
       CASE WHEN {_EXT} = 'csv' THEN 'csv' WHEN {_EXT} IN ('xls','xlsx','xlsm') THEN 'excel' ELSE 'unknown' END AS file_type
FROM uploads
"""

FILE_MANIFEST_SQL = f"""
SELECT l.file_id, l.file_name AS filename, l.uploaded_at AS upload_date,
       (SELECT count(DISTINCT row_index) FROM upload_rows r WHERE r.file_id = l.file_id) AS rows,
       (SELECT count(*) FROM upload_headers h WHERE h.file_id = l.file_id) AS columns,
       (SELECT list(header ORDER BY ordinal) FROM upload_headers h WHERE h.file_id = l.file_id) AS column_names
FROM {_LOADED} l
"""

EXTENDED_FILE_MANIFEST_SQL = f"""
WITH s AS {_STAGED},
n AS (SELECT file_id, count(*) AS rows, count(*) - count(DISTINCT cells) AS dups FROM s GROUP BY file_id)
SELECT h.file_id, h.ordinal, h.header,
       coalesce((SELECT count(*) FROM s WHERE s.file_id = h.file_id
                 AND (len(s.cells) < h.ordinal OR s.cells[h.ordinal] IS NULL
                      OR s.cells[h.ordinal] IN ('None','NA','N/A','na','n/a','null','NULL','nan','NaN',''))), 0) AS missing,
       coalesce(n.dups, 0) AS duplicate_rows
FROM upload_headers h LEFT JOIN n ON n.file_id = h.file_id
"""

UPLOAD_BATCH_SUMMARY_SQL = f"""
SELECT batch_id, count(*) AS file_count,
       CAST(sum((SELECT count(DISTINCT row_index) FROM upload_rows r WHERE r.file_id = l.file_id)) AS BIGINT) AS total_rows,
       list_sort(list(file_name)) AS file_names
FROM {_LOADED} l GROUP BY batch_id
"""

HEADER_COMPARISON_MATRIX_SQL = """
WITH h AS (SELECT h.*, u.batch_id FROM upload_headers h JOIN uploads u USING (file_id)),
f AS (SELECT DISTINCT batch_id, file_id FROM h),
n AS (SELECT DISTINCT batch_id, header FROM h WHERE header IS NOT NULL)
SELECT n.batch_id, n.header, f.file_id,
       CASE WHEN EXISTS (SELECT 1 FROM h WHERE h.file_id = f.file_id AND h.header = n.header) THEN 'Present'
            ELSE 'Missing' END AS status
FROM n JOIN f USING (batch_id)
"""

FILE_PREVIEW_SQL = f"""
WITH s AS {_STAGED}
SELECT file_id, 'head' AS position, CAST(rank AS INTEGER) AS rank, row_index, cells FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY row_index) AS rank FROM s) WHERE rank <= 10
UNION ALL
SELECT file_id, 'tail', CAST(rank AS INTEGER), row_index, cells FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY row_index DESC) AS rank FROM s) WHERE rank <= 10
"""

TEMPLATE_VALIDATION_SQL = """
WITH g AS (SELECT template_id, count(*) FILTER (WHERE sheet_name = 'Target header') AS sheet_rows,
                  count(*) FILTER (WHERE sheet_name = 'Target header' AND header IS NOT NULL) AS targets
           FROM header_templates GROUP BY template_id)
SELECT template_id, targets > 0 AS valid,
       CASE WHEN sheet_rows = 0 THEN 'Template is missing required sheets: Target header'
            WHEN targets = 0 THEN 'Target header sheet is empty' ELSE 'Template file is valid' END AS message,
       CASE WHEN targets > 0 THEN targets ELSE 0 END AS target_count,
       template_id = (SELECT min(template_id) FROM g WHERE targets > 0) AS chosen
FROM g
"""

_CHOSEN = """(SELECT ordinal, header FROM header_templates WHERE sheet_name = 'Target header' AND header IS NOT NULL
              AND template_id = (SELECT min(template_id) FROM header_templates
                                 WHERE sheet_name = 'Target header' AND header IS NOT NULL))"""

TARGET_HEADERS_SQL = f"SELECT ordinal, header FROM {_CHOSEN}"

NORMALIZE_HEADERS_SQL = """
SELECT DISTINCT header, regexp_replace(lower(header), '[^a-z0-9]', '', 'g') AS normalized
FROM upload_headers WHERE header IS NOT NULL
"""

EXACT_HEADER_MATCH_SQL = f"""
SELECT h.file_id, h.ordinal, h.header, h.header AS target FROM upload_headers h
WHERE h.header IN (SELECT header FROM {_CHOSEN})
"""

CASE_INSENSITIVE_HEADER_MATCH_SQL = f"""
WITH t AS (SELECT lower(header) AS low, arg_max(header, ordinal) AS target FROM {_CHOSEN} GROUP BY lower(header))
SELECT h.file_id, h.ordinal, h.header, t.target FROM upload_headers h JOIN t ON lower(h.header) = t.low
"""

FORMAT_COLUMN_NAMES_SQL = """
WITH d AS (SELECT DISTINCT header FROM upload_headers WHERE header IS NOT NULL),
c AS (SELECT header, replace(regexp_replace(header, '[^\\p{L}\\p{N}_\\s]', '', 'g'), ' ', '_') AS f FROM d)
SELECT header, CASE WHEN regexp_matches(f, '^\\p{L}') THEN f ELSE 'col_' || f END AS formatted FROM c
"""
