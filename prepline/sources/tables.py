"""Declared schemas of the tables the jobs read, and a reader that applies them.

Reading with a declared schema (instead of inferring it) keeps the plan stable
across files and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "uploads": ("file_id bigint, batch_id bigint, file_name string, sheet_name string, "
                "uploaded_by string, uploaded_at timestamp_ntz, size_bytes bigint"),
    "upload_headers": "file_id bigint, ordinal int, header string",
    "upload_rows": "file_id bigint, row_index bigint, cells array<string>, received_at timestamp_ntz",
    "header_overrides": ("override_id bigint, file_id bigint, source_header string, "
                         "target_header string, action string, set_at timestamp_ntz"),
    "header_templates": ("template_id bigint, template_file string, sheet_name string, "
                         "ordinal int, header string"),
    "value_rules": "rule_id bigint, column_name string, from_value string, to_value string",
    "filter_rules": "rule_id bigint, column_name string, operator string, value string",
    "cleaning_steps": ("recipe_id bigint, step_no int, operation string, columns array<string>, "
                       "method string, handling string, custom_value string, decimal_places int"),
    "measurements": ("measurement_id bigint, site_code string, site_name string, lab_name string, "
                     "analyte string, unit string, sampled_at timestamp_ntz, "
                     "received_at timestamp_ntz, result double, detection_limit double, "
                     "depth_m double, replicate int, result_text string, sampled_on_text string, "
                     "qualifier string, comments string"),
    "landing_files": "file_id bigint, file_name string, landed_at timestamp_ntz, content binary",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
