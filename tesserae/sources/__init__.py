"""Readers: the raw tables, CSV and JSON file sets, and ZIP archives of JSON files."""

from tesserae.sources.tables import read_table
from tesserae.sources.files import (
    empty_as_null,
    scan_csv_dir,
    scan_csv_headerless,
    scan_csv_inferred,
    scan_json_inferred,
    scan_json_schema,
    scan_parquet,
    stage_json_by_name,
    stage_json_by_path,
)

__all__ = [
    "read_table", "empty_as_null", "scan_csv_dir", "scan_csv_headerless", "scan_csv_inferred",
    "scan_json_inferred", "scan_json_schema", "scan_parquet", "stage_json_by_name",
    "stage_json_by_path",
]
