"""Readers: Parquet tables, raw text, station CSV and catalog tables."""

from stationflow.sources.tables import (
    lower_case_columns,
    read_table,
    scan_csv,
    scan_year_text_files,
)

__all__ = ["lower_case_columns", "read_table", "scan_csv", "scan_year_text_files"]
