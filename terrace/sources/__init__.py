"""Readers: raw files in any format, Parquet layers, catalog tables, file listings and
archive landing."""

from terrace.sources.files import (
    RAW_SCHEMAS,
    list_files,
    read_csv,
    read_parquet,
    read_raw,
    read_table,
)

__all__ = ["RAW_SCHEMAS", "list_files", "read_csv", "read_parquet", "read_raw", "read_table"]
