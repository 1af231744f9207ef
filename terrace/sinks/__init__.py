"""Writers for the layers: Parquet folders, tables at a path, and catalog tables."""

from terrace.sinks.writers import (
    convert_dataset,
    create_table_if_absent,
    ensure_database,
    replace_table,
    write_parquet,
    write_partitioned,
    write_path_table,
)

__all__ = [
    "convert_dataset",
    "create_table_if_absent",
    "ensure_database",
    "replace_table",
    "write_parquet",
    "write_partitioned",
    "write_path_table",
]
