"""Raw table readers, declared schemas and table sinks."""

from ledgerkite.sources.schemas import RAW_SCHEMAS
from ledgerkite.sources.sinks import (
    Warehouse,
    checkpoint_root,
    create_view,
    database_for_source,
    load_tables,
    overwrite_table,
    replace_table,
    warehouse_for,
)
from ledgerkite.sources.tables import read_csv, read_table, read_tables, table_path

__all__ = [
    "RAW_SCHEMAS",
    "Warehouse",
    "checkpoint_root",
    "create_view",
    "database_for_source",
    "load_tables",
    "overwrite_table",
    "read_csv",
    "read_table",
    "read_tables",
    "replace_table",
    "table_path",
    "warehouse_for",
]
