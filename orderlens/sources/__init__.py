"""Table schemas, strict reading and catalog writes."""

from orderlens.sources.tables import (
    DELIVERY_TABLES,
    LOYALTY_TABLES,
    RAW_SCHEMAS,
    SchemaMismatchError,
    check_every_file,
    from_rows,
    read_raw,
    read_raw_tables,
    save_table,
    table_path,
)

__all__ = [
    "DELIVERY_TABLES",
    "LOYALTY_TABLES",
    "RAW_SCHEMAS",
    "SchemaMismatchError",
    "check_every_file",
    "from_rows",
    "read_raw",
    "read_raw_tables",
    "save_table",
    "table_path",
]
