"""Reading the input tables, loading raw exports and writing result files."""

from clickcredit.sources.tables import (
    SchemaMismatch,
    conform,
    read_ad_tables,
    read_leads,
    read_sessions,
    read_table,
    table_path,
)

__all__ = [
    "SchemaMismatch",
    "conform",
    "read_ad_tables",
    "read_leads",
    "read_sessions",
    "read_table",
    "table_path",
]
