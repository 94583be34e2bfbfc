"""Typed table reads and all-or-nothing snapshot writes."""

from shelfmark.sources.snapshot import is_snapshot, read_manifest, read_snapshot_table, write_snapshot
from shelfmark.sources.tables import read_table, read_tables, table_path

__all__ = [
    "is_snapshot",
    "read_manifest",
    "read_snapshot_table",
    "read_table",
    "read_tables",
    "table_path",
    "write_snapshot",
]
