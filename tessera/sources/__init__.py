"""Readers, declared schemas and durable table storage."""

from tessera.sources.tables import SCHEMAS, read_table
from tessera.sources.store import (
    committed_versions,
    latest_version,
    read_latest,
    source_tag,
    table_path,
    tables_root,
    write_version,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "committed_versions",
    "latest_version",
    "read_latest",
    "source_tag",
    "table_path",
    "tables_root",
    "write_version",
]
