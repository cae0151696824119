"""Sources and sinks: declared raw schemas, typed readers and table writers."""

from fieldbook.sources.schemas import RAW_SCHEMAS
from fieldbook.sources.tables import (
    RawFile,
    RawTables,
    csv_mode,
    latest_version,
    merge_table,
    raw_path,
    read_csv,
    read_published,
    read_raw,
    read_table,
    write_table,
)

__all__ = [
    "RAW_SCHEMAS",
    "RawFile",
    "RawTables",
    "csv_mode",
    "latest_version",
    "merge_table",
    "raw_path",
    "read_csv",
    "read_published",
    "read_raw",
    "read_table",
    "write_table",
]
