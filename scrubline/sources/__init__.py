"""Input tables, file sources and sinks."""

from scrubline.sources.files import (
    scan_csv,
    scan_jsonl,
    scan_numbered_jsonl,
    scan_parquet,
    sink_parquet,
    write_and_read_back,
)
from scrubline.sources.tables import SCHEMAS, WEEK_DAYS, read_table, table_path

__all__ = [
    "SCHEMAS",
    "WEEK_DAYS",
    "read_table",
    "scan_csv",
    "scan_jsonl",
    "scan_numbered_jsonl",
    "scan_parquet",
    "sink_parquet",
    "table_path",
    "write_and_read_back",
]
