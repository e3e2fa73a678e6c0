"""Declared schemas, readers and writers for the raw sources and published tables."""

from fleetmart.sources.schemas import SCHEMAS
from fleetmart.sources.tables import read_csv, read_jsonl, read_raw, read_table
from fleetmart.sources.sinks import (
    Publication, publish_table, publish_tables, publish_view, read_published, write_csv, write_jsonl,
)

__all__ = [
    "SCHEMAS", "read_csv", "read_jsonl", "read_raw", "read_table",
    "Publication", "publish_table", "publish_tables", "publish_view", "read_published", "write_csv", "write_jsonl",
]
