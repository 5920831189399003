"""Declared schemas, table readers and the fetched-page filter."""

from listingflow.sources.tables import (
    SCHEMAS,
    fetched,
    is_fetched,
    read_table,
    table_path,
)

__all__ = ["SCHEMAS", "fetched", "is_fetched", "read_table", "table_path"]
