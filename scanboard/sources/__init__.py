"""Typed table scans, the fixed plan catalog, and versioned table writes."""
from scanboard.sources.readers import TableSet, read_table
from scanboard.sources.schemas import SCHEMAS

__all__ = ["SCHEMAS", "TableSet", "read_table"]
