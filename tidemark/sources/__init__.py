"""Readers and writers: tables with explicit schemas, and the Parquet store."""

from tidemark.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
