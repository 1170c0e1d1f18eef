"""Inputs: Parquet tables, landing folders of text files and message-bus records."""

from eddyline.sources.tables import read_table, read_table_stream, TABLE_SCHEMAS

__all__ = ["read_table", "read_table_stream", "TABLE_SCHEMAS"]
