"""Readers and writers: Parquet folders, JDBC databases and stored-table helpers."""

from reelmetrics.sources.parquet import ParquetSink, ParquetSource, conform_schema, read_table

__all__ = [
    "ParquetSink", "ParquetSource", "conform_schema", "read_table",
    
]
