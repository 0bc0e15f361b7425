"""Readers and writers: Parquet tables, delimited text, feeds and keyed sinks."""
