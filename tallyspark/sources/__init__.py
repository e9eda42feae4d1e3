"""Readers and writers: Parquet tables, raw CSV export files."""
