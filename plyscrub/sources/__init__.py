"""Readers and writers: Parquet tables and part ranges."""
