"""Readers and writers: Parquet tables, quote-aware CSV, delimited artist
export lines, tab-separated result files and prediction files."""
