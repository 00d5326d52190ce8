"""Readers and writers: Parquet tables, semicolon text, raw delivered lines, reports."""
