"""Readers and writers: Parquet exports, CSV exports, JSON publishing."""
