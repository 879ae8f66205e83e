"""Readers for Parquet tables, delimited exports, delivered files and archives."""
