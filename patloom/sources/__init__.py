"""Readers for raw extracts: Parquet tables, delimited files and landing files."""
