"""Readers for the two export input formats: landed Parquet tables and downloaded files."""
