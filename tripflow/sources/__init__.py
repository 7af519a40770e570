"""Readers and writers for Parquet tables, trip and lookup CSV files, and reports."""
