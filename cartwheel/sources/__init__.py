"""Readers: named Parquet tables, raw event CSV files and the message log."""
