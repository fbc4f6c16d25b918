"""Readers and writers for Parquet folders, CSV extracts, databases and the table store."""
