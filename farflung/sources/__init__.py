"""Readers and writers for Parquet tables, text files and mutable tables."""
