"""Readers and writers for JSON dumps and Parquet tables."""
