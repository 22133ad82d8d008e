"""Readers for the JSON feeds and for directories of Parquet tables."""
