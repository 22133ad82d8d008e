"""Parquet tables with atomic commits, and the warehouse built on them."""
