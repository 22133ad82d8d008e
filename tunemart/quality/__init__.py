"""Data quality rules and reports for the feeds, staging tables and warehouse."""
