"""Spark ETL, data quality checks and analytics for a music-streaming star schema."""

from tunemart.errors import DataError
from tunemart.plans.daily import DailyLoad, RetryPolicy
from tunemart.quality.rules import DEFAULT_RULES, Rule
from tunemart.session import build_session
from tunemart.sources.feeds import CatalogFeed, EventFeed
from tunemart.sources.json_paths import JsonMapping
from tunemart.storage.table import Table
from tunemart.storage.warehouse import Warehouse

__version__ = "0.1.0"

__all__ = [
    "DEFAULT_RULES",
    "CatalogFeed",
    "DailyLoad",
    "DataError",
    "EventFeed",
    "JsonMapping",
    "RetryPolicy",
    "Rule",
    "Table",
    "Warehouse",
    "build_session",
]
