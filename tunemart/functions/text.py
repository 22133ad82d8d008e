"""Strict string parsing. Only U+0020 counts as a space; tabs and other whitespace are treated as content."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Stricter than Spark's casts, which also accept control-character padding, 'NaN', '1d' and hexadecimal floats.
INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def is_blank(text: Column | str) -> Column:
    """Return whether `text` is empty or contains only spaces; null for null input."""
    return F.trim(text) == ""


def fill_blank(text: Column, placeholder: str) -> Column:
    """Replace null or blank strings with `placeholder`, leaving other values untrimmed."""
    return F.when(~is_blank(text), text).otherwise(placeholder)


def to_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse `text` as an integer; null if it is malformed or overflows `data_type`."""
    return F.when(text.rlike(INTEGER), text.try_cast(data_type))


def to_finite_number(text: Column) -> Column:
    """Parse a decimal string as a double; null if it is malformed or not finite."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(DECIMAL_PATTERN) & (F.abs(number) <= sys.float_info.max), number
    )
