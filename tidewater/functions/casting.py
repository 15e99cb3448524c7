"""Text-to-value conversions that never fail a job: bad input gives NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
SIGNED_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def is_plain_decimal(text: Column) -> Column:
    """True for text like ``12``, ``-0.5``, ``3.25``."""
    return text.rlike(PLAIN_DECIMAL)


def decimal_or_null(text: Column, precision: int = 18, scale: int = 6) -> Column:
    """Text as ``decimal(precision, scale)`` rounded half up; NULL if it does not fit."""
    return text.try_cast(f"decimal({precision},{scale})")


def signed_decimal_text(text: Column) -> Column:
    """Text with thousands commas and surrounding spaces removed."""
    return F.trim(F.regexp_replace(text, ",", ""))


def parse_date(text: Column, fmt: str) -> Column:
    """Date read with a Spark datetime pattern; NULL when the text does not match."""
    return F.try_to_date(text, fmt)
