"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_prefix(name: Column) -> Column:
    """The part of an offense name before its first hyphen.

    The hyphen, the whitespace right before it and everything after it go;
    leading spaces and case stay (``NON-FATAL - X`` gives ``NON``). A name
    without a hyphen stays whole.
    """
    return F.regexp_replace(name, r"(?s)\s*-.*", "")


def digits_only(text: Column) -> Column:
    """Every non-digit character removed; signs and decimal points go too."""
    return F.regexp_replace(text, "[^0-9]", "")


def join_strings(sep: str, *cols: Column) -> Column:
    """Join values with ``sep``, skipping NULLs."""
    return F.concat_ws(sep, *cols)
