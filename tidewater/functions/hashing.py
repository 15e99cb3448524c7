"""Hash keys and change-detection digests for hub-and-satellite loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import join_strings


def hash_key(business_key: Column) -> Column:
    """Lower-case hex MD5 of the key's UTF-8 bytes, without trimming or case folding."""
    return F.md5(business_key.cast("string"))


def hash_diff(*cols: Column, sep: str = "") -> Column:
    """MD5 over the text of ``cols`` joined by ``sep``; NULL prints as ``NULL``.

    Dates print as ``yyyy-MM-dd`` and ``decimal(18,6)`` values with exactly six
    decimals, so equal measures always hash equally.
    """
    parts = [F.coalesce(c.cast("string"), F.lit("NULL")) for c in cols]
    return F.md5(join_strings(sep, *parts))
