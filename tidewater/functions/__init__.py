"""Column helpers built from Spark's native expressions (no Python UDFs)."""

from tidewater.functions.casting import (decimal_or_null, is_plain_decimal, parse_date,
                                         signed_decimal_text)
from tidewater.functions.formatting import format_record
from tidewater.functions.hashing import hash_diff, hash_key
from tidewater.functions.json_text import digits_to_long, json_member, with_json_object
from tidewater.functions.text import digits_only, join_strings, label_prefix

__all__ = ["decimal_or_null", "is_plain_decimal", "parse_date", "signed_decimal_text", "format_record", "hash_diff", "hash_key",
           "digits_to_long", "json_member", "with_json_object", "digits_only", "join_strings",
           "label_prefix"]
