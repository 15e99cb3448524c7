"""Column helpers on small made-up values."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.functions.casting import decimal_or_null, is_plain_decimal
from tidewater.functions.hashing import hash_diff, hash_key
from tidewater.functions.json_text import with_json_object
from tidewater.functions.text import digits_only, label_prefix


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first().r


def test_label_prefix(spark):
    cases = {"THEFT - SHOP - ATTEMPT": "THEFT", "NON-FATAL - X": "NON", "FRAUD": "FRAUD",
             "  lower case -x": "  lower case", "A B-C": "A B", "-X": ""}
    for name, label in cases.items():
        assert _one(spark, label_prefix, name) == label, name


def test_digits_only_and_decimals(spark):
    assert _one(spark, digits_only, "-1,234.50") == "123450"
    assert _one(spark, digits_only, "-") == ""
    assert _one(spark, is_plain_decimal, "-0.5") is True
    assert _one(spark, is_plain_decimal, "1,000") is False
    assert _one(spark, lambda c: decimal_or_null(c), "1.0000005") == Decimal("1.000001")
    assert _one(spark, lambda c: decimal_or_null(c), "1000000000000") is None


def test_hashes_match_published_examples(spark):
    assert _one(spark, hash_key, "AAA") == "e1faffb3e614e6c2fba74296962386b7"
    row = spark.createDataFrame(
        [(date(2017, 9, 22), Decimal("1.5"), Decimal("1"), Decimal("2"), Decimal("1.75"),
          Decimal("1000"), None)],
        "dt date, o decimal(18,6), mn decimal(18,6), mx decimal(18,6), c decimal(18,6), "
        "v decimal(18,6), cap decimal(18,6)")
    digest = row.select(hash_diff(*[F.col(c) for c in ["dt", "o", "mn", "mx", "c", "v", "cap"]])).first()[0]
    assert digest == "3af99eb22686b285214dc7a00956dc73"


def test_one_whole_json_object(spark):
    # Made-up texts: whole objects, and objects with something before, behind or missing.
    good = ['{"a": 1}', '{"a": 1, "a": 2}', ' {"a": {"b": []}}\n', "{}"]
    bad = ['{"a": 1', '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1}, 0] [', "[1, 2]", "5", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    kept = with_json_object(rows, "text").where("doc IS NOT NULL").select("text").collect()
    assert sorted(r.text for r in kept) == sorted(good)
