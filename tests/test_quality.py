"""Quality reports and staging rules on made-up quote rows."""

from datetime import date
from decimal import Decimal

from tidewater.plans import warehouse as wh
from tidewater.schemas import COIN_QUOTE_LINES

D = date(2017, 9, 25)


def _raw(spark, rows):
    # Made-up raw quote rows for the test.
    return spark.createDataFrame(rows, COIN_QUOTE_LINES)


def test_overflow_report_lists_every_issue(spark):
    raw = _raw(spark, [
        (D, "AAA", "Sep 22, 2017", "1", "1", "1", "1", "-1,234.50", "1,000,000,000,000"),
        (D, "AAA", "Sep 23, 2017", "1", "1", "1", "1", "-", None),
        (D, "AAA", "Sep 24, 2017", "1", "1", "1", "1", "0,000,000,000,000,007", "999,999,999,999"),
    ])
    got = sorted((r.column_name, r.raw_value, r.issue) for r in wh.numeric_overflow_report(raw).collect())
    assert got == sorted([
        ("volume", "-1,234.50", "sign_dropped"), ("volume", "-1,234.50", "point_dropped"),
        ("market_cap", "1,000,000,000,000", "overflow"), ("volume", "-", "unknown"),
    ])


def test_standard_and_signed_staging(spark):
    raw = _raw(spark, [
        (D, "AAA", "Sep 22, 2017", "1.5", "2", "1", "1.75", "-1,234.50", "1,000,000,000,000"),
        (D, " aaa ", "Sep 23, 2017", None, "2", "1", "1.0000005", "-", "-"),
        (D, "AAA", "2017-09-24", "1", "1", "1", "1", "1", "1"),
        (D, "AAA", "Sep 25, 2017", "1,5", "1", "1", "1", "1", "1"),
        (D, "AAA", "Sep 26, 2017", "1", "1", "1", "1", "12abc", "1"),
    ])
    good, bad = wh.stage_quotes(raw)
    rows = {r.dt.day: r for r in good.collect()}
    assert set(rows) == {22, 23, 26}
    assert rows[22].market_vol_usd == Decimal("123450") and rows[22].market_cap_usd is None
    assert rows[23].cur_id == " aaa " and rows[23].price_open is None
    assert rows[23].price_close == Decimal("1.000001")
    assert sorted(r.reason for r in bad.collect()) == ["bad_date", "bad_number"]
    signed, signed_bad = wh.stage_quotes(raw, signed=True)
    srows = {r.dt.day: r for r in signed.collect()}
    assert srows[22].market_vol_usd == Decimal("-1234.50")
    assert srows[22].market_cap_usd == Decimal("1000000000000")
    assert srows[23].market_vol_usd is None and srows[23].market_cap_usd is None
    assert 26 not in srows and signed_bad.count() == 3


def test_constraint_report_counts_each_rule(spark):
    stage = spark.createDataFrame([
        (D, date(2017, 9, 22), "AAA"), (D, date(2017, 9, 22), "AAA"), (D, date(2017, 9, 22), "BBB"),
        (D, date(2017, 9, 23), None), (D, date(2017, 9, 23), None), (D, date(2017, 9, 24), "X" * 65),
    ], "business_dt date, dt date, cur_id string")
    got = {r.constraint_name: r.violating_rows for r in wh.stage_constraint_report(stage).collect()}
    assert got == {"pk_dt_cur_id": 4, "not_null_business_dt": 0, "not_null_dt": 0,
                   "not_null_cur_id": 2, "max_length_cur_id": 1}
