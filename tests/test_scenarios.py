"""Hand-built scenarios for the decisions the jobs make. All rows are made up."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.plans import change_capture as cc
from tidewater.plans import crime_profile as cp
from tidewater.plans import customer_orders as co
from tidewater.plans import warehouse as wh
from tidewater.schemas import (COIN_QUOTE_LINES, CUSTOMER_ROW, INCIDENTS, MESSAGES,
                               OFFENSE_CODES, SHOP_ORDERS, SHOP_PRODUCTS)


def _incidents(spark):
    spec = [("A", 1, 2017, 1, 5), ("A", 2, 2018, 1, 4), ("A", 3, 2018, 2, 3), ("A", 4, 2017, 2, 1),
            ("B", 1, 2018, 1, 2), ("B", 3, 2018, 1, 2), ("B", 4, 2018, 2, 1), (None, 9, 2018, 1, 1)]
    rows = []
    for district, code, year, month, n in spec:
        for i in range(n):
            rows.append({"incident_number": f"I{len(rows)}", "offense_code": code, "district": district,
                         "year": year, "month": month, "lat": 42.0 + i, "long": -71.0,
                         "day_of_week": "Monday", "hour": 1,
                         "occurred_on_date": datetime(year, month, 1)})
    return spark.createDataFrame([tuple(r.get(f.name) for f in INCIDENTS.fields) for r in rows], INCIDENTS)


def _codes(spark, extra=()):
    base = [(1, "THEFT - SHOP"), (2, "THEFT - BIKE"), (3, "FRAUD"), (4, "NON-FATAL - X")]
    return spark.createDataFrame(base + list(extra), OFFENSE_CODES)


def test_profile_ties_medians_and_labels(spark):
    inc, codes = _incidents(spark), _codes(spark)
    by_code = {r.district_id: r for r in cp.district_profile(inc, codes).collect()}
    assert by_code["A"].crimes_total == 13 and by_code["A"].crimes_monthly == 4
    assert by_code["A"].frequent_crime_types == "THEFT, THEFT, FRAUD"
    assert by_code["B"].frequent_crime_types == "FRAUD, THEFT, NON"
    assert by_code["UNKNOWN"].frequent_crime_types is None and by_code["UNKNOWN"].crimes_total == 1
    by_label = {r.district_id: r.frequent_crime_types
                for r in cp.district_profile(inc, codes, rank_by="label").collect()}
    assert by_label["A"] == "THEFT, FRAUD, NON"
    ym = {r.district_id: r.crimes_monthly
          for r in cp.district_profile(inc, codes, period_cols=("year", "month")).collect()}
    assert ym == {"A": 3, "B": 1, "UNKNOWN": 1}
    order = [r.district_id for r in cp.district_profile(inc, codes).collect()]
    assert order == ["A", "B", "UNKNOWN"]


def test_repeated_lookup_code_counts_twice_unless_deduplicated(spark):
    inc = _incidents(spark)
    codes = _codes(spark, extra=[(3, "FRAUD - WIRE")])
    a = {r.district_id: r.frequent_crime_types for r in cp.district_profile(inc, codes).collect()}
    # Code 3 now joins twice (3 + 3 rows under one label FRAUD) in district A.
    ranked = (cp.code_label_counts(inc, codes).where("district_id = 'A' AND code = 3").collect())
    assert sorted(r.n for r in ranked) == [6]
    dedup = cp.code_label_counts(inc, codes, dedupe=True).where("district_id = 'A' AND code = 3").first()
    assert dedup.n == 3
    assert a["A"].startswith("FRAUD")


def test_customer_weights_skip_null_weight_and_ignore_quantity(spark):
    customers = spark.createDataFrame([(1001, "A", "One", "a@x"), (1002, "B", "Two", "b@x"),
                                       (1005, "C", "Five", "c@x"), (1006, "D", "Six", "d@x")], CUSTOMER_ROW)
    products = spark.createDataFrame([(101, "p1", None, 2.5), (102, "p2", None, 1.0),
                                      (103, "p3", None, None)], SHOP_PRODUCTS)
    orders = spark.createDataFrame([(1, date(2016, 1, 1), 1001, 3, 101), (2, date(2016, 1, 2), 1001, 1, 102),
                                    (3, date(2016, 1, 3), 1005, 2, 103), (4, date(2016, 1, 4), 1006, 1, 101)],
                                   SHOP_ORDERS)
    report = {r.id: r.total_weight for r in
              co.weight_report(customers, orders, products, datetime(2020, 1, 1), 1005).collect()}
    assert report == {1001: 3.5, 1005: None}


def _change(offset, lsn, op, cid, email=None):
    # A made-up change message in the capture envelope.
    import json
    after = None if op == "d" else {"id": cid, "first_name": "F", "last_name": "L", "email": email}
    before = {"id": cid, "first_name": None, "last_name": None, "email": None} if op == "d" else None
    value = {"schema": {}, "payload": {"before": before, "after": after, "op": op, "ts_ms": lsn * 1000,
                                       "source": {"lsn": lsn, "txId": lsn, "snapshot": False}}}
    key = json.dumps({"payload": {"id": cid}}).encode()
    return (key, json.dumps(value).encode(), "t", 0, offset, datetime(2024, 1, 1), 0)


def test_change_apply_orders_by_position_and_keeps_deletes(spark):
    messages = spark.createDataFrame([
        _change(0, 10, "c", 1, "a@example.com"), _change(1, 20, "c", 2, "b@example.com"),
        _change(2, 30, "u", 1, "c@example.com"), _change(3, 50, "d", 2),
        (b'{"payload":{"id":2}}', None, "t", 0, 4, datetime(2024, 1, 1), 0),
        _change(5, 40, "u", 2, "d@example.com")], MESSAGES)
    base = spark.createDataFrame([], CUSTOMER_ROW)
    state = cc.apply_changes(base, messages)
    assert [(r.id, r.email) for r in cc.current_rows(state).collect()] == [(1, "c@example.com")]
    # The delete marker stays, so replaying the older update changes nothing.
    again = cc.merge_state(state, cc.change_state(cc.decode_changes(messages.where("offset = 5"))))
    assert sorted((r.id, r.deleted) for r in again.collect()) == [(1, False), (2, True)]


def _quotes(spark, rows):
    return spark.createDataFrame(rows, COIN_QUOTE_LINES)


def test_three_loads_history_versus_latest(spark, scratch_dir):
    d1, d2, d3 = date(2017, 9, 25), date(2017, 10, 2), date(2017, 10, 9)
    load1 = [(d1, "AAA", "Sep 22, 2017", "1.5", "2", "1", "1.75", "1,000", "-"),
             (d1, "AAA", "Sep 23, 2017", "2.5", "3", "2", "2.25", "3,000", "9,000")]
    load2 = [(d2, "AAA", "Sep 22, 2017", "1.5", "2", "1", "1.80", "1,000", "-")]
    load3 = [(d3, "AAA", "Sep 22, 2017", "1.5", "2", "1", "1.75", "1,000", "-")]

    def run(compare, root):
        w = wh.Warehouse(spark, root, satellite_compare=compare)
        w.create_tables()
        sizes = []
        for day, rows in [(d1, load1), (d1, load1), (d2, load2), (d3, load3)]:
            w.load_delivery(_quotes(spark, rows), datetime(day.year, day.month, day.day))
            view = spark.table(w.publish_current_view())
            close = view.where(F.col("dt") == date(2017, 9, 22)).first().price_close
            sizes.append((w.table("registry").count(), w.table("ods").count(), w.table("hub").count(),
                          w.table("satellite").count(), close))
        return w, sizes

    w, history = run("history", f"{scratch_dir}/h")
    assert history == [(1, 2, 1, 2, Decimal("1.75")), (1, 2, 1, 2, Decimal("1.75")),
                       (2, 3, 1, 3, Decimal("1.80")), (3, 4, 1, 3, Decimal("1.80"))]
    _, latest = run("latest", f"{scratch_dir}/l")
    assert latest[-1] == (3, 4, 1, 4, Decimal("1.75"))
    first = wh.monthly_mart(spark.table(run("history", f"{scratch_dir}/m1")[0].publish_current_view()))
    assert first.count() >= 1
