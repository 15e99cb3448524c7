"""Plan shapes: lookups broadcast, filters reach the scan, no Python evaluation."""

import contextlib
import io


from tidewater.plans import change_capture as cc
from tidewater.plans import crime_profile as cp
from tidewater.plans import customer_orders as co
from tidewater.plans import edit_activity as ea
from tidewater.operators.edit_events import timed_human_events


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_profile_scans_incidents_once_and_broadcasts_lookup(spark, sf001):
    incidents = cp.load_incidents(spark, sf001)
    cells_plan = _plan(cp.incident_cells(incidents, ["month"]))
    # One pass, reading only the five needed columns, aggregated before the shuffle.
    assert "ReadSchema: struct<offense_code:int,district:string,month:int,lat:double,long:double>" in cells_plan
    assert "partial_count" in cells_plan
    plan = _plan(cp.district_profile(incidents, cp.load_offense_codes(spark, sf001)))
    assert "incidents.parquet" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_customer_filter_reaches_scans(spark, sf001):
    orders = co.load_orders(spark, sf001)
    report = co.weight_report(cc.load_customers(spark, sf001), orders, co.load_products(spark, sf001),
                              co.orders_clock(orders), 1005)
    plan = _plan(report)
    assert "PushedFilters: [IsNotNull(id), LessThanOrEqual(id,1005)]" in plan
    assert "LessThanOrEqual(purchaser,1005)" in plan


def test_no_python_in_any_event_plan(spark, sf001):
    messages = ea.load_edit_messages(spark, sf001)
    for df in (ea.late_events(timed_human_events(messages)),
               ea.rolling_type_counts_batch(messages),
               cc.apply_changes(cc.load_customers(spark, sf001), cc.load_change_messages(spark, sf001))):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_change_apply_uses_partial_aggregation(spark, sf001):
    plan = _plan(cc.apply_changes(cc.load_customers(spark, sf001), cc.load_change_messages(spark, sf001)))
    assert "partial_max" in plan
    assert "Window" not in plan
