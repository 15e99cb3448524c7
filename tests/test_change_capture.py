import pytest

from tidewater.plans import change_capture as cc
from tidewater.plans import customer_orders as co
from tidewater.streaming import customer_changes as sc
from tests.oracle import assert_same_rows

CASES = [
    (cc.customer_change_decode, cc.CUSTOMER_CHANGE_DECODE_SQL),
    (cc.customer_cdc_apply, cc.CUSTOMER_CDC_APPLY_SQL),
    (cc.customer_change_out_of_order, cc.CUSTOMER_CHANGE_OUT_OF_ORDER_SQL),
    (cc.customer_change_redeliveries, cc.CUSTOMER_CHANGE_REDELIVERIES_SQL),
    (cc.customer_erasure, cc.CUSTOMER_ERASURE_SQL),
    (cc.customer_history, cc.CUSTOMER_HISTORY_SQL),
    (co.customer_weight_snapshot, co.CUSTOMER_WEIGHT_SNAPSHOT_SQL),
    (co.customer_weight_all, co.CUSTOMER_WEIGHT_ALL_SQL),
    (co.customer_shipped_weight, co.CUSTOMER_SHIPPED_WEIGHT_SQL),
    (co.customer_snapshot_after_changes, co.CUSTOMER_SNAPSHOT_AFTER_CHANGES_SQL),
    (sc.customer_state_upsert_stream, cc.CUSTOMER_CDC_APPLY_SQL),
    (sc.change_feed_strings, sc.CHANGE_FEED_STRINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    assert_same_rows(job(spark, folder), folder, sql)
