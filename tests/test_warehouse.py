import pytest

from tidewater.plans import warehouse as wh
from tests.oracle import assert_same_rows

CASES = [
    (wh.coin_stage_load, wh.COIN_STAGE_LOAD_SQL),
    (wh.coin_stage_rejects, wh.COIN_STAGE_REJECTS_SQL),
    (wh.coin_stage_load_signed, wh.COIN_STAGE_LOAD_SIGNED_SQL),
    (wh.coin_numeric_overflow_report, wh.COIN_NUMERIC_OVERFLOW_REPORT_SQL),
    (wh.stage_constraint_report_job, wh.STAGE_CONSTRAINT_REPORT_SQL),
    (wh.load_registry_update, wh.LOAD_REGISTRY_UPDATE_SQL),
    (wh.ods_history_load, wh.ODS_HISTORY_LOAD_SQL),
    (wh.currency_hub_load, wh.CURRENCY_HUB_LOAD_SQL),
    (wh.currency_satellite_load, wh.CURRENCY_SATELLITE_LOAD_SQL),
    (wh.currency_satellite_latest, wh.CURRENCY_SATELLITE_LATEST_SQL),
    (wh.currency_current_view, wh.CURRENCY_CURRENT_VIEW_SQL),
    (wh.currency_monthly_mart, wh.CURRENCY_MONTHLY_MART_SQL),
    (wh.currency_current_view_latest, wh.CURRENCY_CURRENT_VIEW_LATEST_SQL),
    (wh.ods_calendar_partitions, wh.ODS_CALENDAR_PARTITIONS_SQL),
    (wh.ods_current_quotes, wh.ODS_CURRENT_QUOTES_SQL),
    (wh.current_view_ods_mismatch, wh.CURRENT_VIEW_ODS_MISMATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    assert_same_rows(job(spark, folder), folder, sql)


def test_current_view_joins_buckets_without_exchange(spark, sf001, scratch_dir):
    tables = wh.Warehouse(spark, f"{scratch_dir}/tables", buckets=4)
    tables.create_tables()
    raw = wh.load_quote_lines(spark, sf001)
    tables.load_delivery(raw, wh.delivery_clock(raw))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the hub were too large for it
    try:
        view = spark.table(tables.publish_current_view())
        plan = view._jdf.queryExecution().executedPlan().toString()
        assert "Join" in plan and "Exchange" not in plan
        assert_same_rows(view, sf001, wh.CURRENCY_CURRENT_VIEW_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
