"""Order-weight reports on tables without rows."""

import os

import pytest

from tidewater.plans import customer_orders


@pytest.mark.parametrize("job", [customer_orders.customer_weight_snapshot, customer_orders.customer_weight_all,
                                 customer_orders.customer_snapshot_after_changes])
def test_no_orders_give_no_rows(spark, sf001, scratch_dir, job):
    for name in ("shop_customers", "shop_orders", "shop_products", "change_messages"):
        rows = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        rows.limit(0 if name == "shop_orders" else 1000).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    assert job(spark, scratch_dir).count() == 0
