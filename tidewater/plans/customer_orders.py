"""Customer order-weight reports over the shop's operational tables.

Orders are aggregated per purchaser after the product lookup and before
meeting the customers, so a purchaser with a third of all orders contributes
one pre-aggregated row per task; the product table is broadcast after a
bounded size check.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import broadcast_if_small
from tidewater.plans.change_capture import (CUSTOMER_CDC_APPLY_SQL, apply_changes, current_rows,
                                            load_change_messages, load_customers)
from tidewater.schemas import SHOP_ORDERS, SHOP_PRODUCTS
from tidewater.session import new_work_dir
from tidewater.sinks.files import sink_snapshot, snapshot_folder
from tidewater.sources.files import read_table

MAX_CUSTOMER_ID = 1005


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_orders", SHOP_ORDERS)


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_products", SHOP_PRODUCTS)


def order_weights(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per purchaser: joined orders, weight sum (quantity ignored), weight x quantity
    sum and orders of unknown weight. NULL weights are skipped by the sums."""
    joined = orders.join(broadcast_if_small(products.select("id", "weight")),
                         orders.product_id == products.id)
    return joined.groupBy("purchaser").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("weight").alias("total_weight"),
        F.sum(F.col("weight") * F.col("quantity")).alias("shipped_weight"),
        F.count_if(F.col("weight").isNull()).alias("unknown_weight_orders"))


def weight_report(customers: DataFrame, orders: DataFrame, products: DataFrame,
                  as_of: datetime, max_id: int | None = None) -> DataFrame:
    """Total ordered weight per customer with orders, stamped ``load_dttm = as_of``."""
    if max_id is not None:
        customers = customers.where(F.col("id") <= max_id)
    weights = order_weights(orders, products)
    return (customers.join(weights, customers.id == weights.purchaser)
            .select("id", "first_name", "last_name", "total_weight",
                    F.lit(as_of).cast("timestamp").alias("load_dttm")))


def orders_clock(orders: DataFrame) -> datetime:
    """Default report time: midnight of the latest order day; without orders, the epoch."""
    day = orders.agg(F.max("order_date")).first()[0] or date(1970, 1, 1)
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def customer_weight_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Weight snapshot of customers with id up to 1005, written to a new folder per run."""
    orders = load_orders(spark, folder)
    as_of = orders_clock(orders)
    report = weight_report(load_customers(spark, folder), orders, load_products(spark, folder),
                           as_of, MAX_CUSTOMER_ID)
    root = new_work_dir(spark, "customer_weight_snapshot")
    sink_snapshot(report, root, as_of)
    return spark.read.parquet(snapshot_folder(root, as_of))


def customer_weight_all(spark: SparkSession, folder: str) -> DataFrame:
    """Weight report for every customer with orders."""
    orders = load_orders(spark, folder)
    return weight_report(load_customers(spark, folder), orders, load_products(spark, folder),
                         orders_clock(orders))


def customer_shipped_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Shipped weight (weight x quantity) per customer, with order and unknown-weight counts."""
    customers = load_customers(spark, folder)
    weights = order_weights(load_orders(spark, folder), load_products(spark, folder))
    return (customers.join(weights, customers.id == weights.purchaser)
            .select("id", "first_name", "last_name", "orders",
                    F.col("shipped_weight").alias("total_weight"), "unknown_weight_orders"))


def customer_snapshot_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Weight report over the customer table as it stands after every captured change."""
    customers = current_rows(apply_changes(load_customers(spark, folder),
                                           load_change_messages(spark, folder)))
    orders = load_orders(spark, folder)
    return weight_report(customers, orders, load_products(spark, folder), orders_clock(orders))


# ---------------------------------------------------------------- DuckDB statements

_AS_OF = "(SELECT max(order_date) FROM shop_orders)::TIMESTAMP"

CUSTOMER_WEIGHT_ALL_SQL = f"""
SELECT c.id, c.first_name, c.last_name, sum(p.weight) AS total_weight, {_AS_OF} AS load_dttm
FROM shop_customers c JOIN shop_orders o ON c.id = o.purchaser JOIN shop_products p ON o.product_id = p.id
GROUP BY c.id, c.first_name, c.last_name
"""

CUSTOMER_WEIGHT_SNAPSHOT_SQL = f"""
SELECT c.id, c.first_name, c.last_name, sum(p.weight) AS total_weight, {_AS_OF} AS load_dttm
FROM shop_customers c JOIN shop_orders o ON c.id = o.purchaser JOIN shop_products p ON o.product_id = p.id
WHERE c.id <= 1005
GROUP BY c.id, c.first_name, c.last_name
"""

CUSTOMER_SHIPPED_WEIGHT_SQL = """
SELECT c.id, c.first_name, c.last_name, count(*) AS orders, sum(p.weight * o.quantity) AS total_weight,
       count_if(p.weight IS NULL) AS unknown_weight_orders
FROM shop_customers c JOIN shop_orders o ON c.id = o.purchaser JOIN shop_products p ON o.product_id = p.id
GROUP BY c.id, c.first_name, c.last_name
"""

CUSTOMER_SNAPSHOT_AFTER_CHANGES_SQL = f"""
WITH cust AS ({CUSTOMER_CDC_APPLY_SQL})
SELECT c.id, c.first_name, c.last_name, sum(p.weight) AS total_weight, {_AS_OF} AS load_dttm
FROM cust c JOIN shop_orders o ON c.id = o.purchaser JOIN shop_products p ON o.product_id = p.id
GROUP BY c.id, c.first_name, c.last_name
"""
