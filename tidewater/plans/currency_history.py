"""Reports on the closes of currencies over time: gap-free series, and corrections after the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.warehouse import (CURRENCY_HUB_LOAD_SQL, CURRENCY_SATELLITE_LATEST_SQL, ODS_HISTORY_LOAD_SQL,
                                       loaded_warehouse)


def daily_closes(ods: DataFrame) -> DataFrame:
    """``(currency, dt, price_close)``: one close per day, whatever the spelling of the currency.

    The newest load decides; within it the plain spelling does, then the first one.
    """
    currency = F.lower(F.trim("cur_id"))
    quotes = ods.where(F.col("cur_id").isNotNull() & F.col("price_close").isNotNull()).select(
        currency.alias("currency"), "dt", "file_id", (F.col("cur_id") == currency).alias("plain"), "cur_id", "price_close")
    # The best spelling per load first, then the newest load.
    loads = quotes.groupBy("currency", "dt", "file_id").agg(
        F.min(F.struct(~F.col("plain"), "cur_id", "price_close"))["price_close"].alias("price_close"))
    return loads.groupBy("currency", "dt").agg(F.max_by("price_close", "file_id").alias("price_close"))


def fill_days(closes: DataFrame) -> DataFrame:
    """Adds the days without a close, up to the currency's last one; they carry the close before on."""
    following = F.lead("dt").over(Window.partitionBy("currency").orderBy("dt"))
    until = closes.withColumn("until", F.coalesce(F.date_sub(following, 1), "dt"))
    return until.select("currency", F.explode(F.sequence("dt", "until")).alias("dt"), "price_close",
                        F.col("dt").alias("quoted_dt"))


def currency_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """A close for every calendar day of each currency, with the day it was quoted on."""
    return fill_days(daily_closes(loaded_warehouse(spark, folder, loads=("ods",)).table("ods")))


def month_restatements(hub: DataFrame, versions: DataFrame) -> DataFrame:
    """How far corrections moved each month's average close since it was first published.

    ``versions`` holds every change of a day's measures. All steps go by hash key,
    as the tables are stored, until the names are looked up at the end.
    """
    close = F.col("price_close")
    per_load = versions.groupBy("hk_cur_id", "dt", "file_id").agg(
        F.max(F.struct("hashdiff", "price_close"))["price_close"].alias("close"),
        F.min(close).alias("least"), F.max(close).alias("most"), F.count(close).alias("known"), F.count("*").alias("versions"))
    days = per_load.groupBy("hk_cur_id", "dt").agg(
        F.min_by("close", "file_id").alias("first"), F.max_by("close", "file_id").alias("current"),
        ((F.min("least") != F.max("most")) | F.sum("known").between(1, F.sum("versions") - 1)).alias("corrected"))

    def average(name: str):
        return (F.sum(name).cast("double") / F.nullif(F.count(name), F.lit(0))).alias(f"{name}_avg_close")

    months = days.groupBy("hk_cur_id", F.trunc("dt", "month").alias("month")).agg(
        F.count("*").alias("days"), F.count_if("corrected").alias("corrected_days"), average("first"), average("current"))
    return months.join(hub.select("hk_cur_id", "cur_id"), "hk_cur_id").select(
        "cur_id", "month", "days", "corrected_days", "first_avg_close", "current_avg_close")


def currency_month_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly average closes as first published and as they stand, from the stored version history."""
    wh = loaded_warehouse(spark, folder, satellite_compare="latest", loads=("hub", "satellite"))
    return month_restatements(wh.table("hub"), wh.table("satellite"))


# ---------------------------------------------------------------- DuckDB statements
CURRENCY_DAILY_SERIES_SQL = f"""
WITH q AS (SELECT lower(trim(cur_id, ' ')) AS currency, dt, file_id, cur_id, price_close FROM ({ODS_HISTORY_LOAD_SQL})
           WHERE cur_id IS NOT NULL AND price_close IS NOT NULL),
c AS (SELECT DISTINCT ON (currency, dt) currency, dt, price_close FROM q
      ORDER BY currency, dt, file_id DESC, cur_id <> currency, cur_id),
d AS (SELECT currency, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM c GROUP BY currency)
SELECT currency, d.dt, c.price_close, c.dt AS quoted_dt FROM d ASOF JOIN c USING (currency, dt)
"""

CURRENCY_MONTH_RESTATEMENTS_SQL = f"""
WITH v AS (SELECT h.cur_id, s.* FROM ({CURRENCY_SATELLITE_LATEST_SQL}) s JOIN ({CURRENCY_HUB_LOAD_SQL}) h USING (hk_cur_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY cur_id, dt ORDER BY file_id, hashdiff DESC) AS oldest,
             row_number() OVER (PARTITION BY cur_id, dt ORDER BY file_id DESC, hashdiff DESC) AS newest FROM v),
d AS (SELECT cur_id, dt, max(price_close) FILTER (oldest = 1) AS first, max(price_close) FILTER (newest = 1) AS current,
             count(DISTINCT coalesce(price_close::VARCHAR, 'none')) > 1 AS corrected FROM r GROUP BY cur_id, dt)
SELECT cur_id, date_trunc('month', dt)::DATE AS month, count(*) AS days, count_if(corrected)::BIGINT AS corrected_days,
       sum(first)::DOUBLE / nullif(count(first), 0) AS first_avg_close,
       sum(current)::DOUBLE / nullif(count(current), 0) AS current_avg_close
FROM d GROUP BY 1, 2
"""
