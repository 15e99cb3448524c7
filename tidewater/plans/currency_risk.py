"""Monthly return, volatility and deepest fall of currencies, from their daily closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.warehouse import CURRENCY_CURRENT_VIEW_SQL, currency_current_view


def monthly_risk(quotes: DataFrame) -> DataFrame:
    """One row per currency and month from ``cur_id``, ``dt`` and ``price_close``.

    Closes of zero or less are left out. Daily returns compare a close with the
    one before it, however many days lie between. The return of a month starts
    from the last close before it, or from its own first close when there is
    none. The deepest fall is measured from the highest close so far in the month.

    The windows hold one currency, so at most one row per calendar day.
    """
    days = quotes.where(F.col("price_close") > 0).select(
        "cur_id", "dt", F.trunc("dt", "month").alias("month"), F.col("price_close").cast("double").alias("close"))
    by_day = Window.partitionBy("cur_id").orderBy("dt")
    in_month = Window.partitionBy("cur_id", "month").orderBy("dt")
    previous = F.lag("close").over(by_day)
    steps = days.select("*", previous.alias("previous"), F.max("close").over(in_month).alias("peak"))
    first = F.min_by(F.coalesce("previous", "close"), "dt")
    return steps.groupBy("cur_id", "month").agg(
        F.count(F.lit(1)).alias("days"),
        (F.max_by("close", "dt") / first - 1).alias("month_return"),
        F.stddev_samp(F.col("close") / F.col("previous") - 1).alias("volatility"),
        F.max(1 - F.col("close") / F.col("peak")).alias("max_drawdown"))


def currency_monthly_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk figures per currency and month over the current quotes."""
    return monthly_risk(currency_current_view(spark, folder))


# DuckDB statement over ``coin_quote_lines`` that states what the job returns.
CURRENCY_MONTHLY_RISK_SQL = f"""
WITH q AS (SELECT cur_id, dt, date_trunc('month', dt)::DATE AS month, price_close::DOUBLE AS c
           FROM ({CURRENCY_CURRENT_VIEW_SQL}) WHERE price_close > 0),
s AS (SELECT *, lag(c) OVER (PARTITION BY cur_id ORDER BY dt) AS p,
             max(c) OVER (PARTITION BY cur_id, month ORDER BY dt) AS peak FROM q),
m AS (SELECT cur_id, month, count(*) AS days, arg_max(c, dt) AS last, arg_min(c, dt) AS first,
             stddev_samp(c / p - 1) AS volatility, max(1 - c / peak) AS max_drawdown
      FROM s GROUP BY 1, 2)
SELECT cur_id, month, days,
       last / coalesce(lag(last) OVER (PARTITION BY cur_id ORDER BY month), first) - 1 AS month_return,
       volatility, max_drawdown FROM m
"""
