"""Aggregations: counts, medians of per-period counts, period averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import period_start


def count_per_period(df: DataFrame, key: str, period_cols: list[str],
                     name: str = "n") -> DataFrame:
    """Rows per (key, period); periods without rows are absent."""
    return df.groupBy(key, *period_cols).agg(F.count(F.lit(1)).alias(name))


def median_of_counts(counts: DataFrame, key: str, value: str = "n",
                     name: str = "median", exact: bool = True,
                     accuracy: int = 10000, n_name: str | None = None) -> DataFrame:
    """The lower median of ``value`` per ``key``: the ceil(n/2)-th smallest.

    ``exact`` uses ``percentile_disc(0.5)``, which keeps one entry per distinct
    value of the group (per-period counts have few). Otherwise
    ``percentile_approx`` with ``accuracy`` bounds memory for any group size; its
    rank error is at most n / accuracy.
    """
    if exact:
        med = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{value}`)")
    else:
        med = F.percentile_approx(value, 0.5, accuracy)
    aggs = [med.cast("bigint").alias(name)]
    if n_name:
        aggs.insert(0, F.count(F.lit(1)).alias(n_name))
    return counts.groupBy(key).agg(*aggs)


def period_average(df: DataFrame, keys: list[str], date: str, grain: str,
                   measures: list[str], prefix: str = "avg_") -> DataFrame:
    """Average of each measure per key and period (first day of the period).

    The sum is exact (decimal) and divided by the non-NULL count as double.
    """
    aggs = [(F.sum(m).cast("double") / F.count(m)).alias(prefix + m) for m in measures]
    return df.groupBy(*keys, period_start(F.col(date), grain).alias(grain)).agg(*aggs)
