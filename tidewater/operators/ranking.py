"""Ranking and latest-row selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_in_group(df: DataFrame, keys: list[str], order: list[Column],
                  name: str = "rank") -> DataFrame:
    """Adds ``rank()``: ties share a rank and leave a gap after them."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*keys).orderBy(*order)))


def top_labels(counts: DataFrame, key: str, label: str, count: str, k: int,
               tie_break: list[Column] | None = None, sep: str = ", ",
               name: str = "top_labels") -> DataFrame:
    """The ``k`` most frequent labels per ``key``, joined by ``sep`` in rank order.

    ``counts`` holds pre-aggregated counts, so each group holds at most one row
    per distinct label (or code) and the per-group window stays small whatever
    the size of the raw data. Order: count descending, then ``label``, then
    ``tie_break``.
    """
    order = [F.col(count).desc(), F.col(label).asc()] + list(tie_break or [])
    ranked = counts.withColumn("__pos", F.row_number().over(
        Window.partitionBy(key).orderBy(*order))).where(F.col("__pos") <= k)
    return (ranked.groupBy(key)
            .agg(F.array_join(F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("__pos"), F.col(label).alias("l")))),
                lambda x: x["l"]), sep).alias(name)))


def first_per_key(df: DataFrame, keys: list[str], order: list[str], newest: bool = False) -> DataFrame:
    """One row per ``keys``: the smallest by ``order`` (or the largest with ``newest``).

    NULLs are smallest. Instead of ranking the rows of a key, this takes the
    ``min``/``max`` of a struct led by the order columns. That is an aggregation,
    so Spark combines partial results before the shuffle and a key holding a third
    of the rows never has to be sorted in one task. Rows tied on ``order`` must be
    interchangeable (e.g. identical copies).
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    pick = F.max if newest else F.min
    best = df.groupBy(*keys).agg(pick(F.struct(*order, *rest)).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in order + rest]).select(*df.columns)
