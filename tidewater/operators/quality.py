"""Data-quality checks: declared-constraint reports and required-column guards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_constraints(df: DataFrame, key: list[str], not_null: list[str],
                      max_lengths: dict[str, int], key_name: str = "pk") -> DataFrame:
    """Count rows violating a primary key, NOT NULL columns and length limits.

    Returns one row per constraint, zero counts included:
    ``constraint_name, violating_rows``. Key duplicates are counted with one
    grouped aggregation (partial aggregation first, so a hot key costs nothing
    extra); the other checks are one pass of conditional counts.
    """
    spark = df.sparkSession
    dup = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
           .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violating_rows"))
           .select(F.lit(key_name).alias("constraint_name"), "violating_rows"))
    checks = [(f"not_null_{c}", F.col(c).isNull()) for c in not_null]
    checks += [(f"max_length_{c}", F.length(c) > n) for c, n in max_lengths.items()]
    if not checks:
        return dup
    counts = df.agg(*[F.count_if(cond).cast("bigint").alias(name) for name, cond in checks])
    stacked = counts.unpivot([], [name for name, _ in checks], "constraint_name", "violating_rows")
    return dup.unionByName(stacked)


def require_columns(df: DataFrame, names: list[str], output: T.StructType | str,
                    build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``build(df)`` when ``df`` has every column in ``names``, else an empty frame.

    Batches with an inferred schema may lack a field altogether; such a batch
    yields no rows instead of failing the job.
    """
    if all(n in df.columns for n in names):
        return build(df)
    return df.sparkSession.createDataFrame([], output)
