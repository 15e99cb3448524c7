"""Small relational helpers: renaming, SQL over named frames, audit columns, previews."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the columns of ``mapping`` (source name -> new name), renamed, in its order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Name each frame as a temporary view and run ``query`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def add_audit_columns(df: DataFrame, source: str | None = None, as_of: datetime | None = None,
                      source_col: str = "source", time_col: str = "load_dttm") -> DataFrame:
    """Add constant lineage columns: where rows came from and when they were loaded.

    Without ``as_of`` the load time is the query's start time (one value for
    every row of a run).
    """
    cols: dict[str, Column] = {}
    if source is not None:
        cols[source_col] = F.lit(source)
    cols[time_col] = F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()
    return df.withColumns(cols)


def preview(df: DataFrame, n: int = 20, order: list[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order`` they are the first by that order (top-k)."""
    if order:
        df = df.orderBy(*order)
    return df.limit(n)
