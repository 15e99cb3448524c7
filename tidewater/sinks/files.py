"""File writers. None of them overwrites: an existing output is an error."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet under ``path``; fails if ``path`` exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def sink_single_file(df: DataFrame, path: str, sort_by: list[Column | str] | None = None) -> str:
    """Write a small report as exactly one Parquet file, rows in ``sort_by`` order.

    Meant for aggregated reports (one row per group); everything funnels into
    one task, so never use it for raw-sized data.
    """
    if sort_by:
        df = df.orderBy(*sort_by)
    return sink_parquet(df.coalesce(1), path)


def snapshot_folder(root: str, as_of: datetime) -> str:
    """``root/snapshot=yyyyMMddTHHmmss``: sortable and free of glob-breaking colons."""
    return f"{root.rstrip('/')}/snapshot={as_of.strftime('%Y%m%dT%H%M%S')}"


def sink_snapshot(df: DataFrame, root: str, as_of: datetime) -> str:
    """Write one run of a report to its own timestamped folder under ``root``."""
    return sink_parquet(df, snapshot_folder(root, as_of))


def sink_text(df: DataFrame, text: Column | str, path: str) -> str:
    """Write one text value per row (values may span several lines)."""
    df.select(text).write.mode("errorifexists").text(path)
    return path
