"""Catalog tables laid out for co-located joins and pruned scans."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_clustered(df: DataFrame, table: str, path: str, bucket_by: list[str] | None = None,
                    buckets: int = 64, sort_by: list[str] | None = None,
                    partition_by: list[str] | None = None) -> str:
    """Save ``df`` as a Parquet catalog table hashed into buckets, sorted and partitioned.

    Tables bucketed the same way on a join key are joined without a shuffle;
    partitions by a date column are pruned by date filters. Fails if the
    table exists.
    """
    writer = df.write.format("parquet").mode("errorifexists").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(buckets, *bucket_by)
        if sort_by:
            writer = writer.sortBy(*sort_by)
    writer.saveAsTable(table)
    return table
