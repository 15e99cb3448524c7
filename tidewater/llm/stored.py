"""Intermediate results in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table of its own in the shared folder and read it back.

    Later steps then start from files that outlive any executor, instead of
    from the steps before.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
