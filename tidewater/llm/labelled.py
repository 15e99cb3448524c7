"""Labelled documents: which are held out, and a bounded sample to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def training_sample(docs: DataFrame, labels: DataFrame, target: str, rows: int) -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled documents that are not held out.

    The sample is spread evenly by a hash of the id, so it is the same on
    every run; labels other than 0 and 1 are ignored.
    """
    usable = (labels.filter(~held_out(F.col("doc_id")) & F.col(target).isin(0, 1))
              .select("doc_id", F.col(target).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    # At most `rows` pairs of numbers are broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id").select("doc_id", "text", "label")
