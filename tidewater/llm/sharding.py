"""Spread documents over shards so that few move when shards come or go.

A lookup table of prime size is filled in turns: each shard has its own order
of preference over the slots, a permutation drawn from its name, and claims its
next free slot when its turn comes. All shards end up with the same number of
slots give or take one, and without a shard nearly all other slots stay put. A
document's slot is a hash of its id, so placing it is one lookup.

Rows without id are placed by their text. Repeated ids share a shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources import read_table

TABLE_SIZE = 65_537  # a prime, far above the number of shards
SHARDS = 256


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard (its place in ``shards``) that owns each slot; ``size`` must be prime."""
    if not 0 < len(shards) <= size:
        raise ValueError("there must be at least one shard and no more shards than slots")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    following = [int.from_bytes(d[:8], "big") % size for d in digests]
    skips = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while owner[following[shard]] >= 0:
            following[shard] = (following[shard] + skips[shard]) % size
        owner[following[shard]] = shard
    return owner


def slot_of(*keys: Column, size: int = TABLE_SIZE) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int")


def place(rows: DataFrame, slot: Column, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``, which replace any of that name."""
    table = rows.sparkSession.createDataFrame(
        [(i, shards[owner]) for i, owner in enumerate(lookup_table(shards, size))], "slot int, shard string")
    # The table has `size` rows whatever the number of documents.
    return rows.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot")


def document_shards(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, slot, shard)`` for every document."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")).alias("instead"))
    names = [f"shard-{i:05d}" for i in range(shards)]
    return place(docs, slot_of(F.col("doc_id"), F.col("instead")), names).select("doc_id", "slot", "shard")
