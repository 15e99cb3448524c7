"""Near-duplicate documents by SimHash, searched with vantage-point trees.

Each text gets a 64-bit fingerprint that changes little when the text does.
Fingerprints within a few bits are linked, and linked documents form groups.

The search is exact. Two fingerprints within ``b`` bits agree on at least one
of ``b + 1`` blocks of bits, so each fingerprint joins one shard per block, for
its value there. A shard is searched in a task of its own with a vantage-point
tree: a vantage point splits it by Hamming distance, inside a radius or outside.
By the triangle inequality close fingerprints part at a radius only near it, so
those in that band go to both sides. The search returns one link per member of
a group rather than all pairs.

A null or empty text has fingerprint zero and links like any other. A row
without id gets the group of its fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.flat_text import slices
from tidewater.llm.stored import stored
from tidewater.session import cut_lineage
from tidewater.sources import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARD_ROWS = 20_000
COMPARE_AT_ONCE = 1_024
HASH_SEED = 42


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of one text, as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.flatnonzero(np.frombuffer(line + b" ", dtype=np.uint8) == 32)
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in spans), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[first:first + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text as a long."""

    @F.arrow_udf("long")
    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(piece.data[a:b].tobytes(), shingle_words)
                         for piece in slices(texts)
                         for a, b in zip(piece.bounds[:-1], piece.bounds[1:])], pa.int64())

    return hash_batch(text)


def distance(prints: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints ^ other)


def vantage_split(prints: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that part ``prints`` with few near the radius.

    None if no split leaves both sides clearly smaller.
    """
    best, chosen = 0.9 * len(prints), None
    for vantage in prints[:: max(1, len(prints) // 12)]:
        within = np.cumsum(np.bincount(distance(prints, vantage), minlength=65 + reach))
        inside = np.append(within[reach:65], [within[-1]] * reach)[:65]  # band included
        larger = np.maximum(inside, len(prints) - within[:65])
        cost = larger + 0.5 * (inside - within[:65])
        radius = int(np.argmin(cost))
        if larger[radius] < 0.9 * len(prints) and cost[radius] < best:
            best, chosen = cost[radius], (vantage, radius)
    return chosen


def _link_block(left: np.ndarray, right: np.ndarray, label: np.ndarray, at_left: np.ndarray,
                at_right: np.ndarray, reach: int) -> None:
    """Join the groups of close members of two blocks; ``label`` maps members to group heads."""
    rows, columns = np.nonzero(distance(left[:, None], right[None, :]) <= reach)
    ends = np.stack([at_left[rows], at_right[columns]])
    while True:
        heads = label[ends]
        apart = heads[0] != heads[1]
        if not apart.any():
            return
        ends, heads = ends[:, apart], heads[:, apart]
        np.minimum.at(label, heads.max(axis=0), heads.min(axis=0))
        while (label != label[label]).any():
            label[:] = label[label]


def link_close(prints: np.ndarray, reach: int) -> np.ndarray:
    """For each of the ascending distinct ``prints``, the first member of its group."""
    label = np.arange(len(prints))
    work = [label.copy()]
    while work:
        at = work.pop()
        some = prints[at]
        split = vantage_split(some, reach) if len(at) > COMPARE_AT_ONCE else None
        if split:
            far = distance(some, split[0])
            work += [at[far <= split[1] + reach], at[far > split[1]]]
            continue
        # Small, or so dense that no radius parts it: compare block by block.
        blocks = range(0, len(at), COMPARE_AT_ONCE)
        for i in blocks:
            for j in blocks[i // COMPARE_AT_ONCE:]:
                a, b = at[i:i + COMPARE_AT_ONCE], at[j:j + COMPARE_AT_ONCE]
                _link_block(prints[a], prints[b], label, a, b, reach)
    return label


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links ``(node, to)`` that join all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct longs in the column ``fingerprint``. Blocks are
    compared on as many bits as shards of about ``shard_rows`` rows need.
    """
    width = 64 // (max_bits + 1)
    bits = min(width, max(0, (prints.count() // shard_rows).bit_length()))
    value = f"(shiftrightunsigned(fingerprint, block * {width}) & {(1 << bits) - 1})"
    shards = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(max_bits))).alias("block"))

    def search(shard: pa.Table) -> pa.Table:
        some = np.sort(shard["fingerprint"].to_numpy())
        head = some[link_close(some.view(np.uint64), max_bits)]
        linked = head != some
        return pa.table({"node": some[linked], "to": head[linked]})

    return (shards.select("fingerprint", F.expr(f"block * {1 << bits} + {value}").alias("shard"))
            .groupBy("shard").applyInArrow(search, "node long, to long"))


def _with_component(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Rows of distinct fingerprints with the ``component`` that their links lead to."""
    groups = connected_components(close_links(distinct.select("fingerprint"), max_bits))
    return (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .withColumn("component", F.coalesce("component", "fingerprint")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs``.

    The component is the smallest id that links lead to, its own included.
    """
    prints = cut_lineage(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = _with_component(distinct, max_bits)
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(grouped.select("fingerprint", "component"), "fingerprint")
            .join(least, "component").select("doc_id", "fingerprint", "component_id"))


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: exactly one row of each group.

    It is the one with the smallest id. Rows without id come last, and texts
    under one id are ordered by their hash.
    """
    # Stored, so that the numbers that tell equal rows apart stay the same.
    numbered = stored(docs.select(
        F.struct("*").alias("row"), simhash(F.col("text"), shingle_words).alias("fingerprint"),
        F.monotonically_increasing_id().alias("number"),
        F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", F.xxhash64("text").alias("stamp")).alias("place")),
        "numbered-documents")
    distinct = cut_lineage(numbered.groupBy("fingerprint").agg(F.min(F.struct("place", "number")).alias("first")))
    kept = _with_component(distinct, max_bits).groupBy("component").agg(F.min("first").alias("first"))
    return numbered.join(kept.select("first.number"), "number", "left_semi").select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints in hexadecimal."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
