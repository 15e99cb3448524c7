"""How the vocabulary of each source differs from its language's and from other sources'.

Terms are lower-cased runs of ASCII letters and non-ASCII characters. Texts repeat
them, so each slice of documents first counts its terms in numpy. Spark then brings the
counts together by language and term, adds them up, and leaves out terms in fewer than
three documents of the language.

A term's share ``p`` is smoothed by one occurrence and kept as an integer of
parts in a billion, so that all figures are exact. Two shares differ by
``(p - q) * (p - q) / q``, rounded down.

A null text, language or source reads as an empty one. Every row is a document of
its own, also where ids repeat or are missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.flat_text import LOWER_CASE, FlatText, join_pieces, mix, slices
from tidewater.llm.stored import stored
from tidewater.sources import read_table

SLICE_BYTES = 8 << 20
MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Shares that one task compares at a time.
BLOCK_CELLS = 100_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Bytes between terms: all of ASCII except letters.
TERM_BREAKS = np.array([b < 128 and chr(b) not in UPPER + LOWER for b in range(256)])
TERM_COUNTS = "lang_group long, group long, term string, uses long, docs long"


def _count_slice(texts: FlatText, lang_group: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
    """Count the distinct terms of each group: their uses, and the documents that have them."""
    words = FlatText(LOWER_CASE[texts.data], texts.bounds).words(TERM_BREAKS)
    owner = words.owners()
    keys = mix(words.hashes() ^ mix(group.astype(np.uint64))[owner])
    order = np.argsort(keys, kind="stable")  # keeps documents in order
    keys, docs = keys[order], owner[order]
    new = np.diff(keys, prepend=~keys[:1]) != 0
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(keys))[:len(starts)]
    other_doc = np.cumsum(new | (np.diff(docs, prepend=-1) != 0))
    chosen = order[starts]
    spans = np.stack([words.starts[chosen], words.ends[chosen]], axis=1).ravel()
    data, bounds = join_pieces(np.arange(len(chosen)) * 2, words.data, spans)
    terms = pa.LargeStringArray.from_buffers(len(chosen), pa.py_buffer(bounds), pa.py_buffer(data))
    return pa.RecordBatch.from_pydict({
        "lang_group": lang_group[docs[starts]], "group": group[docs[starts]], "term": terms.cast(pa.string()),
        "uses": ends - starts, "docs": other_doc[ends - 1] - other_doc[starts] + 1})


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang_group, group = batch["lang_group"].to_numpy(), batch["group"].to_numpy()
        for texts in slices(batch["text"], SLICE_BYTES):
            yield _count_slice(texts, lang_group[:len(texts)], group[:len(texts)])
            lang_group, group = lang_group[len(texts):], group[len(texts):]


def numbered_sources(docs: DataFrame) -> DataFrame:
    """``(lang, source, group, lang_group)``: a number per source of a language, and one per language."""
    pairs = stored(docs.select("lang", "source").distinct().withColumn("group", F.monotonically_increasing_id()), "sources")
    langs = pairs.groupBy("lang").agg(F.min("group").alias("lang_group"))
    return stored(pairs.join(langs, "lang").select("lang", "source", "group", "lang_group"), "numbered_sources")


def common_terms(docs: DataFrame) -> DataFrame:
    """Uses of each term by ``group``, for terms in at least ``MIN_DOCUMENTS`` documents of the language.

    ``term_id`` numbers the terms of all languages, ``lang_uses`` counts a term in its
    whole language, and ``first`` marks one row of each term.
    """
    counts = (docs.select("lang_group", "group", "text").mapInArrow(_count_terms, TERM_COUNTS)
              .repartition("lang_group", "term")  # so that sums by group and by language need no other shuffle
              .groupBy("lang_group", "group", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
              .withColumn("row", F.monotonically_increasing_id()))
    everywhere = Window.partitionBy("lang_group", "term")
    return (counts.withColumns({"lang_docs": F.sum("docs").over(everywhere), "lang_uses": F.sum("uses").over(everywhere),
                                "term_id": F.min("row").over(everywhere)})
            .where(F.col("lang_docs") >= MIN_DOCUMENTS)
            .select("lang_group", "group", "term", "term_id", "uses", "lang_uses", (F.col("row") == F.col("term_id")).alias("first")))


def share(uses: Column, total: Column, vocabulary: Column) -> Column:
    """Parts in a billion of a term, smoothed by one use, and one more."""
    wide = "decimal(20,0)"
    parts = (uses + 1).cast(wide) * F.lit(1_000_000_000).cast("decimal(10,0)")
    return 1 + F.call_function("div", parts, F.greatest(total + vocabulary, F.lit(1)).cast(wide))


def _compare_sources(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Differences of all sources of a language, summed over one block of its terms."""
    sources = sources.sort_by("group")
    names = sources["source"].combine_chunks()
    ids, column = np.unique(terms["term_id"].to_numpy(), return_inverse=True)
    shares = np.repeat(sources["unused_p"].to_numpy()[:, None], len(ids), axis=1)
    shares[np.searchsorted(sources["group"].to_numpy(), terms["group"].to_numpy()), column] = terms["p"].to_numpy()
    pairs = []
    for i in range(len(names)):
        value = ((shares[i] - shares) ** 2 // shares).sum(axis=1)
        pairs.append(pa.table({"lang": sources["lang"], "source": pa.array([names[i].as_py()] * len(names), pa.string()),
                               "item": names, "value": value}).filter(pa.array(np.arange(len(names)) != i)))
    return pa.concat_tables(pairs)


def divergence(docs: DataFrame) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for documents with text, lang and source.

    Part ``pair`` ranks the other sources of the language by how far the source's
    shares lie from theirs; part ``term`` the terms that the source uses more than
    its language does, up to ``TOP_TERMS``.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    sources = numbered_sources(docs)
    uses = stored(common_terms(docs.join(sources, ["lang", "source"])), "term_uses")

    totals = uses.groupBy("group").agg(F.sum("uses").alias("total"), F.count_if("first").alias("new_terms"))
    groups = sources.join(totals, "group", "left").fillna(0, ["total", "new_terms"])
    langs = groups.groupBy("lang_group").agg(F.sum("total").alias("lang_total"), F.sum("new_terms").alias("vocabulary"),
                                             F.count("*").alias("sources"))
    groups = stored(groups.join(langs, "lang_group").withColumn(
        "unused_p", share(F.lit(0), F.col("total"), F.col("vocabulary"))), "source_totals")
    shares = uses.join(groups.drop("lang_group"), "group").withColumn(
        "p", share(F.col("uses"), F.col("total"), F.col("vocabulary")))

    cells = groups.select(F.max(F.col("vocabulary") * F.col("sources"))).first()[0] or 0
    blocks = 1 + cells // BLOCK_CELLS
    block = F.pmod(F.xxhash64("term_id"), F.lit(blocks).cast("long")).alias("block")
    everywhere = groups.select("lang_group", "group", "lang", "source", "unused_p",
                               F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    pairs = (shares.select("lang_group", "group", "term_id", "p", block).groupBy("lang_group", "block")
             .cogroup(everywhere.groupBy("lang_group", "block"))
             .applyInArrow(_compare_sources, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    usual = shares.withColumn("q", share(F.col("lang_uses"), F.col("lang_total"), F.col("vocabulary")))
    apart = F.col("p") - F.col("q")
    more = usual.where("p > q").select(
        "lang", "source", F.col("term").alias("item"), F.call_function("div", apart * apart, F.col("q")).alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", place).select(columns)
            .unionByName(more.withColumn("part", F.lit("term")).withColumn("rank", place)
                         .where(F.col("rank") <= TOP_TERMS).select(columns)))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Audit how the sources of each language differ in their words."""
    return divergence(read_table(spark, folder, "documents"))
