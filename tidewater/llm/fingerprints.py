"""Document fingerprints that show where two texts differ.

A fingerprint is a Merkle tree written out. Paragraphs are cut into short
pieces, the leaves; the hash of a paragraph covers its pieces, that of a section
of ``SECTION_PARAGRAPHS`` paragraphs covers those, and the root covers the
sections. Equal roots mean equal texts. Where roots differ, unequal branches
lead to the edit, and the share of common leaves tells how alike two texts are.

Pieces end between words, some characters after they began. Two texts that differ
in one place therefore soon have the same pieces again.

The string is the root, then ``/`` before each section, ``.`` before each
paragraph and the first eight hexadecimal digits of each piece's hash. All
hashes above the pieces are made from whole ones.

Null texts read as empty. Rows are ordered by id, rows without id first, and
repeated ids by text; the row after the last is the first. All work is done by
DataFrame functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources import read_table

# At least 24 characters and the rest of a word; where that is long, 32.
PIECE = r"(?s).{24,48}?(?<=\s)|.{1,32}"
SECTION_PARAGRAPHS = 8
SLICE_ROWS = 2_000
SLICES_PER_PARTITION = 4


def leaves(text: Column) -> Column:
    """Digests of the pieces of each paragraph: an array per paragraph."""
    return F.transform(F.split(text, "\n", -1), lambda paragraph: F.transform(
        F.regexp_extract_all(paragraph, F.lit(PIECE), F.lit(0)), F.md5))


def _paragraphs(tree: Column) -> Column:
    return F.transform(tree, lambda pieces: F.md5(F.array_join(pieces, "")))


def _sections(paragraphs: Column) -> Column:
    """An array of consecutive paragraphs per section."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(paragraphs) - 1) / SECTION_PARAGRAPHS).cast("int")),
                       lambda i: F.slice(paragraphs, i * SECTION_PARAGRAPHS + 1, SECTION_PARAGRAPHS))


def _digests(sections: Column) -> Column:
    return F.transform(sections, lambda section: F.md5(F.array_join(section, "")))


def fingerprint(tree: Column) -> Column:
    """The written-out tree over the ``leaves`` of a text."""
    written = F.transform(tree, lambda pieces: F.concat(
        F.lit("."), F.array_join(F.transform(pieces, lambda piece: F.substring(piece, 1, 8)), "")))
    root = F.md5(F.array_join(_digests(_sections(_paragraphs(tree))), ""))
    return F.concat(root, F.array_join(F.transform(
        _sections(written), lambda section: F.concat(F.lit("/"), F.array_join(section, ""))), ""))


def changed_paragraphs(one: Column, other: Column) -> Column:
    """Numbers, from zero, of the paragraphs of one tree that the other doesn't have in the same place.

    Only sections with unequal hashes are looked into.
    """
    one, other = _sections(_paragraphs(one)), _sections(_paragraphs(other))
    pairs = F.arrays_zip(_digests(one).alias("a"), _digests(other).alias("b"), one.alias("one"), other.alias("other"))
    return F.flatten(F.transform(pairs, lambda pair, number: F.when(
        pair["a"].isNull() | pair["a"].eqNullSafe(pair["b"]), F.array().cast("array<int>")).otherwise(F.filter(
            F.transform(pair["one"], lambda paragraph, i: F.when(
                ~paragraph.eqNullSafe(F.get(pair["other"], i)), number * SECTION_PARAGRAPHS + i)),
            lambda i: i.isNotNull()))))


def likeness(one: Column, other: Column) -> Column:
    """The share of leaves that two trees have in common, from 0 to 1."""
    one, other = F.array_distinct(F.flatten(one)), F.array_distinct(F.flatten(other))
    total = F.size(one) + F.size(other)
    return F.when(total == 0, 1.0).otherwise(2 * F.size(F.array_intersect(one, other)) / total)


def _slice_of(key: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are at most ``key``, looked up in two steps."""
    width = max(1, int(len(cuts) ** 0.5))
    groups = [cuts[i:i + width] for i in range(0, len(cuts), width)]
    heads = F.from_json(F.lit(json.dumps([g[0] for g in groups])), "array<bigint>")
    table = F.from_json(F.lit(json.dumps(groups)), "array<array<bigint>>")
    group = F.size(F.filter(heads, lambda head: head <= key))
    return F.when(group == 0, 0).otherwise(
        (group - 1) * width + F.size(F.filter(F.element_at(table, F.greatest(group, F.lit(1))), lambda cut: cut <= key)))


def with_next_text(docs: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``(doc_id, text, next_text)`` in ascending order of id, the last followed by the first.

    Ids are cut into slices of about ``slice_rows`` rows, but not into more than a
    few per shuffle partition, so that their list stays short however many rows
    there are. Each slice also gets a copy of the row that follows it, so one
    shuffle of the texts is enough and no task sees more than its slices.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = min(docs.count() // slice_rows, SLICES_PER_PARTITION * partitions) + 1
    cuts = docs.select(F.percentile_approx("doc_id", [i / slices for i in range(1, slices)] or [0.5], 10 * slices + 100)
                       .alias("cuts")).first()["cuts"]
    at = _slice_of(F.col("doc_id"), sorted(set(cuts))) if cuts else F.lit(0)
    firsts = sorted((r["slice"], r["first"]) for r in docs.groupBy(at.alias("slice")).agg(
        F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id")).alias("first")).collect())
    before = {number: firsts[i - 1][0] for i, (number, _) in enumerate(firsts)}
    # The slice that a slice's first row also closes.
    closes = F.from_json(F.lit(json.dumps({str(n): [before[n], f["doc_id"]] for n, f in firsts})),
                         "map<string,array<bigint>>")
    own = F.element_at(closes, F.col("slice").cast("string"))
    placed = docs.withColumn("slice", at).withColumn("copy", F.explode(F.when(
        F.col("doc_id").eqNullSafe(own[1]), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    placed = placed.withColumn("slice", F.when(F.col("copy"), own[0]).otherwise(F.col("slice")))
    order = Window.partitionBy("slice").orderBy("copy", "doc_id", "text")
    return (placed.withColumn("next_text", F.lead("text").over(order)).filter("NOT copy")
            .select("doc_id", "text", "next_text"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, an edited version of it, and compare both and the next one.

    The edited text has its last half replaced by as much of the next document.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    texts = (with_next_text(read_table(spark, folder, "documents"))
             .withColumn("n_chars", F.char_length("text").cast("long"))
             .withColumn("edited", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                                            F.substring("next_text", F.lit(1), half))))
    trees = texts.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), leaves(F.col("text")).alias("own"),
                         leaves(F.col("edited")).alias("edited"), leaves(F.col("next_text")).alias("following"))
    return trees.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
                        fingerprint(F.col("edited")).alias("edited_fingerprint"),
                        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
                        likeness(F.col("own"), F.col("following")).alias("near_next"),
                        changed_paragraphs(F.col("own"), F.col("edited")).alias("changed_paragraphs"))
