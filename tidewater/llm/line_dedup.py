"""Remove runs of lines that occurred earlier in the corpus.

A run repeats if at least ``min_lines`` consecutive lines occur earlier: in a
document with a smaller id, or further up in the same one. A single line of
``LONG_LINE_WORDS`` words is a passage and repeats by itself; shorter ones may
recur by chance. Blank lines, which hold white space at most, do not count towards a run and
always stay.

1. Winnowing: of every window of ``min_lines`` lines, the least line hash is
   its fingerprint. Any repeated run shares one with its first occurrence. A
   long line is also a window of its own.
2. Positions join on the fingerprints found more than once.
3. A match extends to each neighbouring window that also occurred earlier, and
   the lines of all of them go. The first occurrence stays.

The earliest occurrence of a window is an aggregate, so a line that opens a
third of all documents makes no pairs. Everything runs as DataFrame functions.

Null and empty texts stay as they are, and so does a row without id. Rows
repeated with id and text are one document; texts under one id are told apart
by their hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.stored import stored
from tidewater.sources import read_table

MIN_LINES = 2
LONG_LINE_WORDS = 20


def _windows(docs: DataFrame, min_lines: int) -> DataFrame:
    """``(doc_id, stamp, first, last, fingerprint, content)`` of every window of lines."""
    lines = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("stamp"), F.expr(rf"""
            filter(transform(split(text, '\n', -1), (line, i) -> IF(NOT line RLIKE r'\S', NULL,
                   struct(i AS at, xxhash64(line) AS hash,
                          line RLIKE r'^\s*+(?:\S++\s++){{{LONG_LINE_WORDS - 1}}}\S' AS long))),
                   line -> line IS NOT NULL)""").alias("lines"))
    windows = F.expr(f"""
        concat(filter(transform(lines, (line, i) -> slice(lines, i + 1, {min_lines})), w -> size(w) = {min_lines}),
               transform(filter(lines, line -> line.long), line -> array(line)))""")
    # A long line has a fingerprint apart from those of the windows around it, which would always match it.
    return (lines.select("doc_id", "stamp", F.explode(windows).alias("w"))
            .select("doc_id", "stamp", F.expr("w[0].at").alias("first"), F.expr("element_at(w, -1).at").alias("last"),
                    F.expr("IF(size(w) = 1, xxhash64(w.hash), array_min(w.hash))").alias("fingerprint"),
                    F.xxhash64("w.hash").alias("content")))


def repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """``(doc_id, stamp, repeated)``: numbers of the lines that go, from zero, per document."""
    windows = _windows(docs, min_lines)
    # Stored, so that the joins are plain ones that Spark can split where a line is frequent.
    shared = stored(windows.groupBy("fingerprint").count().filter("count > 1").select("fingerprint"),
                    "repeated-fingerprints")
    matched = stored(windows.join(shared, "fingerprint").drop("fingerprint"), "shared-lines")
    place = "struct(doc_id, stamp, first)"
    earliest = stored(matched.groupBy("content").agg(F.expr(f"min({place})").alias("origin"),
                                                     F.expr(f"max({place})").alias("latest"))
                      .filter("latest > origin").drop("latest"), "first-lines")
    later = matched.join(earliest, "content").filter(f"{place} > origin")
    return (later.select("doc_id", "stamp", F.explode(F.sequence("first", "last")).alias("line"))
            .groupBy("doc_id", "stamp").agg(F.collect_set("line").alias("repeated")))


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """``(row, text, n_lines, n_removed)``: each input row whole, and its text without repeated runs.

    Blank lines between removed lines remain.
    """
    # The input row travels as one struct, so none of its names can clash.
    packed = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("stamp"))
    split = (packed.join(repeated_lines(docs, min_lines), ["doc_id", "stamp"], "left")
             .select("row", "repeated", F.expr("split(row.text, '\\n', -1)").alias("lines")))
    kept = F.expr("""array_join(transform(array_except(sequence(0, size(lines) - 1), repeated),
                                          i -> element_at(lines, i + 1)), '\\n')""")
    return split.select("row", F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(kept).alias("text"),
                        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
                        F.coalesce(F.size("repeated"), F.lit(0)).alias("n_removed"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of lines that occurred earlier."""
    return (remove_repeated_lines(read_table(spark, folder, "documents"))
            .select("row.doc_id", "n_lines", "n_removed", "text"))
