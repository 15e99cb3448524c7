"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns documents with the same columns; the last one returns
token ids. Between stages documents are written to the shared work folder, so a
failed stage starts from its predecessor's files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontamination, line_dedup, quality, sentence_pieces, simhash
from tidewater.llm.stored import stored
from tidewater.sources import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = quality.quality_model(spark, sf_dir)
    return docs.filter(quality.quality_score(F.col("text"), model) >= quality.REJECT_BELOW)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that occurred in an earlier document."""
    cut = line_dedup.remove_repeated_lines(docs)
    return cut.select(F.col("row").withField("text", F.col("text"))
                      .withField("n_chars", F.char_length("text").cast("long")).alias("row")).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, source, lang, ids, text)``: token ids and the text they decode to."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)
    encoded = docs.select("doc_id", "source", "lang", sentence_pieces.encode(F.col("text"), model_path).alias("ids"))
    return encoded.withColumn("text", sentence_pieces.decode(F.col("ids"), model_path))


STAGES = [
    ("quality", keep_good_quality),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
