"""Classifiers on made-up texts, with accuracy on documents they have not seen."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm import quality, toxicity
from tidewater.llm.labelled import held_out


def labelled(spark, documents, tables, column, texts):
    labels = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(texts)], f"doc_id long, {column} int")
    return tables(documents=documents([t for t, _ in texts]), labels=labels)


def accuracy(rows, texts):
    unseen = [r for r in rows if r["held_out"] and r["doc_id"] < len(texts)]
    assert unseen
    return sum(r["predicted"] == texts[r["doc_id"]][1] for r in unseen) / len(unseen)


def test_quality_tells_junk_from_prose(spark, documents, tables):
    rng = random.Random(1)
    prose = [" ".join("".join(rng.choice("aeioulnst") for _ in range(rng.randint(2, 9))) for _ in range(80)) + "."
             for _ in range(150)]
    junk = [" ".join(rng.choice(["BUY!!", "###", "$$$", "now"]) for _ in range(60)) for _ in range(150)]
    texts = [pair for a, b in zip(prose, junk) for pair in ((a, 1), (b, 0))] + [("", 0), (None, 0)]
    rows = quality.document_quality(spark, labelled(spark, documents, tables, "quality", texts)).collect()
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows)
    assert accuracy(rows, texts) > 0.97


def test_toxicity_finds_insults(spark, documents, tables):
    rng = random.Random(1)
    plain = [f"word{i}" for i in range(300)]
    texts = []
    for i in range(1200):  # the insults are invented words
        words = [rng.choice(plain) for _ in range(40)]
        if i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(["Grobnik!", "flurpface", "snarfle,"])
        texts.append((" ".join(words), int(i % 4 == 0)))
    rows = toxicity.document_toxicity(spark, labelled(spark, documents, tables, "toxic", texts + [("", 0)])).collect()
    assert accuracy(rows, texts) > 0.95


def test_no_labels_and_no_documents(spark, documents, tables):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    folder = tables(documents=documents(["a", None]), labels=labels)
    assert [r["score"] for r in quality.document_quality(spark, folder).collect()] == [0.5, 0.5]
    assert toxicity.document_toxicity(spark, folder).count() == 2


@pytest.mark.parametrize("job,column", [(quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_labels_of_held_out_documents_change_no_score(spark, documents, tmp_path, job, column):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["plain", "words", "here", "Grobnik!" if i % 3 == 0 else "and"], k=30)) for i in range(300)]
    texts += ["long " * 700_000 + "end", "", None]  # more than one slice of a batch
    # A label column of documents must not clash with the one that is learned.
    docs = documents(texts + texts[:1]).withColumn("label", F.lit("x")).withColumn(column, F.lit(7))
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias(column))
    scores = []
    for name, flipped in (("as_is", F.lit(False)), ("flipped", held_out(F.col("doc_id")))):
        folder = str(tmp_path / name)
        docs.write.parquet(f"{folder}/documents.parquet")
        labels.withColumn(column, F.when(flipped, 1 - F.col(column)).otherwise(F.col(column))).write.parquet(f"{folder}/labels.parquet")
        scores.append({r["doc_id"]: r["score"] for r in job(spark, folder).collect()})
    assert scores[0] == scores[1] and len(scores[0]) == len(texts) + 1
    assert scores[0][0] == scores[0][len(texts)]  # equal texts, equal scores


def test_no_documents_give_no_scores(spark, documents, tables):
    folder = tables(documents=documents([]), labels=spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int"))
    assert quality.document_quality(spark, folder).count() == toxicity.document_toxicity(spark, folder).count() == 0
