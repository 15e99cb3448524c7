"""Fingerprints, shards, leaks and the pipeline on small made-up tables."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tidewater.llm import decontamination, fingerprints, sharding
from tidewater.llm.flat_text import slices


def test_next_text_over_many_slices(documents):
    ids = random.Random(1).sample(range(-10**15, 10**15), 200)
    docs = documents([(i, f"t{i}") for i in ids] + [(None, "no id")])
    found = {r["text"]: r["next_text"] for r in fingerprints.with_next_text(docs, slice_rows=7).collect()}
    order = ["no id"] + [f"t{i}" for i in sorted(ids)]
    assert found == dict(zip(order, order[1:] + order[:1]))


def test_fingerprints_of_edited_texts(spark, documents, tables):
    texts = ["first line of text\nsecond line of the text\n" * 9, "é" * 101, "", None, "é" * 101]
    rows = {r["doc_id"]: r for r in fingerprints.document_fingerprints(
        spark, tables(documents=documents(texts))).collect()}
    full = [t or "" for t in texts]
    for i, text in enumerate(full):
        half = len(text) // 2
        edited = text[:len(text) - half] + full[(i + 1) % len(full)][:half]
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i]["near_next"] <= 1
    assert rows[1]["fingerprint"] == rows[4]["fingerprint"] != rows[0]["fingerprint"]
    assert rows[2]["near_next"] == 1.0 and rows[1]["near_edited"] > rows[1]["near_next"]


def tree_by_hand(text):
    """Hashes of pieces, paragraphs and sections, and the root."""
    def md5(value):
        return hashlib.md5(value.encode()).hexdigest()

    pieces = [[md5(p) for p in re.findall(fingerprints.PIECE, line)] for line in text.split("\n")]
    paragraphs = [md5("".join(p)) for p in pieces]
    sections = [paragraphs[i:i + 8] for i in range(0, len(paragraphs), 8)]
    return pieces, paragraphs, md5("".join(md5("".join(s)) for s in sections))


def test_fingerprint_equals_tree_by_hand(documents):
    rng = random.Random(4)
    texts = ["", "\n", "a" * 300, "text number 147464", "text number 157883", "word " * 50_000]
    texts += ["\n".join(" ".join(rng.choices(["some", "words,", "ä", "longerwords", "日本語"], k=rng.randrange(30)))
                        for _ in range(rng.randrange(1, 30))) for _ in range(30)]
    trees = documents(texts).select("doc_id", fingerprints.leaves(F.col("text")).alias("t"))
    other = trees.select((F.col("doc_id") + 1).alias("doc_id"), F.col("t").alias("o"))
    rows = trees.join(other, "doc_id", "left").select(
        "doc_id", fingerprints.fingerprint(F.col("t")).alias("f"), fingerprints.likeness(F.col("t"), F.col("o")).alias("near"),
        fingerprints.changed_paragraphs(F.col("t"), F.col("o")).alias("changed")).collect()
    assert len({r["f"] for r in rows}) == len(texts)
    for row in rows:
        pieces, paragraphs, root = tree_by_hand(texts[row["doc_id"]])
        assert row["f"].startswith(root) and row["f"].count(".") == len(paragraphs)
        if row["doc_id"]:
            before, earlier, _ = tree_by_hand(texts[row["doc_id"] - 1])
            one, two = ({p for line in tree for p in line} for tree in (pieces, before))
            assert row["near"] == (2 * len(one & two) / (len(one) + len(two)) if one or two else 1.0)
            assert row["changed"] == [i for i, p in enumerate(paragraphs) if p != (earlier + [None] * len(paragraphs))[i]]


def test_texts_agree_again_after_an_inserted_character(documents):
    text = " ".join(random.Random(6).choices(["some", "plain", "words", "of", "different", "length"], k=400))
    one, two = (fingerprints.leaves(F.lit(t)) for t in (text, "x" + text))
    assert documents(["x"]).select(fingerprints.likeness(one, two)).first()[0] > 0.9


def test_no_documents_have_no_fingerprints(documents, tables, spark):
    assert fingerprints.document_fingerprints(spark, tables(documents=documents([]))).count() == 0


def test_shards_are_even_and_stay_put():
    names = [f"s{i}" for i in range(40)]
    full, fewer = sharding.lookup_table(names, 4_099), sharding.lookup_table(names[:-1], 4_099)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    moved = sum(a != b for a, b in zip(full, fewer) if a != 39)
    assert moved < 0.1 * 4_099


def test_every_row_is_placed(spark, documents, tables):
    rows = sharding.document_shards(spark, tables(documents=documents([(1, "a"), (1, "b"), (None, "c"), (2, None)]))).collect()
    assert len(rows) == 4 and len({r["shard"] for r in rows if r["doc_id"] == 1}) == 1


def edits_by_table(item, text):
    """Fewest edits from ``item`` to a stretch of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j - 1] + (word != other), above[j] + 1, row[-1] + 1))
    return min(row)


def test_least_edits_equals_the_full_table():
    rng = random.Random(5)
    for _ in range(300):
        item = [rng.randint(1, 4) for _ in range(rng.randint(1, 12))]
        text = [rng.randint(0, 4) for _ in range(rng.randint(0, 20))]
        assert decontamination.least_edits(item, text) == edits_by_table(item, text)


def test_every_leak_at_the_limit_is_found():
    rng = random.Random(8)
    items = [[f"w{rng.randrange(3000)}" for _ in range(size)] for size in range(1, 31) for _ in range(20)]
    texts = []
    for item in items:
        edited = item.copy()
        for at in sorted(rng.sample(range(len(item)), len(item) // 5), reverse=True):
            edited[at:at + 1] = rng.choice([[], ["changed"], [edited[at], "added"]])
        texts.append(" ".join(["before"] * rng.randint(0, 3) + edited + ["after"] * rng.randint(0, 3)))
    index = decontamination.ItemIndex(list(range(len(items))), pa.array([" ".join(item) for item in items]))
    found = [{leak["item_id"]: leak["edits"] for leak in leaks}
             for piece in slices(pa.array(texts)) for leaks in index.find(piece)]
    expected = [{i: edits for i, item in enumerate(items) if set(item) & set(text.split())
                 and (edits := edits_by_table(item, text.split())) <= len(item) // 5} for text in texts]
    assert found == expected and all(i in leaks for i, leaks in enumerate(found))


def test_leaks_are_found_with_edits(spark, documents):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(900)]
    items = [[rng.choice(words) for _ in range(rng.randint(12, 50))] for _ in range(60)]
    texts = []
    for item in items:
        edited = item.copy()
        for at in rng.sample(range(len(item)), len(item) // 5):
            edited[at] = "changed"
        texts.append(" ".join([rng.choice(words) for _ in range(50)] + edited + ["end"]))
    table = spark.createDataFrame([(i, " ".join(item).title()) for i, item in enumerate(items)]
                                  + [(100, None), (101, ""), (102, "hello, you")], "item_id long, text string")
    docs = documents(texts + ["say hello you there", None, "", " ".join(rng.choice(words) for _ in range(3000))])
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, table).collect()}
    assert len({(i, i) for i in range(60)} & found) >= 0.95 * 60
    assert found - {(i, i) for i in range(60)} == {(60, 102)}
    clean = decontamination.without_leaks(docs.withColumn("leak", F.lit(1)), table)
    assert {61, 62, 63} <= {r["doc_id"] for r in clean.collect()} and "leak" in clean.columns


def test_leaks_with_missing_ids_in_rounds_and_without_items(spark, documents):
    items = spark.createDataFrame([(None, "seven plain words stand here for nothing"), (None, None), (4, "another short item of words"),
                                   (4, "another short item of words")], "item_id long, text string")
    docs = documents(["x seven plain words stand here for nothing y", "another short item of words", "clean " * 300_000, None])
    for at_once in (100, 1):
        found = [(r["doc_id"], r["item_id"], r["edits"]) for r in decontamination.find_leaks(docs, items, at_once).collect()]
        assert sorted(found, key=str) == [(0, None, 0), (1, 4, 0), (1, 4, 0)]
        assert [r["doc_id"] for r in decontamination.without_leaks(docs, items, at_once).orderBy("doc_id").collect()] == [2, 3]
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
