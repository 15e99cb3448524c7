"""Rule counts against plain Python, and what the forest catches; all texts are made up for the test."""

import random
import re
from collections import Counter

from tests.llm.test_models import labelled
from tidewater.llm import rule_outliers

COLUMNS = ["doc_id", *rule_outliers.COUNTS, "base_failed", "kept"]


def brute_force(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        repeated += line in seen and bool(re.search("[^\x20\x09-\x0d]", line))
        seen.add(line)
    counts = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), repeated, len(covered))
    return counts, len(words) < 10 or 100 * len(covered) > 20 * len(words)


def made_up_texts():
    rng = random.Random(2)
    texts = [None, "", " \n \n", "a b c d e a b c d e", "x y\n\nx y\r\nx y\r\nx y", "ä😀 " * 30, "|" * 50, "one\x0btwo\x0cthree",
             "long " * 600_000 + "end"]
    return texts + [rng.choice([" ", "\n"]).join(rng.choices(["a", "b", "c|", "dé", "$5", ""], k=rng.randrange(80)))
                    for _ in range(200)]


def test_counts_match_brute_force_without_labels(spark, documents, tables):
    texts = made_up_texts()
    folder = tables(documents=documents(texts), labels=spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    got = rule_outliers.document_rules(spark, folder)
    assert got.columns == COLUMNS
    for row in got.collect():
        counts, failed = brute_force(texts[row["doc_id"]])
        assert (tuple(row)[1:6], row["base_failed"], row["kept"]) == (counts, failed, not failed), row["doc_id"]


def test_forest_rejects_odd_texts_and_keeps_good_ones(spark, documents, tables):
    rng = random.Random(4)
    words = ["".join(rng.choice("aeioulnst") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    good = [". ".join(" ".join(rng.choices(words, k=12)).capitalize() for _ in range(rng.randint(3, 30))) for _ in range(600)]
    odd = [" ".join(w.upper() + rng.choice(["!!", "$$", "##"]) for w in rng.choices(words, k=60)) for _ in range(100)]
    texts = [(t, 1) for t in good] + [(t, 0) for t in odd]
    rng.shuffle(texts)
    rows = rule_outliers.document_rules(spark, labelled(spark, documents, tables, "quality", texts)).collect()
    kept = {label: [r["kept"] for r in rows if texts[r["doc_id"]][1] == label] for label in (0, 1)}
    assert sum(kept[1]) / len(kept[1]) > 0.97 and sum(kept[0]) / len(kept[0]) < 0.1


def test_no_documents(spark, documents, tables):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert rule_outliers.document_rules(spark, tables(documents=documents([]), labels=labels)).count() == 0
