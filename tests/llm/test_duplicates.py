"""Duplicate search against brute force on made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import components, line_dedup, simhash, substring_dedup


def overlapping_texts(seed=1, count=60):
    """Made-up texts that share passages, repeat themselves and hold runs of one word."""
    rng = random.Random(seed)
    passages = [[rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(rng.randint(5, 70))] for _ in range(12)]
    texts = [" ".join(w for _ in range(rng.randint(1, 4)) for w in rng.choice(passages)) for _ in range(count)]
    return [*texts, "the " * 200, "a b c " * 60, None, "", " \n ", texts[0]]


def kept_words(texts, length):
    seen, out = set(), []
    for text in texts:
        words = (text or "").split()
        covered = set()
        for at in range(len(words) - length + 1):
            window = tuple(words[at:at + length])
            if window in seen:
                covered.update(range(at, at + length))
            seen.add(window)
        out.append(" ".join(w for i, w in enumerate(words) if i not in covered))
    return out


@pytest.mark.parametrize("length", [20, 7])
def test_repeats_equal_brute_force(documents, length):
    texts = overlapping_texts()
    rows = substring_dedup.remove_repeats(documents(texts), length).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == kept_words(texts, length)
    assert all(r["n_words"] - r["n_removed"] == len(r["kept"].split()) for r in rows)


def test_repeated_rows_and_rows_without_id_keep_their_words(documents):
    text = " ".join(map(str, range(30)))
    rows = substring_dedup.remove_repeats(documents([(1, text), (1, text), (None, text), (2, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert substring_dedup.remove_repeats(documents([])).count() == 0


def test_runs_do_not_grow_with_repeated_rows(documents):
    passage = " ".join(map(str, range(60)))

    def runs(copies):
        rows = substring_dedup.repeated_runs(documents([(1, f"{passage} a"), *[(2, f"b {passage}")] * copies])).collect()
        return [(r["doc_id"], sorted(r["runs"])) for r in rows]

    assert runs(5) == runs(1) != []


def lines_left(texts, length):
    seen, out = set(), []
    for text in texts:
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for at in range(len(filled) - length + 1):
            window = tuple(lines[i] for i in filled[at:at + length])
            if window in seen:
                gone.update(range(filled[at], filled[at + length - 1] + 1))
            seen.add(window)
        out.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return out


@pytest.mark.parametrize("length", [2, 4])
def test_lines_equal_brute_force(documents, length):
    rng = random.Random(4)
    texts = ["\n".join(rng.choice(["a", "b", "c", "", "d d"]) for _ in range(rng.randint(0, 12))) for _ in range(50)]
    docs = documents(texts).withColumn("lines", F.lit(1)).withColumn("stamp", F.lit("x"))
    rows = line_dedup.remove_repeated_lines(docs, length).orderBy("row.doc_id").collect()
    assert [r["text"] for r in rows] == lines_left(texts, length)
    assert rows[0]["row"]["stamp"] == "x"


def test_lines_of_null_text_and_missing_id_stay(documents):
    rows = line_dedup.remove_repeated_lines(documents([(1, "a\nb"), (None, "a\nb"), (2, None), (3, "a\nb")])).collect()
    assert {(r["row"]["doc_id"], r["text"]) for r in rows} == {(1, "a\nb"), (None, "a\nb"), (2, None), (3, "")}


def test_blank_lines_with_carriage_returns_do_not_count(documents):
    texts = ["one\r\n\r\ntwo\r", "three\r\none\r\n\r\nfour\r"]  # "one" and a blank line are no run of two
    rows = line_dedup.remove_repeated_lines(documents(texts)).orderBy("row.doc_id").collect()
    assert [r["text"] for r in rows] == texts


def test_a_long_line_repeats_by_itself(documents):
    passage, short = " ".join(f"w{i}" for i in range(20)), " ".join(f"w{i}" for i in range(19))
    texts = [passage, f"{short}\nb", passage, f"c\n{passage}\nd\n{passage}", f"e\n{short}\nf"]
    rows = line_dedup.remove_repeated_lines(documents(texts)).orderBy("row.doc_id").collect()
    assert [r["text"] for r in rows] == [passage, f"{short}\nb", "", "c\nd", f"e\n{short}\nf"]


def groups_by_force(prints, bits):
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= bits and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_tree_search_equals_brute_force(monkeypatch):
    monkeypatch.setattr(simhash, "COMPARE_AT_ONCE", 16)
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for start in list(prints)[:12]:  # chains and dense clusters
        for _ in range(25):
            start ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(start)
    prints = sorted(prints)
    assert simhash.link_close(np.array(prints, dtype=np.uint64), 3).tolist() == groups_by_force(prints, 3)


def test_near_duplicate_groups(documents):
    rng = random.Random(2)
    words = [str(rng.random()) for _ in range(400)]
    near = words.copy()
    near[200] = "other"
    texts = [" ".join(words), "nothing like it", " ".join(near), None, "", "Nothing LIKE it"]
    rows = {r["doc_id"]: r for r in simhash.near_duplicate_groups(documents(texts)).collect()}
    assert [rows[i]["component_id"] for i in range(6)] == [0, 1, 0, 3, 3, 1]
    assert rows[3]["fingerprint"] == 0
    assert simhash.near_duplicate_groups(documents([])).count() == 0


def test_one_row_of_each_group_stays(spark, documents):
    docs = documents([(1, "one text"), (2, "one text"), (2, "another text of that id"), (3, "said twice"),
                      (3, "said twice"), (None, "one text"), (None, "no id at all"), (None, "no id at all")])
    rows = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert rows.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in rows.collect()) == [
        (0, "no id at all"), (1, "one text"), (2, "another text of that id"), (3, "said twice")]
    assert corpus_pipeline.keep_one_of_each_group(spark, documents([]), "").count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "node long, to long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 99}
