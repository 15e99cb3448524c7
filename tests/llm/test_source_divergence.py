"""The vocabulary audit against plain Python counts; all texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tidewater.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, rank long"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans(source_divergence.UPPER, source_divergence.LOWER)


def brute_force(rows):
    uses, seen, groups = defaultdict(Counter), defaultdict(set), defaultdict(set)
    for i, (_, text, lang, source, *_) in enumerate(rows):
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        for term in TERM.findall((text or "").translate(LOWER)):
            uses[lang, source][term] += 1
            seen[lang, term].add(i)
    out = []
    for lang, sources in groups.items():
        kept = {t for (l, t), docs in seen.items() if l == lang and len(docs) >= 3}

        def shares(names):
            counts = {t: sum(uses[lang, s][t] for s in names) for t in kept}
            total = sum(counts.values())
            return {t: 1 + 1_000_000_000 * (n + 1) // (total + len(kept)) for t, n in counts.items()}

        def differ(p, q):
            return (p - q) * (p - q) // q

        p, usual = {s: shares([s]) for s in sources}, shares(sources)
        for s in sources:
            pairs = [(-sum(differ(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-differ(p[s][t], usual[t]), t.encode(), t) for t in kept
                     if uses[lang, s][t] and p[s][t] > usual[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out += [(lang, s, part, item, -value, i) for i, (value, _, item) in enumerate(ranked, 1)]
    return out


def made_up_documents():
    rng = random.Random(5)
    pool = [f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwx'[i // 100]}" for i in range(400)]
    pool += ["a-b", "a1a", "Ärger,", "ärger", "日本。", "x y", "The", "the,", "THE!", "123", "😀z"]
    rows = []
    for i in range(400):
        source = rng.choice(["s1", "s1", "s1", "s2", "é", None])
        words = rng.choices(pool[:300] if source == "s1" else pool[100:], k=rng.randrange(60))
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(words), rng.choice(["en", "en", "de"]), source, "x", 1))
    rows += [rows[0]] * 3 + [(None, None, None, None, None, None), (7, "", "none", "alone", "x", 1),
                             (8, "only two", "two", "a", "x", 1), (8, "only two", "two", "b", "x", 1)]
    return rows


@pytest.mark.parametrize("cells", [100_000, 100])
def test_matches_brute_force(spark, tables, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", cells)
    rows = made_up_documents()
    got = source_divergence.source_divergence(spark, tables(documents=spark.createDataFrame(rows, SCHEMA)))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = sorted(tuple(r) for r in got.collect())
    expected = sorted(brute_force(rows))
    assert len(got) == len(expected)
    assert got == expected


def test_no_documents(spark, tables):
    assert source_divergence.source_divergence(spark, tables(documents=spark.createDataFrame([], SCHEMA))).count() == 0


def test_terms_move_once_and_rare_ones_end_there(spark):
    texts = [(0, 0, "The cat, the dog"), (0, 1, "THE cat"), (0, 1, "(the) bird"), (5, 5, "cat"), (5, 5, "cat cat")]
    terms = source_divergence.common_terms(spark.createDataFrame(texts, "lang_group long, group long, text string"))
    assert sorted(tuple(r) for r in terms.select("lang_group", "group", "term", "uses", "lang_uses").collect()) == [
        (0, 0, "the", 2, 4), (0, 1, "the", 2, 4)]
    assert terms.where("first").count() == 1
    plan = terms._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange ") == 1
