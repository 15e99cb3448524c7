"""The conversation trie against a plain dictionary of prefixes; all turns are made up for the test."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tidewater.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(rows):
    own = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members = defaultdict(list)
    built = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        built[c] = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
        for d in range(len(built[c]) + 1):
            members[built[c][:d]].append(c)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(ids) if built[c] == node)
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                    sum(len(n) == len(node) + 1 for n in below),
                    sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_turns():
    rng = random.Random(3)
    rows = [(None, 1, "user", "no conversation", "x"), (205, None, None, None, "x"), (205, 1, "user", "ä😀", "x"),
            (207, 1, "b", "same turn", "x"), (207, 1, "a", "same turn", "x"), (207, 1, "a", "same turn", "x")]
    for conv in [*range(60), *range(300, 330), 1000]:
        rows += [(conv, t, rng.choice(["user", "bot"]), rng.choice(["hi", "yes", "", "long " * 9]), "x")
                 for t in range(rng.randrange(1, 7))]
    rows += [(2000, t, "user", f"turn {t}", "x") for t in range(300)]
    return rows


@pytest.mark.parametrize("shard_rows", ["10000", "7"])
def test_matches_brute_force(spark, tables, shard_rows):
    rows = made_up_turns()
    folder = tables(conversations=spark.createDataFrame(rows, SCHEMA))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(key)
    spark.conf.set(key, shard_rows)
    try:
        got = prefix_trie.conversation_trie(spark, folder)
        assert got.columns == COLUMNS
        got = [tuple(r) for r in got.collect()]
    finally:
        spark.conf.set(key, usual)
    assert sorted(got, key=str) == sorted(brute_force(rows), key=str)


def test_no_conversations(spark, tables):
    folder = tables(conversations=spark.createDataFrame([], SCHEMA))
    assert prefix_trie.conversation_trie(spark, folder).count() == 0


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = prefix_trie.SlotTable(keys)
    assert sorted(table.find(keys)) == list(range(5000))
    with pytest.raises(KeyError):
        table.find(keys + np.uint64(1))
