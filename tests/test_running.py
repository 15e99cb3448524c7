"""The distributed running maximum against a brute-force scan."""

import random

from tidewater.operators.running import prior_max


def _brute(rows):
    expected = {}
    for g, o, v in rows:
        earlier = [v2 for g2, o2, v2 in rows if g2 == g and o2 < o and v2 is not None]
        expected[(g, o)] = max(earlier) if earlier else None
    return expected


def test_prior_max_matches_brute_force_across_slices(spark):
    rng = random.Random(7)
    rows = []
    for g in range(3):
        for o in range(rng.randint(1, 80)):
            v = rng.choice([None] + list(range(50)))
            rows.append((g, o, v))
            if rng.random() < 0.1:  # a second row at the same position
                rows.append((g, o, rng.randint(0, 49)))
    df = spark.createDataFrame(rows, "g int, o int, v int")
    expected = _brute(rows)
    for slices in (1, 3, 7):
        got = prior_max(df, "v", ["o"], group=["g"], name="p", slices=slices).collect()
        assert len(got) == len(rows)
        assert all(r.p == expected[(r.g, r.o)] for r in got), slices


def test_prior_max_without_groups(spark):
    rows = [(o, (o * 37) % 11) for o in range(200)]
    df = spark.createDataFrame(rows, "o int, v int")
    got = {r.o: r.p for r in prior_max(df, "v", ["o"], name="p", slices=5).collect()}
    running = None
    for o, v in rows:
        assert got[o] == running
        running = v if running is None else max(running, v)
