"""Checks for jobs whose result has no single SQL statement: properties,
round trips and brute-force recounts over the small tables."""

import json
import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tidewater.operators.edit_events import parse_events
from tidewater.plans import crime_profile as cp
from tidewater.plans import edit_activity as ea
from tidewater.plans import warehouse as wh
from tidewater.plans.delivery_chains import replay_deliveries
from tidewater.schemas import EDIT_EVENT, EDIT_EVENT_FIELDS


def _table(folder, name):
    return os.path.join(folder, f"{name}.parquet")


def test_approx_median_rank_within_bound(spark, sf001, odd):
    for folder in (sf001, odd):
        got = {r.district_id: r for r in cp.district_monthly_median_approx(spark, folder).collect()}
        counts = duckdb.sql(f"""
            SELECT coalesce(district, 'UNKNOWN') d, year, month, count(*) n
            FROM '{_table(folder, "incidents")}' GROUP BY ALL""").fetchall()
        per = defaultdict(list)
        for d, _, _, n in counts:
            per[d].append(n)
        assert set(got) == set(per)
        for d, values in per.items():
            values.sort()
            n = len(values)
            row = got[d]
            assert row.months_observed == n
            ranks = [i + 1 for i, v in enumerate(values) if v == row.crimes_monthly]
            assert ranks, (d, row.crimes_monthly)
            target = math.ceil(n / 2)
            assert min(abs(r - target) for r in ranks) <= max(1, n / 10000)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_republish_round_trips_to_feed(spark, request, data):
    messages = ea.load_edit_messages(spark, request.getfixturevalue(data))
    published = ea.republish_events(messages)
    assert published.where(F.col("key").isNotNull()).count() == 0
    back = published.select(F.from_json("value", EDIT_EVENT).alias("e"))
    again = back.select("e.*")
    original = parse_events(messages).where(F.col("kind") == "event").select(*EDIT_EVENT_FIELDS)
    assert again.exceptAll(original).count() == 0
    assert original.exceptAll(again).count() == 0


def _infer(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint"
    if isinstance(value, float):
        return "double"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        element = None
        for v in value:
            element = _merge(element, _infer(v))
        return ("array", element)
    fields = {}
    for k, v in value.items():
        fields[k] = _merge(fields.get(k), _infer(v))
    return ("struct", fields)


def _merge(a, b):
    if a is None:
        return b
    if b is None or a == b:
        return a
    if isinstance(a, str) and isinstance(b, str) and {a, b} == {"bigint", "double"}:
        return "double"
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "array":
        return ("array", _merge(a[1], b[1]))
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "struct":
        keys = set(a[1]) | set(b[1])
        return ("struct", {k: _merge(a[1].get(k), b[1].get(k)) for k in keys})
    return "string"


def _render(t):
    if t is None:
        return "string"
    if isinstance(t, str):
        return t
    if t[0] == "array":
        return f"array<{_render(t[1])}>"
    return "struct<" + ",".join(f"{k}:{_render(v)}" for k, v in sorted(t[1].items())) + ">"


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_field_catalog_matches_brute_force(spark, request, data):
    folder = request.getfixturevalue(data)
    got = {r.field: (r.data_type, r.occurrences) for r in ea.edit_field_catalog(spark, folder).collect()}
    values = duckdb.sql(f"SELECT decode(value) FROM '{_table(folder, 'edit_messages')}' "
                        "WHERE value IS NOT NULL").fetchall()
    types, occurrences = {}, Counter()
    for (text,) in values:
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        for k, v in doc.items():
            occurrences[k] += 1
            types[k] = _merge(types.get(k), _infer(v))
    expected = {k: (_render(types[k]), occurrences[k]) for k in occurrences}
    assert got == expected


def test_replay_of_deliveries_equals_whole_load(spark, sf001, scratch_dir):
    raw = wh.load_quote_lines(spark, sf001)
    first = [r[0] for r in raw.select("delivery_date").distinct().orderBy("delivery_date")
             .limit(4).collect()]
    subset = raw.where(F.col("delivery_date").isin(first))
    replayed = {r.table_name: r.row_count for r in
                wh.table_sizes(replay_deliveries(subset, f"{scratch_dir}/replay")).collect()}
    whole = wh.Warehouse(spark, f"{scratch_dir}/whole")
    whole.create_tables()
    whole.load_delivery(subset, wh.delivery_clock(subset))
    once = {r.table_name: r.row_count for r in wh.table_sizes(whole).collect()}
    assert replayed == once
    assert replayed["registry"] == 4
