import pytest
from pyspark.sql import functions as F

from tidewater.operators.edit_events import event_columns, explode_batches, parse_events, timed_human_events
from tidewater.plans import edit_activity as ea
from tidewater.schemas import MESSAGES
from tests.oracle import assert_same_rows


def test_mistyped_members_and_odd_batches(spark):
    # Messages made up for the test: mistyped members, odd timestamps, a batch with a stray element.
    values = ['{"title": 5, "user": true, "bot": false, "timestamp": -5, "type": "edit"}',
              '{"bot": false, "timestamp": 99999999999999999, "type": "edit"}',
              '{"Events": [{"id": 1}, 7, {"id": "x"}]}', '{"Bot": {}, "bot": null}']
    rows = [(None, v.encode(), "edits", 0, i, None, 0) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, MESSAGES)
    first = parse_events(messages).where("msg_offset = 0").first()
    assert (first.title, first.user, first.timestamp, first.type) == (None, None, -5, "edit")
    assert [r.msg_offset for r in timed_human_events(messages).collect()] == [0]
    batch = explode_batches(messages).select("position", *event_columns(F.col("event"))).collect()
    assert sorted((r.position, r.id) for r in batch) == [(0, 1), (1, None), (2, None)]
    fields = {r.field: (r.data_type, r.occurrences) for r in ea.field_catalog(messages).collect()}
    assert fields["Bot"] == ("struct<>", 1) and fields["bot"] == ("boolean", 3)
    assert fields["Events"] == ("array<string>", 1)
