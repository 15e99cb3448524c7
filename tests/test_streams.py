"""Streaming jobs fed file by file, restarted from their checkpoints."""

import json
import os
from datetime import datetime, timedelta, timezone
from pyspark.sql import functions as F

from tidewater.plans import change_capture as cc
from tidewater.schemas import MESSAGES
from tidewater.streaming import customer_changes as sc

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _land(spark, folder, step, rows):
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(
        os.path.join(folder, f"step{step:03d}"))


def _edit(offset, minute, **extra):
    # A made-up edit event for the test: human edit of type "edit" at the given minute.
    event = {"bot": False, "type": "edit", "timestamp": minute * 60, "title": f"t{offset}"}
    event.update(extra)
    arrival = EPOCH + timedelta(minutes=minute, seconds=5)
    return (None, json.dumps(event).encode(), "edits", 0, offset, arrival.replace(tzinfo=None), 0)


def test_upsert_rewrites_only_touched_buckets(spark, sf001, scratch_dir):
    messages = cc.load_change_messages(spark, sf001)
    state = sc.StateTable(spark, scratch_dir, buckets=8)
    state.initialize(cc.load_customers(spark, sf001))
    one_id = cc.decode_changes(messages).where("id IS NOT NULL").select(F.max("id")).first()[0]
    one = messages.where(F.get_json_object(F.col("value").cast("string"), "$.payload.after.id") == str(one_id))
    state.upsert_batch(one, 0)
    rewritten = {r.version: r["count"] for r in state.table.commits().groupBy("version").count().collect()}
    # The few customers of the base fall into five of the buckets.
    assert rewritten == {0: 5, 1: 1}
    expected = cc.current_rows(cc.apply_changes(cc.load_customers(spark, sf001), one))
    assert sorted(sc.current_rows(state.latest()).collect(), key=str) == sorted(expected.collect(), key=str)
