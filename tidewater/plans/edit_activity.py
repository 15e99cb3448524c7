"""Batch jobs over the wiki recent-change message log.

The log holds one message per delivered event (``key, value, topic, partition,
offset, timestamp``); values are JSON events, sometimes NULL, truncated or
wrapping several events. These jobs recount, audit and republish the log; the
continuously running counterparts live in ``tidewater.streaming.edit_streams``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import floor_time
from tidewater.operators.running import prior_max
from tidewater.operators.edit_events import (WATERMARK_DELAY, WINDOW_SIZE, WINDOW_SLIDE,
                                             countable_types, decode_value, event_columns,
                                             explode_batches, human_events, parse_events,
                                             timed_human_events)
from tidewater.schemas import EDIT_EVENT_FIELDS
from tidewater.session import new_work_dir
from tidewater.sources.messages import read_messages

ROLLING_SECONDS = 300
REFRESH_SECONDS = 10
BATCH_SECONDS = 5


def load_edit_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_messages(spark, f"{folder.rstrip('/')}/edit_messages.parquet")


def sliding_counts(events: DataFrame, time_col: str = "event_time",
                   size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Events per (window, type); windows start at multiples of ``slide`` since the epoch."""
    return events.groupBy(F.window(time_col, size, slide), "type").count()


def edit_activity_windows_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Human edits per type in every ten-minute window sliding by five, open windows included."""
    counts = sliding_counts(timed_human_events(load_edit_messages(spark, folder)))
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "type", "count")


def edit_message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages carrying no single usable event, with the reason and the raw text."""
    decoded = decode_value(load_edit_messages(spark, folder))
    return (decoded.where(F.col("kind") != "event")
            .select("topic", "partition", "offset", F.col("kind").alias("reason"), "raw"))


def late_events(events: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Events older than the watermark in force when they arrive, one at a time.

    The watermark of an event is the largest event time among events strictly
    earlier in arrival order (timestamp, partition, offset) minus ``delay``.
    """
    keys = ["msg_timestamp", "msg_partition", "msg_offset"]
    return (prior_max(events, "event_time", keys, name="prev_max")
            .withColumn("watermark", F.col("prev_max") - F.expr(f"INTERVAL {delay}"))
            .where(F.col("event_time") < F.col("watermark")))


def edit_late_event_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Human events that a one-message-at-a-time windowed count would drop as late."""
    late = late_events(timed_human_events(load_edit_messages(spark, folder)))
    return late.select(F.col("msg_topic").alias("topic"), F.col("msg_partition").alias("partition"),
                       F.col("msg_offset").alias("offset"), "event_time", "watermark")


def type_name(schema: Column) -> Column:
    """A ``schema_of_variant`` text as Spark's short type name.

    Numbers with a fraction are ``double``; null alone and mixed types are ``string``.
    """
    names = [("BIGINT", "bigint"), ("BOOLEAN", "boolean"), (r"(DOUBLE|FLOAT|DECIMAL\([0-9,]+\))", "double"),
             ("(STRING|VOID|VARIANT)", "string")]
    for json_name, name in names:  # a type stands first, after a member's name or inside an array
        schema = F.regexp_replace(schema, rf"(?<=^|: |ARRAY<){json_name}(?=$|,|>)", name)
    schema = F.regexp_replace(schema, r"(?<=^|: |array<|ARRAY<)OBJECT<", "struct<")
    schema = F.regexp_replace(schema, r"(?<=^|: |ARRAY<)ARRAY<", "array<")
    return F.regexp_replace(F.regexp_replace(schema, "`([^`]*)`: ", "$1:"), "(?<=[:,]) ", "")


def field_catalog(messages: DataFrame) -> DataFrame:
    """Top-level members of all JSON objects: merged type and number of objects that hold them."""
    members = decode_value(messages).where(F.col("doc").isNotNull()).select(
        F.explode(F.try_variant_get("doc", "$", "map<string,variant>")).alias("field", "value"))
    return (members.groupBy("field")
            .agg(F.schema_of_variant_agg("value").alias("schema"), F.count(F.lit(1)).alias("occurrences"))
            .select("field", type_name(F.col("schema")).alias("data_type"), "occurrences"))


def edit_field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog of top-level fields and inferred types, to spot schema drift."""
    return field_catalog(load_edit_messages(spark, folder))


def edit_event_batch_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per event inside messages that wrap several events."""
    rows = explode_batches(load_edit_messages(spark, folder))
    typed = rows.select("topic", "partition", "offset", "position", *event_columns(F.col("event")))
    return typed.select("topic", "partition", "offset", "position", "id", "bot", "type",
                        "timestamp", "title", "user", "wiki", "server_name", "comment",
                        "revision", "length")


def type_counts_per_batch(messages: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Countable human edits per type per arrival interval of ``seconds``."""
    events = countable_types(human_events(messages))
    return (events.groupBy(floor_time(F.col("msg_timestamp"), seconds).alias("batch_start"), "type")
            .count())


def edit_type_counts_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Human edits per type in each five-second arrival batch."""
    return type_counts_per_batch(load_edit_messages(spark, folder))


def rolling_type_counts_batch(messages: DataFrame, size_s: int = ROLLING_SECONDS,
                              slide_s: int = REFRESH_SECONDS) -> DataFrame:
    """Rolling counts per type by arrival time, recomputed in one batch pass.

    Messages are first counted per ``slide_s`` pane; each pane then feeds the
    ``size_s / slide_s`` windows that cover it, so rows are never copied per
    window. Only windows ending by the latest counted arrival are reported.
    """
    events = countable_types(human_events(messages))
    panes = events.groupBy(floor_time(F.col("msg_timestamp"), slide_s).alias("pane"), "type").count()
    latest = events.select(F.max("msg_timestamp")).scalar()
    return roll_panes(panes, size_s, slide_s).where(F.col("load_dttm") <= latest)


def roll_panes(panes: DataFrame, size_s: int = ROLLING_SECONDS, slide_s: int = REFRESH_SECONDS) -> DataFrame:
    """``(type, count, load_dttm)``: counts per ``pane`` summed into the windows that cover it."""
    steps = F.explode(F.sequence(F.lit(1), F.lit(size_s // slide_s)))
    ends = panes.select("type", "count", "pane", steps.alias("k")).withColumn(
        "load_dttm", F.timestamp_seconds(F.unix_seconds("pane") + F.col("k") * slide_s))
    return (ends.groupBy("load_dttm", "type").agg(F.sum("count").alias("count"))
            .select("type", "count", "load_dttm"))


def republish_events(messages: DataFrame) -> DataFrame:
    """Each single parsed event as a keyless JSON message (``key`` NULL, ``value`` text)."""
    events = parse_events(messages).where(F.col("kind") == "event")
    return events.select(F.lit(None).cast("binary").alias("key"),
                         F.to_json(F.struct(*EDIT_EVENT_FIELDS)).alias("value"))


def publish(df: DataFrame, path: str | None = None,
            kafka_options: dict[str, str] | None = None) -> None:
    """Publish ``key``/``value`` rows to a Kafka topic (every write acknowledged by all
    replicas) or, without a broker, to a message folder whose commit is the acknowledgement."""
    if kafka_options:
        writer = df.write.format("kafka").option("kafka.acks", "all")
        for key, value in kafka_options.items():
            writer = writer.option(key, value)
        writer.save()
    else:
        df.write.mode("errorifexists").parquet(path)


def edit_event_republish(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed events republished as keyless JSON messages (read back from the folder)."""
    out = new_work_dir(spark, "edit_event_republish")
    publish(republish_events(load_edit_messages(spark, folder)), out)
    return spark.read.parquet(out)


def rolling_type_counts_recount(spark: SparkSession, folder: str) -> DataFrame:
    """Batch recount of the five-minute rolling counts by arrival time."""
    return rolling_type_counts_batch(load_edit_messages(spark, folder))


# ---------------------------------------------------------------- DuckDB statements
# Statements over ``edit_messages`` stating what the jobs return. A member is
# typed only when its JSON type matches; ``timestamp`` takes numbers and
# quoted digit strings.

def _typed(path: str, kind: str) -> str:
    if kind == "bool":
        return f"CASE WHEN json_type(j, '{path}') = 'BOOLEAN' THEN (j->>'{path}')::BOOLEAN END"
    if kind == "long":
        return (f"CASE WHEN json_type(j, '{path}') IN ('UBIGINT', 'BIGINT') "
                f"THEN (j->>'{path}')::BIGINT END")
    return f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN j->>'{path}' END"


def _struct(path: str, members: list[tuple[str, str]]) -> str:
    inner = ", ".join(f"'{m}': {_typed(f'{path}.{m}', k)}" for m, k in members)
    return f"CASE WHEN json_type(j, '{path}') = 'OBJECT' THEN {{{inner}}} END"


_REV = [("new", "long"), ("old", "long")]
_META = [("domain", "str"), ("dt", "str"), ("id", "str"), ("offset", "long"),
         ("partition", "long"), ("request_id", "str"), ("stream", "str"), ("topic", "str"),
         ("uri", "str")]
EVENT_FIELD_SQL = {
    "bot": _typed("$.bot", "bool"), "comment": _typed("$.comment", "str"),
    "id": _typed("$.id", "long"), "length": _struct("$.length", _REV),
    "meta": _struct("$.meta", _META), "minor": _typed("$.minor", "bool"),
    "namespace": _typed("$.namespace", "long"), "parsedcomment": _typed("$.parsedcomment", "str"),
    "patrolled": _typed("$.patrolled", "bool"), "revision": _struct("$.revision", _REV),
    "server_name": _typed("$.server_name", "str"),
    "server_script_path": _typed("$.server_script_path", "str"),
    "server_url": _typed("$.server_url", "str"),
    "timestamp": ("CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT') "
                  "THEN (j->>'$.timestamp')::BIGINT "
                  "WHEN json_type(j, '$.timestamp') = 'VARCHAR' "
                  "AND regexp_full_match(j->>'$.timestamp', '[0-9]+') "
                  "THEN TRY_CAST(j->>'$.timestamp' AS BIGINT) END"),
    "title": _typed("$.title", "str"), "type": _typed("$.type", "str"),
    "user": _typed("$.user", "str"), "wiki": _typed("$.wiki", "str"),
}

# Every message with its kind and, for single events, the typed fields.
EDIT_EVENTS_SQL = f"""
SELECT topic, partition, "offset", "timestamp" AS ts, raw, kind,
       {', '.join(f'CASE WHEN kind = ' + "'event'" + f' THEN {expr} END AS "{name}"'
                  for name, expr in EVENT_FIELD_SQL.items())}
FROM (
  SELECT *, CASE WHEN raw IS NULL THEN 'null_value'
                 WHEN NOT coalesce(json_valid(raw), false) OR json_type(raw::JSON) <> 'OBJECT' THEN 'malformed'
                 WHEN list_contains(json_keys(raw::JSON), 'Events') THEN 'wrapped'
                 ELSE 'event' END AS kind,
            CASE WHEN json_valid(raw) THEN raw::JSON END AS j
  FROM (SELECT *, decode(value) AS raw FROM edit_messages))
"""

HUMAN_EVENTS_SQL = f"""
SELECT *, to_timestamp("timestamp") AS event_time FROM ({EDIT_EVENTS_SQL})
WHERE bot = false AND "timestamp" IS NOT NULL
"""

EDIT_ACTIVITY_WINDOWS_BACKFILL_SQL = f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 600) AS window_end, type, count(*) AS count
FROM (SELECT type, unnest([("timestamp" // 300) * 300 - 300, ("timestamp" // 300) * 300]) AS s
      FROM ({HUMAN_EVENTS_SQL}))
GROUP BY ALL
"""

EDIT_MESSAGE_REJECTS_SQL = f"""
SELECT topic, partition, "offset", kind AS reason, raw FROM ({EDIT_EVENTS_SQL}) WHERE kind <> 'event'
"""

EDIT_LATE_EVENT_DROPS_SQL = f"""
WITH ev AS ({HUMAN_EVENTS_SQL}),
pos AS (SELECT ts, partition, "offset", max(event_time) AS pm FROM ev GROUP BY ALL),
run AS (SELECT *, max(pm) OVER (ORDER BY ts, partition, "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM pos)
SELECT ev.topic, ev.partition, ev."offset", ev.event_time, run.prev - INTERVAL 10 MINUTE AS watermark
FROM ev JOIN run USING (ts, partition, "offset")
WHERE ev.event_time < run.prev - INTERVAL 10 MINUTE
"""

_COUNTABLE = f"""
SELECT * FROM ({EDIT_EVENTS_SQL}) WHERE bot = false AND type IS NOT NULL AND type <> '142'
"""

EDIT_TYPE_COUNTS_PER_BATCH_SQL = f"""
SELECT to_timestamp((epoch_us(ts) // 5000000) * 5) AS batch_start, type, count(*) AS count
FROM ({_COUNTABLE}) GROUP BY ALL
"""

ROLLING_TYPE_COUNTS_SQL = f"""
WITH c AS ({_COUNTABLE}),
p AS (SELECT (epoch_us(ts) // 10000000) * 10 AS pane, type, count(*) AS n FROM c GROUP BY ALL),
w AS (SELECT pane + 10 * k AS e, type, n FROM p, range(1, 31) t(k))
SELECT type, sum(n)::BIGINT AS count, to_timestamp(e) AS load_dttm FROM w
GROUP BY e, type HAVING to_timestamp(e) <= (SELECT max(ts) FROM c)
"""

EDIT_EVENT_BATCH_EXPLODE_SQL = """
WITH w AS (
  SELECT topic, partition, "offset", raw::JSON AS doc FROM (
    SELECT *, decode(value) AS raw FROM edit_messages WHERE value IS NOT NULL)
  WHERE coalesce(json_valid(raw), false) AND json_type(raw::JSON) = 'OBJECT'
    AND list_contains(json_keys(raw::JSON), 'Events')
    AND json_type(raw::JSON, '$.Events') = 'ARRAY'),
x AS (SELECT topic, partition, "offset", unnest(range(CAST(json_array_length(doc, '$.Events') AS BIGINT))) AS position, doc FROM w),
e AS (SELECT topic, partition, "offset", position::INTEGER AS position,
             json_extract(doc, '$.Events[' || position || ']') AS j FROM x)
SELECT topic, partition, "offset", position, {id}, {bot}, {type}, {timestamp}, {title}, {user},
       {wiki}, {server_name}, {comment}, {revision}, {length} FROM e
""".format(**{k: f'{v} AS "{k}"' for k, v in EVENT_FIELD_SQL.items()})
