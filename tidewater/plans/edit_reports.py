"""Reports over edit events in which every event counts once.

Events arrive one per message or several in an ``Events`` array, and some are
sent again. ``distinct_events`` brings all of them into one form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import from_epoch
from tidewater.operators.edit_events import decode_value, event_columns
from tidewater.plans.edit_activity import EVENT_FIELD_SQL, load_edit_messages

HUMAN_TYPES = ["edit", "new"]
SESSION_GAP_MINUTES = 30
ARRIVAL = ["arrival", "topic", "partition", "offset", "position"]
REPORT_FIELDS = ["bot", "length", "timestamp", "title", "type", "user", "wiki"]


def distinct_events(messages: DataFrame) -> DataFrame:
    """``REPORT_FIELDS`` and ``event_time`` of every event, the first arrival of each ``meta.id``.

    An event without that id is told apart by its place in the log. Events
    without a valid time are left out after the choice of the first arrival.

    The choice is an aggregation, so copies of an event that was sent very
    often are combined before the shuffle.
    """
    batch = F.try_variant_get("doc", "$.Events", "array<variant>")
    events = F.when(F.col("kind") == "event", F.array("doc")).when(F.col("kind") == "wrapped", batch)
    placed = decode_value(messages).select(
        F.col("timestamp").alias("arrival"), "topic", "partition", "offset",
        F.posexplode(events).alias("position", "event"))
    typed = placed.select(F.struct(*ARRIVAL).alias("place"), F.struct(*event_columns(F.col("event"))).alias("e"))
    event_id = F.col("e.meta.id")
    first = (typed.groupBy(event_id.alias("id"), F.when(event_id.isNull(), F.col("place")).alias("own_place"))
             .agg(F.min_by(F.struct(*[f"e.{c}" for c in REPORT_FIELDS]), "place").alias("e")))
    return (first.select("e.*", from_epoch(F.col("e.timestamp")).alias("event_time"))
            .where(F.col("event_time").isNotNull()))


def is_human_edit():
    return ~F.col("bot") & F.col("type").isin(HUMAN_TYPES)


def daily_wiki_report(events: DataFrame) -> DataFrame:
    """Events, bots, human edits, editors and bytes changed per day and wiki."""
    human = F.coalesce(is_human_edit(), F.lit(False))
    # Decimals, because the numbers of a broken event may not fit a long once subtracted.
    change = F.col("length.new").cast("decimal(20,0)") - F.coalesce("length.old", F.lit(0)).cast("decimal(20,0)")
    return events.groupBy(F.to_date("event_time").alias("day"), "wiki").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("bot").alias("bot_events"),
        F.count_if(human).alias("human_edits"), F.count_distinct(F.when(human, F.col("user"))).alias("editors"),
        F.coalesce(F.sum(F.when(human, change)), F.lit(0)).try_cast("bigint").alias("bytes_changed"))


def work_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Human edits of each user, split where ``gap_minutes`` or more pass without one."""
    edits = events.where(is_human_edit() & F.col("user").isNotNull())
    # Session windows that touch are merged, so a window ends just short of the gap.
    window = F.session_window("event_time", f"{gap_minutes * 60_000_000 - 1} microseconds")
    page = F.when(F.col("title").isNotNull(), F.struct("wiki", "title"))
    return edits.groupBy("user", window).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("edits"), F.count_distinct(page).alias("pages")).drop("session_window")


def edit_daily_wiki_report(spark: SparkSession, folder: str) -> DataFrame:
    """Activity per day and wiki, resent and bundled events counted once."""
    return daily_wiki_report(distinct_events(load_edit_messages(spark, folder)))


def editor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Work sessions per editor with their edits and pages."""
    return work_sessions(distinct_events(load_edit_messages(spark, folder)))


# ---------------------------------------------------------------- DuckDB statements
DISTINCT_EVENTS_SQL = f"""
WITH d AS (SELECT "timestamp" AS arrival, topic, partition, "offset", raw::JSON AS doc FROM (
             SELECT *, decode(value) AS raw FROM edit_messages WHERE value IS NOT NULL)
           WHERE coalesce(json_valid(raw), false) AND json_type(raw::JSON) = 'OBJECT'),
x AS (SELECT arrival, topic, partition, "offset", 0 AS position, doc AS j FROM d
      WHERE NOT list_contains(json_keys(doc), 'Events')
      UNION ALL
      SELECT arrival, topic, partition, "offset", position, json_extract(doc, '$.Events[' || position || ']')
      FROM (SELECT *, unnest(range(CAST(json_array_length(doc, '$.Events') AS BIGINT))) AS position FROM d
            WHERE json_type(doc, '$.Events') = 'ARRAY')),
e AS (SELECT arrival, topic, partition, "offset", position, {EVENT_FIELD_SQL['meta']} AS meta,
             {', '.join(f'{EVENT_FIELD_SQL[c]} AS "{c}"' for c in REPORT_FIELDS)} FROM x),
r AS (SELECT *, row_number() OVER (PARTITION BY meta.id ORDER BY arrival, topic, partition, "offset", position) AS n
      FROM e)
SELECT *, to_timestamp("timestamp") AS event_time, coalesce(NOT bot AND type IN ('edit', 'new'), false) AS human
FROM r WHERE (meta.id IS NULL OR n = 1) AND "timestamp" BETWEEN -62135596800 AND 253402300799
"""

EDIT_DAILY_WIKI_REPORT_SQL = f"""
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, wiki, count(*) AS events, count_if(bot)::BIGINT AS bot_events,
       count_if(human)::BIGINT AS human_edits, count(DISTINCT "user") FILTER (human) AS editors,
       coalesce(sum(length.new - coalesce(length.old, 0)) FILTER (human), 0)::BIGINT AS bytes_changed
FROM ({DISTINCT_EVENTS_SQL}) GROUP BY 1, 2
"""

EDITOR_SESSIONS_SQL = f"""
WITH h AS (SELECT * FROM ({DISTINCT_EVENTS_SQL}) WHERE human AND "user" IS NOT NULL),
g AS (SELECT *, coalesce("timestamp" - lag("timestamp") OVER (PARTITION BY "user" ORDER BY "timestamp"), 1800) >= 1800
             AS opens FROM h),
s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY "user" ORDER BY "timestamp") AS session FROM g)
SELECT "user", min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS edits,
       count(DISTINCT CASE WHEN title IS NOT NULL THEN {{'w': wiki, 't': title}} END) AS pages
FROM s GROUP BY "user", session
"""
