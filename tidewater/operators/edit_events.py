"""Decoding of wiki recent-change messages into typed edit events.

Works on batch and streaming message frames alike. A message value is one of:

* ``null_value`` - the value is NULL;
* ``malformed``  - the UTF-8 text is not one complete JSON object;
* ``wrapped``    - a JSON object holding several events under ``Events``;
* ``event``      - one JSON event object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.functions.json_text import digits_to_long, json_member, json_type, with_json_object
from tidewater.functions.time import from_epoch
from tidewater.schemas import EDIT_EVENT

WATERMARK_DELAY = "10 minutes"
WINDOW_SIZE = "10 minutes"
WINDOW_SLIDE = "5 minutes"
# Edit type excluded from human-activity counts (exact text).
EXCLUDED_TYPES = ["142"]


def decode_value(messages: DataFrame) -> DataFrame:
    """Adds ``raw`` (the value as UTF-8 text), ``doc`` (its JSON object) and ``kind`` (see module doc)."""
    decoded = with_json_object(messages.withColumn("raw", F.col("value").cast("string")), "raw")
    kind = (F.when(F.col("value").isNull(), F.lit("null_value"))
            .when(F.col("doc").isNull(), F.lit("malformed"))
            .when(json_type(F.col("doc"), "$.Events").isNotNull(), F.lit("wrapped"))
            .otherwise(F.lit("event")))
    return decoded.withColumn("kind", kind)


def event_columns(event: Column) -> list[Column]:
    """The eighteen typed event fields of a JSON event.

    ``timestamp`` becomes epoch seconds when it is an integer or a quoted
    string of digits, else NULL.
    """
    fields = {f.name: json_member(event, f"$.{f.name}", f.dataType) for f in EDIT_EVENT}
    quoted = digits_to_long(json_member(event, "$.timestamp", StringType()))
    fields["timestamp"] = F.coalesce(fields["timestamp"], quoted)
    return [value.alias(name) for name, value in fields.items()]


def parse_events(messages: DataFrame) -> DataFrame:
    """Messages with ``kind`` and the event fields (NULL unless ``kind == 'event'``).

    Fields that are absent, null or of another JSON type are NULL; unknown
    members are ignored. Message columns are kept next to the fields under
    ``msg_`` names.
    """
    return decode_value(messages).select(
        F.col("topic").alias("msg_topic"), F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_timestamp"),
        "kind", "raw", *event_columns(F.when(F.col("kind") == "event", F.col("doc"))))


def human_events(messages: DataFrame) -> DataFrame:
    """Single events with ``bot = false`` (absent, null or unparseable ``bot`` drops)."""
    return parse_events(messages).where(F.col("bot") == F.lit(False))


def timed_human_events(messages: DataFrame) -> DataFrame:
    """Human events with a valid ``event_time`` (UTC timestamp from epoch seconds)."""
    return (human_events(messages).withColumn("event_time", from_epoch(F.col("timestamp")))
            .where(F.col("event_time").isNotNull()))


def countable_types(events: DataFrame) -> DataFrame:
    """Events whose type is present and not an excluded type."""
    return events.where(F.col("type").isNotNull() & ~F.col("type").isin(EXCLUDED_TYPES))


def explode_batches(messages: DataFrame) -> DataFrame:
    """One row per element of a message's ``Events`` array, with its 0-based position."""
    events = F.try_variant_get("doc", "$.Events", "array<variant>")
    return (decode_value(messages).where(F.col("kind") == "wrapped")
            .select("topic", "partition", "offset", F.posexplode(events).alias("position", "event")))
