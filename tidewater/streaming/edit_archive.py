"""An archive of edit events that starts live and gains a column while it runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.edit_events import parse_events
from tidewater.plans.edit_activity import EDIT_EVENTS_SQL
from tidewater.sinks.streams import run_to_completion, sink_stream_table, skip_present
from tidewater.sources.messages import stream_messages

EVENT_COLUMNS = ["timestamp", "type", "wiki", "title", "user"]
ARCHIVE = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.LongType()),
    *[T.StructField(name, T.StringType()) for name in EVENT_COLUMNS[1:]], T.StructField("bytes_changed", T.LongType())])


def bytes_changed(length: Column) -> Column:
    """Growth of the page; a page without an old length is new. NULL if the new length is unknown."""
    return length["new"] - F.coalesce(length["old"], F.lit(0))


class EditArchive:
    """Single edit events of a message log under ``log``, one row per message, stored under ``root``.

    ``start`` leaves out what the log already holds. Each ``run`` takes in what
    landed since and stops. With ``sizes`` it also stores ``bytes_changed``: an
    archive begun without can go on with it, since rows written before stay as they
    are and read as NULL there.
    """

    def __init__(self, spark: SparkSession, log: str, root: str):
        self.spark, self.log, self.root = spark, log, root

    def start(self) -> None:
        skip_present(self._events(sizes=False), f"{self.root}/events", f"{self.root}/checkpoint")

    def run(self, sizes: bool = True) -> None:
        run_to_completion(sink_stream_table(self._events(sizes), f"{self.root}/events", f"{self.root}/checkpoint"))

    def _events(self, sizes: bool) -> DataFrame:
        events = parse_events(stream_messages(self.spark, self.log)).where(F.col("kind") == "event")
        columns = [*[F.col(f"msg_{c}").alias(c) for c in ("topic", "partition", "offset")], *EVENT_COLUMNS]
        if sizes:
            columns.append(bytes_changed(F.col("length")).alias("bytes_changed"))
        return events.select(*columns)

    def read(self) -> DataFrame:
        return self.spark.read.schema(ARCHIVE).parquet(f"{self.root}/events")


# The archive of a log of which one UTC date landed before the start and one more
# before sizes were stored.
EDIT_ARCHIVE_SQL = f"""
WITH d AS (SELECT day, row_number() OVER (ORDER BY day) AS step
           FROM (SELECT DISTINCT "timestamp"::DATE AS day FROM edit_messages))
SELECT topic, partition, "offset", "timestamp", type, wiki, title, "user",
       CASE WHEN step > 2 THEN "length"."new" - coalesce("length"."old", 0) END AS bytes_changed
FROM ({EDIT_EVENTS_SQL}) JOIN d ON ts::DATE = day WHERE kind = 'event' AND step > 1
"""
