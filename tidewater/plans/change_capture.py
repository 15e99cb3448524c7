"""Change data capture for the shop's customer table.

Messages on the change topic carry an envelope ``{schema, payload: {before,
after, source{..., lsn, txId, snapshot}, op, ts_ms}}``; ``op`` is ``r`` (initial
snapshot), ``c``, ``u`` or ``d``, and a delete is followed by a NULL-value
tombstone. Messages may be redelivered and neighbours may arrive swapped, so
changes are applied by log position (``lsn``), never by arrival.

Applying is an aggregation, not an ordered replay: per id, the change with
the largest ``lsn`` wins (``max`` over a struct led by the ordering fields),
which Spark computes with partial aggregation before the shuffle, so even an
id holding a third of all changes costs one small row per task. The state keeps
delete markers, so a replayed or late older change can never revive a row, and
applying the same messages twice gives the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.running import prior_max
from tidewater.schemas import CUSTOMER_ROW, SHOP_CUSTOMERS, change_envelope
from tidewater.session import new_work_dir
from tidewater.sources.files import read_table
from tidewater.sources.messages import read_messages

ROW_FIELDS = [f.name for f in CUSTOMER_ROW.fields if f.name != "id"]
DECODED_COLUMNS = ["topic", "partition", "offset", "op", "id", "lsn", "tx_id", "ts_ms",
                   "change_time", "snapshot", *ROW_FIELDS]
STATE_COLUMNS = ["id", *ROW_FIELDS, "origin", "lsn", "deleted"]


def load_change_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_messages(spark, f"{folder.rstrip('/')}/change_messages.parquet")


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_customers", SHOP_CUSTOMERS)


def decode_changes(messages: DataFrame) -> DataFrame:
    """One typed row per message with a value (tombstones skipped), redeliveries kept."""
    env = F.from_json(F.col("value").cast("string"), change_envelope(CUSTOMER_ROW))
    p = env["payload"]
    rows = messages.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", p.alias("p"))
    after, before, source = F.col("p.after"), F.col("p.before"), F.col("p.source")
    return rows.select(
        "topic", "partition", "offset", F.col("p.op").alias("op"),
        F.when(after.isNull(), before["id"]).otherwise(after["id"]).alias("id"),
        source["lsn"].alias("lsn"), source["txId"].alias("tx_id"),
        F.col("p.ts_ms").alias("ts_ms"), F.timestamp_millis(F.col("p.ts_ms")).alias("change_time"),
        source["snapshot"].alias("snapshot"),
        *[after[f].alias(f) for f in ROW_FIELDS])


# A customer with the change that it comes from, or a marker of a deleted one.
STATE_ROW = T.StructType(CUSTOMER_ROW.fields + [T.StructField("origin", T.IntegerType()), T.StructField("lsn", T.LongType()),
                                                T.StructField("deleted", T.BooleanType())])


def base_state(customers: DataFrame) -> DataFrame:
    """Customer rows as state rows older than every change (``origin`` 0)."""
    return customers.select("id", *ROW_FIELDS, F.lit(0).alias("origin"),
                            F.lit(None).cast("bigint").alias("lsn"),
                            F.lit(False).alias("deleted"))


def change_state(changes: DataFrame) -> DataFrame:
    """Decoded changes as state rows (``origin`` 1); deletes become markers."""
    deleted = F.col("op") == "d"
    return changes.where(F.col("id").isNotNull()).select(
        "id", *[F.when(~deleted, F.col(f)).alias(f) for f in ROW_FIELDS],
        F.lit(1).alias("origin"), "lsn", deleted.alias("deleted"))


def merge_state(*states: DataFrame) -> DataFrame:
    """Newest state row per id: changes beat base rows, then the larger ``lsn`` wins.

    Idempotent and order-free: merging a state with any subset of changes it
    already holds returns the same state.
    """
    rows = states[0]
    for more in states[1:]:
        rows = rows.unionByName(more)
    newest = rows.groupBy("id").agg(F.max(F.struct(
        "origin", "lsn", "deleted", *ROW_FIELDS)).alias("s"))
    return newest.select("id", *[F.col(f"s.{f}").alias(f) for f in ROW_FIELDS],
                         "s.origin", "s.lsn", "s.deleted")


def current_rows(state: DataFrame) -> DataFrame:
    """The customer table a state describes: delete markers removed."""
    return state.where(~F.col("deleted")).select("id", *ROW_FIELDS)


def apply_changes(customers: DataFrame, messages: DataFrame) -> DataFrame:
    """State (with delete markers) after applying every change message to ``customers``."""
    return merge_state(base_state(customers), change_state(decode_changes(messages)))


def customer_change_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed change rows: operation, id, log position, times and the new row image."""
    return decode_changes(load_change_messages(spark, folder)).select(*DECODED_COLUMNS)


def customer_cdc_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Current customer table after all captured changes.

    The new state, delete markers included, is written as a new table version
    next to (never over) its input; the current rows are read back from it.
    """
    state = apply_changes(load_customers(spark, folder), load_change_messages(spark, folder))
    out = new_work_dir(spark, "customer_state")
    state.write.mode("errorifexists").parquet(out)
    return current_rows(spark.read.parquet(out))


def customer_change_out_of_order(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose lsn is below the largest lsn of an earlier offset in their partition."""
    changes = decode_changes(load_change_messages(spark, folder))
    with_prior = prior_max(changes, "lsn", ["offset"], group=["topic", "partition"],
                           name="max_earlier_lsn")
    return (with_prior.where(F.col("lsn") < F.col("max_earlier_lsn"))
            .select("topic", "partition", "offset", "id", "op", "lsn", "max_earlier_lsn"))


def customer_change_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """(id, lsn, op) changes carried by two or more messages, with their offset span."""
    changes = decode_changes(load_change_messages(spark, folder))
    return (changes.groupBy("id", "lsn", "op")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"))
            .where(F.col("deliveries") >= 2))


def erase_deleted(changes: DataFrame) -> DataFrame:
    """Adds ``erased``, and empties the personal fields of changes that a later delete of their id follows.

    Only ``lsn`` decides, so changes that arrive after the delete are erased as
    well. Deletes are reduced to one row per id before they meet the changes.
    """
    deletes = changes.where((F.col("op") == "d") & F.col("id").isNotNull()).groupBy(F.col("id").alias("gone")).agg(
        F.max("lsn").alias("gone_at"))
    marked = changes.join(deletes, F.col("id") == F.col("gone"), "left").withColumn(
        "erased", F.coalesce(F.col("gone_at") > F.col("lsn"), F.lit(False)))
    return marked.select(*[F.when(~F.col("erased"), F.col(c)).alias(c) if c in ROW_FIELDS else F.col(c)
                           for c in changes.columns], "erased")


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """The archived change log without personal data of deleted customers, written as a new archive."""
    out = new_work_dir(spark, "customer_erasure")
    erase_deleted(customer_change_decode(spark, folder)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def version_history(changes: DataFrame) -> DataFrame:
    """Every row image a change set, with the time from which and until which it held.

    Changes of an id follow each other by ``lsn``; redelivered ones count once.
    A delete ends the version before it and has no row of its own.
    """
    following = F.lead("change_time").over(Window.partitionBy("id").orderBy("lsn"))
    last = F.lead("lsn").over(Window.partitionBy("id").orderBy("lsn")).isNull()
    versions = changes.where(F.col("id").isNotNull()).dropDuplicates(["id", "lsn"]).select(
        "id", "lsn", "op", *ROW_FIELDS, F.col("change_time").alias("valid_from"),
        following.alias("valid_to"), last.alias("is_current"))
    return versions.where(F.col("op") != "d")


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of every customer, from the change feed."""
    return version_history(decode_changes(load_change_messages(spark, folder)))


# ---------------------------------------------------------------- DuckDB statements

DECODED_CHANGES_SQL = """
SELECT topic, partition, "offset", j->>'$.payload.op' AS op,
       CASE WHEN json_type(j, '$.payload.after') = 'OBJECT' THEN (j->>'$.payload.after.id')::BIGINT
            ELSE (j->>'$.payload.before.id')::BIGINT END AS id,
       (j->>'$.payload.source.lsn')::BIGINT AS lsn, (j->>'$.payload.source.txId')::BIGINT AS tx_id,
       (j->>'$.payload.ts_ms')::BIGINT AS ts_ms, make_timestamp((j->>'$.payload.ts_ms')::BIGINT * 1000) AS change_time,
       (j->>'$.payload.source.snapshot')::BOOLEAN AS snapshot,
       j->>'$.payload.after.first_name' AS first_name, j->>'$.payload.after.last_name' AS last_name,
       j->>'$.payload.after.email' AS email
FROM (SELECT topic, partition, "offset", decode(value)::JSON AS j FROM change_messages WHERE value IS NOT NULL)
"""

CUSTOMER_CHANGE_DECODE_SQL = DECODED_CHANGES_SQL

CUSTOMER_ERASURE_SQL = f"""
WITH c AS ({DECODED_CHANGES_SQL}),
g AS (SELECT id, max(lsn) AS gone_at FROM c WHERE op = 'd' GROUP BY id),
e AS (SELECT c.*, coalesce(g.gone_at > c.lsn, false) AS erased FROM c LEFT JOIN g USING (id))
SELECT * REPLACE ({', '.join(f"CASE WHEN NOT erased THEN {c} END AS {c}" for c in ROW_FIELDS)}) FROM e
"""

CUSTOMER_CDC_APPLY_SQL = f"""
WITH c AS ({DECODED_CHANGES_SQL}),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) AS rn FROM c) WHERE rn = 1)
SELECT id, first_name, last_name, email FROM latest WHERE op <> 'd'
UNION ALL
SELECT id, first_name, last_name, email FROM shop_customers WHERE id NOT IN (SELECT id FROM latest)
"""

CUSTOMER_CHANGE_OUT_OF_ORDER_SQL = f"""
SELECT topic, partition, "offset", id, op, lsn, max_earlier_lsn FROM (
  SELECT *, max(lsn) OVER (PARTITION BY topic, partition ORDER BY "offset"
                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_lsn
  FROM ({DECODED_CHANGES_SQL}))
WHERE lsn < max_earlier_lsn
"""

CUSTOMER_CHANGE_REDELIVERIES_SQL = f"""
SELECT id, lsn, op, count(*) AS deliveries, min("offset") AS first_offset, max("offset") AS last_offset
FROM ({DECODED_CHANGES_SQL}) GROUP BY id, lsn, op HAVING count(*) >= 2
"""

CUSTOMER_HISTORY_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id, lsn) * FROM ({DECODED_CHANGES_SQL}) WHERE id IS NOT NULL),
v AS (SELECT id, lsn, op, first_name, last_name, email, change_time AS valid_from,
             lead(change_time) OVER w AS valid_to, lead(lsn) OVER w IS NULL AS is_current
      FROM c WINDOW w AS (PARTITION BY id ORDER BY lsn))
SELECT * FROM v WHERE op <> 'd'
"""
