"""Load many quote deliveries one by one, with one chain of loads per table.

A delivery passes stage, registry, operational store, hub and satellite. Each
table has a chain of its own that takes the deliveries in date order, and a load
only waits for those it reads: while the satellite takes one delivery, the stage
is already some deliveries ahead. Every load appends what its table lacks, so
that running a delivery again adds nothing.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.warehouse import (HASHDIFF_ORDER, QUOTE_DATE_FORMAT, Warehouse, convert_quotes,
                                       land_as_text, load_quote_lines, new_registry_rows, newest_loads,
                                       table_sizes)
from tidewater.schemas import MEASURES, REGISTRY, REJECTED_QUOTES, STAGE
from tidewater.session import new_work_dir

# {few} limits a scan to as many tasks as the largest delivery needs. With a single
# task the whole statement runs without a shuffle.
STAGE_LACKS = f"""
SELECT {{few}} {', '.join(STAGE.names)} FROM {{landed}} WHERE delivery_date = {{day}} AND reason IS NULL
EXCEPT ALL SELECT {{few}} {', '.join(STAGE.names)} FROM {{db}}.stage WHERE business_dt = {{day}}
"""

REJECTS_LACKS = f"""
SELECT {{few}} {', '.join(REJECTED_QUOTES.names)} FROM {{landed}} WHERE delivery_date = {{day}} AND reason IS NOT NULL
EXCEPT ALL SELECT {{few}} {', '.join(REJECTED_QUOTES.names)} FROM {{db}}.stage_rejects WHERE delivery_date = {{day}}
"""

# Of conflicting rows for a currency and day, the one with the smallest measures stays.
STORE_LACKS = f"""
WITH quotes AS (SELECT {{few}} dt, cur_id, struct({', '.join(MEASURES)}) AS m FROM {{db}}.stage WHERE business_dt = {{day}}),
stored AS (SELECT {{few}} dt, cur_id FROM {{db}}.ods WHERE business_dt = {{day}} AND file_id = {{file_id}}),
picked AS (SELECT dt, cur_id, min(m) AS m FROM quotes GROUP BY dt, cur_id)
SELECT {{file_id}} AS file_id, {{load_ts}} AS load_ts, {{day}} AS business_dt, dt, cur_id, m.*
FROM picked p LEFT ANTI JOIN stored s ON p.dt <=> s.dt AND p.cur_id <=> s.cur_id
"""

HUB_LACKS = """
WITH keys AS (SELECT {few} md5(cur_id) AS hk_cur_id, cur_id FROM {db}.stage WHERE business_dt = {day}),
stored AS (SELECT {few} hk_cur_id FROM {db}.hub)
SELECT DISTINCT hk_cur_id, {file_id} AS file_id, {load_ts} AS load_ts, cur_id
FROM keys k LEFT ANTI JOIN stored s ON k.hk_cur_id <=> s.hk_cur_id
"""

# A version's digest covers its day, so equal versions lie in the same month.
SATELLITE_LACKS = f"""
WITH quotes AS (SELECT {{few}} md5(cur_id) AS hk_cur_id, struct(dt, {', '.join(MEASURES)}) AS v, md5(concat_ws('',
    {', '.join(f"coalesce(string({c}), 'NULL')" for c in ['dt', *HASHDIFF_ORDER])})) AS hashdiff
  FROM {{db}}.stage WHERE business_dt = {{day}}),
stored AS (SELECT {{few}} hk_cur_id, hashdiff FROM {{db}}.satellite WHERE dt_month IN ({{months}})),
picked AS (SELECT hk_cur_id, hashdiff, min(v) AS v FROM quotes GROUP BY hk_cur_id, hashdiff)
SELECT hk_cur_id, {{file_id}} AS file_id, {{load_ts}} AS load_ts, hashdiff, v.*, trunc(v.dt, 'month') AS dt_month
FROM picked p LEFT ANTI JOIN stored s ON p.hk_cur_id <=> s.hk_cur_id AND p.hashdiff <=> s.hashdiff
"""

LACKS = {"stage": STAGE_LACKS, "stage_rejects": REJECTS_LACKS, "ods": STORE_LACKS, "hub": HUB_LACKS,
         "satellite": SATELLITE_LACKS}


class DeliveryChains:
    """The loads of ``wh``, each table's in a thread of its own; every load runs ``runs`` times."""

    def __init__(self, wh: Warehouse, landed: str, tasks: int, runs: int):
        self.wh, self.runs = wh, runs
        self.names = {"db": wh.db, "landed": landed, "few": f"/*+ COALESCE({tasks}) */"}
        self.chains = {table: ThreadPoolExecutor(1, f"load-{table}") for table in (*LACKS, "registry")}
        self.loads: list[Future] = []

    def _append(self, table: str, delivery: Row, **values: str) -> None:
        lacking = LACKS[table].format(day=f"DATE'{delivery.delivery_date}'", **self.names, **values)
        for _ in range(self.runs):
            self.wh.spark.sql(f"INSERT INTO {self.wh.name(table)} BY NAME {lacking}")

    def _register(self, delivery: Row, staged: Future) -> tuple:
        """``(file_id, load_ts, business_dt)`` of the load that the delivery counts under."""
        staged.result()
        day = delivery.delivery_date
        for _ in range(self.runs):
            known = self.wh.table("registry").collect()  # one row per delivery
            fresh = new_registry_rows([day], known, datetime(day.year, day.month, day.day, tzinfo=timezone.utc))
            self.wh.register(fresh)
        return newest_loads(known + [Row(**dict(zip(REGISTRY.names, row))) for row in fresh], [day])[0]

    def _load(self, table: str, delivery: Row, registered: Future) -> None:
        file_id, load_ts, _ = registered.result()
        self._append(table, delivery, file_id=f"{file_id}L",
                     load_ts=f"TIMESTAMP'{load_ts.astimezone(timezone.utc):%Y-%m-%d %H:%M:%S}+00:00'",
                     months=", ".join(f"DATE'{month}'" for month in sorted(delivery.months)))

    def add(self, delivery: Row) -> None:
        """Queue all loads of a delivery behind those of the deliveries before it."""
        if delivery.rejected:
            self.loads.append(self.chains["stage_rejects"].submit(self._append, "stage_rejects", delivery))
        if delivery.received > delivery.rejected:
            staged = self.chains["stage"].submit(self._append, "stage", delivery)
            registered = self.chains["registry"].submit(self._register, delivery, staged)
            self.loads += [staged, registered, *[self.chains[table].submit(self._load, table, delivery, registered)
                                                 for table in ("ods", "hub", "satellite")]]

    def finish(self) -> None:
        """Wait for all queued loads; the first failure is raised and ends the chains."""
        try:
            for load in self.loads:
                load.result()
        finally:
            for chain in self.chains.values():
                chain.shutdown(cancel_futures=True)


def replay_deliveries(raw: DataFrame, root: str, runs_per_delivery: int = 2,
                      rows_per_task: int = 1_000_000, date_format: str = QUOTE_DATE_FORMAT) -> Warehouse:
    """Load each delivery of ``raw`` in date order into a new warehouse, ``runs_per_delivery`` times each.

    Each delivery is loaded as of its own midnight (UTC). The converted rows are
    first landed in one partition per delivery, so that a load reads its
    delivery alone. While the replay runs, the plans of its session are sized
    for the largest delivery.
    """
    spark = raw.sparkSession
    converted = convert_quotes(land_as_text(raw), date_format)
    converted.hint("rebalance", "delivery_date").write.partitionBy("delivery_date").parquet(f"{root}/landed")
    rows = spark.read.schema(converted.schema).parquet(f"{root}/landed")
    # One row per delivery, so bounded by the calendar.
    deliveries = sorted(rows.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("received"), F.count("reason").alias("rejected"),
        F.collect_set(F.trunc("dt", "month")).alias("months")).collect(), key=lambda r: r.delivery_date)
    tasks = 1 + max((d.received for d in deliveries), default=0) // rows_per_task
    wh = Warehouse(spark, f"{root}/tables", buckets=tasks)
    wh.create_tables()
    rows.createOrReplaceTempView(f"{wh.db}_landed")
    sized = {"spark.sql.shuffle.partitions": str(tasks)}
    if tasks == 1:  # nothing to shuffle, so neither broadcasts nor re-planning can save any
        sized |= {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    usual = {key: spark.conf.get(key) for key in sized}
    chains = DeliveryChains(wh, f"{wh.db}_landed", tasks, runs_per_delivery)
    try:
        for key, value in sized.items():
            spark.conf.set(key, value)
        for delivery in deliveries:
            chains.add(delivery)
    finally:
        chains.finish()
        for key, value in usual.items():
            spark.conf.set(key, value)
    return wh


def warehouse_delivery_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery in date order, twice each, and report the table sizes."""
    loader = spark.newSession()
    return table_sizes(replay_deliveries(load_quote_lines(loader, folder), new_work_dir(spark, "warehouse_replay")))
