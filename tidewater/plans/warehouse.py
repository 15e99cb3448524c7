"""Repeatable warehouse loads for daily coin quotes: stage -> registry -> ODS,
hub and satellite -> current view -> monthly mart.

Raw deliveries arrive weekly as text and re-send the previous three weeks, so
the same (currency, day) is delivered up to three times, sometimes corrected.
Every load here is an anti-join against what is already stored followed by an
append, which makes each step safe to rerun: a second run of the same delivery
adds nothing.

Tables live in their own catalog database (Parquet, one folder per table under
the warehouse root). The registry is written before the loads that read its
ids. Stage, rejects and ODS are partitioned by business date and the satellite
by quote month, so the rerun check of a load reads only the partitions of the
dates that load carries, never the whole stored history.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.casting import (decimal_or_null, is_plain_decimal, parse_date,
                                         signed_decimal_text)
from tidewater.functions.hashing import hash_diff, hash_key
from tidewater.functions.text import digits_only
from tidewater.operators.aggregates import period_average
from tidewater.operators.quality import check_constraints
from tidewater.operators.ranking import first_per_key
from tidewater.schemas import (COIN_QUOTE_LINES, HUB, MEASURES, ODS, REGISTRY, REJECTED_QUOTES,
                               SATELLITE, STAGE)
from tidewater.session import new_work_dir
from tidewater.sources.files import read_table

SOURCE = "FILE_CSV"
FILE_NAME = "STG_OPER"
QUOTE_DATE_FORMAT = "MMM d, yyyy"
# A whole history spreads over many months, each with all buckets.
ROWS_PER_BUCKET = 10_000_000
RAW_COLUMNS = [f.name for f in COIN_QUOTE_LINES.fields]
# Raw text column feeding each stage measure.
MEASURE_SOURCES = {"price_open": "open", "price_max": "high", "price_min": "low",
                   "price_close": "close", "market_vol_usd": "volume",
                   "market_cap_usd": "market_cap"}
PRICES = ["price_open", "price_max", "price_min", "price_close"]
# Field order of the satellite's change digest: min comes before max.
HASHDIFF_ORDER = ["price_open", "price_min", "price_max", "price_close",
                  "market_vol_usd", "market_cap_usd"]
# The satellite as stored: the public columns plus the month of ``dt``, its
# partition column (a delivery touches one or two months).
SATELLITE_STORED = T.StructType(SATELLITE.fields + [T.StructField("dt_month", T.DateType())])
STAGE_SIGNED = T.StructType(STAGE.fields[:7] + [
    T.StructField(m, T.DecimalType(38, 6)) for m in ("market_vol_usd", "market_cap_usd")])


def load_quote_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "coin_quote_lines", COIN_QUOTE_LINES)


# --------------------------------------------------------------------------- stage

def land_as_text(raw: DataFrame) -> DataFrame:
    """Raw rows with every quote column as text, as a CSV landing holds them.

    ``delivery_date`` is the delivery's business day (file metadata, not a CSV
    column) and stays a date, so filters on it reach the scan.
    """
    return raw.select("delivery_date",
                      *[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[1:]])


def _price_ok(text: Column) -> Column:
    return text.isNull() | (is_plain_decimal(text) & decimal_or_null(text).isNotNull())


def _digits_measure(text: Column) -> Column:
    """Digit-stripped text as decimal(18,6); empty, NULL or >= 10^12 gives NULL."""
    return decimal_or_null(F.nullif(digits_only(text), F.lit("")))


def _signed_measure(text: Column) -> tuple[Column, Column]:
    """(value, ok) for a signed decimal with thousands commas, kept as decimal(38,6)."""
    t = signed_decimal_text(text)
    blank = text.isNull() | (t == "-")
    value = F.when(~blank & t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"),
                   decimal_or_null(t, 38, 6))
    return value, blank | value.isNotNull()


def convert_quotes(landed: DataFrame, date_format: str = QUOTE_DATE_FORMAT,
                   signed: bool = False) -> DataFrame:
    """Raw text columns plus the converted stage columns and a reject ``reason``.

    ``reason`` is ``bad_date`` when the date is NULL or does not match
    ``date_format``, else ``bad_number`` when a price (or, with ``signed``, a
    volume or cap) is text that is not a plain decimal or needs more than 12
    integer digits; NULL when the row converts.
    """
    dt = parse_date(F.col("date"), date_format)
    prices = {m: decimal_or_null(F.col(MEASURE_SOURCES[m])) for m in PRICES}
    numbers_ok = F.lit(True)
    for m in PRICES:
        numbers_ok = numbers_ok & _price_ok(F.col(MEASURE_SOURCES[m]))
    if signed:
        vol, vol_ok = _signed_measure(F.col("volume"))
        cap, cap_ok = _signed_measure(F.col("market_cap"))
        numbers_ok = numbers_ok & vol_ok & cap_ok
    else:
        vol, cap = _digits_measure(F.col("volume")), _digits_measure(F.col("market_cap"))
    reason = (F.when(dt.isNull(), F.lit("bad_date"))
              .when(~numbers_ok, F.lit("bad_number")))
    return landed.select(
        *RAW_COLUMNS,
        F.col("delivery_date").cast("date").alias("business_dt"), dt.alias("dt"),
        F.col("currency").alias("cur_id"),
        *[prices[m].alias(m) for m in PRICES],
        vol.alias("market_vol_usd"), cap.alias("market_cap_usd"),
        reason.alias("reason"))


def stage_quotes(raw: DataFrame, date_format: str = QUOTE_DATE_FORMAT,
                 signed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split raw quote rows into (stage rows, rejected raw rows with their reason)."""
    return split_converted(convert_quotes(land_as_text(raw), date_format, signed), signed)


def split_converted(converted: DataFrame, signed: bool = False) -> tuple[DataFrame, DataFrame]:
    """(stage rows, rejected raw rows) of a ``convert_quotes`` result."""
    stage_cols = [f.name for f in (STAGE_SIGNED if signed else STAGE).fields]
    good = converted.where(F.col("reason").isNull()).select(*stage_cols)
    bad = (converted.where(F.col("reason").isNotNull())
           .select(F.col("delivery_date").cast("date").alias("delivery_date"),
                   *RAW_COLUMNS[1:], "reason"))
    return good, bad


def numeric_overflow_report(raw: DataFrame) -> DataFrame:
    """Volume and cap texts that digit stripping damages or nulls, one row per issue."""
    cells = raw.select("delivery_date", "currency", "date", F.explode(F.array(
        F.struct(F.lit("volume").alias("column_name"), F.col("volume").alias("raw_value")),
        F.struct(F.lit("market_cap").alias("column_name"),
                 F.col("market_cap").alias("raw_value")))).alias("c")
    ).select("delivery_date", "currency", "date", "c.*").where(F.col("raw_value").isNotNull())
    text = F.col("raw_value")
    has_digit = text.rlike("[0-9]")
    significant = F.regexp_replace(digits_only(text), "^0+", "")
    issues = F.array(
        F.when(text.contains("-") & has_digit, F.lit("sign_dropped")),
        F.when(text.contains(".") & has_digit, F.lit("point_dropped")),
        F.when(has_digit & (F.length(significant) >= 13), F.lit("overflow")),
        F.when(~has_digit, F.lit("unknown")))
    return (cells.select("*", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
            .select("delivery_date", "currency", "date", "column_name", "raw_value", "issue"))


def stage_constraint_report(stage: DataFrame) -> DataFrame:
    """Violations of the stage table's declared key, NOT NULL and length constraints."""
    return check_constraints(stage, ["dt", "cur_id"], ["business_dt", "dt", "cur_id"],
                             {"cur_id": 64}, key_name="pk_dt_cur_id")


# --------------------------------------------------------------------------- loads

def _null_safe_anti(df: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` not present in ``existing`` on ``keys``, NULL matching NULL."""
    other = existing.select(*[F.col(k).alias(f"__e_{k}") for k in keys])
    cond = [df[k].eqNullSafe(other[f"__e_{k}"]) for k in keys]
    return df.join(other, cond, "left_anti")


def _null_safe_semi(df: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` appear in ``keys_df``, NULL matching NULL."""
    other = keys_df.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
    return df.join(other, [df[k].eqNullSafe(other[f"__k_{k}"]) for k in keys], "left_semi")


def new_registry_rows(staged_days: list[date], registry: list[Row], as_of: datetime,
                      source: str = SOURCE, file_name: str = FILE_NAME) -> list[tuple]:
    """One new load per staged business date not yet registered for (source, file_name).

    Ids continue from the registry's largest id in business-date order.
    """
    known = {r["business_dt"] for r in registry if (r["source"], r["file_name"]) == (source, file_name)}
    last = max((r["file_id"] for r in registry), default=0)
    return [(last + i, source, file_name, day, as_of)
            for i, day in enumerate(sorted(set(staged_days) - known), start=1)]


def newest_loads(registry: list[Row], days: list[date],
                 source: str = SOURCE, file_name: str = FILE_NAME) -> list[tuple]:
    """``(file_id, load_ts, business_dt)`` of the newest load of each of ``days``."""
    newest = {}
    for load in sorted(registry, key=lambda r: (r["load_ts"].timestamp(), r["file_id"])):
        if load["business_dt"] in days and (load["source"], load["file_name"]) == (source, file_name):
            newest[load["business_dt"]] = (load["file_id"], load["load_ts"], load["business_dt"])
    return list(newest.values())


def _rows_of_values(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few rows as literals of the plan, without a Python worker to read them."""
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
               for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def tag_with_loads(stage_batch: DataFrame, loads: list[tuple]) -> DataFrame:
    """Stage rows with the ``file_id`` and ``load_ts`` of their business date's load."""
    # One row per business date, so bounded by the calendar.
    schema = T.StructType([REGISTRY[name] for name in ("file_id", "load_ts", "business_dt")])
    if not loads:
        return stage_batch.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields[:2]])
    table = _rows_of_values(stage_batch.sparkSession, loads, schema)
    return stage_batch.join(F.broadcast(table), "business_dt")


def ods_rows(tagged: DataFrame) -> DataFrame:
    """One row per (file_id, dt, cur_id); conflicting stage rows keep the smallest measures."""
    cols = [f.name for f in ODS.fields]
    return first_per_key(tagged.select(*cols), ["file_id", "dt", "cur_id"], MEASURES).select(*cols)


def hub_rows(tagged: DataFrame) -> DataFrame:
    """One row per business key with its hash and the first load that brought it."""
    first = tagged.groupBy("cur_id").agg(F.min(F.struct("file_id", "load_ts")).alias("f"))
    return first.select(hash_key(F.col("cur_id")).alias("hk_cur_id"), "f.file_id", "f.load_ts",
                        "cur_id")


def with_hashes(tagged: DataFrame) -> DataFrame:
    """Adds ``hk_cur_id`` and the change digest ``hashdiff``, computed once."""
    return tagged.select(
        "*", hash_key(F.col("cur_id")).alias("hk_cur_id"),
        hash_diff(F.col("dt"), *[F.col(m) for m in HASHDIFF_ORDER]).alias("hashdiff"))


def satellite_rows(tagged: DataFrame) -> DataFrame:
    """One row per distinct (hk_cur_id, hashdiff), from the earliest load holding it."""
    cols = [f.name for f in SATELLITE.fields]
    versions = with_hashes(tagged).select(*cols)
    return first_per_key(versions, ["hk_cur_id", "hashdiff"], ["file_id"]).select(*cols)


def satellite_latest_rows(tagged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Versions that differ from the version before them, per (hk_cur_id, dt).

    Within a currency-day, versions are walked in (file_id, hashdiff) order; a
    version is kept when it differs from its predecessor, so A, B, A keeps all
    three. With ``existing``, versions already stored are skipped and the
    stored history of the touched currency-days (a handful of rows each) is
    walked together with the new ones, so reruns and late loads add nothing
    twice.
    """
    cols = [f.name for f in SATELLITE.fields]
    version_key = ["hk_cur_id", "dt", "file_id", "hashdiff"]
    cand = with_hashes(tagged).select(*cols).dropDuplicates(version_key)
    if existing is not None:
        cand = _null_safe_anti(cand, existing, version_key)
        days = cand.select("hk_cur_id", "dt").distinct()
        history = _null_safe_semi(existing.select(*cols), days, ["hk_cur_id", "dt"])
        walk = cand.withColumn("__new", F.lit(True)).unionByName(
            history.withColumn("__new", F.lit(False)))
    else:
        walk = cand.withColumn("__new", F.lit(True))
    prev = F.lag("hashdiff").over(Window.partitionBy("hk_cur_id", "dt")
                                  .orderBy("file_id", "hashdiff"))
    return (walk.withColumn("__prev", prev)
            .where(F.col("__new") & (F.col("__prev").isNull() | (F.col("__prev") != F.col("hashdiff"))))
            .select(*cols))


def current_view(hub: DataFrame, satellite: DataFrame) -> DataFrame:
    """Newest satellite version per (cur_id, dt), joined back to the business key.

    Ties on ``load_ts`` go to the larger ``file_id``, then the larger ``hashdiff``.
    Grouping and joining both go by hash key, as the tables are bucketed.
    """
    newest = first_per_key(satellite.select("hk_cur_id", "dt", "load_ts", "file_id", "hashdiff", *MEASURES),
                           ["hk_cur_id", "dt"], ["load_ts", "file_id", "hashdiff"], newest=True)
    return newest.join(hub.select("hk_cur_id", "cur_id"), "hk_cur_id").select("cur_id", "dt", *MEASURES)


def monthly_mart(current: DataFrame) -> DataFrame:
    """Monthly average of each current measure per currency."""
    return period_average(current, ["cur_id"], "dt", "month", MEASURES)


def ods_current(ods: DataFrame) -> DataFrame:
    """Newest stored row per (cur_id, dt), straight from the operational store."""
    return first_per_key(ods.select("cur_id", "dt", "file_id", *MEASURES), ["cur_id", "dt"],
                         ["file_id"], newest=True).select("cur_id", "dt", "file_id", *MEASURES)


def view_ods_mismatch(ods_latest: DataFrame, view: DataFrame) -> DataFrame:
    """Currency-days whose current view differs from the newest stored row."""
    o, v = ods_latest.alias("o"), view.alias("v")
    joined = o.join(v, (F.col("o.cur_id") == F.col("v.cur_id")) & (F.col("o.dt") == F.col("v.dt")))
    diffs = F.filter(F.array(*[F.when(~F.col(f"o.{m}").eqNullSafe(F.col(f"v.{m}")), F.lit(m))
                               for m in MEASURES]), lambda x: x.isNotNull())
    return (joined.select(F.col("o.cur_id").alias("cur_id"), F.col("o.dt").alias("dt"),
                          F.col("o.file_id").alias("ods_file_id"),
                          F.col("o.price_close").alias("ods_price_close"),
                          F.col("v.price_close").alias("view_price_close"),
                          diffs.alias("differing_columns"))
            .where(F.size("differing_columns") > 0))


def age_partition(dt: Column, as_of: Column) -> tuple[Column, Column]:
    """(grain, first day) of the partition that holds ``dt`` when the store is seen from ``as_of``."""
    grain = (F.when(dt >= F.trunc(as_of, "month"), F.lit("day"))
             .when(F.year(dt) >= F.year(as_of) - 1, F.lit("month")).otherwise(F.lit("year")))
    start = (F.when(grain == "day", dt).when(grain == "month", F.trunc(dt, "month"))
             .otherwise(F.trunc(dt, "year")))
    return grain, start


def calendar_partitions(ods: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Rows per age-based partition: days this month, months this and last year, years before.

    ``as_of`` defaults to the largest business date in the store.
    """
    if as_of is None:
        as_of = ods.select(F.max("business_dt")).scalar()
    grain, start = age_partition(F.col("dt"), as_of)
    return (ods.groupBy(start.alias("partition_start"), grain.alias("grain"))
            .agg(F.count(F.lit(1)).alias("rows")))


# --------------------------------------------------------------------------- tables

def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@dataclass
class Warehouse:
    """The warehouse tables under ``root``, registered in their own database.

    Hub and satellite are stored in ``buckets`` by hash key, so that joining them
    moves no rows. Give one bucket per million rows or so of a quote month.
    """

    spark: SparkSession
    root: str
    source: str = SOURCE
    file_name: str = FILE_NAME
    satellite_compare: str = "history"
    buckets: int = 1

    TABLES = {"stage": (STAGE, "business_dt"), "stage_rejects": (REJECTED_QUOTES, "delivery_date"),
              "registry": (REGISTRY, None), "ods": (ODS, "business_dt"),
              "hub": (HUB, None), "satellite": (SATELLITE_STORED, "dt_month")}
    PUBLIC = {"satellite": SATELLITE}
    BUCKETED_BY = {"hub": "hk_cur_id", "satellite": "hk_cur_id"}

    def __post_init__(self):
        self.db = f"dwh_{uuid.uuid4().hex[:10]}"
        self._pool: ThreadPoolExecutor | None = None

    def name(self, table: str) -> str:
        return f"{self.db}.{table}"

    def create_tables(self) -> None:
        """Create the database and every table if absent (idempotent)."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db} LOCATION '{self.root}'")
        for table, (schema, part) in self.TABLES.items():
            layout = f" PARTITIONED BY ({part})" if part else ""
            if table in self.BUCKETED_BY:
                key = self.BUCKETED_BY[table]
                layout += f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) "
                           f"USING parquet{layout} LOCATION '{self.root}/{table}'")

    def table(self, table: str) -> DataFrame:
        schema = self.PUBLIC.get(table, self.TABLES[table][0])
        return self.spark.table(self.name(table)).select(*[f.name for f in schema.fields])

    def append(self, table: str, rows: DataFrame) -> None:
        """Append by column name (partition columns go last, as the table stores them).

        Rows bound for a partitioned table are rebalanced by the partition
        column first, so each partition gets few, well-sized files; adaptive
        execution splits a partition too large for one task.
        """
        stored = self.spark.table(self.name(table)).columns
        part = self.TABLES[table][1]
        if table == "satellite":
            rows = rows.withColumn("dt_month", F.trunc("dt", "month"))
        if part:
            rows = rows.hint("rebalance", part)
        rows.select(*[F.col(c) for c in stored]).write.insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))

    def load_delivery(self, raw: DataFrame, as_of: datetime,
                      date_format: str = QUOTE_DATE_FORMAT,
                      loads: tuple[str, ...] = ("registry", "ods", "hub", "satellite"),
                      converted: DataFrame | None = None, days: list[date] | None = None) -> None:
        """Stage one delivery (or many) and run the registry, ODS, hub and satellite loads.

        Every step only appends what is not stored yet, so rerunning a delivery
        adds no rows, and a second file for a staged date adds the rows that
        the first one lacked. ``loads`` picks the loads after the stage (the
        registry runs whenever a later one does). ``converted`` may carry
        ``raw`` already passed through ``convert_quotes``, and ``days`` its dates.

        Dates and load ids are read as values, at most one per calendar day, so
        every lookup names the partitions it needs.
        """
        own = converted is None
        if own:  # both the stage and the rejects read it
            converted = convert_quotes(land_as_text(raw), date_format).persist()
        days = days or [r[0] for r in converted.select("business_dt").distinct().collect()]
        good, bad = split_converted(converted)
        self._append_all([
            ("stage", good.exceptAll(self.table("stage").where(F.col("business_dt").isin(days)))),
            ("stage_rejects", bad.exceptAll(
                self.table("stage_rejects").where(F.col("delivery_date").isin(days))))])
        if own:
            converted.unpersist()
        if not loads:
            return
        staged = self._staged(days)
        registry = self.table("registry").collect()
        fresh = new_registry_rows([r["business_dt"] for r in staged], registry, as_of, self.source, self.file_name)
        if fresh:
            self.register(fresh)
            registry += [Row(**dict(zip(REGISTRY.names, row))) for row in fresh]
        targets = [table for table in ("ods", "hub", "satellite") if table in loads]
        if targets:
            self.load_pending(self.publish_pending(days, targets, staged, registry))

    def register_again(self, as_of: datetime) -> None:
        """Register every known business date once more, so that later loads run under new ids."""
        registry = self.table("registry").collect()
        own = [r["business_dt"] for r in registry if (r["source"], r["file_name"]) == (self.source, self.file_name)]
        last = max((r["file_id"] for r in registry), default=0)
        rows = [(last + i, self.source, self.file_name, day, as_of) for i, day in enumerate(sorted(set(own)), start=1)]
        self.register(rows)

    def register(self, rows: list[tuple]) -> None:
        """Append loads to the registry."""
        if rows:
            self.append("registry", _rows_of_values(self.spark, rows, REGISTRY))

    def _staged(self, days: list[date]) -> list[Row]:
        """Those of ``days`` that have staged rows, with the months that the rows quote."""
        batch = self.table("stage").where(F.col("business_dt").isin(days))
        return batch.groupBy("business_dt").agg(F.collect_set(F.trunc("dt", "month")).alias("months")).collect()

    def publish_pending(self, days: list[date], targets: list[str] = ("ods", "hub", "satellite"),
                        staged: list[Row] | None = None, registry: list[Row] | None = None) -> dict[str, str]:
        """Publish per target table a view of the staged rows of ``days`` that it still lacks.

        The days count under their newest registered load. Once ``load_pending``
        has run, the views are empty.
        """
        staged = self._staged(days) if staged is None else staged
        registry = self.table("registry").collect() if registry is None else registry
        batch = self.table("stage").where(F.col("business_dt").isin(days))
        tagged = tag_with_loads(batch, newest_loads(registry, days, self.source, self.file_name))
        views = {}
        for target in targets:
            if target == "ods":
                existing = self.table("ods").where(F.col("business_dt").isin(days))
                rows = _null_safe_anti(ods_rows(tagged), existing, ["file_id", "business_dt", "dt", "cur_id"])
            elif target == "hub":
                rows = _null_safe_anti(hub_rows(tagged), self.table("hub"), ["hk_cur_id"])
            else:
                # A version's hashdiff covers its day, so stored versions that can
                # match lie in the months these days quote.
                months = sorted({month for r in staged for month in r["months"]})
                stored = self.spark.table(self.name("satellite")).where(F.col("dt_month").isin(months)).select(
                    *SATELLITE.names)
                if self.satellite_compare == "latest":
                    rows = satellite_latest_rows(tagged, stored)
                else:
                    rows = _null_safe_anti(satellite_rows(tagged), stored, ["hk_cur_id", "hashdiff"])
            views[target] = f"{self.db}_{target}_pending"
            rows.createOrReplaceTempView(views[target])
        return views

    def load_pending(self, views: dict[str, str]) -> None:
        """Append what the pending-row views hold to their tables.

        Store, hub and satellite only read the stage and the registry, so their
        jobs run side by side.
        """
        self._append_all([(target, self.spark.table(view)) for target, view in views.items()])

    def _append_all(self, pending: list[tuple[str, DataFrame]]) -> None:
        """Append to several independent tables as concurrent Spark jobs.

        The worker threads are kept for the warehouse's lifetime: each Python
        thread holds its own gateway connection to the JVM, which is costly
        to open and close for every load.
        """
        if self._pool is None:
            self._pool = ThreadPoolExecutor(max_workers=3, thread_name_prefix="dwh-load")
        for done in [self._pool.submit(self.append, table, rows) for table, rows in pending]:
            done.result()

    def close(self) -> None:
        """Release the load threads (they are started again on the next load)."""
        if self._pool is not None:
            self._pool.shutdown()
            self._pool = None

    def publish_current_view(self) -> str:
        """Publish the current view as a temporary view over hub and satellite."""
        view = f"{self.db}_current_view"
        current_view(self.table("hub"), self.table("satellite")).createOrReplaceTempView(view)
        return view


def delivery_clock(raw: DataFrame) -> datetime:
    """Default load time of a batch: midnight (UTC) of its latest delivery date.

    Stamping loads by their data instead of the wall clock makes a rerun of
    the same input produce the same tables. Without rows it is the epoch.
    """
    day = raw.agg(F.max("delivery_date")).first()[0] or date(1970, 1, 1)
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def loaded_warehouse(spark: SparkSession, folder: str, as_of: datetime | None = None,
                     satellite_compare: str = "history",
                     loads: tuple[str, ...] = ("registry", "ods", "hub", "satellite")) -> Warehouse:
    """A fresh warehouse with the whole quote table loaded at once (``loads`` only)."""
    raw = load_quote_lines(spark, folder)
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"), satellite_compare=satellite_compare,
                   buckets=1 + raw.count() // ROWS_PER_BUCKET)
    wh.create_tables()
    wh.load_delivery(raw, as_of or delivery_clock(raw), loads=loads)
    wh.close()
    return wh


# --------------------------------------------------------------------------- jobs

def coin_stage_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage rows of the whole quote table (read back from the stage table)."""
    return loaded_warehouse(spark, folder, loads=()).table("stage")


def coin_stage_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows the stage load could not convert, with the reason."""
    return loaded_warehouse(spark, folder, loads=()).table("stage_rejects")


def coin_stage_load_signed(spark: SparkSession, folder: str) -> DataFrame:
    """Stage rows keeping signs and points of volume and cap, as decimal(38,6).

    Rejected rows are quarantined next to the output.
    """
    good, bad = stage_quotes(load_quote_lines(spark, folder), signed=True)
    out = new_work_dir(spark, "stage_signed")
    bad.write.mode("errorifexists").parquet(f"{out}/rejects")
    good.write.mode("errorifexists").parquet(f"{out}/stage")
    return spark.read.schema(STAGE_SIGNED).parquet(f"{out}/stage")


def coin_numeric_overflow_report(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and cap texts damaged or nulled by digit stripping."""
    return numeric_overflow_report(load_quote_lines(spark, folder))


def stage_constraint_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Key, NOT NULL and length violations of the staged quotes."""
    return stage_constraint_report(loaded_warehouse(spark, folder, loads=()).table("stage"))


def load_registry_update(spark: SparkSession, folder: str) -> DataFrame:
    """The load registry after registering every business date of the quotes."""
    return loaded_warehouse(spark, folder, loads=("registry",)).table("registry")


def ods_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """The operational store after loading the whole quote table."""
    return loaded_warehouse(spark, folder, loads=("ods",)).table("ods")


def currency_hub_load(spark: SparkSession, folder: str) -> DataFrame:
    """The currency hub after loading the whole quote table."""
    return loaded_warehouse(spark, folder, loads=("hub",)).table("hub")


def currency_satellite_load(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics satellite (compared against all history)."""
    return loaded_warehouse(spark, folder, loads=("satellite",)).table("satellite")


def currency_satellite_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics satellite recording every change against the latest version."""
    return loaded_warehouse(spark, folder, satellite_compare="latest",
                            loads=("satellite",)).table("satellite")


def currency_current_view(spark: SparkSession, folder: str) -> DataFrame:
    """Current measures per currency and day, published as a view."""
    wh = loaded_warehouse(spark, folder, loads=("hub", "satellite"))
    return spark.table(wh.publish_current_view())


def currency_current_view_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current view over the satellite that records every change against the latest
    version, so a value restored to an earlier state becomes current again."""
    wh = loaded_warehouse(spark, folder, satellite_compare="latest", loads=("hub", "satellite"))
    return spark.table(wh.publish_current_view())


def currency_monthly_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly averages of the current measures per currency."""
    wh = loaded_warehouse(spark, folder, loads=("hub", "satellite"))
    return monthly_mart(spark.table(wh.publish_current_view()))


def ods_calendar_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Operational-store rows per age-based calendar partition."""
    return calendar_partitions(loaded_warehouse(spark, folder, loads=("ods",)).table("ods"))


def ods_current_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Newest stored quote per currency and day."""
    return ods_current(loaded_warehouse(spark, folder, loads=("ods",)).table("ods"))


def current_view_ods_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Currency-days where the hub-and-satellite view and the store disagree."""
    wh = loaded_warehouse(spark, folder)
    return view_ods_mismatch(ods_current(wh.table("ods")),
                             spark.table(wh.publish_current_view()))


def table_sizes(wh: Warehouse) -> DataFrame:
    """Row counts of every warehouse table, the current view and the monthly mart."""
    view = wh.spark.table(wh.publish_current_view())
    sizes = [("registry", wh.table("registry")), ("stage", wh.table("stage")),
             ("ods", wh.table("ods")), ("hub", wh.table("hub")),
             ("satellite", wh.table("satellite")), ("current_view", view),
             ("monthly_mart", monthly_mart(view))]
    counts = [df.select(F.lit(name).alias("table_name"),
                        F.count(F.lit(1)).alias("row_count")) for name, df in sizes]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- DuckDB statements
# Statements over the raw ``coin_quote_lines`` table that state what the jobs
# above return for a whole-table load stamped at the latest delivery's midnight.

_PRICE_OK = ("({c} IS NULL OR (regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') "
             "AND TRY_CAST({c} AS DECIMAL(18,6)) IS NOT NULL))")

CONVERTED_QUOTES_SQL = f"""
SELECT *, try_strptime(date, '%b %d, %Y')::DATE AS dt_,
       {' AND '.join(_PRICE_OK.format(c=c) for c in ('open', 'high', 'low', 'close'))} AS nums_ok
FROM coin_quote_lines
"""

COIN_STAGE_LOAD_SQL = f"""
SELECT delivery_date AS business_dt, dt_ AS dt, currency AS cur_id,
       TRY_CAST(open AS DECIMAL(18,6)) AS price_open, TRY_CAST(high AS DECIMAL(18,6)) AS price_max,
       TRY_CAST(low AS DECIMAL(18,6)) AS price_min, TRY_CAST(close AS DECIMAL(18,6)) AS price_close,
       TRY_CAST(NULLIF(regexp_replace(volume, '[^0-9]', '', 'g'), '') AS DECIMAL(18,6)) AS market_vol_usd,
       TRY_CAST(NULLIF(regexp_replace(market_cap, '[^0-9]', '', 'g'), '') AS DECIMAL(18,6)) AS market_cap_usd
FROM ({CONVERTED_QUOTES_SQL}) WHERE dt_ IS NOT NULL AND nums_ok
"""

COIN_STAGE_REJECTS_SQL = f"""
SELECT delivery_date, currency, date, open, high, low, close, volume, market_cap,
       CASE WHEN dt_ IS NULL THEN 'bad_date' ELSE 'bad_number' END AS reason
FROM ({CONVERTED_QUOTES_SQL}) WHERE dt_ IS NULL OR NOT nums_ok
"""

_SIGNED = ("CASE WHEN {c} IS NULL OR trim(replace({c}, ',', '')) = '-' THEN NULL "
           "ELSE TRY_CAST(trim(replace({c}, ',', '')) AS DECIMAL(38,6)) END")
_SIGNED_OK = ("({c} IS NULL OR trim(replace({c}, ',', '')) = '-' OR "
              "(regexp_full_match(trim(replace({c}, ',', '')), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
              "AND TRY_CAST(trim(replace({c}, ',', '')) AS DECIMAL(38,6)) IS NOT NULL))")

COIN_STAGE_LOAD_SIGNED_SQL = f"""
SELECT delivery_date AS business_dt, dt_ AS dt, currency AS cur_id,
       TRY_CAST(open AS DECIMAL(18,6)) AS price_open, TRY_CAST(high AS DECIMAL(18,6)) AS price_max,
       TRY_CAST(low AS DECIMAL(18,6)) AS price_min, TRY_CAST(close AS DECIMAL(18,6)) AS price_close,
       {_SIGNED.format(c='volume')} AS market_vol_usd, {_SIGNED.format(c='market_cap')} AS market_cap_usd
FROM ({CONVERTED_QUOTES_SQL})
WHERE dt_ IS NOT NULL AND nums_ok AND {_SIGNED_OK.format(c='volume')} AND {_SIGNED_OK.format(c='market_cap')}
"""

COIN_NUMERIC_OVERFLOW_REPORT_SQL = r"""
WITH cells AS (
  SELECT delivery_date, currency, date, 'volume' AS column_name, volume AS raw_value FROM coin_quote_lines
  UNION ALL
  SELECT delivery_date, currency, date, 'market_cap', market_cap FROM coin_quote_lines),
c AS (SELECT *, regexp_matches(raw_value, '[0-9]') AS has_digit,
             ltrim(regexp_replace(raw_value, '[^0-9]', '', 'g'), '0') AS sig
      FROM cells WHERE raw_value IS NOT NULL)
SELECT delivery_date, currency, date, column_name, raw_value, 'sign_dropped' AS issue FROM c
  WHERE has_digit AND contains(raw_value, '-')
UNION ALL SELECT delivery_date, currency, date, column_name, raw_value, 'point_dropped' FROM c
  WHERE has_digit AND contains(raw_value, '.')
UNION ALL SELECT delivery_date, currency, date, column_name, raw_value, 'overflow' FROM c
  WHERE has_digit AND length(sig) >= 13
UNION ALL SELECT delivery_date, currency, date, column_name, raw_value, 'unknown' FROM c
  WHERE NOT has_digit
"""

STAGE_CONSTRAINT_REPORT_SQL = f"""
WITH s AS ({COIN_STAGE_LOAD_SQL})
SELECT 'pk_dt_cur_id' AS constraint_name,
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM s GROUP BY dt, cur_id HAVING count(*) > 1)), 0)::BIGINT AS violating_rows
UNION ALL SELECT 'not_null_business_dt', count_if(business_dt IS NULL)::BIGINT FROM s
UNION ALL SELECT 'not_null_dt', count_if(dt IS NULL)::BIGINT FROM s
UNION ALL SELECT 'not_null_cur_id', count_if(cur_id IS NULL)::BIGINT FROM s
UNION ALL SELECT 'max_length_cur_id', count_if(length(cur_id) > 64)::BIGINT FROM s
"""

LOAD_REGISTRY_UPDATE_SQL = f"""
SELECT row_number() OVER (ORDER BY business_dt)::BIGINT AS file_id, 'FILE_CSV' AS source,
       'STG_OPER' AS file_name, business_dt,
       (SELECT max(delivery_date) FROM coin_quote_lines)::TIMESTAMP AS load_ts
FROM (SELECT DISTINCT business_dt FROM ({COIN_STAGE_LOAD_SQL}))
"""

TAGGED_STAGE_SQL = f"""
SELECT r.file_id, r.load_ts, s.* FROM ({COIN_STAGE_LOAD_SQL}) s
JOIN ({LOAD_REGISTRY_UPDATE_SQL}) r USING (business_dt)
"""

_M = "price_open, price_max, price_min, price_close, market_vol_usd, market_cap_usd"

ODS_HISTORY_LOAD_SQL = f"""
SELECT file_id, load_ts, business_dt, dt, cur_id, {_M} FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id, dt, cur_id ORDER BY
     price_open NULLS FIRST, price_max NULLS FIRST, price_min NULLS FIRST,
     price_close NULLS FIRST, market_vol_usd NULLS FIRST, market_cap_usd NULLS FIRST) AS rn
  FROM ({TAGGED_STAGE_SQL})) WHERE rn = 1
"""

CURRENCY_HUB_LOAD_SQL = f"""
SELECT md5(cur_id) AS hk_cur_id, min(file_id) AS file_id, arg_min(load_ts, file_id) AS load_ts, cur_id
FROM ({TAGGED_STAGE_SQL}) GROUP BY cur_id
"""

HASHED_STAGE_SQL = f"""
SELECT *, md5(cur_id) AS hk_cur_id,
       md5(concat(strftime(dt, '%Y-%m-%d'), coalesce(price_open::VARCHAR, 'NULL'),
                  coalesce(price_min::VARCHAR, 'NULL'), coalesce(price_max::VARCHAR, 'NULL'),
                  coalesce(price_close::VARCHAR, 'NULL'), coalesce(market_vol_usd::VARCHAR, 'NULL'),
                  coalesce(market_cap_usd::VARCHAR, 'NULL'))) AS hashdiff
FROM ({TAGGED_STAGE_SQL})
"""

CURRENCY_SATELLITE_LOAD_SQL = f"""
SELECT hk_cur_id, file_id, load_ts, hashdiff, dt, {_M} FROM (
  SELECT *, row_number() OVER (PARTITION BY hk_cur_id, hashdiff ORDER BY file_id) AS rn
  FROM ({HASHED_STAGE_SQL})) WHERE rn = 1
"""

CURRENCY_SATELLITE_LATEST_SQL = f"""
WITH v AS (SELECT DISTINCT ON (hk_cur_id, dt, file_id, hashdiff)
             hk_cur_id, file_id, load_ts, hashdiff, dt, {_M} FROM ({HASHED_STAGE_SQL}))
SELECT hk_cur_id, file_id, load_ts, hashdiff, dt, {_M} FROM (
  SELECT *, lag(hashdiff) OVER (PARTITION BY hk_cur_id, dt ORDER BY file_id, hashdiff) AS prev FROM v)
WHERE prev IS NULL OR prev <> hashdiff
"""

CURRENCY_CURRENT_VIEW_SQL = f"""
SELECT cur_id, dt, {_M} FROM (
  SELECT h.cur_id, s.*, row_number() OVER (PARTITION BY h.cur_id, s.dt
           ORDER BY s.load_ts DESC, s.file_id DESC, s.hashdiff DESC) AS rn
  FROM ({CURRENCY_SATELLITE_LOAD_SQL}) s JOIN ({CURRENCY_HUB_LOAD_SQL}) h USING (hk_cur_id))
WHERE rn = 1
"""

CURRENCY_CURRENT_VIEW_LATEST_SQL = CURRENCY_CURRENT_VIEW_SQL.replace(
    CURRENCY_SATELLITE_LOAD_SQL, CURRENCY_SATELLITE_LATEST_SQL)

CURRENCY_MONTHLY_MART_SQL = f"""
SELECT cur_id, date_trunc('month', dt)::DATE AS month,
  {', '.join(f"sum({m})::DOUBLE / count({m}) AS avg_{m}" for m in MEASURES)}
FROM ({CURRENCY_CURRENT_VIEW_SQL}) GROUP BY 1, 2
"""

ODS_CURRENT_QUOTES_SQL = f"""
SELECT cur_id, dt, file_id, {_M} FROM (
  SELECT *, row_number() OVER (PARTITION BY cur_id, dt ORDER BY file_id DESC) AS rn
  FROM ({ODS_HISTORY_LOAD_SQL})) WHERE rn = 1
"""

ODS_CALENDAR_PARTITIONS_SQL = f"""
WITH o AS ({ODS_HISTORY_LOAD_SQL}), a AS (SELECT max(business_dt) AS as_of FROM o),
g AS (SELECT CASE WHEN dt >= date_trunc('month', as_of) THEN 'day'
                  WHEN year(dt) >= year(as_of) - 1 THEN 'month' ELSE 'year' END AS grain, dt
      FROM o, a)
SELECT (CASE grain WHEN 'day' THEN dt WHEN 'month' THEN date_trunc('month', dt)
        ELSE date_trunc('year', dt) END)::DATE AS partition_start, grain, count(*) AS rows
FROM g GROUP BY 1, 2
"""

CURRENT_VIEW_ODS_MISMATCH_SQL = f"""
WITH o AS ({ODS_CURRENT_QUOTES_SQL}), v AS ({CURRENCY_CURRENT_VIEW_SQL}),
j AS (SELECT o.cur_id, o.dt, o.file_id AS ods_file_id, o.price_close AS ods_price_close,
             v.price_close AS view_price_close,
             list_filter([{', '.join(f"CASE WHEN o.{m} IS DISTINCT FROM v.{m} THEN '{m}' END" for m in MEASURES)}],
                         lambda x: x IS NOT NULL) AS differing_columns
      FROM o JOIN v ON o.cur_id = v.cur_id AND o.dt = v.dt)
SELECT * FROM j WHERE len(differing_columns) > 0
"""
