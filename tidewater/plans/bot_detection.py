"""Score how likely an editor is a bot, for edits that come without the flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.edit_events import parse_events
from tidewater.plans.edit_activity import load_edit_messages
from tidewater.session import cut_lineage

# A name's last letters often tell what it is for.
ENDING_LETTERS = 3
# How many edits (or editors) of its own a rate needs to outweigh the wider one.
EDITS_BEHIND = 2
EDITORS_BEHIND = 1


def editor_days(messages: DataFrame) -> DataFrame:
    """Per editor and arrival day, its events and how many are flagged as a bot's or not as one."""
    events = parse_events(messages).where((F.col("kind") == "event") & F.col("user").isNotNull())
    return events.groupBy("user", F.to_date("msg_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if("bot").alias("bot"), F.count_if(~F.col("bot")).alias("human"))


def _rate(bots: Column, all_: Column, wider: Column, behind: int) -> Column:
    return (bots + behind * wider) / (all_ + behind)


def bot_scores(days: DataFrame, last_day: Column) -> DataFrame:
    """Score the editors of ``last_day`` from the flags of the days before it.

    An editor's own record counts most. Editors with little or none are judged by
    others whose names end alike, and those by all editors together.
    """
    ending = F.lower(F.right("user", F.lit(ENDING_LETTERS))).alias("ending")
    record = (days.where((F.col("day") < last_day) & (F.col("bot") + F.col("human") > 0)).groupBy("user").agg(
        F.sum("bot").alias("bot"), F.sum(F.col("bot") + F.col("human")).alias("flags")))
    share = F.sum(F.col("bot") / F.col("flags"))
    everyone = record.agg(F.coalesce(_rate(share, F.count("*"), F.lit(0.5), EDITORS_BEHIND), F.lit(0.5))).scalar()
    endings = record.groupBy(ending).agg(share.alias("bots"), F.count("*").alias("editors"))
    newest = days.where(F.col("day") == last_day).select(
        "user", "events", F.when(F.col("bot") > 0, True).when(F.col("human") > 0, False).alias("flagged"), ending)
    none = F.lit(0)
    alike = _rate(F.coalesce("bots", none), F.coalesce("editors", none), everyone, EDITORS_BEHIND)
    return newest.join(endings, "ending", "left").join(record, "user", "left").select(
        "user", "events", "flagged", _rate(F.coalesce("bot", none), F.coalesce("flags", none), alike, EDITS_BEHIND)
        .alias("bot_score"))


def edit_bot_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Editors of the newest day with the chance, learned from earlier days, that they are bots."""
    days = cut_lineage(editor_days(load_edit_messages(spark, folder)))
    return bot_scores(days, F.lit(days.agg(F.max("day")).first()[0]))
