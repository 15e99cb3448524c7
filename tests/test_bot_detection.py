"""Bot scores on the newest day, whose own flags must not matter."""

from pyspark.sql import functions as F

from tidewater.plans import bot_detection as bd
from tidewater.plans.edit_activity import load_edit_messages


def test_bots_score_higher_and_last_flags_do_not_matter(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = bd.edit_bot_detection(spark, folder).collect()
        assert rows and len({r["user"] for r in rows}) == len(rows) and all(0 <= r["bot_score"] <= 1 for r in rows)
        bots, people = ([r["bot_score"] for r in rows if r["flagged"] is flag] for flag in (True, False))
        wins = sum((b > p) + (b == p) / 2 for b in bots for p in people)
        assert wins >= 0.9 * len(bots) * len(people)
        days = bd.editor_days(load_edit_messages(spark, folder))
        last = F.lit(days.agg(F.max("day")).first()[0])
        newest = F.col("day") == last
        flipped = days.withColumns({"bot": F.when(newest, F.col("human")).otherwise(F.col("bot")),
                                    "human": F.when(newest, F.col("bot")).otherwise(F.col("human"))})
        assert {(r["user"], r["bot_score"]) for r in bd.bot_scores(flipped, last).collect()} == {
            (r["user"], r["bot_score"]) for r in rows}


def test_new_editors_and_a_first_day(spark):
    # Made-up editors: "NewBot" has no record, but names like it do.
    schema = "user string, day int, events long, bot long, human long"
    days = spark.createDataFrame([("OldBot", 1, 3, 3, 0), ("Ann", 1, 2, 0, 2), ("NewBot", 2, 1, 0, 0), ("Ann", 2, 1, 0, 1),
                                  ("Eve", 2, 4, 1, 3)], schema)
    scores = {r["user"]: (r["flagged"], r["bot_score"]) for r in bd.bot_scores(days, F.lit(2)).collect()}
    assert scores["NewBot"][0] is None and scores["Eve"][0] is True and scores["Ann"][0] is False
    assert scores["NewBot"][1] > scores["Eve"][1] > scores["Ann"][1]
    assert {r["bot_score"] for r in bd.bot_scores(days, F.lit(1)).collect()} == {0.5}
