"""Tracing reposts, joining the sources of posts and cleaning topics, on rows made up for the tests."""

from __future__ import annotations

from datetime import datetime

from postpulse.operators.reposts import post_reach
from postpulse.plans.unified import unify

AT = datetime(2026, 2, 14, 21)
FETCHES = ("id_str string, text string, user struct<id: long, screen_name: string>, created_at string, favorite_count long, "
           "retweet_count long, fetched_at timestamp")


def test_cut_and_passed_on_reposts_reach_their_original(spark):
    early, late = "Sat Feb 14 21:00:00 +0000 2026", "2026-02-14 22:00:00+00:00"
    rows = [("10", " goal by the home side", 1, "b"), ("9", "goal by the away side", 1, "b"), ("11", "g", 1, "b"), ("12", "…", 1, "b"), ("13", "", 1, "b"),
            ("14", "goal by the home side", 2, "c"), ("100", "goal by the home side", 1, "b"),
            ("20", "RT @b: goal by the home side", 5, "x"), ("21", "RT @x: RT @b: goal by the ho…", 5, "x"), ("22", "RT @b: goal by the…", 6, "y"),
            ("23", "RT @b: g…", 7, "z"), ("24", "RT @b: …", None, "z"), ("25", "RT @b: Goal…", 7, "z"), ("26", "RT @b: goal by the home side now…", 7, "z"),
            ("27", "RT @nobody: g", 7, "z"), ("28", "RT @c:", 7, "z")]
    fetches = [(i, t, (u, n), late if i == "21" else early, 0, 0, AT) for i, t, u, n in rows]
    found = {r["id_str"]: tuple(r)[3:] for r in post_reach(spark.createDataFrame(fetches * 2, FETCHES)).collect()}
    at = lambda hour: datetime(2026, 2, 14, hour)
    none = (0, 0, None, None)
    assert found == {"10": (2, 1, at(21), at(22)), "9": (2, 2, at(21), at(21)), "11": none, "12": (1, 0, at(21), at(21)), "14": none, "100": none}


def test_the_first_source_decides_and_unnamed_posts_stay_apart(spark):
    columns = ("post_id string, created_at timestamp, text string, lang string, screen_name string, location string, "
               "favorite_count long, retweet_count long")
    post = lambda i, text, at=AT: (i, at, text, None, None, None, 1, 1)
    archive = spark.createDataFrame([post("1", "old"), post("2", None, None)], columns)
    files = spark.createDataFrame([post("1", "new"), post("3", "c"), post(None, "c"), post(None, "d"), post(None, "d")], columns)
    topics = spark.createDataFrame([post(None, "d", AT.replace(microsecond=5)), post(None, None, None), post(None, "new"), post("3", "z")], columns)
    found = {tuple(r[c] for c in ("post_id", "text", "favorite_count", "in_archive", "in_files", "in_topics"))
             for r in unify({"archive": archive, "files": files, "topics": topics}).collect()}
    assert found == {("1", "old", 1, True, True, False), ("2", None, 1, True, False, False), ("3", "c", 1, False, True, True),
                     (None, "d", None, False, True, True), (None, "new", None, False, False, True)}


def _record(offset, value, key=None, topic="t"):
    return (key, value, topic, 0, offset, AT)
