"""Searches over posts made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import diff, rows_of_spark, same_rows
from conftest import data_root
from postpulse.operators import search
from postpulse.tables import read_table


def _inputs(spark, name="sf0.01"):
    folder = os.path.join(data_root(), name)
    return read_table(spark, folder, "searches"), read_table(spark, folder, "tweets")


def test_only_bounded_or_only_unbounded_requests(spark):
    searches, tweets = _inputs(spark)
    both = rows_of_spark(search.search_posts(searches, tweets))
    bounded = rows_of_spark(search.search_posts(searches.where("max_results IS NOT NULL"), tweets))
    unbounded = rows_of_spark(search.search_posts(searches.where("max_results IS NULL"), tweets))
    assert same_rows(bounded + unbounded, both)


def test_text_change_between_fetches(spark):
    # Made-up fetches: post 1's latest fetch no longer holds the query word.
    tweets = spark.createDataFrame(
        [("1", "Sat Feb 14 21:00:00 +0000 2026", "goal tonight", None, 1, 0, "2026-02-14 21:00:00"),
         ("1", "Sat Feb 14 21:00:00 +0000 2026", "edited text", None, 2, 0, "2026-02-14 22:00:00"),
         ("2", "Sat Feb 14 20:00:00 +0000 2026", "GOAL!", None, 0, 0, "2026-02-14 22:00:00")],
        "id_str string, created_at string, text string, user struct<screen_name:string,location:string>, "
        "favorite_count long, retweet_count long, fetched_at string",
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    searches = spark.createDataFrame([(1, "goal", 10, None)], "search_id long, query string, max_results int, since timestamp")
    got = [(r.search_id, r.rank, r.id_str) for r in search.search_posts(searches, tweets).collect()]
    assert got == [(1, 1, "2")]


def test_request_clamping_and_bounds(spark):
    # Made-up archive: 120 posts holding "goal", one per minute.
    rows = [(str(1000 + i), f"Sat Feb 14 {20 + i // 60}:{i % 60:02d}:00 +0000 2026", "what a goal", None, i, 0,
             "2026-02-15 00:00:00") for i in range(120)]
    tweets = spark.createDataFrame(
        rows, "id_str string, created_at string, text string, user struct<screen_name:string,location:string>, "
              "favorite_count long, retweet_count long, fetched_at string",
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    searches = spark.createDataFrame(
        [(1, "GOAL", 0, None), (2, "goal", -5, None), (3, "goal", 500, None), (4, "goal", None, None),
         (5, "goal", 25, "2026-02-14 21:30:00"), (6, "", 10, None), (7, "!!!", 10, None), (8, "goal what", 10, None)],
        "search_id long, query string, max_results int, since string",
    ).withColumn("since", F.col("since").cast("timestamp"))
    got = {}
    for r in search.search_posts(searches, tweets).collect():
        got.setdefault(r.search_id, []).append((r.rank, r.id_str))
    counts = {k: len(v) for k, v in got.items()}
    assert counts == {1: 10, 2: 10, 3: 100, 4: 120, 5: 25, 8: 10}
    assert sorted(got[1])[0] == (1, "1119") and sorted(got[4])[-1] == (120, "1000")
