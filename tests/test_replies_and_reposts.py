"""Model replies, human labels, reposts and tie rules on rows made up for the tests, with hand-made expectations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from postpulse.operators import digest, engagement, posts, sentiment
from postpulse.operators.reposts import repost_spread
from postpulse.plans.sketches import sample_posts

BEST = "text string, favorite_count long, screen_name string, retweet_count long, at int"


def test_a_missing_author_loses_ties(spark):
    rows = spark.createDataFrame([("t", 5, None, 1, 1), ("t", 5, "bob", 1, 1), ("t", 5, "ann", 1, 1)], BEST)
    assert [r["screen_name"] for r in engagement.best_per_text(rows, [F.col("at")]).collect()] == ["ann"]


def test_copies_of_one_fetch_are_replayed_best_first(spark):
    rows = spark.createDataFrame([("t", 3, "ann", 9, 1), ("t", 5, "ann", 1, 1)], BEST)
    assert [r["favorite_count"] for r in engagement.running_best_per_text(rows, [F.col("at")]).collect()] == [5, 5]


def test_a_repeated_author_keeps_the_last(spark):
    lines = ['{"user":{"location":"x"},"user":5}', '{"user":{"location":"x"},"user":null}', '{"user":5,"user":{"location":"y"}}',
             '{"user":{"location":"x","screen_name":"a"},"user":{"location":"z"}}', '{"user":{"location":"x","location":"w"}}', '{"user":"{}"}']
    table = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "path string, line_no long, value string")
    found = {r["line_no"]: (r["location"], r["screen_name"]) for r in posts.parse_posts(table).collect()}
    assert found == {0: (None, None), 1: (None, None), 2: ("y", None), 3: ("z", None), 4: ("w", None), 5: (None, None)}


def test_counts_are_read_whole_or_not_at_all(spark):
    replies = {" 1 , 2,3 \n": (1, 2, 3), "1, 2, 99999999999999999999": (None,) * 3, "1,\t2, 3": (None,) * 3, "-1, +2, 03": (-1, 2, 3), "1, 2": (None,) * 3}
    table = spark.createDataFrame(list(enumerate(replies)), "id int, reply string")
    found = table.select("id", digest.parse_reply(F.lit("counts"), F.col("reply")).alias("r")).orderBy("id").collect()
    assert [(r["r"]["positive"], r["r"]["neutral"], r["r"]["negative"]) for r in found] == list(replies.values())


def test_a_later_refusal_hides_no_answer(spark):
    good, other = "Summary: Goal!\nOverall Sentiment: Positive", "Summary: Late\nOverall Sentiment: negative."
    at = lambda minute: datetime(2026, 2, 14, 21, minute)
    rows = [(1, 1, "digest", good, at(1)), (2, 1, "digest", "I cannot do that.", at(5)), (3, 1, "digest", "Summary: x\nOverall Sentiment: Mixed", at(6)),
            (4, 2, "digest", good, at(3)), (5, 2, "digest", other, at(3)), (6, 1, "counts", "4, 5, 6", at(2)), (7, 1, "counts", "four", at(9)), (8, 3, "counts", "1", at(1))]
    table = spark.createDataFrame(rows, "reply_id long, search_id long, kind string, reply string, received_at timestamp")
    found = {r["search_id"]: tuple(r)[1:] for r in digest.latest_usable(table).collect()}
    assert found == {1: ("Goal!", "Positive", at(1), 4, 5, 6, at(2)), 2: ("Late", "Negative", at(3), None, None, None, None), 3: (None,) * 7}


def test_counts_prompts_hold_a_hundred_posts_in_rank_order(spark):
    matched = spark.createDataFrame([(1, i, f"p{i}") for i in range(1, 102)], "search_id long, rank int, text string")
    prompts = digest.batch_prompts(spark.createDataFrame([(1,), (2,)], "search_id long"), matched)
    found = {(r["search_id"], r["batch"]): (r["posts"], r["prompt"]) for r in prompts.collect()}
    ask = ("Analyze the following collection of tweets. Perform a sentiment analysis on each tweet given. Return a count of positive, "
           "neutral, and negative tweets.\n    Tweets:\n    {}\n    \n    Response format:\n    <number of positive tweets>, "
           "<number of neutral tweets>, <number of negative tweets>\n    ")
    first = ";".join(f"p{i}" for i in range(1, 101))
    assert found == {(1, 1): (100, ask.format(first)), (1, 2): (1, ask.format("p101")), (2, 1): (0, ask.format(""))}
    model = digest.lexicon_model(spark.createDataFrame([("good", 1), ("bad", -2)], "word string, weight int"))
    assert model([ask.format("so good;good bad;none;BAD"), digest.DIGEST_PROMPT + "good;x;x", digest.DIGEST_PROMPT]) == [
        "1, 1, 2", "Summary: x\nOverall Sentiment: Positive", "I could not find posts to summarize."]


def test_labels_are_judged_by_the_majority(spark):
    labels = [("1", "Positive"), ("1", " positive "), ("1", "Negative"), ("2", "Neutral"), ("2", "Negative"), ("3", "NEGATIVE"), ("4", "happy"), ("5", None)]
    human = sentiment.human_labels(spark.createDataFrame(labels, "id_str string, sentiment string"))
    assert sorted(map(tuple, human.collect())) == [("1", "Positive"), ("3", "Negative")]
    judged = human.withColumn("sentiment", F.lit("Positive"))
    found = {r["sentiment"]: tuple(r)[1:] for r in sentiment.agreement(judged).collect()}
    assert found == {"Positive": (1, 2, 1, 0.5, 1.0, 2 / 3), "Neutral": (0, 0, 0, None, None, None), "Negative": (1, 0, 0, None, 0.0, 0.0)}
    assert [tuple(r)[1:4] for r in sentiment.agreement(judged.where("false")).collect()] == [(0, 0, 0)] * 3


def test_reposts_count_for_the_author_of_the_text(spark):
    early, late = "Sat Feb 14 21:00:00 +0000 2026", "2026-02-14 22:00:00+00:00"
    rows = [("1", "RT @a: RT @b: goal", 7, late), ("1", "RT @a: RT @b: goal", 7, late), ("2", "RT @b:goal", 8, early), ("3", "RT @b:\u3000\n goal", 8, None),
            ("4", "rt @b: goal", 1, early), ("5", " RT @b: goal", 1, early), ("6", "RT @b goal", 1, early), ("7", "RT @b: ", 1, early),
            ("8", "RT @b: so RT @c: goal", None, "soon"), ("9", None, 1, early), ("10", "RT @x: " * 20_000 + "deep", 1, early)]
    fetches = spark.createDataFrame([(i, t, (u,), c) for i, t, u, c in rows], "id_str string, text string, user struct<id: long>, created_at string")
    found = {(r["original_author"], r["original_text"]): tuple(r)[2:] for r in repost_spread(fetches).collect()}
    at = lambda hour: datetime(2026, 2, 14, hour)
    assert found == {("b", "goal"): (3, 2, at(21), at(22)), ("b", "so RT @c: goal"): (1, 0, None, None), ("x", "deep"): (1, 1, at(21), at(21))}


def test_rows_that_differ_by_microseconds_are_drawn_apart(spark, scratch):
    folder = f"{scratch}/close-rows"
    spark.range(400).select(F.timestamp_micros(F.col("id") + 1_770_000_000_000_000).alias("fetched_at")).write.parquet(f"{folder}/tweets.parquet")
    assert 160 <= sample_posts(spark, folder, fraction=0.5).count() <= 240
