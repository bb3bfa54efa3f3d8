"""Timelines and digests in several levels, on posts made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from postpulse.operators.digest import BATCH_PROMPT, extractive_summary
from postpulse.plans.timeline import topic_timeline
from postpulse.plans.topics import digest_all_posts

START = datetime(2026, 2, 10)
TWEETS = ("id_str string, created_at string, text string, user struct<screen_name: string, location: string>, favorite_count long, "
          "retweet_count long, fetched_at timestamp")


def _tables(spark, folder, posts, searches):
    """``posts`` are (time after the start, text, likes)."""
    rows = [(str(i), f"{START + after}+00:00", text, ("a", None), likes, 0, START) for i, (after, text, likes) in enumerate(posts)]
    spark.createDataFrame(rows, TWEETS).write.parquet(f"{folder}/tweets.parquet")
    spark.createDataFrame(searches, "search_id long, query string, max_results int, since timestamp").write.parquet(f"{folder}/searches.parquet")


def test_a_timeline_tells_surges_after_the_first_day(spark, tmp_path):
    hours, minutes = (lambda n: timedelta(hours=n)), (lambda n: timedelta(minutes=n))
    posts = [(hours(0), "other", 1)] + [(hours(23), "early goal", 1)] * 30  # a surge within the first day
    posts += [(hours(60) + minutes(k % 20), f"goal {k}", None if k == 3 else k % 7) for k in range(40)]  # two adjacent slots
    posts += [(hours(61), "goal", 1)] * 9  # too few
    posts += [(hours(62), "goal again", 5)] * 12
    _tables(spark, str(tmp_path), posts, [(1, "Goal", 10, None), (2, "goal", None, START + hours(61)), (3, "nothing", None, None), (4, "", None, None)])
    found = sorted(tuple(r) for r in topic_timeline(spark, str(tmp_path)).collect())
    at = lambda h, m=0: START + hours(h) + minutes(m)
    first, second = (at(60), at(60, 20), 40, "goal 6"), (at(62), at(62, 10), 12, "goal again")
    assert [r[:7] for r in found] == [(1, "Goal", 1, *first), (1, "Goal", 2, *second), (2, "goal", 1, *second)]
    assert all(r[7] and len(r[7]) <= 1000 for r in found)


def test_a_timeline_keeps_one_fetch_of_each_post(spark, tmp_path):
    at = lambda h: START + timedelta(hours=h)
    row = lambda i, created, text, fetched, who="a": (i, f"{created}+00:00", text, (who, None), 1, 0, fetched)
    # The first post turns out to be of hour 50 when fetched again, so the surge of hour 60 is within the first day.
    rows = [row("0", at(0), "other", at(0)), row("0", at(50), "other", at(1))]
    for hour in (60, 80):
        for k in range(12):
            # Of fetches made at one time the smaller text stays, and of equal ones any author's.
            rows += [row(f"{hour}{k}", at(hour), text, at(90), who) for text, who in ((f"goal {k}", "b"), (f"goal {k}", "a"), ("nothing", "a"))]
    rows += [row(f"90{k}", at(85), text, at(90)) for k in range(12) for text in (None, "late goal", "early")]
    spark.createDataFrame(rows, TWEETS).write.parquet(f"{tmp_path}/tweets.parquet")
    spark.createDataFrame([(1, "goal", 10, None)], "search_id long, query string, max_results int, since timestamp").write.parquet(f"{tmp_path}/searches.parquet")
    found = [tuple(r)[2:7] for r in topic_timeline(spark, str(tmp_path)).collect()]
    assert found == [(1, at(80), at(80) + timedelta(minutes=10), 12, "goal 0")]


def test_summaries_weigh_each_keyword_of_a_text_once(spark):
    texts = ["goal goal", "goal keeper", "goal keeper", None, "", "the"]
    posts = spark.createDataFrame([(1, t) for t in texts] + [(None, "sun sea"), (2, None)], "search_id long, text string")
    assert {tuple(r) for r in extractive_summary(posts).collect()} == {(1, "goal keeper | goal goal | the"), (None, "sun sea")}


def test_digests_of_digests_until_one_prompt_is_left(spark, tmp_path):
    _tables(spark, str(tmp_path), [(timedelta(minutes=k), f"goal {k}", 0) for k in range(201)], [(1, "goal", 10, None), (2, "nothing", None, None)])
    before, after = BATCH_PROMPT

    def model(prompts):
        texts = [p.removeprefix(before).removesuffix(after).split(";") for p in prompts]
        return [" off format " if t == ["goal 0"] else f"Summary: {t[0]} to {t[-1]}\nOverall Sentiment: neutral" for t in texts]

    found = {(r["search_id"], r["level"], r["batch"]): r for r in digest_all_posts(spark, str(tmp_path), model).collect()}
    assert {k: (r["texts"], r["summary"], r["sentiment"]) for k, r in found.items()} == {
        (1, 1, 1): (100, "goal 200 to goal 101", "Neutral"), (1, 1, 2): (100, "goal 100 to goal 1", "Neutral"), (1, 1, 3): (1, None, None),
        (1, 2, 1): (3, "goal 200 to goal 101 to off format", "Neutral"), (2, 1, 1): (0, "to", "Neutral")}
    assert found[1, 2, 1]["prompt"] == f"{before}goal 200 to goal 101;goal 100 to goal 1;off format{after}" and found[1, 1, 3]["reply"] == "off format"
