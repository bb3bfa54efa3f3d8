"""Results that must not depend on how the input is split, ordered or planned."""

from __future__ import annotations

from pyspark.sql import functions as F

from postpulse.operators.engagement import running_best_per_text
from postpulse.operators.posts import decode_lines, latest_fetches, reject_lines
from postpulse.plans.sketches import sample_posts

SCHEMA = "path string, line_no long, value string"


def test_repeated_members_keep_the_last_at_any_depth(spark):
    lines = ['{"text":"a","user":{"location":"x","location":"y"}}', '{"text":"a","text":"b","user":"x"}',
             '{"text":"c","other":{"a":1,"a":2}}', '{"text":"d","user":null}', '{"text":"e","user":{"screen_name":5,"location":"z"}}']
    found = decode_lines(spark.createDataFrame([("p", i, v) for i, v in enumerate(lines)], SCHEMA)).orderBy("line_no").collect()
    assert [(r["is_object"], r["text"], r["screen_name"], r["location"]) for r in found] == [
        (True, "a", None, "y"), (True, "b", None, None), (True, "c", None, None), (True, "d", None, None), (True, "e", None, "z")]


def test_reason_of_arrays_with_repeated_members(spark):
    lines = ['[{"a":1,"a":2}]', '{"a":1', "3 4", " "]
    found = reject_lines(spark.createDataFrame([("p", i, v) for i, v in enumerate(lines)], SCHEMA)).orderBy("line_no").collect()
    assert [r["reason"] for r in found] == ["not_object", "not_json", "not_json", "empty"]


def test_sample_is_the_same_at_any_split(spark, tmp_path):
    rows = spark.range(3000).select(F.format_string("%d", F.col("id") % 1500).alias("id_str"), F.lit("x").alias("text"))
    rows.repartition(3).write.parquet(str(tmp_path / "a" / "tweets.parquet"))
    rows.orderBy(F.desc("id_str")).coalesce(1).write.parquet(str(tmp_path / "b" / "tweets.parquet"))
    one, other = (sorted(r["id_str"] for r in sample_posts(spark, str(tmp_path / name), 0.2, 7).collect()) for name in "ab")
    assert one == other and 450 < len(one) < 750 and len(set(one)) < len(one)


def test_running_best_without_exchange_reuse(spark):
    rows = spark.range(4000).select(
        F.lit("same").alias("text"), F.pmod(F.xxhash64("id"), F.lit(10_000)).alias("favorite_count"),
        F.lit("a").alias("screen_name"), F.lit(0).cast("long").alias("retweet_count"), "id")
    best, expected = -1, []
    for r in rows.orderBy("id").collect():
        best = max(best, r["favorite_count"])
        expected.append(best)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = sorted(r["favorite_count"] for r in running_best_per_text(rows, [F.col("id")]).collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert found == sorted(expected)


def test_latest_fetch_ignores_the_order_of_rows(spark):
    rows = [("1", 5, place) for place in ("Oslo", "Lima", None)]
    tweets = lambda order: spark.createDataFrame(order, "id_str string, favorite_count long, place string").selectExpr(
        "id_str", "favorite_count", "1L as retweet_count", "timestamp'2026-02-14 20:00:00' as fetched_at", "named_struct('location', place) as user").coalesce(1)
    assert latest_fetches(tweets(rows)).collect() == latest_fetches(tweets(rows[::-1])).collect()
