"""How the event's conversation moves: hourly keyword bursts and author reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.timestamps import hour_start, parse_created_at
from postpulse.operators import engagement, keywords
from postpulse.operators.posts import arrival_order
from postpulse.operators.ordering import top_k_per_group
from postpulse.operators import reposts
from postpulse.tables import read_table

# Hours before each hour that form a keyword's baseline.
BASELINE_HOURS = 6


def hourly_keyword_counts(tweets: DataFrame) -> DataFrame:
    """``window_start, keyword, mentions`` per UTC hour of creation (unreadable times skipped)."""
    rows = tweets.withColumn("_created", parse_created_at(F.col("created_at"))).where(F.col("_created").isNotNull())
    kw = keywords.keywords_of(rows.withColumn("window_start", hour_start(F.col("_created"))), keep=("window_start",))
    return keywords.keyword_counts(kw, group=("window_start",))


def trending_keywords(spark: SparkSession, folder: str, k: int = 10, baseline_hours: int = BASELINE_HOURS,
                      min_mentions: int = 5) -> DataFrame:
    """Per hour, the ``k`` keywords whose mentions rose most above their own recent level.

    ``baseline`` is the keyword's mean mentions over the ``baseline_hours``
    hours before (hours without mentions count as zero); ``lift`` is
    ``(mentions + 1) / (baseline + 1)``.  Only keywords with at least
    ``min_mentions`` in the hour rank.  Columns: ``window_start, rank,
    keyword, mentions, baseline, lift``.  The window over a keyword's hours
    spans one row per hour it was mentioned, whatever its volume.
    """
    counts = hourly_keyword_counts(read_table(spark, folder, "tweets"))
    hour_us = 3600 * 1_000_000
    w = (
        Window.partitionBy("keyword").orderBy(F.unix_micros("window_start"))
        .rangeBetween(-baseline_hours * hour_us, -1)
    )
    scored = counts.withColumn("baseline", F.coalesce(F.sum("mentions").over(w), F.lit(0)) / baseline_hours)
    scored = scored.withColumn("lift", (F.col("mentions") + 1) / (F.col("baseline") + 1)).where(
        F.col("mentions") >= min_mentions)
    ranked = top_k_per_group(scored, k, ["window_start"],
                             [F.col("lift").desc(), F.col("mentions").desc(), F.col("keyword").asc()])
    return ranked.select("window_start", "rank", "keyword", "mentions", "baseline", "lift")


def author_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: archived rows, distinct posts, total likes and reposts, and share of all rows.

    Counts are read as 0 when null.  The grand total is a one-row aggregate
    broadcast to every task (its size is fixed), so no author's rows meet
    in one task.  Columns: ``screen_name, rows, posts, likes, reposts,
    row_share``.
    """
    tweets = read_table(spark, folder, "tweets").select(
        F.col("user.screen_name").alias("screen_name"), "id_str",
        F.coalesce("favorite_count", F.lit(0)).alias("fav"), F.coalesce("retweet_count", F.lit(0)).alias("rt"))
    per = tweets.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id_str").alias("posts"),
        F.sum("fav").alias("likes"), F.sum("rt").alias("reposts"))
    total = tweets.agg(F.count(F.lit(1)).alias("_all")).withColumn("_one", F.lit(1))
    return per.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").select(
        "screen_name", "rows", "posts", "likes", "reposts",
        (F.col("rows") / F.col("_all")).alias("row_share"))


def location_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Archived rows per exact author location and UTC hour of creation.

    Columns ``window_start, location, post_count``; rows with an unreadable
    creation time or a null or empty location are skipped.  One
    partial-then-final aggregate, keyed by hour and location.
    """
    rows = read_table(spark, folder, "tweets").select(
        parse_created_at(F.col("created_at")).alias("_created"), F.col("user.location").alias("location"))
    located = rows.where(F.col("_created").isNotNull() & (F.col("location") != ""))
    return located.groupBy(hour_start(F.col("_created")).alias("window_start"), "location").agg(
        F.count(F.lit(1)).alias("post_count"))


def hourly_top_posts(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per UTC hour of creation, the ``k`` most-liked distinct texts created in it.

    Within an hour a text's score is its greatest like count, with the
    author and reposts of the earliest row (by fetch, then id) having it;
    ties by text.  Columns ``window_start, rank, text, favorite_count,
    screen_name, retweet_count``.  Null counts read as 0; empty texts and
    unreadable creation times are skipped.
    """
    tweets = read_table(spark, folder, "tweets")
    rows = tweets.where(F.col("text") != "").select(
        hour_start(parse_created_at(F.col("created_at"))).alias("window_start"), "text",
        F.coalesce("favorite_count", F.lit(0)).alias("favorite_count"),
        F.col("user.screen_name").alias("screen_name"),
        F.coalesce("retweet_count", F.lit(0)).alias("retweet_count"), "fetched_at", "id_str",
    ).where(F.col("window_start").isNotNull())
    best = engagement.best_per_text(rows, arrival_order(F.col("fetched_at"), F.col("id_str")), group=("window_start",))
    ranked = top_k_per_group(best, k, ["window_start"], [F.col("favorite_count").desc(), F.col("text").asc()])
    return ranked.select("window_start", "rank", "text", "favorite_count", "screen_name", "retweet_count")


def repost_spread(spark: SparkSession, folder: str) -> DataFrame:
    """How far each original text spread: its reposts, the accounts behind them and their time span."""
    return reposts.repost_spread(read_table(spark, folder, "shared_posts"))


def post_reach(spark: SparkSession, folder: str) -> DataFrame:
    """How far each original post got, with all reposts traced back to it, also those cut short or passed on by others."""
    return reposts.post_reach(read_table(spark, folder, "shared_posts"))
