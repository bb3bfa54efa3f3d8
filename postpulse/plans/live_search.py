"""Follow searches live over the message topics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators import search, sentiment
from postpulse.operators.posts import parse_topic_posts
from postpulse.streaming.sinks import VersionedTable

TOTALS = "search_id long, posts long, positive long, neutral long, negative long, last_post_at timestamp"


def follow_searches(records: DataFrame, searches: DataFrame, lexicon: DataFrame, out_dir: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Start following ``searches`` over a stream of message-topic records; return the running query.

    It runs until the caller stops it, also while no records arrive.  Every
    trigger publishes the current totals, which ``followed_searches`` reads.
    The state is one row for each search.  Started again with the same
    ``out_dir``, it goes on after the last record it counted.

    Posts match as in an archive search, but each record counts and there is no
    maximum.  Records that hold no JSON object are skipped.
    """
    posts = parse_topic_posts(records, topic=None)
    matched = search.matches(searches.select("search_id", "query", "since"), posts).where(
        search.is_since(F.col("created_at"), F.col("since")))
    label = F.col("sentiment")
    totals = sentiment.score_posts(matched, lexicon).groupBy("search_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(label == "Positive").alias("positive"),
        F.count_if(label == "Neutral").alias("neutral"), F.count_if(label == "Negative").alias("negative"),
        F.max("created_at").alias("last_post_at"))
    results = VersionedTable(os.path.join(out_dir, "data"))

    def publish(current: DataFrame, batch_id: int) -> None:
        results.commit(current, batch_id)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    return (writer.trigger(**trigger) if trigger else writer).start()


def followed_searches(spark: SparkSession, searches: DataFrame, out_dir: str) -> DataFrame:
    """The result that ``follow_searches`` published last; zeros before its first trigger.

    Columns ``search_id, query, posts, positive, neutral, negative, sentiment, last_post_at``.
    """
    published = VersionedTable(os.path.join(out_dir, "data")).read(spark)
    totals = published if published is not None else spark.createDataFrame([], TOTALS)
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("posts", "positive", "neutral", "negative")]
    return searches.select("search_id", "query").join(totals, "search_id", "left").select("search_id", "query", *counts, "last_post_at").select(
        "search_id", "query", "posts", "positive", "neutral", "negative",
        sentiment.balance(F.col("positive"), F.col("negative")).alias("sentiment"), "last_post_at")
