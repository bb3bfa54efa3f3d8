"""Sentiment jobs over the whole archive, and the dashboard's data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import keywords, sentiment
from postpulse.operators.posts import latest_fetches
from postpulse.plans import archive
from postpulse.tables import read_table


def labelled_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived row with its lexicon score and label."""
    return sentiment.score_posts(read_table(spark, folder, "tweets"), read_table(spark, folder, "lexicon"))


def post_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived row labelled by its summed lexicon weights: ``id_str, fetched_at, score, sentiment``."""
    return labelled_posts(spark, folder).select("id_str", "fetched_at", "score", "sentiment")


def sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Positive, neutral and negative counts over the whole archive."""
    return sentiment.label_counts(labelled_posts(spark, folder))


def location_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Positive, neutral and negative counts per exact non-empty author location."""
    located = labelled_posts(spark, folder).withColumn("location", F.col("user.location")).where(
        F.col("location") != ""
    )
    return sentiment.label_counts(located, group=("location",))


def dashboard_data(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """The dashboard: the three top-k rankings and the archive's sentiment shares."""
    rankings = archive.event_summary(spark, folder, k).withColumn("share", F.lit(None).cast("double"))
    counts = sentiment_counts(spark, folder).withColumn("_all", F.lit(1))
    total = F.col("positive") + F.col("neutral") + F.col("negative")
    shares = sentiment.shares(counts, "_all", total)
    rank = F.when(F.col("sentiment") == "Positive", 1).when(F.col("sentiment") == "Neutral", 2).otherwise(3)
    sent = shares.select(
        F.lit("sentiment").alias("section"), rank.cast("int").alias("rank"), F.col("sentiment").alias("item"),
        F.col("post_count").cast("long").alias("score"), F.lit(None).cast("string").alias("screen_name"),
        F.lit(None).cast("long").alias("retweet_count"), "share",
    )
    return rankings.unionByName(sent)


def keyword_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions of each keyword in positive, neutral and negative posts.

    Columns ``keyword, positive, neutral, negative`` (occurrences, as in
    keyword counts); the three add up to the keyword's mentions.  Posts are
    labelled first (no shuffle), then one partial-then-final aggregate
    counts by keyword.
    """
    kw = keywords.keywords_of(labelled_posts(spark, folder), keep=("sentiment",))
    return sentiment.label_counts(kw, group=("keyword",))


def evaluate_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """How well lexicon labels agree with human ones: ``sentiment, labelled, predicted, correct, precision, recall, f1``.

    Each post is judged once, by its latest fetch.
    """
    human = sentiment.human_labels(read_table(spark, folder, "post_labels"))
    posts = latest_fetches(read_table(spark, folder, "tweets").join(human, "id_str", "left_semi"))
    return sentiment.agreement(sentiment.score_posts(posts, read_table(spark, folder, "lexicon")).join(human, "id_str"))
