"""Ranking jobs over the post archive (the ``tweets`` table).

Each job takes a Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected.  Every fetch row counts,
repeats and re-fetches included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import engagement, keywords
from postpulse.operators.posts import arrival_order
from postpulse.tables import read_table


def _tweets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweets")


def keyword_rows(tweets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyword occurrences of archived posts."""
    return keywords.keywords_of(tweets, keep=keep)


def engagement_rows(tweets: DataFrame) -> DataFrame:
    """Archived rows with a non-empty text and counts read as 0 when null."""
    return tweets.where(F.col("text") != "").select(
        "text",
        F.coalesce("favorite_count", F.lit(0)).alias("favorite_count"),
        F.col("user.screen_name").alias("screen_name"),
        F.coalesce("retweet_count", F.lit(0)).alias("retweet_count"),
        "fetched_at",
        "id_str",
    )


def _order() -> list[Column]:
    return arrival_order(F.col("fetched_at"), F.col("id_str"))


def location_rows(tweets: DataFrame) -> DataFrame:
    return tweets.select(F.col("user.location").alias("location"))


# ------------------------------------------------------------------ tokens

def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every token occurrence of every archived text: ``id_str, pos, keyword``."""
    return keywords.tokenize(_tweets(spark, folder))


def drop_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Token occurrences that are not stop words: ``id_str, pos, keyword``."""
    return keywords.drop_stopwords(keywords.tokenize(_tweets(spark, folder)))


def keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per exact keyword: ``keyword, mentions``."""
    return keywords.keyword_counts(keyword_rows(_tweets(spark, folder)))


def top_keywords(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """The ``k`` most-mentioned keywords: ``rank, keyword, mentions``."""
    return keywords.top_keywords(keyword_counts(spark, folder), k)


def top_hashtags(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most-mentioned hashtag tokens: ``rank, hashtag, mentions``."""
    return keywords.top_hashtags(keyword_counts(spark, folder), k)


def running_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword changelog: ``keyword, mentions`` for every occurrence."""
    return engagement.running_counts(keyword_counts(spark, folder), "keyword", "mentions")


def top_keyword_updates(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """The ``k`` largest rows of the keyword changelog: ``rank, keyword, mentions``."""
    return keywords.top_keyword_updates(keyword_counts(spark, folder), k)


# --------------------------------------------------------------- locations

def location_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per exact non-empty author location: ``location, post_count``."""
    return engagement.location_counts(location_rows(_tweets(spark, folder)))


def folded_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per folded location: ``location_key, post_count, variants``."""
    return engagement.folded_location_counts(location_rows(_tweets(spark, folder)))


def top_locations(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """The ``k`` busiest author locations: ``rank, location, post_count``."""
    return engagement.top_locations(location_counts(spark, folder), k)


def running_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The location changelog: ``location, post_count`` for every located row."""
    return engagement.running_counts(location_counts(spark, folder), "location", "post_count")


def top_location_updates(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """The ``k`` largest rows of the location changelog."""
    return engagement.top_location_updates(location_counts(spark, folder), k)


# ------------------------------------------------------------- best texts

def best_per_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per text, most likes with the author and reposts of the earliest row having them."""
    return engagement.best_per_text(engagement_rows(_tweets(spark, folder)), _order())


def top_posts(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """The ``k`` most-liked distinct texts."""
    return engagement.top_posts(best_per_text(spark, folder), k)


def running_best_per_text(spark: SparkSession, folder: str) -> DataFrame:
    """The best-text changelog: one best-so-far row per input row."""
    return engagement.running_best_per_text(engagement_rows(_tweets(spark, folder)), _order())


def top_post_updates(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """The ``k`` largest rows of the best-text changelog."""
    return engagement.top_post_updates(engagement_rows(_tweets(spark, folder)), _order(), k)


# ----------------------------------------------------------------- summary

SUMMARY_COLUMNS = ("section", "rank", "item", "score", "screen_name", "retweet_count")


def summary_sections(top_kw: DataFrame, top_loc: DataFrame, top_txt: DataFrame) -> DataFrame:
    """Union three rankings into ``section, rank, item, score, screen_name, retweet_count``."""
    null_str = F.lit(None).cast("string")
    null_long = F.lit(None).cast("long")
    kw = top_kw.select(F.lit("keywords").alias("section"), "rank", F.col("keyword").alias("item"),
                       F.col("mentions").cast("long").alias("score"), null_str.alias("screen_name"),
                       null_long.alias("retweet_count"))
    loc = top_loc.select(F.lit("locations").alias("section"), "rank", F.col("location").alias("item"),
                         F.col("post_count").cast("long").alias("score"), null_str.alias("screen_name"),
                         null_long.alias("retweet_count"))
    txt = top_txt.select(F.lit("posts").alias("section"), "rank", F.col("text").alias("item"),
                         F.col("favorite_count").cast("long").alias("score"), "screen_name",
                         F.col("retweet_count").cast("long").alias("retweet_count"))
    return kw.unionByName(loc).unionByName(txt)


def event_summary(spark: SparkSession, folder: str, k: int = 6, changelog: bool = False) -> DataFrame:
    """Top keywords, locations and most-liked texts of the archive in one result.

    With ``changelog=True`` each section ranks the running values instead,
    as a record-at-a-time job reports them (keys and rows may repeat).
    """
    if changelog:
        return summary_sections(top_keyword_updates(spark, folder, k), top_location_updates(spark, folder, k),
                                top_post_updates(spark, folder, k))
    return summary_sections(top_keywords(spark, folder, k), top_locations(spark, folder, k),
                            top_posts(spark, folder, k))
