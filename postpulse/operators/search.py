"""Topic search over the post archive, and per-search aggregates.

A post matches a search when its text holds every word of the query
(words are runs of letters, numbers or ``_`` in lower-cased text).
Matching is an equi-join on one word of each query, its longest: only posts
holding that word meet the search, and the join's condition checks the other
words.  No search is compared with every post, and the same join serves tables
and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import words
from postpulse.functions.timestamps import parse_created_at
from postpulse.operators.ordering import row_number_in_groups
from postpulse.operators.posts import SNAPSHOT_TIES, latest_fetches
from postpulse.tables import id_number

MIN_RESULTS, MAX_RESULTS = 10, 100

SEARCH_COLUMNS = (
    "search_id", "query", "rank", "id_str", "created_at", "text", "screen_name", "location",
    "favorite_count", "retweet_count",
)


def clamp_results(max_results) -> "F.Column":
    """Requested result count clamped to 10..100; null means every match."""
    # greatest/least skip nulls, so a null request is kept null explicitly.
    clamped = F.least(F.greatest(max_results.cast("long"), F.lit(MIN_RESULTS)), F.lit(MAX_RESULTS))
    return F.when(max_results.isNotNull(), clamped)


def matches(searches: DataFrame, posts: DataFrame) -> DataFrame:
    """``posts`` with ``search_id`` of each search whose words are all in ``text``, and the search's other columns."""
    asked = searches.withColumn("_need", F.array_distinct(words(F.col("query")))).where(F.size("_need") > 0)
    longest = F.array_max(F.transform("_need", lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]
    held = posts.withColumn("_held", F.array_distinct(words(F.col("text"))))
    found = held.withColumn("_word", F.explode("_held")).join(asked.withColumn("_word", longest), "_word")
    return found.where(F.size(F.array_except("_need", "_held")) == 0).drop("_word", "_need", "_held")


def is_since(created_at, since) -> "F.Column":
    """Whether a post's time is known and not before the search's bound, if it has one."""
    return created_at.isNotNull() & (since.isNull() | (created_at >= since))


def latest_matches(searches: DataFrame, tweets: DataFrame) -> DataFrame:
    """Each search with the posts that match it, by the fetch that a post table keeps.

    A post whose latest fetch matches has a fetch that matches, so only posts
    with one are looked up and shuffled.
    """
    matched = matches(searches.select("query"), tweets.select("id_str", "text")).select("id_str").distinct()
    fetches = tweets.join(matched, "id_str", "left_semi").select(
        "id_str", "favorite_count", "retweet_count", "fetched_at", *[c for c in SNAPSHOT_TIES if c in tweets.columns])
    posts = latest_fetches(fetches).select(
        "id_str",
        parse_created_at(F.col("created_at")).alias("created_at"),
        "text", F.col("user.screen_name").alias("screen_name"), F.col("user.location").alias("location"),
        F.coalesce("favorite_count", F.lit(0)).alias("favorite_count"),
        F.coalesce("retweet_count", F.lit(0)).alias("retweet_count"),
    )
    return matches(searches, posts).where(is_since(F.col("created_at"), F.col("since")))


def search_posts(searches: DataFrame, tweets: DataFrame) -> DataFrame:
    """Per search, its newest matching posts, at most the clamped maximum.

    Ranked by creation time, newest first, ties by larger id.  The matches are
    ranked over range partitions, so a search that matches most of the archive is
    never a single task.  They are stored on the way, so that using the result
    several times searches once.
    """
    found = latest_matches(searches.select("search_id", "query", "max_results", "since"), tweets)
    ranked = row_number_in_groups(found, ["search_id"], [F.col("created_at").desc(), id_number(F.col("id_str")).desc()])
    limit = clamp_results(F.col("max_results"))
    return ranked.where(limit.isNull() | (F.col("rank") <= limit)).select(
        *[F.col(c).cast("int") if c == "rank" else F.col(c) for c in SEARCH_COLUMNS])
