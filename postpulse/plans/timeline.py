"""Timelines: the moments of an event at which the posts about it surged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.timestamps import parse_created_at
from postpulse.operators import digest
from postpulse.operators.posts import latest_fetches
from postpulse.operators.search import latest_matches
from postpulse.sources.storage import materialize
from postpulse.tables import id_number, read_table

SLOT_SECONDS = 600
#: Slots before each one that form its usual level: a day.
USUAL_SLOTS = 144
#: A busy slot has at least this many posts, and more than so many times the usual number.
LEAST_POSTS, SURGE = 10, 3


def busy_slots(counts: DataFrame) -> DataFrame:
    """The rows of ``counts`` (``search_id, slot, n``) in which a search's posts surged; missing slots count 0."""
    before = Window.partitionBy("search_id").orderBy("slot").rangeBetween(-USUAL_SLOTS, -1)
    usual = F.coalesce(F.sum("n").over(before), F.lit(0))
    return counts.withColumn("_usual", usual).where(
        (F.col("n") >= LEAST_POSTS) & (F.col("n") * USUAL_SLOTS > SURGE * F.col("_usual"))).drop("_usual")


def moments(busy: DataFrame) -> DataFrame:
    """``search_id, slot, moment``: runs of adjacent slots, numbered from 1 in each search."""
    by_time = Window.partitionBy("search_id").orderBy("slot")
    starts = F.when(F.col("slot") - 1 == F.lag("slot").over(by_time), 0).otherwise(1)
    return busy.withColumn("_starts", starts).select("search_id", "slot", F.sum("_starts").over(by_time).cast("int").alias("moment"))


def topic_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per search, the moments when posts about it surged, with their size, most-liked text and a summary.

    Posts are counted in slots of ten minutes.  Slots before a search's ``since``,
    and those of the archive's first 24 hours, which have no full day before them,
    are never busy.  The windows run over one row for each slot, however many
    posts it has.  Columns ``search_id, query, moment, started_at, ended_at,
    posts, top_text, summary``.
    """
    tweets, searches = read_table(spark, folder, "tweets"), read_table(spark, folder, "searches")
    slot = F.floor(F.unix_seconds("created_at") / SLOT_SECONDS)
    always = searches.select("search_id", "query", F.lit(None).cast("timestamp").alias("since"))
    # Fetches of a post that agree on these columns give the same timeline, whoever the author is.
    no_author = F.lit(None).cast("struct<screen_name: string, location: string>").alias("user")
    fetches = tweets.select("id_str", "created_at", "text", no_author, "favorite_count", "retweet_count", "fetched_at")
    found = materialize(latest_matches(always, fetches).select("search_id", slot.alias("slot"), "id_str", "text", "favorite_count"))
    # One row with one number, whatever the archive's size.
    first = latest_fetches(fetches.drop("user")).agg(F.min(parse_created_at(F.col("created_at"))).alias("_first")).withColumn("_one", F.lit(1))
    start = F.timestamp_seconds(F.col("slot") * SLOT_SECONDS)
    busy = busy_slots(found.groupBy("search_id", "slot").agg(F.count(F.lit(1)).alias("n")))
    busy = (busy.join(searches.select("search_id", "since"), "search_id").withColumn("_one", F.lit(1)).join(F.broadcast(first), "_one")
            .where((F.col("since").isNull() | (start >= F.col("since"))) & (start >= F.col("_first") + F.expr("interval 24 hours"))))
    told = materialize(found.join(moments(busy.select("search_id", "slot")), ["search_id", "slot"])
                       .withColumn("_at", F.struct("search_id", "moment")))
    best = F.struct(-F.col("favorite_count"), id_number(F.col("id_str")), "id_str")
    facts = told.groupBy("_at").agg(
        F.timestamp_seconds(F.min("slot") * SLOT_SECONDS).alias("started_at"),
        F.timestamp_seconds((F.max("slot") + 1) * SLOT_SECONDS).alias("ended_at"),
        F.count(F.lit(1)).alias("posts"), F.min_by("text", best).alias("top_text"))
    return (facts.join(digest.extractive_summary(told, "_at"), "_at", "left").withColumn("search_id", F.col("_at.search_id"))
            .join(searches.select("search_id", "query"), "search_id")
            .select("search_id", "query", "_at.moment", "started_at", "ended_at", "posts", "top_text", "summary"))
