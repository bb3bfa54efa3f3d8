"""One posts table from everything that delivers posts: the archive, landing files and message topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.records import decode_post, decode_utf8
from postpulse.functions.timestamps import parse_created_at
from postpulse.operators.posts import POST_COLUMNS, latest_fetches, parse_posts
from postpulse.plans.landing import merge_lines
from postpulse.sources.storage import fresh_dir, materialize
from postpulse.tables import read_table

#: Where posts come from; the first source that has a post decides its values.
SOURCES = ("archive", "files", "topics")


def archived(fetches: DataFrame) -> DataFrame:
    """The latest fetch of each post; unknown counts are 0."""
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return latest_fetches(fetches).select(
        F.col("id_str").alias("post_id"), parse_created_at(F.col("created_at")).alias("created_at"), "text", "lang",
        F.col("user.screen_name").alias("screen_name"), F.col("user.location").alias("location"),
        count("favorite_count"), count("retweet_count"))


def published(records: DataFrame) -> DataFrame:
    """The latest record of each post, and every record without a post id; records without a JSON object are skipped."""
    # Decoded once for both kinds.
    posts = materialize(records.select(F.struct("timestamp", "topic", "partition", "offset").alias("_place"),
                                       decode_post(decode_utf8(F.col("value"))).alias("_p")).where("_p.is_object"))
    last = posts.where("_p.post_id is not null").groupBy("_p.post_id").agg(F.max_by("_p", "_place").alias("_p"))
    return last.select("_p").unionByName(posts.where("_p.post_id is null").select("_p")).select(*[f"_p.{c}" for c in POST_COLUMNS])


def unify(sources: dict[str, DataFrame]) -> DataFrame:
    """Each post of ``sources`` once, with a column ``in_<source>`` for each of them.

    A source holds the columns of ``POST_COLUMNS`` and each ``post_id`` once.
    Times are cut to whole seconds.  Posts without an id are told apart by text
    and time, and left out if a post with an id has the same two.
    """
    rows = reduce(DataFrame.unionByName, [
        posts.select(*POST_COLUMNS, F.lit(place).alias("_source")) for place, posts in enumerate(sources.values())
    ]).withColumn("created_at", F.timestamp_seconds(F.unix_seconds("created_at")))
    held = [F.bool_or(F.col("_source") == place).alias(f"in_{name}") for place, name in enumerate(sources)]
    # Computed once, though the posts without an id are compared with it.
    named = materialize(rows.where("post_id is not null").groupBy("post_id")
                        .agg(F.min_by(F.struct(*POST_COLUMNS[1:]), "_source").alias("_p"), *held)
                        .select("post_id", "_p.*", *[f"in_{name}" for name in sources]))
    unnamed = rows.where("post_id is null").groupBy("text", "created_at").agg(*held)
    known = named.select(F.col("text").alias("_text"), F.col("created_at").alias("_at")).distinct()
    unnamed = unnamed.join(known, F.col("text").eqNullSafe(F.col("_text")) & F.col("created_at").eqNullSafe(F.col("_at")), "left_anti")
    return named.unionByName(unnamed, allowMissingColumns=True)


def unify_posts(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Write the posts of all three sources as one table and return it.

    Columns: those of ``POST_COLUMNS`` and ``in_archive, in_files, in_topics``.
    """
    files = merge_lines(None, materialize(parse_posts(read_table(spark, folder, "tweet_lines"))))
    sources = (archived(read_table(spark, folder, "tweets")), files, published(read_table(spark, folder, "topic_records")))
    path = table_dir or fresh_dir(spark, "posts")
    unify(dict(zip(SOURCES, sources, strict=True))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
