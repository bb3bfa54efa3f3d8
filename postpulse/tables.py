"""Access to the input tables by name, and the flat view of archived posts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.timestamps import parse_created_at

# Tables smaller than this are read without spreading them over cores.
SPREAD_MIN_BYTES = 1 << 20

TABLE_NAMES = (
    "tweets", "tweet_lines", "topic_records", "searches", "lexicon",
    "post_labels", "model_replies", "shared_posts",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    A Parquet file splits only at row groups, so a table of a few row
    groups can arrive in fewer partitions than there are cores; when it
    holds at least ``SPREAD_MIN_BYTES`` it is spread round-robin over all
    cores before the CPU-heavy work (decoding, tokenizing) runs.  Large
    tables already have a split per core, and tiny ones are not worth a
    shuffle; both are read as they are.
    """
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores and planned_bytes(df) >= SPREAD_MIN_BYTES:
        df = df.repartition(cores)
    return df


def planned_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes for a scan)."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def id_number(id_str):
    """A post id as an exact number, for ordering ids by value."""
    return id_str.try_cast("decimal(38,0)")


def archive_posts(tweets: DataFrame) -> DataFrame:
    """Flatten archived post fetches into typed columns.

    Keeps one row per input row.  ``created_at`` becomes a timestamp (null if
    unreadable), counts stay as stored (null where unknown), and ``id_num``
    orders rows by id.
    """
    return tweets.select(
        "id_str",
        parse_created_at(F.col("created_at")).alias("created_at"),
        "text",
        "lang",
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.location").alias("location"),
        "favorite_count",
        "retweet_count",
        "fetched_at",
        id_number(F.col("id_str")).alias("id_num"),
    )
