"""Reposts: texts that begin with ``RT @name:``, also several times over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import WHITESPACE_CLASS
from postpulse.functions.timestamps import parse_created_at
from postpulse.operators.posts import latest_fetches
from postpulse.tables import id_number

#: One prefix, at the start of the text or right after another one.
PREFIX = rf"\GRT @([A-Za-z0-9_]+):[{WHITESPACE_CLASS}]*"


def original_author(text: Column) -> Column:
    """The account that wrote the text of a repost: the last name before it; null if it is no repost."""
    return F.try_element_at(F.regexp_extract_all(text, F.lit(PREFIX), F.lit(1)), F.lit(-1))


def original_text(text: Column) -> Column:
    """``text`` without the names of those who passed it on."""
    return F.regexp_replace(text, PREFIX, "")


def repost_spread(fetches: DataFrame) -> DataFrame:
    """Per original author and exact text: distinct reposts and accounts, and the time they span.

    ``fetches`` are post fetches; fetching a post again adds nothing.  Reposts
    without any text are left out.  Columns ``original_author, original_text,
    reposts, accounts, first_repost_at, last_repost_at``.
    """
    reposts = fetches.select(
        original_author(F.col("text")).alias("original_author"), original_text(F.col("text")).alias("original_text"),
        "id_str", F.col("user.id").alias("account"), parse_created_at(F.col("created_at")).alias("created_at"),
    ).where(F.col("original_author").isNotNull() & (F.col("original_text") != ""))
    return reposts.groupBy("original_author", "original_text").agg(
        F.count_distinct("id_str").alias("reposts"), F.count_distinct("account").alias("accounts"),
        F.min("created_at").alias("first_repost_at"), F.max("created_at").alias("last_repost_at"))


CUT = "\u2026"


def _originals_of(reposts: DataFrame, originals: DataFrame) -> DataFrame:
    """``author, copied, id_str``: the original that each distinct reposted text comes from.

    ``reposts`` has the distinct ``author, copied``; ``originals`` has ``id_str,
    author, body``.  A text that ends in an ellipsis may be cut short: it fits
    every original that begins with what precedes the ellipsis.  Such beginnings
    are of any length, so each original offers its first 1, 2, 4, 8, ...
    characters, and a beginning looks among those of the greatest length it
    covers.  Only texts that agree in at least half of a beginning meet.
    """
    first = originals.groupBy("author", "body").agg(
        F.min(F.struct(id_number(F.col("id_str")).isNull(), id_number(F.col("id_str")), "id_str")).alias("id"))
    cut = F.col("copied").endswith(CUT) & (F.length("copied") > 1)
    exact = reposts.where(~cut).join(first.withColumnRenamed("body", "copied"), ["author", "copied"])
    # The greatest power of two up to a length, and all of them.
    power = lambda length: F.floor(F.log2(length + F.lit(0.5))).cast("int")
    start = F.expr("left(copied, length(copied) - 1)")
    beginnings = (reposts.where(cut).withColumn("start", start).withColumn("power", power(F.length("start")))
                  .withColumn("key", F.expr("xxhash64(left(start, shiftleft(1, power)))")))
    # A beginning of this power is shorter than twice its length, so more of the text isn't needed.
    offered = (first.where("body <> ''").withColumn("power", F.explode(F.sequence(F.lit(0), power(F.length("body")))))
               .select("author", "power", F.expr("xxhash64(left(body, shiftleft(1, power)))").alias("key"),
                       F.expr("left(body, shiftleft(2, power))").alias("head"), "id"))
    fitting = beginnings.join(offered, ["author", "power", "key"]).where(F.col("head").startswith(F.col("start")))
    found = exact.select("author", "copied", "id").unionByName(fitting.select("author", "copied", "id"))
    return found.groupBy("author", "copied").agg(F.min("id").alias("id")).select(
        "author", "copied", F.col("id.id_str").alias("id_str"))


def post_reach(fetches: DataFrame) -> DataFrame:
    """Per original post: its reposts, the accounts behind them, and the time they span.

    Of each post the latest fetch counts.  An original is a post with a text that
    is no repost.  A repost belongs to the post of the named author with the same
    text, or with a text that begins like the repost if that was cut short; of
    several, to the one with the smallest id.  Columns ``id_str, screen_name,
    text, reposts, accounts, first_repost_at, last_repost_at``.
    """
    posts = latest_fetches(fetches).select(
        "id_str", "text", F.col("user.screen_name").alias("screen_name"), F.col("user.id").alias("account"),
        parse_created_at(F.col("created_at")).alias("at"), original_author(F.col("text")).alias("author"))
    originals = posts.where("author is null and text <> ''").select("id_str", "screen_name", "text")
    # One row for each account and text: an account may repost the same very often.
    reposts = (posts.where("author is not null").withColumn("copied", original_text(F.col("text"))).where("copied <> ''")
               .groupBy("author", "copied", "account").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("low"), F.max("at").alias("high")))
    bodies = originals.select("id_str", F.col("screen_name").alias("author"),
                              F.regexp_replace("text", rf"\A[{WHITESPACE_CLASS}]+", "").alias("body"))
    sources = _originals_of(reposts.select("author", "copied").distinct(), bodies)
    reach = (reposts.join(sources, ["author", "copied"])
             .groupBy("id_str", "account").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
             .groupBy("id_str").agg(F.sum("n").alias("reposts"), F.count("account").alias("accounts"),
                                    F.min("low").alias("first_repost_at"), F.max("high").alias("last_repost_at")))
    return originals.join(reach, "id_str", "left").select(
        "id_str", "screen_name", "text", F.coalesce("reposts", F.lit(0)).alias("reposts"), F.coalesce("accounts", F.lit(0)).alias("accounts"),
        "first_repost_at", "last_repost_at")
