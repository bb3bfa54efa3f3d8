"""Post records: decoding raw lines and messages, projections, snapshots.

Raw lines arrive as ``path, line_no, value``; messages as the columns of a
message-topic source.  Decoding is done once per line with built-in JSON
functions; the projections are plain filters over the decoded columns, so
the three ranking branches can filter independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.records import JSON_OPTIONS, decode_post, decode_utf8, decode_wire
from postpulse.functions.timestamps import format_utc, parse_wire_time
from postpulse.tables import id_number

POST_COLUMNS = (
    "post_id", "created_at", "text", "lang", "screen_name", "location",
    "favorite_count", "retweet_count",
)


def decode_lines(lines: DataFrame, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """``keep`` columns, ``value`` and the decoded post fields of every line."""
    return lines.select(*keep, "value", decode_post(F.col("value")).alias("_p")).select(
        *keep, "value", "_p.*"
    )


def parse_posts(lines: DataFrame, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Lines holding one JSON object, as flat typed posts; other lines are dropped."""
    return decode_lines(lines, keep).where("is_object").select(*keep, *POST_COLUMNS)


_BLANK = r"^[ \t\r\n]*$"


def _valid_json(value: Column) -> Column:
    # Any single JSON value, not only objects; runs on rejected lines only.
    # As strings, values may repeat members at any depth.
    in_object = F.from_json(
        F.concat(F.lit('{"v":'), value, F.lit("}")), "v string, _corrupt_record string", JSON_OPTIONS
    )
    in_array = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>", JSON_OPTIONS)
    return (F.size(in_array) == 1) & in_object["_corrupt_record"].isNull()


def reject_reason(value: Column) -> Column:
    """Why a text that is no JSON object holds no post (see ``reject_lines``)."""
    return (
        F.when(value.rlike(_BLANK), "empty")
        .when(~F.coalesce(_valid_json(value), F.lit(False)), "not_json")
        .otherwise("not_object")
    )


def rejected(decoded: DataFrame) -> DataFrame:
    """``path, line_no, value, reason`` of the lines in ``decode_lines`` output that hold no post (see ``reject_lines``)."""
    return decoded.where(~F.col("is_object")).select("path", "line_no", "value", reject_reason(F.col("value")).alias("reason"))


def reject_lines(lines: DataFrame) -> DataFrame:
    """Lines that ``parse_posts`` drops, with the reason.

    ``empty`` (only spaces, tabs, CR or LF), ``not_json`` (not one valid JSON
    value) or ``not_object`` (valid JSON that is not an object).  Together
    with ``parse_posts`` every line appears exactly once.
    """
    return rejected(decode_lines(lines))


def post_texts(posts: DataFrame, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Posts with a non-empty text: ``keep..., text``."""
    return posts.where(F.col("text") != "").select(*keep, "text")


def post_locations(posts: DataFrame, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Posts with a non-empty author location: ``keep..., location``."""
    return posts.where(F.col("location") != "").select(*keep, "location")


def post_engagement(posts: DataFrame, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Posts with a non-empty text and readable counts.

    Columns ``keep..., text, favorite_count, screen_name, retweet_count``.
    """
    return posts.where(
        (F.col("text") != "") & F.col("favorite_count").isNotNull() & F.col("retweet_count").isNotNull()
    ).select(*keep, "text", "favorite_count", "screen_name", "retweet_count")


def wire_value(text: Column, created_at: Column) -> Column:
    """The two-field JSON wire message of a post."""
    return F.to_json(F.struct(text.alias("text"), format_utc(created_at).alias("created_at")))


def encode_messages(posts: DataFrame, keep: tuple[str, ...] = ("id_str",)) -> DataFrame:
    """Posts with a non-empty text and readable creation time as wire messages."""
    return posts.where((F.col("text") != "") & F.col("created_at").isNotNull()).select(
        *keep, wire_value(F.col("text"), F.col("created_at")).alias("value")
    )


def parse_wire_messages(records: DataFrame, topic: str = "posts.wire") -> DataFrame:
    """Decode wire messages of ``topic``: ``partition, offset, text, created_at, published_at``.

    Records whose value is not valid UTF-8 holding one JSON object are
    dropped; producer retries stay separate rows.
    """
    decoded = records.where(F.col("topic") == topic).select(
        "partition", "offset", F.col("timestamp").alias("published_at"),
        decode_wire(decode_utf8(F.col("value"))).alias("_w"),
    )
    return decoded.where("_w.is_object").select(
        "partition", "offset", F.col("_w.text").alias("text"),
        parse_wire_time(F.col("_w.created_at")).alias("created_at"), "published_at",
    )


def parse_topic_posts(records: DataFrame, topic: str | None = "posts.full") -> DataFrame:
    """Posts carried by ``topic`` (by every topic, if None): ``partition, offset, published_at`` and the post fields."""
    decoded = (records if topic is None else records.where(F.col("topic") == topic)).select(
        "partition", "offset", F.col("timestamp").alias("published_at"),
        decode_post(decode_utf8(F.col("value"))).alias("_p"),
    )
    return decoded.where("_p.is_object").select(
        "partition", "offset", "published_at", *[F.col(f"_p.{c}").alias(c) for c in POST_COLUMNS]
    )


#: What decides between fetches of one post made at the same time, after the counts; smaller first.
SNAPSHOT_TIES = ("text", "created_at", "lang", "id", "user", "entities")


def snapshot_order(columns: list[str]) -> Column:
    """Sort key whose minimum is the fetch a post table keeps.

    Later ``fetched_at`` first, then greater likes, greater reposts, then the
    columns of ``SNAPSHOT_TIES`` ascending, each with nulls last.  Together
    they are the whole row, so the choice never depends on the rows' order.
    """
    max_long = F.lit(9223372036854775807)
    ties = [c for name in SNAPSHOT_TIES if name in columns for c in (F.col(name).isNull().alias(f"{name}_null"), F.col(name))]
    return F.struct(
        (-F.unix_micros("fetched_at")).alias("f"),
        F.coalesce(F.bitwise_not("favorite_count"), max_long).alias("l"),
        F.coalesce(F.bitwise_not("retweet_count"), max_long).alias("r"),
        *ties,
    )


def latest_fetches(tweets: DataFrame) -> DataFrame:
    """One row per ``id_str``: its most recent fetch, all columns unchanged."""
    cols = tweets.columns
    return (
        tweets.groupBy("id_str")
        .agg(F.min_by(F.struct(*cols), snapshot_order(cols)).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def arrival_order(fetched_at: Column, id_str: Column) -> list[Column]:
    """Arrival order of archived fetches: fetch time, then id as a number."""
    return [fetched_at, id_number(id_str)]
