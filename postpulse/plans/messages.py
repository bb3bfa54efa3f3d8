"""Wire messages: encoding posts for the topic and decoding what the topic carries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.records import decode_utf8
from postpulse.operators import posts
from postpulse.sources import topic as topic_io
from postpulse.tables import archive_posts, read_table


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Archived rows with a non-empty text and readable creation time as ``id_str, value`` wire messages."""
    return posts.encode_messages(archive_posts(read_table(spark, folder, "tweets")))


def parse_wire_messages(spark: SparkSession, folder: str, topic: str = "posts.wire") -> DataFrame:
    """Wire messages of the topic decoded into text, creation time and publish time."""
    return posts.parse_wire_messages(read_table(spark, folder, "topic_records"), topic)


def write_topic(spark: SparkSession, folder: str, topic: str = "posts.wire", *, servers: str | None = None,
                record_folder: str | None = None) -> DataFrame:
    """Publish every wire message of the archive as a keyless record; return what was published.

    With Kafka ``servers`` the records go to the broker (all replicas must
    acknowledge) and are read back from it; otherwise ``record_folder``
    stands in for the topic.
    """
    messages = encode_messages(spark, folder)
    topic_io.write_records(messages, topic, servers=servers, folder=record_folder)
    if servers:
        back = topic_io.read_records(spark, [topic], servers=servers, stream=False)
        return back.select("topic", "key", decode_utf8(F.col("value")).alias("value"))
    return topic_io.read_published(spark, record_folder, topic)
