"""Structured Streaming jobs: live counts, rankings, taps and ingestion.

Every job reads a stream, keeps its state in the checkpointed state store
(or in versioned tables for merges), and writes to a durable, replay-safe
sink.  Each job function starts its query, waits for it with the given
trigger (by default ``availableNow``: take what is there, then stop) and
returns the sink's current content as a batch DataFrame.  Restarting a job
with the same checkpoint resumes where it stopped; nothing is counted twice.

State never expires and no watermark is set: a record is never dropped as
late.  Use the RocksDB state store provider for large state.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.records import decode_utf8, is_json_object
from postpulse.functions.timestamps import hour_start, parse_created_at
from postpulse.operators import engagement, keywords, sentiment
from postpulse.operators.ordering import top_k, top_k_per_group
from postpulse.operators.posts import arrival_order, parse_topic_posts, reject_reason
from postpulse.plans.archive import SUMMARY_COLUMNS, engagement_rows
from postpulse.sources import lines as line_io
from postpulse.sources import topic as topic_io
from postpulse.streaming.batches import batch_limit
from postpulse.streaming.sinks import ChangelogSink, VersionedTable

AVAILABLE_NOW = {"availableNow": True}


def run_stream(writer, checkpoint: str, trigger: dict | None = None) -> None:
    """Start a query and wait for it.

    A bounded trigger (``availableNow`` or ``once``) runs to its own end; any
    other trigger processes what is available, then the query is stopped.
    """
    trigger = trigger or AVAILABLE_NOW
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()


def tweets_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                  schema=None) -> DataFrame:
    """Archived post fetches arriving as Parquet files under ``source``.

    Without ``schema`` it is read from the files already present.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(source).schema)
    return reader.options(**batch_limit(spark, max_files_per_trigger)).parquet(source)


def _paths(out_dir: str) -> tuple[str, str]:
    return os.path.join(out_dir, "data"), os.path.join(out_dir, "checkpoint")


def _changelog_job(updates: DataFrame, key: Sequence[str], out_dir: str, trigger: dict | None) -> DataFrame:
    data, checkpoint = _paths(out_dir)
    sink = ChangelogSink(data)
    run_stream(updates.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)
    return sink.latest(updates.sparkSession, key)


# ------------------------------------------------------------ live counts

def stream_keyword_counts(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Never-expiring mention count per keyword: ``keyword, mentions``."""
    counts = keywords.keyword_counts(keywords.keywords_of(tweets_stream(spark, source, max_files_per_trigger)))
    return _changelog_job(counts, ["keyword"], out_dir, trigger)


def stream_location_counts(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Never-expiring post count per exact author location: ``location, post_count``."""
    rows = tweets_stream(spark, source, max_files_per_trigger).select(F.col("user.location").alias("location"))
    return _changelog_job(engagement.location_counts(rows), ["location"], out_dir, trigger)


def stream_best_per_text(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Best row per exact text; the earlier row wins ties across micro-batches."""
    rows = engagement_rows(tweets_stream(spark, source, max_files_per_trigger))
    best = engagement.best_per_text(rows, arrival_order(F.col("fetched_at"), F.col("id_str")))
    return _changelog_job(best, ["text"], out_dir, trigger)


def stream_sentiment_counts(spark: SparkSession, source: str, lexicon: DataFrame, out_dir: str,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running post count per lexicon label: ``sentiment, post_count``."""
    labelled = sentiment.score_posts(tweets_stream(spark, source, max_files_per_trigger), lexicon)
    counts = labelled.groupBy("sentiment").agg(F.count(F.lit(1)).alias("post_count"))
    return _changelog_job(counts, ["sentiment"], out_dir, trigger)


def _created(stream: DataFrame) -> DataFrame:
    return stream.withColumn("_created", parse_created_at(F.col("created_at"))).where(F.col("_created").isNotNull())


def hourly_keyword_trends(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keyword mentions per UTC hour of creation: ``window_start, keyword, mentions``.

    No watermark: a late post counts in its creation hour however late it is.
    """
    rows = _created(tweets_stream(spark, source, max_files_per_trigger))
    kw = keywords.keywords_of(rows.withColumn("window_start", hour_start(F.col("_created"))), keep=("window_start",))
    counts = keywords.keyword_counts(kw, group=("window_start",))
    return _changelog_job(counts, ["window_start", "keyword"], out_dir, trigger)


def hourly_sentiment_counts(spark: SparkSession, source: str, lexicon: DataFrame, out_dir: str,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts per UTC hour of creation and label: ``window_start, sentiment, post_count``."""
    rows = _created(tweets_stream(spark, source, max_files_per_trigger))
    labelled = sentiment.score_posts(rows.withColumn("window_start", hour_start(F.col("_created"))), lexicon)
    counts = labelled.groupBy("window_start", "sentiment").agg(F.count(F.lit(1)).alias("post_count"))
    return _changelog_job(counts, ["window_start", "sentiment"], out_dir, trigger)


# --------------------------------------------------------- live rankings

class _RankingPublisher:
    """foreachBatch target keeping a top-k ranking current from changed rows.

    Scores only grow, so after a micro-batch the top ``k`` lie among the
    previous top ``k`` and the rows that changed: each trigger costs the
    size of the change, not of the state.  Rankings are published as
    snapshots numbered by micro-batch, so a replay rewrites the same one.
    """

    def __init__(self, root: str, group: Sequence[str], item: str, order, k: int):
        self.table = VersionedTable(root)
        self.group, self.item, self.order, self.k = list(group), item, order, k

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        earlier = self.table.latest_before(spark, batch_id)
        cols = changed.columns
        fresh = changed.withColumn("_fresh", F.lit(1))
        if earlier is not None:
            prev = spark.read.parquet(os.path.join(self.table.root, f"v={earlier}")).select(*cols)
            fresh = fresh.unionByName(prev.withColumn("_fresh", F.lit(0)))
        keyed = [*self.group, self.item]
        latest = (
            fresh.groupBy(*keyed)
            .agg(F.max_by(F.struct(*[c for c in cols if c not in keyed]), F.col("_fresh")).alias("_v"))
            .select(*keyed, "_v.*")
        )
        if self.group:
            ranked = top_k_per_group(latest, self.k, self.group, self.order(), rank_col="rank")
        else:
            ranked = top_k(latest, self.k, self.order(), rank_col="rank")
        self.table.commit(ranked.select(*cols, "rank").coalesce(1), batch_id)

    def current(self, spark: SparkSession) -> DataFrame | None:
        return self.table.read(spark)


def stream_top_keywords(spark: SparkSession, source: str, out_dir: str, k: int = 6, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The current top-``k`` keywords, republished after every trigger: ``rank, keyword, mentions``."""
    counts = keywords.keyword_counts(keywords.keywords_of(tweets_stream(spark, source, max_files_per_trigger)))
    data, checkpoint = _paths(out_dir)
    pub = _RankingPublisher(data, [], "keyword", lambda: [F.col("mentions").desc(), F.col("keyword").asc()], k)
    run_stream(counts.writeStream.outputMode("update").foreachBatch(pub), checkpoint, trigger)
    current = pub.current(spark)
    return current.select("rank", "keyword", "mentions") if current is not None else spark.createDataFrame(
        [], "rank int, keyword string, mentions bigint")


def live_event_summary(spark: SparkSession, records: DataFrame, out_dir: str, k: int = 6,
                       trigger: dict | None = None) -> DataFrame:
    """Top keywords, locations and most-liked texts kept current from a stream of full posts.

    ``records`` is a stream of message-topic records.  One stateful
    aggregation keyed by (section, item) holds all three sections: a count
    for keywords and locations, the best row for texts.  Arrival order is
    the record timestamp, then partition, then offset.
    """
    posts = parse_topic_posts(records)
    no_best = [
        F.lit(None).cast("long").alias("_fav"), F.lit(None).cast("string").alias("_sn"),
        F.lit(None).cast("long").alias("_rt"), F.lit(None).cast("timestamp").alias("_ts"),
        F.lit(None).cast("int").alias("_p"), F.lit(None).cast("long").alias("_o"),
    ]
    kw = keywords.keywords_of(posts).select(
        F.lit("keywords").alias("section"), F.col("keyword").alias("item"), *no_best)
    loc = posts.where(F.col("location") != "").select(
        F.lit("locations").alias("section"), F.col("location").alias("item"), *no_best)
    eng = posts.where(
        (F.col("text") != "") & F.col("favorite_count").isNotNull() & F.col("retweet_count").isNotNull()
    ).select(
        F.lit("posts").alias("section"), F.col("text").alias("item"), F.col("favorite_count").alias("_fav"),
        F.col("screen_name").alias("_sn"), F.col("retweet_count").alias("_rt"), F.col("published_at").alias("_ts"),
        F.col("partition").alias("_p"), F.col("offset").alias("_o"))
    rows = kw.unionByName(loc).unionByName(eng)
    best_key = F.struct(F.bitwise_not(F.col("_fav")), F.col("_ts"), F.col("_p"), F.col("_o"))
    state = rows.groupBy("section", "item").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct(F.col("_fav").alias("fav"), F.col("_sn").alias("screen_name"),
                          F.col("_rt").alias("retweet_count")), best_key).alias("_best"),
    ).select(
        "section", "item",
        F.when(F.col("section") == "posts", F.col("_best.fav")).otherwise(F.col("_n")).alias("score"),
        F.when(F.col("section") == "posts", F.col("_best.screen_name")).alias("screen_name"),
        F.when(F.col("section") == "posts", F.col("_best.retweet_count")).alias("retweet_count"),
    )
    data, checkpoint = _paths(out_dir)
    pub = _RankingPublisher(data, ["section"], "item", lambda: [F.col("score").desc(), F.col("item").asc()], k)
    run_stream(state.writeStream.outputMode("update").foreachBatch(pub), checkpoint, trigger)
    current = pub.current(spark)
    if current is None:
        return spark.createDataFrame([], "section string, rank int, item string, score bigint, "
                                         "screen_name string, retweet_count bigint")
    return current.select(*SUMMARY_COLUMNS)


def upsert_keyword_totals(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every micro-batch's keyword counts into a totals table: ``keyword, mentions, updated_at``.

    The totals table is a versioned snapshot per micro-batch; a micro-batch
    whose snapshot already exists is skipped, so a replay adds nothing.
    """
    data, checkpoint = _paths(out_dir)
    table = VersionedTable(data)

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        newest = table.current_version(s)
        if newest is not None and newest >= batch_id:
            return
        counts = keywords.keyword_counts(keywords.keywords_of(batch)).withColumn("_now", F.current_timestamp())
        prev = table.read(s)
        if prev is None:
            merged = counts.select("keyword", "mentions", F.col("_now").alias("updated_at"))
        else:
            merged = prev.join(counts, "keyword", "full_outer").select(
                "keyword",
                (F.coalesce(prev["mentions"], F.lit(0)) + F.coalesce(counts["mentions"], F.lit(0))).alias("mentions"),
                F.when(counts["mentions"].isNotNull(), F.col("_now")).otherwise(prev["updated_at"]).alias("updated_at"),
            )
        table.commit(merged, batch_id)

    stream = tweets_stream(spark, source, max_files_per_trigger)
    run_stream(stream.writeStream.foreachBatch(merge), checkpoint, trigger)
    current = table.read(spark)
    return current if current is not None else spark.createDataFrame(
        [], "keyword string, mentions bigint, updated_at timestamp")


# ------------------------------------------------------- taps and ingestion

def _append_files(stream: DataFrame, out_dir: str, trigger: dict | None) -> str:
    data, checkpoint = _paths(out_dir)
    run_stream(stream.writeStream.format("parquet").outputMode("append").option("path", data), checkpoint, trigger)
    return data


def stream_tap(spark: SparkSession, records: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Forward every record unchanged to a durable Parquet sink; exactly once across restarts."""
    data = _append_files(records.select("key", "value", "topic", "partition", "offset", "timestamp"),
                         out_dir, trigger)
    return spark.read.parquet(data)


def clean_topics(spark: SparkSession, records: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Pass each message on once: ``topic, key, value`` of all records that hold a JSON object, without retries.

    Records equal in all three columns, byte for byte, are one message, however
    far apart they arrive; the state store remembers every message.  The other
    records go to ``out_dir/rejects/data`` with their reason: ``null``,
    ``not_utf8``, ``empty``, ``not_json`` or ``not_object``.
    """
    value = F.col("value")
    text = decode_utf8(value)
    good = F.coalesce(is_json_object(text), F.lit(False))
    reason = F.when(value.isNull(), "null").when(text.isNull(), "not_utf8").otherwise(reject_reason(text))
    _append_files(records.where(~good).select("topic", "partition", "offset", "timestamp", "key", "value", reason.alias("reason")),
                  os.path.join(out_dir, "rejects"), trigger)
    messages = records.where(good).select("topic", "key", "value").dropDuplicates()
    return spark.read.schema(messages.schema).parquet(_append_files(messages, os.path.join(out_dir, "messages"), trigger))


def read_topic(spark: SparkSession, records: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Records with values decoded as UTF-8 text: ``topic, partition, offset, timestamp, value``."""
    data = _append_files(topic_io.decode_records(records), out_dir, trigger)
    return spark.read.parquet(data)


def ingest_topic_posts(spark: SparkSession, records: DataFrame, out_dir: str, trigger: dict | None = None,
                       topic: str = "posts.full") -> DataFrame:
    """Append full posts parsed from ``topic`` to a posts table; undecodable records are skipped."""
    posts = parse_topic_posts(records, topic).select(
        "partition", "offset", "published_at", "post_id", "created_at", "text", "lang", "screen_name",
        "location", "favorite_count", "retweet_count")
    return spark.read.parquet(_append_files(posts, out_dir, trigger))


def stream_archive_lines(spark: SparkSession, watch_dir: str, out_dir: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive raw lines of files arriving under ``watch_dir`` to text part files, exactly once."""
    data, checkpoint = _paths(out_dir)

    def archive(batch: DataFrame, batch_id: int) -> None:
        # A batch replayed after a failure replaces its own part files.
        values = line_io.with_marks(line_io.with_read_order(batch)).select("value")
        values.write.mode("overwrite").option("lineSep", "\n").text(os.path.join(data, f"batch_id={batch_id}"))

    arriving = line_io.stream_lines(spark, watch_dir, batch_limit(spark, max_files_per_trigger))
    run_stream(arriving.writeStream.foreachBatch(archive), checkpoint, trigger)
    return line_io.read_values(spark, data)


# ------------------------------------------------------------ post table

def merge_post_snapshots(spark: SparkSession, fetches: DataFrame, table_dir: str) -> DataFrame:
    """Upsert post fetches into a table keyed by ``id_str``, keeping each post's latest fetch.

    Creates the table when missing.  A stored row is replaced only by a
    later fetch (ties: more likes, more reposts, then text), so merging
    batches in any order or merging a batch again gives the same table.
    Each merge writes the next snapshot of the table.
    """
    from postpulse.operators.posts import latest_fetches

    table = VersionedTable(table_dir)
    current = table.read(spark)
    rows = fetches if current is None else current.unionByName(fetches.select(*current.columns))
    merged = latest_fetches(rows)
    version = (table.current_version(spark) or 0) + 1
    table.commit(merged, version)
    return table.read(spark)


def read_lines_stream(spark: SparkSession, folder: str, out_dir: str, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files under ``folder`` as a stream of numbered lines: ``path, line_no, value``.

    A file is always read whole within one micro-batch, so each batch is
    numbered like a batch read.  Batches land under ``batch_id=N``, so a
    replayed batch replaces its own rows.
    """
    data, checkpoint = _paths(out_dir)
    sink = ChangelogSink(data, prepare=lambda batch, _: line_io.number_lines(line_io.with_read_order(batch)))
    stream = line_io.stream_lines(spark, folder, batch_limit(spark, max_files_per_trigger))
    run_stream(stream.writeStream.foreachBatch(sink), checkpoint, trigger)
    return spark.read.parquet(data).select("path", "line_no", "value")
