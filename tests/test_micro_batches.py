"""A backlog is split into micro-batches by its size, not by its number of files."""

from __future__ import annotations

import os
import tempfile

import pytest

from postpulse.plans import streams
from postpulse.streaming import batches

FILES = 12


def micro_batches(out: str) -> int:
    return sum(name.isdigit() for name in os.listdir(os.path.join(out, "checkpoint", "commits")))


def new_dir() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="backlog-"), "in")


def message_files(spark) -> str:
    """Made-up messages, one to a file."""
    folder = new_dir()
    spark.range(0, FILES, 1, FILES).selectExpr(
        "cast(null as binary) as key", """encode(concat('{"created_at":"2026-02-08 20:00:00+00:00","text":"goal w', id, '"}'), 'UTF-8') as value""", "'posts.full' as topic",
        "0 as partition", "id as offset", "timestamp_seconds(id) as timestamp").write.parquet(folder)
    return folder


def post_files(spark) -> str:
    """Made-up posts, one to a file."""
    folder = new_dir()
    spark.range(0, FILES, 1, FILES).selectExpr(
        "cast(id as string) as id_str", "'goal' as text", "id as favorite_count", "0L as retweet_count", "timestamp_seconds(id) as fetched_at",
        "'2026-02-08 20:00:00+00:00' as created_at", "named_struct('screen_name', 'a', 'location', 'Here') as user").write.parquet(folder)
    return folder


def lexicon(spark):
    return spark.createDataFrame([("goal", 1)], "word string, weight int")


#: Each job over posts, with the column and value that it must give for them.
POST_JOBS = {
    "stream_top_keywords": (streams.stream_top_keywords, "mentions", FILES),
    "stream_sentiment_counts": (streams.stream_sentiment_counts, "post_count", FILES),
    "hourly_keyword_trends": (streams.hourly_keyword_trends, "mentions", FILES),
    "stream_keyword_counts": (streams.stream_keyword_counts, "mentions", FILES),
    "hourly_sentiment_counts": (streams.hourly_sentiment_counts, "post_count", FILES),
    "stream_location_counts": (streams.stream_location_counts, "post_count", FILES),
    "stream_best_per_text": (streams.stream_best_per_text, "favorite_count", FILES - 1),
}


@pytest.mark.parametrize("name", POST_JOBS)
def test_post_streams_take_many_small_files_at_once(spark, name):
    job, column, value = POST_JOBS[name]
    source, out = post_files(spark), new_dir()
    rows = (job(spark, source, lexicon(spark), out) if "sentiment" in name else job(spark, source, out)).collect()
    assert [r[column] for r in rows] == [value]
    assert micro_batches(out) == 1


def test_a_large_backlog_is_split(spark, monkeypatch):
    source, out = post_files(spark), new_dir()
    size = sum(os.path.getsize(os.path.join(source, f)) for f in os.listdir(source) if f.endswith(".parquet"))
    monkeypatch.setattr(batches, "BYTES_PER_PARTITION", size // 3 // int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert [r.mentions for r in streams.stream_top_keywords(spark, source, out).collect()] == [FILES]
    assert 3 <= micro_batches(out) <= 6


def test_line_archive_takes_many_small_files_at_once(spark):
    source, out = new_dir(), new_dir()
    spark.range(0, FILES, 1, FILES).selectExpr("cast(id as string) as value").write.text(source)
    assert sorted(int(r.value) for r in streams.stream_archive_lines(spark, source, out).collect()) == list(range(FILES))
    assert micro_batches(out) == 1
