"""Jobs over raw JSON lines: parsing, quarantine, archives and file rankings.

``tweet_lines`` holds landed lines as ``path, line_no, value``; the
``*_from_files`` jobs read the same lines from a folder of text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import engagement, keywords, posts
from postpulse.plans.archive import summary_sections
from postpulse.sources import lines as line_io
from postpulse.sources.storage import fresh_dir, materialize
from postpulse.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweet_lines")


def parse_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines holding one JSON object, as flat typed posts."""
    return posts.parse_posts(_lines(spark, folder))


def reject_lines(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write the lines parsing drops, with a reason, to a quarantine folder and return them.

    The quarantine is Parquet with ``path, line_no, value, reason``; bad input
    can be inspected there and replayed.
    """
    out = quarantine_dir or fresh_dir(spark, "quarantine")
    posts.reject_lines(_lines(spark, folder)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def post_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty texts of parsed lines: ``path, line_no, text``."""
    return posts.post_texts(posts.parse_posts(_lines(spark, folder)))


def post_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty author locations of parsed lines: ``path, line_no, location``."""
    return posts.post_locations(posts.parse_posts(_lines(spark, folder)))


def post_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Text, likes, author and reposts of parsed lines with readable counts."""
    return posts.post_engagement(posts.parse_posts(_lines(spark, folder)))


# ------------------------------------------------------------- line files

def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every line of every file under ``input_dir``: ``path, line_no, value``."""
    return line_io.read_lines(spark, input_dir)


def write_lines(lines: DataFrame, out_dir: str, max_lines_per_file: int = 1_000_000) -> DataFrame:
    """Archive every ``value`` unchanged to part files of at most N lines; return them read back."""
    line_io.write_lines(lines, out_dir, max_lines_per_file)
    return line_io.read_values(lines.sparkSession, out_dir)


def _file_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return line_io.with_marks(line_io.scan_lines(spark, input_dir))


def _file_sections(scanned: DataFrame):
    keep = ("path", "split_start", "seq_in_task")
    # Every section reads the posts, the last one several times: the lines are read and decoded once.
    parsed = materialize(posts.parse_posts(scanned, keep=keep).select(
        *keep, "text", "location", "favorite_count", "screen_name", "retweet_count"))
    kw_counts = keywords.keyword_counts(keywords.keywords_of(posts.post_texts(parsed, keep=())))
    loc_counts = engagement.location_counts(posts.post_locations(parsed, keep=()))
    engaged = posts.post_engagement(parsed, keep=keep)
    return kw_counts, loc_counts, engaged


def rank_events_from_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, k: int = 6
) -> DataFrame:
    """Top keywords, busiest locations and most-liked texts of a folder of JSON-lines files.

    Lines that are not one JSON object are skipped; the three sections
    filter independently.  When ``output_dir`` is given, every raw line -
    bad ones included - is archived there first.
    """
    scanned = _file_lines(spark, input_dir)
    if output_dir:
        line_io.write_lines(scanned, output_dir)
    kw_counts, loc_counts, engaged = _file_sections(scanned)
    best = engagement.best_per_text(engaged, line_io.line_order())
    return summary_sections(
        keywords.top_keywords(kw_counts, k), engagement.top_locations(loc_counts, k), engagement.top_posts(best, k)
    )


def rank_events_changelog(spark: SparkSession, input_dir: str, k: int = 6) -> DataFrame:
    """The file rankings as a record-at-a-time job reports them.

    Each section holds the ``k`` largest running values of its changelog,
    so keys and whole rows may repeat.  Lines are replayed in file order.
    """
    kw_counts, loc_counts, engaged = _file_sections(_file_lines(spark, input_dir))
    return summary_sections(
        keywords.top_keyword_updates(kw_counts, k),
        engagement.top_location_updates(loc_counts, k),
        engagement.top_post_updates(engaged, line_io.line_order(), k),
    )
