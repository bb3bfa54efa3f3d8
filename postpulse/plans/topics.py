"""Per-search jobs: matched posts, their corpus, rankings, digests and sentiment.

Each requested search (a row of ``searches``) selects archived posts with
``search_posts``; every other job here aggregates those rows per search.
Jobs that promise one row per search start from ``searches`` and fill
searches without matches with zeros or nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import digest, engagement, keywords, search, sentiment
from postpulse.operators.ordering import top_k_per_group
from postpulse.operators.posts import wire_value
from postpulse.plans.archive import SUMMARY_COLUMNS
from postpulse.sources import topic as topic_io
from postpulse.sources.storage import fresh_dir, materialize
from postpulse.tables import read_table


def _searches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "searches")


def search_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Per search, the newest archived posts holding every query word (clamped count)."""
    return search.search_posts(_searches(spark, folder), read_table(spark, folder, "tweets"))


def concat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per search, matched texts newest first joined with ``;`` (``''`` if none)."""
    joined = digest.corpus(search_posts(spark, folder))
    return _searches(spark, folder).join(joined, "search_id", "left").select(
        "search_id", F.coalesce("corpus", F.lit("")).alias("corpus")
    )


def _stats(spark: SparkSession, folder: str, matched: DataFrame) -> DataFrame:
    stats = digest.collection_stats(matched)
    return _searches(spark, folder).join(stats, "search_id", "left").select(
        "search_id", "query",
        F.coalesce("post_count", F.lit(0)).cast("long").alias("post_count"),
        F.coalesce("corpus_length", F.lit(0)).cast("long").alias("corpus_length"),
    )


def collection_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per search, number of matched posts and length of their joined corpus."""
    return _stats(spark, folder, search_posts(spark, folder))


def keyword_counts_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword mentions within each search's matched posts."""
    kw = keywords.keywords_of(search_posts(spark, folder), keep=("search_id",))
    return keywords.keyword_counts(kw, group=("search_id",))


def top_keywords_by_topic(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """The ``k`` most-mentioned keywords of each search's matched posts."""
    ranked = top_k_per_group(keyword_counts_by_topic(spark, folder), k, ["search_id"],
                             [F.col("mentions").desc(), F.col("keyword").asc()])
    return ranked.select("search_id", "rank", "keyword", "mentions")


def _best_by_topic(matched: DataFrame) -> DataFrame:
    return engagement.best_per_text(matched, [F.col("created_at"), F.col("id_str").try_cast("decimal(38,0)")],
                                    group=("search_id",))


def top_posts_by_topic(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """The ``k`` most-liked distinct texts of each search's matched posts."""
    ranked = top_k_per_group(_best_by_topic(search_posts(spark, folder)), k, ["search_id"],
                             [F.col("favorite_count").desc(), F.col("text").asc()])
    return ranked.select("search_id", "rank", "text", "favorite_count", "screen_name", "retweet_count")


def location_counts_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Matched posts per exact non-empty author location within each search."""
    return engagement.location_counts(search_posts(spark, folder), group=("search_id",))


def topic_rankings(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Keyword, location and most-liked-text rankings computed per search.

    The search stores its matches, which feed all three sections.
    """
    matched = search_posts(spark, folder)
    null_str, null_long = F.lit(None).cast("string"), F.lit(None).cast("long")
    kw_counts = keywords.keyword_counts(keywords.keywords_of(matched, keep=("search_id",)), group=("search_id",))
    kw = top_k_per_group(kw_counts, k, ["search_id"], [F.col("mentions").desc(), F.col("keyword").asc()]).select(
        "search_id", F.lit("keywords").alias("section"), "rank", F.col("keyword").alias("item"),
        F.col("mentions").alias("score"), null_str.alias("screen_name"), null_long.alias("retweet_count"))
    loc_counts = engagement.location_counts(matched, group=("search_id",))
    loc = top_k_per_group(loc_counts, k, ["search_id"], [F.col("post_count").desc(), F.col("location").asc()]).select(
        "search_id", F.lit("locations").alias("section"), "rank", F.col("location").alias("item"),
        F.col("post_count").alias("score"), null_str.alias("screen_name"), null_long.alias("retweet_count"))
    best = top_k_per_group(_best_by_topic(matched), k, ["search_id"],
                           [F.col("favorite_count").desc(), F.col("text").asc()]).select(
        "search_id", F.lit("posts").alias("section"), "rank", F.col("text").alias("item"),
        F.col("favorite_count").alias("score"), "screen_name", "retweet_count")
    return kw.unionByName(loc).unionByName(best).select("search_id", *SUMMARY_COLUMNS)


def topic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per search, matched-post count and an extractive summary (null when nothing matched)."""
    matched = search_posts(spark, folder)
    summary = digest.extractive_summary(matched)
    return _stats(spark, folder, matched).join(summary, "search_id", "left").select(
        "search_id", "query", "post_count", "summary"
    )


# --------------------------------------------------------------- sentiment

def _labelled_matches(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.score_posts(search_posts(spark, folder), read_table(spark, folder, "lexicon"))


def topic_sentiment_portion(spark: SparkSession, folder: str) -> DataFrame:
    """Per search, positive, neutral and negative counts of its matched posts."""
    counts = sentiment.label_counts(_labelled_matches(spark, folder), group=("search_id",))
    return _searches(spark, folder).join(counts, "search_id", "left").select(
        "search_id", "query",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("positive", "neutral", "negative")],
    )


def sentiment_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per search and label, matched-post count and share (null share when nothing matched)."""
    portion = topic_sentiment_portion(spark, folder)
    total = F.col("positive") + F.col("neutral") + F.col("negative")
    return sentiment.shares(portion, "search_id", total)


def overall_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per search, the overall label of its matched posts."""
    portion = topic_sentiment_portion(spark, folder)
    return portion.select("search_id", sentiment.balance(F.col("positive"), F.col("negative")).alias("sentiment"))


# ---------------------------------------------------------- publishing

def search_messages(matched: DataFrame) -> DataFrame:
    """``search_id, id_str, value``: one wire message per matched (search, post)."""
    return matched.select("search_id", "id_str", wire_value(F.col("text"), F.col("created_at")).alias("value"))


def publish_search_results(spark: SparkSession, folder: str, topic: str = "posts.wire", *,
                           servers: str | None = None, record_folder: str | None = None) -> DataFrame:
    """Publish every matched post of every search as a keyless wire message.

    Returns the messages written.  The send happens before returning, so a
    failed or unacknowledged write fails the job.
    """
    messages = search_messages(search_posts(spark, folder))
    target = record_folder if (record_folder or servers) else fresh_dir(spark, "topic")
    topic_io.write_records(messages, topic, servers=servers, folder=None if servers else target)
    return messages


def topic_digest(spark: SparkSession, folder: str, topic: str = "posts.wire", *,
                 servers: str | None = None, record_folder: str | None = None) -> DataFrame:
    """Per search: publish its matches, then report count, corpus length, summary and sentiment.

    The search stores its matches; publishing, the statistics, the summary and
    the sentiment all read that copy.
    """
    searches = _searches(spark, folder)
    matched = search.search_posts(searches, read_table(spark, folder, "tweets"))
    target = record_folder if (record_folder or servers) else fresh_dir(spark, "topic")
    topic_io.write_records(search_messages(matched), topic, servers=servers, folder=None if servers else target)
    stats = digest.collection_stats(matched)
    summary = digest.extractive_summary(matched)
    labelled = sentiment.score_posts(matched, read_table(spark, folder, "lexicon"))
    counts = sentiment.label_counts(labelled, group=("search_id",))
    return (
        searches.join(stats, "search_id", "left").join(summary, "search_id", "left")
        .join(counts, "search_id", "left")
        .select(
            "search_id", "query",
            F.coalesce("post_count", F.lit(0)).cast("long").alias("post_count"),
            F.coalesce("corpus_length", F.lit(0)).cast("long").alias("corpus_length"),
            "summary",
            sentiment.balance(F.coalesce("positive", F.lit(0)), F.coalesce("negative", F.lit(0))).alias("sentiment"),
        )
    )


# ------------------------------------------------------------ model path

def parse_model_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Raw model replies parsed into summary, sentiment and the three counts."""
    replies = read_table(spark, folder, "model_replies")
    return replies.select(
        "reply_id", "search_id", "kind", digest.parse_reply(F.col("kind"), F.col("reply")).alias("_r")
    ).select("reply_id", "search_id", "kind", "_r.*")


Model = Callable[[Sequence[str]], Sequence[str]]


def _model(spark: SparkSession, folder: str, model: Model | None) -> Model:
    return model or digest.lexicon_model(read_table(spark, folder, "lexicon"))


def model_digest(spark: SparkSession, folder: str, model: Model | None = None) -> DataFrame:
    """Send each search's corpus to ``model`` with the digest prompt; return reply and parsed fields."""
    corpora = concat_texts(spark, folder)
    prompts = corpora.select("search_id", F.concat(F.lit(digest.DIGEST_PROMPT), F.col("corpus")).alias("prompt"))
    answered = digest.ask_model(prompts, _model(spark, folder, model))
    return answered.select(
        "search_id", "reply", digest.parse_reply(F.lit("digest"), F.col("reply")).alias("_r")
    ).select("search_id", "reply", "_r.summary", "_r.sentiment")


def model_sentiment_portion(spark: SparkSession, folder: str, model: Model | None = None) -> DataFrame:
    """Ask ``model`` how many of each search's posts are positive, neutral and negative, 100 posts to a prompt.

    Columns ``search_id, batch, posts, prompt, reply, positive, neutral,
    negative``; the numbers are null where the reply is off-format.
    """
    prompts = digest.batch_prompts(_searches(spark, folder), search_posts(spark, folder))
    reply = F.regexp_replace(F.col("reply"), r"^\s+|\s+$", "")
    answered = digest.ask_model(prompts, _model(spark, folder, model)).withColumn("reply", reply)
    return answered.select("*", digest.parse_reply(F.lit("counts"), F.col("reply")).alias("_r")).select(
        *prompts.columns, "reply", "_r.positive", "_r.neutral", "_r.negative")


def latest_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per search, the newest usable summary, label and counts among the model's replies, for the dashboard.

    A later refusal or off-format reply never hides an earlier answer.
    """
    newest = digest.latest_usable(read_table(spark, folder, "model_replies"))
    return _searches(spark, folder).select("search_id", "query").join(newest, "search_id", "left")


def digest_all_posts(spark: SparkSession, folder: str, model: Model | None = None) -> DataFrame:
    """Summarize all posts of each search, however many: 100 to a prompt, then the summaries in the same way.

    The requested number of posts doesn't matter.  Levels go on until each search
    has one prompt left, whose reply is the digest.  An off-format reply counts
    as its own summary.  Every level's replies are stored, so no prompt is sent
    again for the next.  Columns ``search_id, level, batch, texts, prompt,
    reply, summary, sentiment``.
    """
    model = _model(spark, folder, model)
    asked = _searches(spark, folder)
    texts = search.search_posts(asked.withColumn("max_results", F.lit(None).cast("int")), read_table(spark, folder, "tweets"))
    levels: list[DataFrame] = []
    while True:
        prompts = digest.batch_prompts(asked, texts, prompt=digest.BATCH_PROMPT).withColumnRenamed("posts", "texts")
        answered = digest.ask_model(prompts, model).withColumn("reply", F.regexp_replace("reply", r"^\s+|\s+$", ""))
        answers = materialize(answered.select("*", digest.parse_reply(F.lit("digest"), F.col("reply")).alias("_r")).select(
            "search_id", F.lit(len(levels) + 1).alias("level"), "batch", "texts", "prompt", "reply", "_r.summary", "_r.sentiment"))
        levels.append(answers)
        asked = answers.where("batch = 2").select("search_id")
        if asked.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        texts = answers.join(asked, "search_id", "left_semi").select(
            "search_id", F.col("batch").alias("rank"), F.coalesce("summary", "reply", F.lit("")).alias("text"))
