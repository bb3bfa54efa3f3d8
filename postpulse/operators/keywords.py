"""Keyword operators: tokenize, drop stop words, count and rank keywords.

A keyword is a whitespace-separated token of a post text whose lower-cased
form is not a stop word.  Case and punctuation are kept, so ``That``,
``that`` and ``that!`` are three keywords.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import STOP_WORDS, is_stop_word, tokens
from postpulse.operators.ordering import largest_running_values, top_k


def tokenize(posts: DataFrame, id_col: str = "id_str", text_col: str = "text") -> DataFrame:
    """One row ``(id, pos, keyword)`` per token occurrence; ``pos`` is 0-based."""
    return posts.where(F.col(text_col).isNotNull()).select(
        id_col, F.posexplode(tokens(F.col(text_col))).alias("pos", "keyword")
    ).withColumn("pos", F.col("pos").cast("int"))


def drop_stopwords(token_rows: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Token rows minus those whose lower-cased token is a stop word."""
    return token_rows.where(~is_stop_word(F.col("keyword"), stop_words))


def keywords_of(posts: DataFrame, text_col: str = "text", stop_words: Sequence[str] = STOP_WORDS,
                keep: Sequence[str] = (), distinct: bool = False) -> DataFrame:
    """Keyword occurrences of ``posts`` (one row each), keeping columns ``keep``.

    With ``distinct``, a keyword has one row for each post that holds it.
    """
    found = tokens(F.col(text_col))
    return posts.where(F.col(text_col).isNotNull()).select(
        *keep, F.explode(F.array_distinct(found) if distinct else found).alias("keyword")
    ).where(~is_stop_word(F.col("keyword"), stop_words))


def keyword_counts(keyword_rows: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Occurrences per exact keyword (and ``group``): ``keyword, mentions``.

    The partial aggregate runs before the shuffle, so a keyword repeated by
    millions of posts costs one row per task on the wire.
    """
    return keyword_rows.groupBy(*group, "keyword").agg(F.count(F.lit(1)).alias("mentions"))


def top_keywords(counts: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` most-mentioned keywords, ties by keyword: ``rank, keyword, mentions``."""
    return top_k(counts, k, [F.col("mentions").desc(), F.col("keyword").asc()]).select(
        "rank", "keyword", "mentions"
    )


def top_hashtags(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-mentioned tokens starting with ``#`` and one more character."""
    tags = counts.where(F.col("keyword").startswith("#") & (F.length("keyword") >= 2))
    return top_k(tags, k, [F.col("mentions").desc(), F.col("keyword").asc()]).select(
        "rank", F.col("keyword").alias("hashtag"), "mentions"
    )


def top_keyword_updates(counts: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` largest running keyword counts; a keyword may fill several ranks."""
    return largest_running_values(counts, "keyword", "mentions", k)
