"""Jobs over a folder of corpus tables: each takes a Spark session and the folder.

``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``labels``
(doc_id, quality), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id,
embedding) lie there as Parquet.
Vocabulary files come from the folder in the environment variable
``TOKENIZER_DIR``, the key for surrogates from ``SURROGATE_KEY``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.bpe import encode_documents
from postpulse.llm.contamination import find_test_items
from postpulse.llm.main_text import extract_main_text
from postpulse.llm.quality_model import score_quality
from postpulse.llm.ranked_search import rank_documents
from postpulse.llm.repeated_spans import remove_repeated_spans
from postpulse.llm.repetition_rules import apply_repetition_rules
from postpulse.llm.shingle_links import near_duplicate_groups
from postpulse.llm.source_mix import mix_sources, words_taken
from postpulse.llm.surrogates import replace_personal_data
from postpulse.llm.token_lengths import length_histogram, token_lengths
from postpulse.llm.url_filter import judge_urls
from postpulse.llm.whitening import whiten

#: Sites and sections with a fixed verdict.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> str:
    """The secret that surrogates are derived from; without one of your own, each run draws another."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, text, n_replaced``: every document with surrogates for personal data."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(documents, surrogate_key(), count_column="n_replaced")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: every document encoded and decoded again."""
    return encode_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), with_tokens=False)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page."""
    return extract_main_text(table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_shingles, component_id``: every document with its group of near duplicates."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: every document's quality."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256``: what is left of every document without repeated strings."""
    return remove_repeated_spans(table(spark, folder, "documents")).drop("kept")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, host, path, rule, verdict``: whether to keep every page, by its address."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def test_items_found(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, item_id, edits``: documents that hold an item of the benchmark."""
    return find_test_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, counts and ``kept``: every document by the repetition rules."""
    return apply_repetition_rules(table(spark, folder, "documents"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document length in tokens, with totals for a context limit of that length."""
    return length_histogram(token_lengths(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: how much of every document a mix of all sources takes."""
    about = words_taken(*mix_sources(table(spark, folder, "documents")))
    return about.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: every embedding on the main components."""
    return whiten(table(spark, folder, "embeddings"))


def documents_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ten documents that fit each benchmark item best."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
