"""Turn a table of raw documents into token sequences for training.

Each stage reads what the one before it kept and returns the documents that it
keeps, with the columns of ``documents``; the last one returns their tokens.
The first stage numbers the rows (``row_id``), and the others tell them apart by
that number, so a ``doc_id`` may be missing or occur several times.
Stages are written as Parquet in between, so a lost executor costs no more than
part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import queries
from postpulse.llm.bpe import encode_documents
from postpulse.llm.contamination import find_test_items
from postpulse.llm.quality_model import score_quality
from postpulse.llm.shingle_links import near_duplicate_groups
from postpulse.llm.stored import written
from postpulse.llm.surrogates import replace_personal_data
from postpulse.sources.storage import fresh_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    # Written first: numbers made anew for each reading could differ.
    docs = written(docs.withColumn("row_id", F.monotonically_increasing_id()))
    scores = score_quality(docs, queries.table(spark, folder, "labels"), row_column="row_id")
    return docs.join(scores.where("predicted = 1").select("row_id"), "row_id", "left_semi").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Missing ids come last, and of equal ids the first row stays.  Documents
    without words are in no group and all stay.
    """
    groups = near_duplicate_groups(docs, id_column="row_id").join(docs.select("row_id", "doc_id"), "row_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    kept = groups.groupBy("component_id").agg(F.min_by("row_id", order).alias("row_id")).select("row_id")
    return docs.join(kept, "row_id", "left_semi").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = find_test_items(docs, queries.table(spark, folder, "benchmark"), id_column="row_id")
    return docs.join(found.select("row_id").distinct(), "row_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by surrogates; ``n_chars`` follows the new text."""
    replaced = replace_personal_data(docs, queries.surrogate_key())
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else replaced


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents: ``doc_id, n_tokens, ids`` and the hashes of ids and decoded text."""
    return encode_documents(docs, queries.vocabulary("word_bpe_49k.json")).drop("decoded")


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("personal data", hide_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the last one's rows."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
