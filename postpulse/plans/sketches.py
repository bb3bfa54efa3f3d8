"""Approximate aggregates and sampling over the archive.

These jobs trade exactness for bounded memory: every task keeps a sketch
of fixed size, sketches merge in any order, and the answer's error bound
does not grow with the data's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import keywords
from postpulse.operators.ordering import expand_counts, top_k
from postpulse.tables import read_table

# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of percentile estimates: rank error about 1/accuracy of n.
QUANTILE_ACCURACY = 10_000
# Items tracked by each task's frequent-items sketch.  The count error is
# at most about 3.5/ITEMS_TRACKED of all mentions.
ITEMS_TRACKED = 20_000


def _tweets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweets")


def approx_distinct_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keywords per post language (null language is its own group)."""
    kw = keywords.keywords_of(_tweets(spark, folder), keep=("lang",))
    return kw.groupBy("lang").agg(
        F.approx_count_distinct("keyword", DISTINCT_RSD).cast("long").alias("distinct_keywords")
    )


def approx_like_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: exact row count and estimated median, 90th and 99th percentile of likes."""
    rows = _tweets(spark, folder).where(F.col("favorite_count").isNotNull())
    q = F.percentile_approx("favorite_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "lang", "n", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_top_keywords(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Estimated ``k`` most-mentioned keywords from merged frequent-items sketches.

    Each task summarizes its keywords in a sketch of ``ITEMS_TRACKED``
    entries; the merged sketch yields estimated counts.  A margin of extra
    items is read so that ties at the k-th place are broken by keyword.
    """
    kw = keywords.keywords_of(_tweets(spark, folder))
    wanted = k + max(k, 50)
    top = kw.agg(F.expr(f"approx_top_k(keyword, {wanted}, {ITEMS_TRACKED})").alias("_t"))
    items = top.select(F.explode("_t").alias("_i")).select(
        F.col("_i.item").alias("keyword"), F.col("_i.count").cast("long").alias("mentions")
    )
    return top_k(items, k, [F.col("mentions").desc(), F.col("keyword").asc()]).select("rank", "keyword", "mentions")


def sample_posts(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of archived rows: each kept with probability ``fraction``.

    A hash of the row's content, the seed and the copy's number among equal
    rows decides, so the sample doesn't depend on how the table is split.
    Only hashes of all rows are shuffled, and then the rows of the sample.
    """
    rows = _tweets(spark, folder)
    # JSON names the members that are there, so rows with nulls in different places differ.
    marked = rows.withColumn("_row", F.xxhash64(F.to_json(F.struct(*rows.columns), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})))
    counts = marked.groupBy("_row").agg(F.count(F.lit(1)).alias("_n"))
    draw = F.pmod(F.xxhash64("_row", "_copy", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    drawn = expand_counts(counts, ["_row"], "_n", "_copy").where(draw < fraction).groupBy("_row").agg(F.count(F.lit(1)).alias("_kept"))
    return (marked.join(drawn, "_row").dropDuplicates()
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_kept"))).select(*rows.columns))
