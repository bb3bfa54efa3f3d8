"""Exact token totals for every context limit, from one histogram of document lengths.

Documents are counted by their number of tokens.  The histogram has at most as
many rows as there are different lengths, however many documents there are, and
running sums over it answer what any limit keeps, cuts or drops.
"""

from __future__ import annotations

import base64

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.bytetext import blocks

#: How a text is split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_lengths(documents: DataFrame, ranks_path: str, text_column: str = "text") -> DataFrame:
    """``n_tokens`` of each whole text (null: none), by a file of byte-pair ranks."""
    with open(ranks_path, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def measure(batches):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            for _, data, bounds in blocks(batch.column(0), batch.column(0)):
                texts = (bytes(data[i:j]).decode() for i, j in zip(bounds[:-1], bounds[1:], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(encoding.encode_ordinary(t)) for t in texts], pa.int64())], ["n_tokens"])

    return documents.select(F.col(text_column).cast("string")).mapInArrow(measure, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, with what a context limit of that length means.

    ``n_tokens, documents``; ``documents_over`` and ``tokens_over`` of the longer
    documents; ``truncated_total``, the tokens left when every document is cut at
    this length; ``whole_total``, the tokens of documents that fit; and
    ``quantile``, the share of documents that fit.  For a limit between two
    lengths, add ``documents_over`` for each token above the lower one.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("documents")
    return (counts.withColumn("documents_over", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
            .withColumn("tokens_over", F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
            .withColumn("whole_total", F.sum(tokens).over(everything) - F.col("tokens_over"))
            .withColumn("truncated_total", F.col("whole_total") + F.col("n_tokens") * F.col("documents_over"))
            .withColumn("quantile", 1 - F.col("documents_over") / F.sum("documents").over(everything)))
