"""A text quality classifier on learned subword embeddings.

A document is the average of the vectors of its words and character n-grams;
a softmax layer on top tells good from bad.  Vectors are shared by hash, so
the model has a fixed size.  It is trained by stochastic gradient descent on a
bounded sample of labelled documents, of which each is read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.bytetext import blocks, mix, span_hasher, word_spans

BUCKETS, DIMENSIONS = 1 << 16, 8
#: Shared bucket of all words that repeat the one before.
REPEATED = 0
#: Neutral features added to every document, so that a few words alone decide little.
NEUTRAL = 60
#: Labelled documents that the model learns from, at most.
SAMPLE_ROWS = 4_000
EPOCHS, RATE = 12, 4.0


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all 3-grams and 4-grams (by first byte) and of all words, with each text's first word."""
    wide = np.zeros(len(data) + 3, np.uint32)
    wide[: len(data)] = data
    three = wide[:-3] | (wide[1:-2] << np.uint32(8)) | (wide[2:-1] << np.uint32(16))
    four = three | (wide[3:] << np.uint32(24))
    shift = np.uint32(16)
    grams3 = (three * np.uint32(0x9E3779B1)) >> shift
    grams4 = ((four ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B)) >> shift
    starts, ends, first = word_spans(data, bounds)
    hashes = span_hasher(data)(starts, ends)
    words = (mix(hashes) % np.uint64(BUCKETS)).astype(np.uint32)
    words[1:][hashes[1:] == hashes[:-1]] = REPEATED
    return grams3, grams4, words, first


def _bags(batches) -> Iterator[pa.RecordBatch]:
    """Each document's buckets and their shares, as bytes."""
    for batch in batches:
        for ids, data, bounds in blocks(batch.column(0), batch.column(1)):
            grams3, grams4, words, first = _features(data, bounds)
            bags, shares = [], []
            for i, j, w, v in zip(bounds[:-1], bounds[1:], first[:-1], first[1:], strict=True):
                found = np.concatenate([grams3[i : max(i, j - 2)], grams4[i : max(i, j - 3)], words[w:v]])
                bag, counts = np.unique(found, return_counts=True)
                bags.append(bag.astype(np.uint16).tobytes())
                shares.append((counts / (NEUTRAL + len(found))).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(bags, pa.binary()), pa.array(shares, pa.binary())], ["id", "bag", "shares"])


def train(bags: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax layer; returns the log odds that each bucket adds, and the constant ones.

    Both are all that scoring needs: the average of vectors times the layer is
    the average of each vector times the layer.  Without both labels in the
    sample every document gets their share.
    """
    good = float(np.mean(labels)) if len(labels) else 0.5
    if good in (0.0, 1.0) or not len(labels):
        return np.zeros(BUCKETS), 20.0 * (good - 0.5)
    rng = np.random.default_rng(11)
    vectors = rng.uniform(-0.1, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    weights = np.where(labels == 1, 0.5 / good, 0.5 / (1 - good))
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for k in rng.permutation(len(labels)):
            mean = shares[k] @ vectors[bags[k]]
            odds = mean @ layer + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[k]] -= 1
            error *= weights[k]
            push = layer @ error
            layer -= 0.1 * rate * np.outer(mean, error).astype(np.float32)
            bias -= 0.01 * rate * error.astype(np.float32)
            vectors[bags[k]] -= rate * np.outer(shares[k], push).astype(np.float32) * 10
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0])


def score_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", sample_rows: int = SAMPLE_ROWS, row_column: str | None = None) -> DataFrame:
    """``id_column, held_out, score, predicted`` for every document.

    ``score`` is the probability of label 1.  Labels of a third of the documents
    (those with a remainder of 1 of their id's CRC-32 by 3) are held out from
    training.  Null and empty texts are scored like any other.  Where ids may be
    missing or repeated, ``row_column`` names a column that tells rows apart; the
    result is then ``row_column, score, predicted``.
    """
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 3 == 1
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    chosen = (labels.where(F.col(label_column).isin(0, 1) & ~held_out(id_column))
              .select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    sample = (texts.join(F.broadcast(chosen.select("id")), "id", "left_semi")
              .mapInArrow(_bags, "id long, bag binary, shares binary").join(F.broadcast(chosen), "id").toPandas())
    sample = sample.sort_values(["id", "bag"], ignore_index=True) if len(sample) else pd.DataFrame({"bag": [], "shares": [], "label": []})
    odds, bias = train([np.frombuffer(b, np.uint16) for b in sample["bag"]],
                       [np.frombuffer(b, np.float32) for b in sample["shares"]], sample["label"].to_numpy(int))
    odds = odds.astype(np.float32)

    def score(batches):
        for batch in batches:
            for ids, data, bounds in blocks(batch.column(0), batch.column(1)):
                grams3, grams4, words, first = _features(data, bounds)
                sums3, sums4, sums_w = (np.concatenate([[0.0], np.cumsum(odds[g], dtype=np.float64)]) for g in (grams3, grams4, words))
                start, end = bounds[:-1], bounds[1:]
                last3, last4 = np.maximum(start, end - 2), np.maximum(start, end - 3)
                total = sums3[last3] - sums3[start] + sums4[last4] - sums4[start] + sums_w[first[1:]] - sums_w[first[:-1]]
                count = last3 - start + last4 - start + np.diff(first)
                chance = 1 / (1 + np.exp(-(total / (NEUTRAL + count) + bias)))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(chance)], ["id", "score"])

    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    if row_column:
        rows = documents.select(F.col(row_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
        return rows.mapInArrow(score, "id long, score double").select(F.col("id").alias(row_column), "score", predicted)
    scored = texts.mapInArrow(score, "id long, score double")
    return scored.select(F.col("id").alias(id_column), F.coalesce(held_out("id"), F.lit(False)).alias("held_out"), "score", predicted)
