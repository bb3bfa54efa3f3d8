"""Latent topics of many short texts, with the topics' word weights spread over the cluster.

Latent Dirichlet allocation by variational Bayes, each step over all texts.
The texts lie in blocks.  A step sends every block the weights of its own
words, and adds up what the blocks return for each word.  So no task holds
the whole vocabulary, and only one total for each topic reaches the driver.
A text's topic counts go on from where the step before left them, so a step
needs few rounds; the last one goes on until they settle.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.sources.storage import fresh_dir, remove_made

TEXTS_PER_BLOCK = 10_000
ROUNDS_PER_STEP = 2
# A block's texts are settled when their topic counts move less than this on average.
SETTLED, MAX_ROUNDS = 1e-3, 100


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) for positive ``x``, by the asymptotic series at ``x + 6``."""
    y = x + 6
    series = np.log(y) - 1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6)
    return np.exp(series - sum(1 / (x + i) for i in range(6)))


def _pack(texts: pa.Table) -> pa.Table:
    """One row for a block: its texts' ids and sizes, its distinct words, and each text's words as places among them."""
    words = texts["words"].combine_chunks()
    coded = words.flatten().dictionary_encode()
    ids, vocabulary = ([c] for c in (texts["id"].combine_chunks().to_pylist(), coded.dictionary.to_pylist()))
    sizes, places = ([c.to_numpy().astype(np.int32).tobytes()] for c in (pc.list_value_length(words), coded.indices))
    id_list = pa.array(ids, pa.list_(texts["id"].type))
    return pa.table({"block": texts["block"][:1], "ids": id_list, "sizes": sizes, "places": places, "vocabulary": vocabulary})


def _settle(block: pa.Table, weights: np.ndarray, counts: np.ndarray | None, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Topic counts of a block's texts, going on from ``counts``, and its words' uses in each topic; a row for each topic."""
    sizes, places = (np.frombuffer(block[c][0].as_py(), np.int32) for c in ("sizes", "places"))
    starts, prior = np.cumsum(sizes) - sizes, 1 / len(weights)
    of_words = weights[:, places]
    counts = np.ones((len(weights), len(sizes))) if counts is None else counts.reshape(len(weights), -1)
    for _ in range(rounds):
        of_texts = _exp_digamma(counts)
        shares = of_words / (np.einsum("kn,kn->n", np.repeat(of_texts, sizes, axis=1), of_words) + 1e-100)
        before, counts = counts, prior + of_texts * np.add.reduceat(shares, starts, axis=1)
        if np.abs(counts - before).mean() < SETTLED:
            break
    shares *= np.repeat(of_texts, sizes, axis=1)
    return counts, np.stack([np.bincount(places, s, weights.shape[1]) for s in shares])


def learn_topics(texts: DataFrame, k: int, steps: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Topics of ``texts`` (``id`` string, ``words`` array, none of them empty).

    Returns ``word, t0, t1, ...`` with each word's expected number of uses in
    every topic, and ``id, topic, weight`` with each text's main topic and its
    share in the text.  Every word and every text counts in every step.
    """
    spark, root = texts.sparkSession, fresh_dir(texts.sparkSession, "topics")
    names, prior = [f"t{i}" for i in range(k)], 1 / k

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(root, name))
        return spark.read.schema(df.schema).parquet(os.path.join(root, name))

    number = max(1, math.ceil(texts.count() / TEXTS_PER_BLOCK))
    tasks = min(number, int(spark.conf.get("spark.sql.shuffle.partitions")))
    id_type = texts.schema["id"].dataType.simpleString()
    blocks = stored(
        texts.select(F.pmod(F.xxhash64("id"), F.lit(number)).alias("block"), "id", "words").repartition(tasks, "block").groupBy("block")
        .applyInArrow(_pack, f"block long, ids array<{id_type}>, sizes binary, places binary, vocabulary array<string>"), "blocks")
    held = blocks.select("block", "sizes", "places").repartition(tasks, "block").persist(StorageLevel.DISK_ONLY)
    words = blocks.select("block", F.posexplode("vocabulary").alias("place", "word"))
    vocabulary = words.select("word").distinct().count()
    # The same start for a word in every block, different for each topic.
    start = [(F.pmod(F.xxhash64("word", F.lit(seed), F.lit(i)), F.lit(1000)) / 1000 + 0.5).alias(t) for i, t in enumerate(names)]
    no_counts = F.lit(None).cast("binary").alias("counts")
    sent, totals = words.select("block", "place", "word", no_counts, *start), np.ones(k)

    def with_weights(then, schema: str, rounds: int) -> DataFrame:
        scale = _exp_digamma(totals)[:, None]

        def run(block: pa.Table, rows: pa.Table) -> pa.Table:
            # The texts' counts come as one row before those of the words.
            rows, counts = rows.sort_by("place"), None
            if rows["place"][0].as_py() < 0:
                rows, counts = rows[1:], np.frombuffer(rows["counts"][0].as_py(), np.float32).astype(float)
            weights = _exp_digamma(np.stack([rows[t].to_numpy() for t in names]) + prior) / scale
            return then(block, rows, *_settle(block, weights, counts, rounds))

        return held.groupBy("block").cogroup(sent.repartition(tasks, "block").groupBy("block")).applyInArrow(run, schema)

    def uses(block, rows, counts, added):
        of_words = pa.table({**{c: rows[c] for c in ("block", "place", "word", "counts")}, **dict(zip(names, added))})
        of_texts = {"block": block["block"], "place": [-1], "word": [None], "counts": [counts.astype(np.float32).tobytes()], **{t: [None] for t in names}}
        return pa.concat_tables([pa.table(of_texts, schema=of_words.schema), of_words])

    def main_topic(block, rows, counts, added):
        shares = counts / counts.sum(axis=0)
        found = {"topics": shares.argmax(axis=0).astype(np.int32), "weights": shares.max(axis=0)}
        return pa.table({"block": block["block"], **{name: [values] for name, values in found.items()}})

    schema = "block long, place int, word string, counts binary, " + ", ".join(f"{t} double" for t in names)
    for step in range(steps):
        found = stored(with_weights(uses, schema, ROUNDS_PER_STEP), f"step-{step}")
        if step:
            remove_made(spark, os.path.join(root, f"step-{step - 1}"))
        totals = np.array(found.agg(*[F.sum(t) for t in names]).first(), float) + prior * vocabulary
        of_words = found.where("place >= 0")
        sums = [F.sum(t).over(Window.partitionBy("word")).alias(t) for t in names]
        sent = of_words.select("block", "place", "word", "counts", *sums).unionByName(found.where("place < 0"))
    main = stored(with_weights(main_topic, "block long, topics array<int>, weights array<double>", MAX_ROUNDS), "texts")
    held.unpersist()
    topics = blocks.select("block", "ids").join(main.hint("merge"), "block").select(F.inline(F.arrays_zip(
        F.col("ids").alias("id"), F.col("topics").alias("topic"), F.col("weights").alias("weight"))))
    return of_words.groupBy("word").agg(*[F.sum(t).alias(t) for t in names]), topics
