"""Lexicon sentiment of posts, and label counts and shares.

A post's score is the sum of the lexicon weights of its word occurrences
(words of the lower-cased text, no normalization); the label is the sign.

The lexicon travels in the plan as a hash table: an array with about one word
per place, found by the word's checksum.  Scoring is a projection without a
shuffle, takes the same time for any number of words, and works on tables and
streams alike.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import words

LABELS = ("Positive", "Neutral", "Negative")


def label(score: Column) -> Column:
    """``Positive`` above zero, ``Negative`` below, else ``Neutral``."""
    return F.when(score > 0, "Positive").when(score < 0, "Negative").otherwise("Neutral")


def _word_weight(lexicon: DataFrame):
    """A function from a word to its weight, null for words that ``lexicon`` lacks."""
    weights: Counter[str] = Counter()
    for word, weight in lexicon.select("word", F.col("weight").cast("long")).dropna().collect():
        weights[word] += weight
    places: list[dict[str, int]] = [{} for _ in range(max(1, len(weights)))]
    for word, weight in weights.items():
        places[zlib.crc32(word.encode()) % len(places)][word] = weight
    table = F.from_json(F.lit(json.dumps(places)), "array<map<string,bigint>>")
    return lambda word: F.try_element_at(F.get(table, (F.crc32(word) % len(places)).cast("int")), word)


def score_posts(posts: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """``posts`` plus ``score`` (bigint) and ``sentiment``; one row per input row.

    Weights of a word that ``lexicon`` lists twice add up.
    """
    weight, none = _word_weight(lexicon), F.lit(0).cast("long")
    score = F.aggregate(words(F.col(text_col)), none, lambda total, word: total + F.coalesce(weight(word), none))
    return posts.withColumn("score", F.coalesce(score, none)).withColumn("sentiment", label(F.col("score")))


def label_counts(labelled: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """``group..., positive, neutral, negative`` counts of labelled rows."""
    s = F.col("sentiment")
    return labelled.groupBy(*group).agg(
        F.count_if(s == "Positive").alias("positive"),
        F.count_if(s == "Neutral").alias("neutral"),
        F.count_if(s == "Negative").alias("negative"),
    )


def balance(positive: Column, negative: Column) -> Column:
    """Overall label of a collection: the larger of positive and negative, else Neutral."""
    return F.when(positive > negative, "Positive").when(negative > positive, "Negative").otherwise("Neutral")


def shares(counts: DataFrame, key: str, total: Column) -> DataFrame:
    """One row per label: ``key, sentiment, post_count, share`` (zero counts kept)."""
    long = counts.select(
        key, total.alias("_total"),
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("sentiment"), F.col(name.lower()).alias("post_count"))
            for name in LABELS
        ])).alias("_s"),
    )
    return long.select(
        key, "_s.sentiment", "_s.post_count",
        F.try_divide(F.col("_s.post_count").cast("double"), F.col("_total").cast("double")).alias("share"),
    )


def human_labels(labels: DataFrame) -> DataFrame:
    """``id_str, human``: the label that most annotators gave each post; posts with a tie are left out.

    Labels count whatever their case and the spaces around them; others are dropped.
    """
    given = F.initcap(F.trim("sentiment"))
    votes = label_counts(labels.select("id_str", given.alias("sentiment")).where(F.col("sentiment").isin(*LABELS)), group=("id_str",))
    most = F.greatest("positive", "neutral", "negative")
    winners = F.filter(F.array(*[F.when(F.col(name.lower()) == most, name) for name in LABELS]), lambda x: x.isNotNull())
    return votes.where(F.size(winners) == 1).select("id_str", winners[0].alias("human"))


def agreement(judged: DataFrame) -> DataFrame:
    """Precision, recall and F1 of ``sentiment`` against ``human``: always one row per label, null where a divisor is 0."""
    pairs = judged.groupBy("human", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    counts = pairs.agg(F.array(*[F.struct(
        F.lit(name).alias("sentiment"), total(F.col("human") == name).alias("labelled"), total(F.col("sentiment") == name).alias("predicted"),
        total((F.col("human") == name) & (F.col("sentiment") == name)).alias("correct")) for name in LABELS]).alias("_rows"))
    ratio = lambda part, whole: F.try_divide(part.cast("double"), whole.cast("double"))
    return counts.select(F.explode("_rows").alias("r")).select("r.*").select(
        "*", ratio(F.col("correct"), F.col("predicted")).alias("precision"), ratio(F.col("correct"), F.col("labelled")).alias("recall"),
        ratio(F.col("correct") * 2, F.col("labelled") + F.col("predicted")).alias("f1"))
