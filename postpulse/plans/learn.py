"""Learned models over post texts: a sentiment classifier, topics and stories.

All three are Spark ML pipelines or DataFrame jobs on the executors; no
post text is collected to the driver.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.text import STOP_WORDS, WORD_PATTERN, is_stop_word
from postpulse.functions.text import words as text_words
from postpulse.operators import sentiment
from postpulse.operators.components import connected_components
from postpulse.operators.ordering import top_k_per_group
from postpulse.operators.posts import latest_fetches
from postpulse.operators.topic_model import learn_topics
from postpulse.sources.storage import fresh_dir, materialize
from postpulse.tables import read_table

LABEL_NAMES = ("Positive", "Neutral", "Negative")
FOLDS = 5
# L2 regularization of the logistic regression.
REG_PARAM = 0.01


def _latest_texts(tweets: DataFrame) -> DataFrame:
    flat = tweets.select("id_str", "created_at", "text", "favorite_count", "retweet_count", "fetched_at", "lang")
    return latest_fetches(flat).select("id_str", F.coalesce("text", F.lit("")).alias("text"))


def training_labels(post_labels: DataFrame) -> DataFrame:
    """``id_str, label``: each labelled post's most frequent label; ties are dropped."""
    clean = post_labels.select("id_str", F.lower(F.trim(F.col("sentiment"))).alias("s")).where(
        F.col("s").isin("positive", "neutral", "negative"))
    votes = clean.groupBy("id_str", "s").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("id_str").orderBy(F.col("n").desc())
    ranked = votes.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1)
    single = ranked.groupBy("id_str").agg(F.count(F.lit(1)).alias("_winners"), F.first("s").alias("s"))
    return single.where(F.col("_winners") == 1).select("id_str", F.initcap("s").alias("label"))


FEATURES = ("positive_weight", "negative_weight")


def text_features(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the summed positive and negative lexicon weights of each text's words.

    Both come from the text alone (the lexicon maps words to weights); a
    few dense features generalize from a small labelled set far better
    than a sparse word vector does.
    """
    pos = sentiment.score_posts(texts, lexicon.where(F.col("weight") > 0)).withColumnRenamed("score", FEATURES[0])
    both = sentiment.score_posts(pos.drop("sentiment"), lexicon.where(F.col("weight") < 0))
    return both.withColumnRenamed("score", FEATURES[1]).drop("sentiment")


def _pipeline() -> Pipeline:
    """Lexicon weight features, then multinomial logistic regression."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        StringIndexer(inputCol="label", outputCol="_y", stringOrderType="alphabetAsc"),
        LogisticRegression(featuresCol="features", labelCol="_y", family="multinomial",
                           regParam=REG_PARAM, maxIter=100, tol=1e-6),
    ])


def _metrics(pred: DataFrame) -> dict:
    """Accuracy and macro F1 of ``label`` vs ``predicted`` (aggregated on the executors)."""
    per = pred.groupBy().agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == F.col("predicted")).alias("hit"),
        *[F.count_if((F.col("label") == c) & (F.col("predicted") == c)).alias(f"tp_{c}") for c in LABEL_NAMES],
        *[F.count_if(F.col("label") == c).alias(f"t_{c}") for c in LABEL_NAMES],
        *[F.count_if(F.col("predicted") == c).alias(f"p_{c}") for c in LABEL_NAMES],
    ).first()
    f1s = []
    for c in LABEL_NAMES:
        tp, t, p = per[f"tp_{c}"], per[f"t_{c}"], per[f"p_{c}"]
        f1s.append(0.0 if tp == 0 else 2 * tp / (t + p))
    majority = max(per[f"t_{c}"] for c in LABEL_NAMES) / per["n"] if per["n"] else 0.0
    return {"n": per["n"], "accuracy": per["hit"] / per["n"] if per["n"] else 0.0,
            "macro_f1": sum(f1s) / len(f1s), "majority_accuracy": majority}


def _with_prediction(model: PipelineModel, df: DataFrame) -> DataFrame:
    labels = model.stages[1].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_name.transform(model.transform(df))


def cross_validate(labelled: DataFrame, folds: int = FOLDS) -> dict:
    """Accuracy and macro F1 under ``folds``-fold cross-validation split by post id."""
    with_fold = labelled.withColumn("_fold", F.pmod(F.xxhash64("id_str"), F.lit(folds))).cache()
    preds = None
    for f in range(folds):
        model = _pipeline().fit(with_fold.where(F.col("_fold") != f))
        pred = _with_prediction(model, with_fold.where(F.col("_fold") == f)).select("label", "predicted")
        preds = pred if preds is None else preds.unionByName(pred)
    result = _metrics(preds)
    with_fold.unpersist()
    return result


def train_sentiment_classifier(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Learn post sentiment from human labels and label every archived post.

    Returns ``id_str, sentiment, labeled`` for every distinct post.  The
    fitted pipeline is saved under ``model_dir`` with ``metrics.json``
    holding the cross-validated accuracy and macro F1.
    """
    texts = text_features(_latest_texts(read_table(spark, folder, "tweets")), read_table(spark, folder, "lexicon"))
    labels = training_labels(read_table(spark, folder, "post_labels"))
    labelled = texts.join(labels, "id_str")
    metrics = cross_validate(labelled)
    model = _pipeline().fit(labelled)
    out = model_dir or fresh_dir(spark, "models")
    model.write().overwrite().save(os.path.join(out, "pipeline"))
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1).write.mode("overwrite").text(
        os.path.join(out, "metrics.json"))
    scored = _with_prediction(model, texts)
    return scored.join(labels.select("id_str", F.lit(True).alias("labeled")), "id_str", "left").select(
        "id_str", F.col("predicted").alias("sentiment"), F.coalesce("labeled", F.lit(False)).alias("labeled"))


# ------------------------------------------------------------------ topics

def discover_topics(spark: SparkSession, folder: str, k: int = 8, max_iter: int = 30, seed: int = 7) -> DataFrame:
    """Latent topics of the archive (LDA over words) and each post's main topic.

    One row per distinct post: ``id_str, topic, weight, topic_terms`` where
    ``topic_terms`` are the topic's five strongest words.  All three are null
    for a post without words.
    """
    kept = F.filter(text_words(F.col("text")), lambda w: ~is_stop_word(w))
    posts = materialize(_latest_texts(read_table(spark, folder, "tweets")).select(F.col("id_str").alias("id"), kept.alias("words")))
    words, best = learn_topics(posts.where(F.size("words") > 0), k, max_iter, seed)
    by_topic = words.select("word", F.posexplode(F.array(*words.columns[1:])).alias("topic", "uses"))
    top = top_k_per_group(by_topic, 5, ["topic"], [F.col("uses").desc(), F.col("word")], rank_col="pos")
    terms = top.groupBy("topic").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "word"))), lambda x: x["word"]).alias("topic_terms"))
    without = posts.where(F.size("words") == 0).select(
        "id", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias("weight"))
    return best.unionByName(without).join(F.broadcast(terms), "topic", "left").select(
        F.col("id").alias("id_str"), "topic", "weight", "topic_terms")


# ----------------------------------------------------------------- stories

# MinHash banding: BANDS bands of ROWS hashes each.  Two texts share a band
# with probability 1 - (1 - J**ROWS)**BANDS for word-set Jaccard J; with
# 8 x 4 the even-odds point is J of about 0.6.
BANDS, ROWS = 8, 4


def _minhash_bands(texts: DataFrame) -> DataFrame:
    """``text_id, band_key`` for every band of every distinct text with at least one word."""
    all_words = F.regexp_extract_all(F.lower(F.col("text")), F.lit(WORD_PATTERN), 0)
    w = F.array_distinct(F.filter(all_words, lambda x: ~x.isin(list(STOP_WORDS))))
    hashes = [F.array_min(F.transform(w, lambda x, s=seed: F.xxhash64(x, F.lit(s)))) for seed in range(BANDS * ROWS)]
    keyed = texts.where(F.size(w) > 0).select("text_id", F.array(*hashes).alias("_h"))
    bands = [F.xxhash64(F.lit(b), F.slice("_h", b * ROWS + 1, ROWS)) for b in range(BANDS)]
    return keyed.select("text_id", F.explode(F.array(*bands)).alias("band_key"))


def connected_labels(members: DataFrame) -> DataFrame:
    """``text_id, story_id``: connected components of texts linked through shared bands.

    Every text of a band links to the band's smallest, so no band's members
    are paired and a band holding many texts costs linear work.
    """
    smallest = members.groupBy("band_key").agg(F.min("text_id").alias("b"))
    links = members.join(smallest, "band_key").select(F.col("text_id").alias("a"), "b")
    return connected_components(links).select(F.col("id").alias("text_id"), F.col("component").alias("story_id"))


def story_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Stories of near-duplicate and paraphrased posts: ``story_id, posts, texts, representative``.

    Identical texts are merged first (with their row counts), so copies of
    one text cost one row.  Distinct texts are linked by MinHash bands of
    their word sets and grouped into connected components.  ``posts``
    counts archived rows, ``texts`` distinct texts, and ``representative``
    is the story's most repeated text (ties: shorter, then smaller).
    """
    tweets = read_table(spark, folder, "tweets").where(F.col("text").isNotNull() & (F.col("text") != ""))
    texts = tweets.groupBy("text").agg(F.count(F.lit(1)).alias("rows")).withColumn("text_id", F.xxhash64("text"))
    members = _minhash_bands(texts)
    labels = connected_labels(members)
    assigned = texts.join(labels, "text_id", "left").withColumn("story_id", F.coalesce("story_id", "text_id"))
    rep_key = F.struct((-F.col("rows")).alias("r"), F.length("text").alias("l"), F.col("text").alias("t"))
    return assigned.groupBy("story_id").agg(
        F.sum("rows").alias("posts"), F.count(F.lit(1)).alias("texts"),
        F.min_by("text", rep_key).alias("representative"),
    )
