"""Keyword co-occurrence graph and keyword centrality.

Co-occurrence counts how many archived rows mention two keywords together.
Two reductions keep the pair volume proportional to the result, not to
the square of the input:

* identical texts are counted once, with their number of rows as a weight
  (reposts and promotional copies are most of a busy archive);
* a pair can only reach ``min_posts`` if both keywords do, so keywords
  seen in fewer rows are dropped before pairs are formed.

Centrality is weighted PageRank over that graph, iterated as DataFrame
joins until the largest change is below the tolerance.  Iterations run
in rounds whose ranks are checkpointed to the shared checkpoint folder,
which cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.text import is_stop_word, tokens
from postpulse.operators.ordering import top_k_per_group
from postpulse.sources.storage import ensure_checkpoint_dir
from postpulse.tables import read_table

DAMPING = 0.85
TOLERANCE = 1e-10
# Power-iteration steps per checkpointed round.
STEPS_PER_ROUND = 8
# Largest node count whose rank vector is broadcast to every task.
BROADCAST_NODES = 2_000_000


def is_hashtag(token: Column) -> Column:
    """A token starting with ``#`` and at least one more character."""
    return token.startswith("#") & (F.length(token) >= 2)


def text_keyword_sets(tweets: DataFrame, keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """``text_rows, kw``: each distinct text with its row count and its distinct keywords.

    ``keep`` optionally narrows the keywords (for example to hashtags).
    """
    texts = tweets.where(F.col("text").isNotNull()).groupBy("text").agg(F.count(F.lit(1)).alias("text_rows"))
    if keep is None:
        kw = F.filter(tokens(F.col("text")), lambda t: ~is_stop_word(t))
    else:
        kw = F.filter(tokens(F.col("text")), lambda t: ~is_stop_word(t) & keep(t))
    return texts.select("text", "text_rows", F.array_distinct(kw).alias("kw"))


def rare_keywords(sets: DataFrame, min_posts: int) -> DataFrame:
    """``text_id, rare``: the keywords of ``sets`` that fewer than ``min_posts`` rows hold, by text.

    Each text stands for at least one row, so the first ``min_posts`` texts of a
    keyword settle whether it is rare, and a rare one has no others.  Only
    these leave a task, however often a keyword occurs.
    """
    # For a plain explode, Spark would first split every copy of a text to see whether it has keywords.
    occ = sets.select("text_id", "text_rows", F.explode_outer("kw").alias("keyword")).where(F.col("keyword").isNotNull())
    first = top_k_per_group(occ, min_posts, ["keyword"], [F.col("text_id")])
    rare = first.withColumn("_df", F.sum("text_rows").over(Window.partitionBy("keyword"))).where(F.col("_df") < min_posts)
    return rare.groupBy("text_id").agg(F.collect_set("keyword").alias("rare"))


def cooccurrence(tweets: DataFrame, min_posts: int = 5, keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """``keyword_a, keyword_b, posts`` for pairs mentioned together in at least ``min_posts`` rows."""
    sets = text_keyword_sets(tweets, keep).withColumn("text_id", F.xxhash64("text"))
    kept = sets.join(rare_keywords(sets, min_posts), "text_id", "left").select(
        "text_rows", F.array_sort(F.array_except("kw", F.coalesce("rare", F.array().cast("array<string>")))).alias("kw"))
    n = F.size("kw")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.transform(F.slice("kw", i + 1, F.greatest(n - i, F.lit(0))),
                              lambda b: F.struct(F.element_at("kw", i).alias("a"), b.alias("b"))),
    ))
    exploded = kept.select("text_rows", F.explode(pairs).alias("_p"))
    return (
        exploded.groupBy(F.col("_p.a").alias("keyword_a"), F.col("_p.b").alias("keyword_b"))
        .agg(F.sum("text_rows").alias("posts"))
        .where(F.col("posts") >= min_posts)
    )


def keyword_cooccurrence(spark: SparkSession, folder: str, min_posts: int = 5) -> DataFrame:
    """Rows mentioning each pair of distinct keywords together (at least ``min_posts``)."""
    return cooccurrence(read_table(spark, folder, "tweets"), min_posts)


def hashtag_cooccurrence(spark: SparkSession, folder: str, min_posts: int = 5) -> DataFrame:
    """Rows using each pair of distinct hashtags together (at least ``min_posts``): ``keyword_a, keyword_b, posts``."""
    tweets = read_table(spark, folder, "tweets").where(F.col("text").contains("#"))
    return cooccurrence(tweets, min_posts, keep=is_hashtag)


def pagerank(edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE,
             max_iterations: int = 1000, steps_per_round: int = STEPS_PER_ROUND) -> DataFrame:
    """Weighted PageRank of an undirected graph given as ``a, b, weight`` rows: ``node, score``.

    Power iteration in rounds of ``steps_per_round`` steps; each round is
    one job whose result is checkpointed, and the round's last step gives
    the largest change that decides convergence.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("weight").cast("double")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), F.col("weight").cast("double")))
    out_weight = both.groupBy("src").agg(F.sum("weight").alias("_w"))
    links = both.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("share"))
    links = links.checkpoint()
    nodes = links.select(F.col("src").alias("node")).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, score double")

    # The rank vector has one row per node: broadcast it while the node
    # count is under the bound, join it by shuffle beyond.
    small = n <= BROADCAST_NODES

    def step(ranks: DataFrame) -> DataFrame:
        side = ranks.withColumnRenamed("node", "src")
        joined = links.join(F.broadcast(side) if small else side, "src")
        # Every node of an undirected graph receives from its neighbours,
        # so the contributions already hold one row per node.
        return joined.groupBy(F.col("dst").alias("node")).agg(
            (F.lit((1 - damping) / n) + F.lit(damping) * F.sum(F.col("share") * F.col("score"))).alias("score"))

    ranks = nodes.select("node", F.lit(1.0 / n).alias("score"))
    done = 0
    while done < max_iterations:
        prev = ranks
        for _ in range(steps_per_round - 1):
            prev = step(prev)
        last = step(prev)
        # Checkpointed rounds cut the lineage and survive executor loss.
        both_steps = last.join(prev.withColumnRenamed("score", "_prev"), "node").checkpoint()
        done += steps_per_round
        change = both_steps.agg(F.max(F.abs(F.col("score") - F.col("_prev")))).first()[0]
        ranks = both_steps.select("node", "score")
        if change is not None and change < tolerance:
            break
    return ranks


def keyword_centrality(spark: SparkSession, folder: str, min_posts: int = 5) -> DataFrame:
    """PageRank score of every keyword in the co-occurrence graph: ``keyword, score``."""
    edges = keyword_cooccurrence(spark, folder, min_posts).select(
        F.col("keyword_a").alias("a"), F.col("keyword_b").alias("b"), F.col("posts").alias("weight"))
    return pagerank(edges).select(F.col("node").alias("keyword"), "score")
