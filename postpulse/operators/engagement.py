"""Location and most-liked-text operators, final and running.

Final values rank what an event looks like now; running values replay the
changelog that a record-at-a-time reduce emits, one value per input row.
Both are computed without sending a hot key's rows to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import fold_location
from postpulse.operators.ordering import expand_counts, largest_running_values, top_k
from postpulse.sources.storage import materialize

BEST_COLUMNS = ("text", "favorite_count", "screen_name", "retweet_count")


# ---------------------------------------------------------------- locations

def location_counts(rows: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Rows per exact non-empty location: ``location, post_count``."""
    return (
        rows.where(F.col("location") != "")
        .groupBy(*group, "location")
        .agg(F.count(F.lit(1)).alias("post_count"))
    )


def folded_location_counts(rows: DataFrame) -> DataFrame:
    """Rows per folded location: ``location_key, post_count, variants``.

    Raw strings are counted first (partial aggregation), so folding - which
    needs Python for Unicode NFC - runs once per distinct raw string.
    """
    raw = rows.where(F.col("location").isNotNull()).groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    folded = raw.withColumn("location_key", fold_location(F.col("location")))
    return (
        folded.where(F.col("location_key") != "")
        .groupBy("location_key")
        .agg(F.sum("n").alias("post_count"), F.count(F.lit(1)).alias("variants"))
    )


def top_locations(counts: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` busiest locations, ties by location: ``rank, location, post_count``."""
    return top_k(counts, k, [F.col("post_count").desc(), F.col("location").asc()]).select(
        "rank", "location", "post_count"
    )


def top_location_updates(counts: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` largest running location counts; a location may fill several ranks."""
    return largest_running_values(counts, "location", "post_count", k)


def running_counts(counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """Every running value of each key: ``key, count_col`` for ``1..n``.

    The running count of a key at its i-th row is i, whatever rows of other
    keys lie in between, so the changelog is an expansion of the totals.
    """
    return expand_counts(counts, [key], count_col, count_col)


# -------------------------------------------------------------- best texts

def _best_key(order: Sequence[Column]) -> Column:
    # Smallest key = most likes, then earliest arrival; rows that tie on
    # both (one fetch stored twice) prefer more reposts, then the author
    # name (a missing one last), so the choice never depends on partitioning.  bitwise_not is an
    # order-reversing bijection on 64-bit integers, so it never overflows.
    return F.struct(
        F.bitwise_not(F.col("favorite_count")).alias("_l"),
        *[o.alias(f"_a{i}") for i, o in enumerate(order)],
        F.bitwise_not(F.col("retweet_count")).alias("_r"),
        F.col("screen_name").isNull().alias("_n"),
        F.col("screen_name").alias("_s"),
    )


def _best_row() -> Column:
    return F.struct(*[F.col(c) for c in BEST_COLUMNS[1:]])


def best_per_text(rows: DataFrame, order: Sequence[Column], group: Sequence[str] = ()) -> DataFrame:
    """Per exact text (and ``group``), the most likes with author and reposts
    of the earliest row having them.

    ``rows`` need ``text, favorite_count (not null), screen_name,
    retweet_count``; ``order`` is the arrival order (earlier wins ties).
    """
    return (
        rows.groupBy(*group, "text")
        .agg(F.min_by(_best_row(), _best_key(order)).alias("_b"))
        .select(*group, "text", *[F.col(f"_b.{c}").alias(c) for c in BEST_COLUMNS[1:]])
    )


def top_posts(best: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` most-liked texts, ties by text."""
    return top_k(best, k, [F.col("favorite_count").desc(), F.col("text").asc()]).select(
        "rank", *BEST_COLUMNS
    )


def running_best_per_text(rows: DataFrame, order: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """The best row so far of its text, emitted for every input row.

    Rows are range-partitioned on (text, arrival order): Spark samples the
    keys for the boundaries, so a text holding a large share of all rows
    spans several partitions.  Each (text, partition) run is replayed with
    a running window, and the best row of the text's earlier partitions is
    carried in from a small per-run aggregate.  Both must see the same
    boundaries, so the ranged rows are computed once and stored.
    """
    n = num_partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Rows tied in arrival order are replayed best first, so the emitted
    # rows never depend on partitioning.
    replay_order = [*order, F.bitwise_not(F.col("favorite_count")), F.bitwise_not(F.col("retweet_count")),
                    F.col("screen_name").isNull(), F.col("screen_name")]
    keyed = rows.select(
        "text", *[o.alias(f"_o{i}") for i, o in enumerate(replay_order)],
        F.struct(_best_key(order).alias("k"), _best_row().alias("r")).alias("_kr"),
    )
    order_cols = [F.col(f"_o{i}") for i in range(len(replay_order))]
    ranged = materialize(
        keyed.repartitionByRange(n, F.col("text"), *order_cols).withColumn("_run", F.spark_partition_id()))
    local_w = (
        Window.partitionBy("text", "_run").orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.withColumn("_local", F.min("_kr").over(local_w))
    runs = ranged.groupBy("text", "_run").agg(F.min("_kr").alias("_best"))
    earlier = Window.partitionBy("text").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    carry = runs.select("text", "_run", F.min("_best").over(earlier).alias("_carry"))
    best = F.least(F.col("_local"), F.col("_carry"))
    return local.join(carry, ["text", "_run"], "left").select(
        "text", *[best["r"][c].alias(c) for c in BEST_COLUMNS[1:]]
    )


def top_post_updates(rows: DataFrame, order: Sequence[Column], k: int = 6) -> DataFrame:
    """The ``k`` largest rows of the running best-text changelog.

    Every text emits its final best on its last row, so the ``k`` largest
    emissions all belong to the ``k`` texts with the largest final best;
    only those texts are replayed.  The ``k`` leaders are broadcast: their
    size is fixed by ``k``.
    """
    leaders = top_posts(best_per_text(rows, order), k).select("text")
    replay = rows.join(F.broadcast(leaders), "text", "left_semi")
    emitted = running_best_per_text(replay, order)
    return top_k(emitted, k, [F.col("favorite_count").desc(), F.col("text").asc()]).select(
        "rank", *BEST_COLUMNS
    )
