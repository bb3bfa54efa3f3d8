"""Ranking and ordering building blocks shared by the operators.

* ``top_k`` / ``top_k_per_group`` number rows with ``row_number`` and keep
  the first ``k``.  Catalyst turns the rank filter into a per-partition
  ``WindowGroupLimit``, so only ``k`` rows per task (and per group) reach
  the final exchange; a hot group never travels whole.
* ``row_number_in_groups`` numbers every row of arbitrarily large groups
  without sending a group to one task: rows are range-partitioned on the
  group and order keys (Spark samples the keys, so one huge group spans
  many partitions), numbered locally, and offset by the row counts of the
  group's earlier partitions.
* ``expand_counts`` turns a count ``n`` into the rows ``1..n`` in chunks
  that are spread over tasks, so a key counted billions of times neither
  builds one giant array nor lands on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.sources.storage import materialize

RANK = "rank"


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = RANK) -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` with a 1-based int rank."""
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def top_k_per_group(
    df: DataFrame, k: int, group: Sequence[str], order: Sequence[Column], rank_col: str = RANK
) -> DataFrame:
    """The first ``k`` rows per ``group`` by ``order``, ranked 1..k within it."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def row_number_in_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    rank_col: str = RANK,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in its group by ``order``.

    ``order`` must be a total order within a group (ties are numbered in an
    arbitrary but consistent way).  Unlike a window function, a group larger
    than one task can hold is split over several range partitions.
    """
    n = num_partitions or _shuffle_partitions(df)
    group_cols = [F.col(g) for g in group]
    # Both consumers below must see the same partitioning and row ids, so
    # the ranged rows are computed once (range bounds come from a sample,
    # which can differ between two evaluations of a shuffled input).
    ranged = materialize(
        df.repartitionByRange(n, *group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    spans = ranged.groupBy(*group, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        ranged.join(spans.select(*group, "_pid", "_first", "_offset"), [*group, "_pid"])
        .withColumn(rank_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def expand_counts(
    counts: DataFrame,
    key_cols: Sequence[str],
    count_col: str,
    out_col: str,
    chunk: int = 65536,
    num_partitions: int | None = None,
) -> DataFrame:
    """One row ``(key..., out_col=i)`` for every ``i`` in ``1..count``.

    Counts are cut into chunks of at most ``chunk`` values; chunk rows are
    hash-spread over ``num_partitions`` tasks before they are expanded.
    """
    n = num_partitions or _shuffle_partitions(counts)
    c = F.col(count_col)
    chunks = counts.where(c > 0).select(
        *key_cols,
        c.alias("_total"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((c - 1) / chunk).cast("long"))).alias("_chunk"),
    )
    start = F.col("_chunk") * chunk + 1
    end = F.least(F.col("_chunk") * chunk + chunk, F.col("_total"))
    return (
        chunks.repartition(n, *key_cols, "_chunk")
        .select(*key_cols, F.explode(F.sequence(start, end)).alias(out_col))
    )


def largest_running_values(
    counts: DataFrame, key: str, count_col: str, k: int, rank_col: str = RANK
) -> DataFrame:
    """The ``k`` largest values among the running counts ``1..n`` of every key.

    A key counted ``n`` times emits ``n, n-1, ..., 1``.  The ``k`` largest of
    all emissions can only be among the last ``k`` values of the ``k``
    largest keys, so at most ``k*k`` rows are expanded.  Ties are broken by
    key ascending.
    """
    positive = counts.where(F.col(count_col) > 0)
    leaders = top_k(positive, k, [F.col(count_col).desc(), F.col(key).asc()], rank_col="_lead")
    n = F.col(count_col).cast("long")
    lowest = F.greatest(F.lit(1).cast("long"), n - k + 1)
    expanded = leaders.select(
        key, F.explode(F.sequence(n, lowest, F.lit(-1).cast("long"))).alias(count_col)
    )
    return top_k(expanded, k, [F.col(count_col).desc(), F.col(key).asc()], rank_col=rank_col).select(
        rank_col, key, count_col
    )
