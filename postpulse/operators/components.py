"""Connected components of a link table, for links of any number and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from postpulse.sources.storage import ensure_checkpoint_dir

#: A table of no more links than this is one task's work: spread out, its steps would be thousands of nearly empty tasks.
LINKS_OF_A_TASK = 1 << 16


def _mark(links: DataFrame) -> Row:
    """The number of links, and a checksum that tells whether a step changed any."""
    return links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()


def _with_least(links: DataFrame, few: bool) -> DataFrame:
    """Add ``m``, the smallest ``b`` of each ``a``; a window would hold all links of an id in one task, so only ``few`` links take it."""
    if few:
        return links.withColumn("m", F.min("b").over(Window.partitionBy("a")))
    return links.join(links.groupBy("a").agg(F.min("b").alias("m")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a``, ``b``); component is the smallest id reachable.

    Alternates two steps until no link changes: every id hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Each step
    keeps what is connected and shortens the paths, so the number of steps
    grows with the logarithm of the longest path.  An id with many links
    costs one partial minimum a task, and its links stay spread over rows.
    Up to ``LINKS_OF_A_TASK`` links are not shuffled at all.
    Links with a null end or from an id to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    mark = _mark(links)
    while True:
        few = mark[0] <= LINKS_OF_A_TASK
        both = (links.coalesce(1) if few else links).select(
            F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        larger = (_with_least(both, few).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        links = (_with_least(larger, few).select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct().checkpoint())
        mark, before = _mark(links), mark
        if mark == before:
            break
    stars = links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
