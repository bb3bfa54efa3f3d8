"""Exact near-duplicate groups of documents by the overlap of their word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  All links are found, without comparing all pairs,
by prefixes that adapt to what their candidates would cost:

1. Shingles are 64-bit hashes, and their order is one order for all documents.
   Linked documents share at least ``l`` of their first ``n - need + l``
   shingles, for every ``l``, where ``need`` is the least overlap a link takes.
2. A shingle that more than ``FEW`` distinct sets hold is *common*: candidates
   from it would be costly.  A document with ``k`` common shingles in its prefix
   lengthens it until more than ``k`` matches are required; then one match at
   least is a shingle that few hold, and only those bring up candidates.
3. Sets made almost wholly of common shingles (large groups of near copies)
   can't escape that way.  Each common shingle's documents are compared with
   one pivot; those within reach of it are settled and the rest go on to the
   next pivot.  Jaccard distance obeys the triangle inequality, so only
   documents at the rim of a pivot's circle need a look at its members.

Documents with equal sets are one from the start.  Every candidate pair is
verified on the whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.bytetext import LOWER, blocks, span_hasher, window_hashes, word_spans
from postpulse.operators.components import connected_components
from postpulse.llm.stored import free_unused, only_ids, written
from postpulse.sources.storage import ensure_checkpoint_dir

WIDTH = 5
#: A shingle in more sets than this brings up no candidate pairs by itself.
FEW = 12
#: Rounds of pivots before the few documents left are compared with each other.
PIVOT_ROUNDS = 4


def overlap_needed(size: int) -> int:
    """Least overlap with a set of ``size`` that can reach four fifths of the union."""
    return -(-4 * size // 5)


def matches_required(size: int) -> int:
    """Matches that the longest stored prefix of a set requires."""
    return min(overlap_needed(size), 9 + size // 25)


def _shingle_sets(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text of a block."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, bounds)
    words = span_hasher(data)(starts, ends)
    shingles = window_hashes(words, WIDTH)
    for i, j in zip(first[:-1], first[1:], strict=True):
        if j - i >= WIDTH:
            yield np.unique(shingles[i : j - WIDTH + 1])
        elif j > i:
            yield window_hashes(words[i:j], int(j - i))
        else:
            yield np.zeros(0, np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    joined = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(joined))


def _sketch(batches):
    """Per document: set size and a digest of the set."""
    for batch in batches:
        for ids, data, bounds in blocks(batch.column(0), batch.column(1)):
            sets = list(_shingle_sets(data, bounds))
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary())],
                ["id", "size", "digest"])


def _prefixes(batches):
    """Per document: set size and the longest prefix that is looked at before whole sets are."""
    for batch in batches:
        for ids, data, bounds in blocks(batch.column(0), batch.column(1)):
            sets = list(_shingle_sets(data, bounds))
            prefixes = [s[: len(s) - overlap_needed(len(s)) + matches_required(len(s))] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), _lists(prefixes)], ["id", "size", "prefix"])


def _whole_sets(batches):
    for batch in batches:
        for ids, data, bounds in blocks(batch.column(0), batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), _lists(list(_shingle_sets(data, bounds)))], ["id", "shingles"])


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, shared, similarity, linked`` of the distinct pairs, on whole sets."""
    shared = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
            .select("a", "b", F.size("sa").alias("na"), F.size("sb").alias("nb"), shared.alias("shared"))
            .select("a", "b", "shared", (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("similarity"),
                    (100 * F.col("shared") >= 80 * (F.col("na") + F.col("nb") - F.col("shared"))).alias("linked")))


def _pairs_of_few(postings: DataFrame, common: DataFrame, required: Column) -> DataFrame:
    """Pairs of sets of similar size that share enough shingles, of which one at least few sets hold.

    ``common`` has the number of common shingles of a set (``id, common``); at
    most that many matches are not seen here.  ``required`` is the least number
    of matches of a pair, by its smaller and larger size ``low`` and ``high``.
    """
    holders = postings.where(F.col("holders") <= FEW).groupBy("shingle").agg(F.collect_list(F.struct("size", "id")).alias("h"))
    pairs = holders.select(F.explode("h").alias("x"), "h").select("x", F.explode("h").alias("y"))
    counted = (pairs.where("x.id > y.id and 5 * x.size >= 4 * y.size and 5 * y.size >= 4 * x.size")
               .groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.least("x.size", "y.size").alias("low"),
                        F.greatest("x.size", "y.size").alias("high")).agg(F.count(F.lit(1)).alias("matches")))
    unseen = F.least(F.coalesce("ca", F.lit(0)), F.coalesce("cb", F.lit(0)))
    return (counted.join(common.select(F.col("id").alias("a"), F.col("common").alias("ca")), "a", "left")
            .join(common.select(F.col("id").alias("b"), F.col("common").alias("cb")), "b", "left")
            .where(F.col("matches") + unseen >= required).select("a", "b"))


def _held(postings: DataFrame) -> DataFrame:
    """Add ``holders``, the number of sets with the shingle; drop shingles of one set."""
    return (postings.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("shingle")))
            .where("holders > 1"))


def _pivot_links(postings: DataFrame, known: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """All links between sets that share a common shingle (``shingle, id``), added to ``links``.

    ``known`` tells how many of a set's shingles any other set has (``id, size, known``).
    """
    seen = None
    rest = postings.select("shingle", "id").checkpoint()
    for _ in range(PIVOT_ROUNDS):
        pivots = rest.groupBy("shingle").agg(F.min("id").alias("b"))
        paired = rest.join(pivots, "shingle").where("id <> b").select("shingle", F.col("id").alias("a"), "b")
        new = paired.select("a", "b").distinct()
        new = _verified(new if seen is None else new.join(seen, ["a", "b"], "left_anti"), sets).checkpoint()
        seen = new if seen is None else seen.unionByName(new)
        links = links.unionByName(new.where("linked").select("a", "b"))
        rest = (paired.join(seen, ["a", "b"]).where("not linked")
                .select("shingle", F.col("a").alias("id")).checkpoint())
        free_unused(rest.sparkSession)
        if rest.limit(1).count() == 0:
            break
    # A linked document may link to one outside the circle if that one lies near its rim.
    # No pair shares more than the smaller number of shingles that either has in common with any set.
    group = connected_components(links)
    free_unused(links.sparkSession)
    facts = known.join(group, "id", "left").select("id", F.struct("id", "size", "known", "component").alias("f")).checkpoint()
    about = lambda name: facts.select(F.col("id").alias(name), F.col("f").alias(f"f{name}"))
    possible = ("fx.id <> fy.id and (fx.component is null or fy.component is null or fx.component <> fy.component)"
                " and 9 * least(fx.known, fy.known) >= 4 * (fx.size + fy.size)")
    pair = [F.greatest("fx.id", "fy.id").alias("a"), F.least("fx.id", "fy.id").alias("b")]
    # What two sets share lies in the pivot or outside it, and in either part the one with less limits it.
    enough = "9 * (least(px, py) + least(fx.known - px, fy.known - py)) >= 4 * (fx.size + fy.size)"
    side = lambda name: [F.col("a").alias(name), F.col("similarity").alias(f"s{name}"), F.col("shared").alias(f"p{name}")]
    inside = seen.where("linked").select("b", *side("x")).join(about("x"), "x")
    rim = seen.where("not linked and similarity >= 0.59").select("b", *side("y")).join(about("y"), "y")
    circles = rim.join(inside, (rim["b"] == inside["b"]) & F.expr(f"sx - sy < 0.201 and {possible} and {enough}")).select(*pair)
    left = (rest.withColumnRenamed("id", "x").join(about("x"), "x")
            .join(rest.withColumnRenamed("id", "y").join(about("y"), "y"), "shingle").where(f"x > y and {possible}").select(*pair))
    last = circles.unionByName(left).distinct().join(seen, ["a", "b"], "left_anti")
    return links.unionByName(_verified(last, sets).where("linked").select("a", "b"))


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column, n_shingles, component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Letters A-Z count as lower case.  A text of fewer than five words
    is one shingle; one without words (or null) has none and links with nothing.
    Ids must be whole numbers, not null and distinct; other columns are ignored.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    free_unused(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = texts.mapInArrow(_sketch, "id long, size long, digest binary").checkpoint()

    firsts = sketches.where("size > 0").groupBy("digest").agg(F.min("id").alias("first"))
    postings = written(_held(texts.mapInArrow(_prefixes, "id long, size long, prefix array<long>")
                             .join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
                             .select("id", "size", F.explode("prefix").alias("shingle"))))
    matches = lambda size: F.least(F.expr(f"(4 * {size} + 4) div 5"), 9 + F.expr(f"{size} div 25"))
    common = postings.where(F.col("holders") > FEW).groupBy("id", "size").agg(F.count(F.lit(1)).alias("common")).checkpoint()
    few = _pairs_of_few(postings, common, matches("low")).checkpoint()
    # With fewer common shingles than the smallest partner requires matches, one match at least is rare.
    crowded = common.where(F.col("common") >= matches("((4 * size + 4) div 5)")).select("id", "size").checkpoint()
    wanted = few.select(F.explode(F.array("a", "b")).alias("id")).unionByName(crowded.select("id")).distinct()
    sets = written(only_ids(texts, wanted).mapInArrow(_whole_sets, "id long, shingles array<long>"))

    # The longest prefix is the whole set: again only shingles that few hold bring up pairs.
    whole = written(_held(crowded.join(sets, "id").select("id", "size", F.explode("shingles").alias("shingle"))))
    common = whole.where(F.col("holders") > FEW).groupBy("id", "size").agg(F.count(F.lit(1)).alias("common")).checkpoint()
    few = few.unionByName(_pairs_of_few(whole, common, F.expr("(4 * high + 4) div 5"))).distinct()
    links = _verified(few, sets).where("linked").select("a", "b").checkpoint()
    free_unused(spark)
    # What is left are sets of common shingles. Of these the rarest come first: links share one of n - need + 1.
    alone = F.col("size") - F.count(F.lit(1)).over(Window.partitionBy("id"))
    place = alone + F.row_number().over(Window.partitionBy("id").orderBy("holders", "shingle"))
    common = (whole.join(common.where("5 * common >= 4 * size").select("id"), "id", "left_semi")
              .withColumn("place", place).where(F.col("place") <= F.expr("size - (4 * size + 4) div 5 + 1"))
              .where(F.col("holders") > FEW).select("shingle", "id"))
    known = whole.groupBy("id", "size").agg(F.count(F.lit(1)).alias("known"))
    links = _pivot_links(common, known, sets, links)
    free_unused(spark)

    groups = connected_components(links)
    first = sketches.where("size > 0").select("id", "size", "digest").join(firsts, "digest")
    found = (first.join(groups.withColumnRenamed("id", "first"), "first", "left")
             .select("id", "size", F.coalesce("component", "first").alias("component")))
    alone = sketches.where("size = 0").select("id", "size", F.col("id").alias("component"))
    return found.unionByName(alone).select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
