"""Mix documents of several sources to target weights, with column functions only.

Every source gives an exact number of words to the mix.  Its words are cut into
blocks, and the mix is written in shards that each hold the same number of
blocks, so that every shard is a fair sample of the whole mix:

1. Sources share the words of all documents by weight.  A source gives at most
   ``MOST_COPIES`` times its own words; what it can't give is shared among the
   others.
2. The documents of a source are put in random order, and their words are cut
   into blocks of equal length.  A block may begin and end inside a document.
3. A tree splits the shards in halves.  How many blocks of each source go to the
   left half is drawn from the multivariate hypergeometric distribution, as if
   all blocks had been shuffled together, but without moving a single one.
4. The blocks of a source are dealt to the shards in a random order, so no two
   shards hold the same copy of a block, and each shard is shuffled by itself.

The same documents give the same mix.  Texts stay where they are until the mix
is known: only ids, sizes and blocks are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.stored import written
from postpulse.operators.ordering import row_number_in_groups

#: A word, with the white space before it.
SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
BLOCK_WORDS = 1000
SHARD_BLOCKS = 10_000
#: Documents of a source are ordered in groups of about this many.
GROUP_DOCUMENTS = 4_000
#: Levels of the tree that are computed before its nodes are spread over more tasks.
LEVELS_AT_ONCE = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def count_words(text: Column) -> Column:
    """Words of ``text``; null has none."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.octet_length(F.translate(marks, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


# ------------------------------------------------------------------ targets

def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``source_no``, ``weight`` and ``target`` to the rows ``source, source_size``.

    Sources are numbered by code point, null last, and take ``weights`` in turn.
    Targets add up to the words of all sources.
    """
    numbered = row_number_in_groups(sizes, [], [F.col("source").isNull(), F.col("source")], rank_col="source_no")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("source_no") - 1, F.lit(len(weights))).cast("int") + 1)
    numbered = written(numbered.withColumn("weight", weight))
    total = numbered.agg(F.sum("source_size")).first()[0] or 0
    # The words for each unit of weight rise until no further source has reached its limit.
    level, full, limit = 0.0, -1, F.col("source_size") * most_copies
    while total:
        at_limit = limit <= F.col("weight") * level
        now_full, taken, open_weight = numbered.agg(
            F.count_if(at_limit), F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0)), F.sum(F.when(~at_limit, F.col("weight")))).first()
        if now_full == full or not open_weight:
            break
        full, level = now_full, (total - taken) / open_weight
    return numbered.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level))


# --------------------------------------------------------------------- tree

def _log_factorial(n: Column) -> Column:
    """Logarithm of ``n!``, without the constant that all ``n`` have in common (Stirling's series)."""
    z = n + 9.0
    low = (n + 1.0) * (n + 2.0) * (n + 3.0) * (n + 4.0) * (n + 5.0) * (n + 6.0) * (n + 7.0) * (n + 8.0)
    return (z - 0.5) * F.ln(z) - z + F.lit(1.0) / (z * 12.0) - F.lit(1.0) / (z * z * z * 360.0) - F.ln(low)


def hypergeometric(total: Column, marked: Column, taken: Column, uniform: Column) -> Column:
    """How many of ``marked`` blocks are among ``taken`` ones drawn from ``total``.

    ``uniform``, above 0 and at most 1, picks the number from the distribution.
    Only numbers within nine standard deviations are looked at, which leaves out
    less than a double can tell.
    """
    def drawn(v: Column) -> Column:
        chance = lambda k: -(_log_factorial(k) + _log_factorial(v["m"] - k) + _log_factorial(v["t"] - k)
                             + _log_factorial(v["n"] - v["m"] - v["t"] + k))
        weights = F.transform(F.sequence(v["low"], v["high"]), lambda k: F.exp(chance(k) - chance(F.floor(v["mean"]))))
        step = lambda s, w: F.struct((s["left"] - w).alias("left"), (s["k"] + F.when(s["left"] > 0, 1).otherwise(0)).alias("k"))
        return _let(weights, lambda ws: F.aggregate(ws, F.struct(
            (v["u"] * F.aggregate(ws, F.lit(0.0), lambda a, w: a + w)).alias("left"), (v["low"] - 1).alias("k")), step)["k"])

    mean = taken * marked.cast("double") / F.greatest(total, F.lit(1))
    spread = F.sqrt(mean * (F.lit(1.0) - marked / F.greatest(total, F.lit(1)))) * 9.0 + 9.0
    low = F.greatest(F.lit(0).cast("long"), taken + marked - total, F.floor(mean - spread))
    high = F.least(taken, marked, F.ceil(mean + spread))
    return _let(F.struct(total.alias("n"), marked.alias("m"), taken.alias("t"), uniform.alias("u"), mean.alias("mean"),
                         low.alias("low"), high.alias("high")), drawn)


def deal_to_shards(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``shard, source_no, first, blocks``: the blocks that each shard takes from each source.

    ``quotas`` has ``source_no, quota``.  A shard takes the blocks ``first`` to
    ``first + blocks - 1`` of a source's order.  A node of the tree is one row
    with one number for each source.
    """
    root = quotas.agg(F.array_sort(F.collect_list(F.struct("source_no", "quota"))).alias("q"), F.sum("quota").alias("total"))
    nodes = root.where("total > 0").select(
        F.lit(0).cast("long").alias("lo"), F.lit(shards).cast("long").alias("hi"), "total",
        F.transform("q", lambda s: F.struct(s["source_no"].alias("source_no"), F.lit(0).cast("long").alias("first"),
                                            s["quota"].alias("blocks"))).alias("parts"))
    middle = F.expr("(lo + hi) div 2")
    up_to = lambda shard: F.expr("total div {0} * {1} + total % {0} * {1} div {0}".format(shards, shard))

    def left_part(state: Column, part: Column) -> Column:
        uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col("lo"), F.col("hi"), part["source_no"]), F.lit(1 << 52)) + 1) / float(1 << 52)
        return _let(hypergeometric(state["blocks"], part["blocks"], state["taken"], uniform), lambda k: F.struct(
            (state["blocks"] - part["blocks"]).alias("blocks"), (state["taken"] - k).alias("taken"), F.concat(state["drawn"], F.array(k)).alias("drawn")))

    blocks_of = F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["blocks"])
    for level in range(max(0, shards - 1).bit_length()):
        start = F.struct(blocks_of.alias("blocks"), (up_to("((lo + hi) div 2)") - up_to("lo")).alias("taken"),
                         F.array().cast("array<bigint>").alias("drawn"))
        left = F.aggregate("parts", start, left_part)["drawn"]
        halves = lambda take: F.zip_with("parts", left, take)
        part = lambda p, first, blocks: F.struct(p["source_no"].alias("source_no"), first.alias("first"), blocks.alias("blocks"))
        split = F.array(
            F.struct(F.col("lo"), middle.alias("hi"), halves(lambda p, k: part(p, p["first"], k)).alias("parts")),
            F.struct(middle.alias("lo"), F.col("hi"), halves(lambda p, k: part(p, p["first"] + k, p["blocks"] - k)).alias("parts")))
        whole = F.array(F.struct("lo", "hi", "parts"))
        nodes = nodes.select("total", F.explode(F.when(F.col("hi") - F.col("lo") > 1, split).otherwise(whole)).alias("n")).select("total", "n.*")
        if level % LEVELS_AT_ONCE == LEVELS_AT_ONCE - 1:
            nodes = nodes.repartition("lo")
    return nodes.select(F.col("lo").alias("shard"), F.explode("parts").alias("p")).select("shard", "p.*").where("blocks > 0")


# ---------------------------------------------------------------------- mix

def _in_random_order(sized: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``start``, the words of the source's documents before this one, to documents with words."""
    groups = F.expr(f"documents div {GROUP_DOCUMENTS} + 1")
    placed = sized.where("size > 0").join(counts.select("source_no", groups.alias("groups")), "source_no")
    placed = placed.withColumn("group", F.pmod(F.col("spread"), F.col("groups")))
    before = Window.partitionBy("source_no").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("source_no", "group").agg(F.sum("size").alias("words")).select(
        "source_no", "group", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source_no", "group").orderBy("spread", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
    return placed.join(offsets, ["source_no", "group"]).select("id", "source_no", "size", (F.col("offset") + F.col("inside")).alias("start"))


def mix_sources(documents: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
                weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES, block_words: int = BLOCK_WORDS,
                shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The documents with their targets, and the mix.

    The first table has one row per document: ``id, size, source_size, target,
    source_no, start``, with sizes in words.  The second is the mix: ``shard,
    place, id, copy, from_word, words`` says which words of which document stand
    at a place of a shard; ``source_no, start`` tell documents apart even where
    ids are missing or repeated.  ``mixed_texts`` turns it into text.

    Null and empty texts have no words and stay out of the mix, as does a source
    without words.  Documents without a source are a source of their own.  Extra
    columns are ignored.  Rows that are equal in id and text are interchangeable.
    """
    text = F.col(text_column).cast("string")
    sized = written(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), count_words(text).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column), text).alias("spread")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    sources = written(source_targets(sources, weights, most_copies))
    known = sources.select(F.col("source").alias("s"), "source_no", "source_size", "target")
    sized = sized.join(known, F.col("source").eqNullSafe(F.col("s"))).drop("source", "s")
    placed = written(_in_random_order(sized.select("id", "source_no", "size", "spread"), sources))

    # Blocks that a source gives: all of its blocks for each whole copy, then some of one more copy, the last one in part.
    per_source = sources.where("source_size > 0").select(
        "source_no", F.ceil(F.col("source_size") / block_words).alias("in_copy"),
        F.expr("cast(round(target) as bigint) div source_size").alias("copies"), F.expr("cast(round(target) as bigint) % source_size").alias("rest"))
    per_source = per_source.withColumn("quota", F.col("copies") * F.col("in_copy") + F.ceil(F.col("rest") / block_words))
    total = per_source.agg(F.sum("quota")).first()[0] or 0
    dealt = deal_to_shards(per_source.select("source_no", "quota"), max(1, -(-total // shard_blocks)), seed).repartition("shard", "source_no")
    order = F.explode(F.expr("sequence(first, first + blocks - 1)")).alias("ticket")
    tickets = dealt.select("shard", "source_no", order).join(per_source, "source_no").select(
        "shard", "source_no", F.expr("ticket div in_copy").alias("copy"), F.expr("ticket % in_copy").alias("turn"), "copies", "rest", "in_copy")
    # A prime step visits each whole block once; the last block of a source is shorter and always comes last.
    whole = F.col("in_copy") - 1
    step = F.when(whole % 1_000_003 != 0, 1_000_003).otherwise(1_000_033)
    shift = F.pmod(F.xxhash64(F.lit(seed), "source_no", "copy"), F.greatest(whole, F.lit(1)))
    block = F.when(F.col("turn") < whole, F.pmod(F.col("turn") * step + shift, F.greatest(whole, F.lit(1)))).otherwise(F.col("turn"))
    cut = F.when(F.col("copy") == F.col("copies"), F.least(F.lit(block_words), F.col("rest") - F.col("turn") * block_words)).otherwise(block_words)
    tickets = tickets.select("shard", "source_no", "copy", block.alias("block"), cut.alias("cut"))

    covers = F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")).alias("block")
    pieces = placed.select("id", "source_no", "start", "size", covers)
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("cut"))
    local = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "copy", "source_no", "block"), "copy", "source_no", "block", "start")
    # The planner takes the tickets for as small as the one row they come from and would send them to every task.
    mix = (tickets.hint("merge").join(pieces, ["source_no", "block"]).where(end > begin)
           .withColumn("words", end - begin).withColumn("from_word", begin - F.col("start"))
           .withColumn("place", F.row_number().over(local))
           .select("shard", "place", "id", "copy", "from_word", "words", "source_no", "start"))
    about = sized.where("size = 0").select("id", "size", "source_no", F.lit(None).cast("long").alias("start")).unionByName(
        placed.select("id", "size", "source_no", "start"))
    return about.join(sources.select("source_no", "source_size", "target"), "source_no"), mix


def words_taken(about: DataFrame, mix: DataFrame) -> DataFrame:
    """Add ``taken``, the words that the mix takes of each document, repeats counted."""
    taken = mix.groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
    return about.join(taken, ["source_no", "start"], "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


def mixed_texts(documents: DataFrame, mix: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``shard, place, id, text``: the mix with its texts, white space inside them kept.  Ids must be distinct."""
    words = F.regexp_extract_all(F.col("_text"), F.lit(SPACED_WORD), F.lit(0))
    part = F.array_join(F.slice(words, (F.col("from_word") + 1).cast("int"), F.col("words").cast("int")), "")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("_text"))
    return mix.join(texts, "id").select("shard", "place", "id", part.alias("text"))
