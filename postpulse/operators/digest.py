"""Per-search digests: corpus, collection stats, summaries and model replies.

The summary is extractive (after Luhn, 1958): within a search, every
keyword is weighted by its mentions in the search's posts, a text scores
the sum of the weights of its distinct keywords, and the best-scoring
texts form the summary.  It is deterministic and drawn only from the
matched posts.  ``model_digest`` hands the same corpus to a caller-supplied
language model instead and parses its reply.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postpulse.operators import keywords
from postpulse.operators.ordering import top_k_per_group
from postpulse.operators.sentiment import LABELS
from postpulse.sources.storage import materialize

SUMMARY_TEXTS = 3
SUMMARY_MAX_CHARS = 1000

DIGEST_PROMPT = (
    "Here are social-media posts about one event, separated by ';'.\n"
    "1. Give a concise summary of the key event they describe.\n"
    "2. Give the overall sentiment: Positive, Neutral or Negative.\n"
    "Answer in exactly two lines:\n"
    "Summary: <summary>\n"
    "Overall Sentiment: <label>\n\n"
    "Posts: "
)

#: Asks for the numbers of positive, neutral and negative posts; the posts' texts go in the middle.
COUNTS_PROMPT = (
    "Analyze the following collection of tweets. Perform a sentiment analysis on each tweet given. "
    "Return a count of positive, neutral, and negative tweets.\n    Tweets:\n    ",
    "\n    \n    Response format:\n    <number of positive tweets>, <number of neutral tweets>, <number of negative tweets>\n    ",
)
#: Asks for a summary and a label of up to ``POSTS_PER_PROMPT`` posts or summaries, whose texts go in the middle.
BATCH_PROMPT = (
    "Analyze the following collection of tweets. Provide:\n    1. A concise summary explaining the key event.\n"
    "    2. The overall sentiment (Positive, Negative, or Neutral) based on the general tone of the tweets.\n    \n    Tweets:\n    ",
    "\n    \n    Response format:\n    Summary: <summary>\n    Overall Sentiment: <sentiment>\n    ",
)
POSTS_PER_PROMPT = 100


def corpus(matched: DataFrame, *group: str) -> DataFrame:
    """``group, corpus``: texts in rank order joined with ``;`` (no escaping)."""
    return matched.groupBy(*(group or ("search_id",))).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "text"))), lambda x: x["text"]), ";"
        ).alias("corpus")
    )


def collection_stats(matched: DataFrame, group: str = "search_id") -> DataFrame:
    """``group, post_count, corpus_length`` without building the corpus.

    The corpus length in code points is the texts' lengths plus one ``;``
    between each pair.
    """
    return matched.groupBy(group).agg(
        F.count(F.lit(1)).alias("post_count"),
        (F.sum(F.length("text")) + F.count(F.lit(1)) - 1).alias("corpus_length"),
    )


def extractive_summary(matched: DataFrame, group: str = "search_id", n_texts: int = SUMMARY_TEXTS) -> DataFrame:
    """``group, summary``: the most representative distinct texts of each group."""
    weights = keywords.keyword_counts(keywords.keywords_of(matched, keep=(group,)), group=(group,))
    # A keyword meets its weight with its text's number, not with the text; the numbers are stored, so that they stay.
    texts = matched.select(group, "text").where(F.col("text") != "").distinct()
    texts = materialize(texts.withColumn("_text_no", F.monotonically_increasing_id()))
    scored = (
        keywords.keywords_of(texts, keep=(group, "_text_no"), distinct=True).join(weights, [group, "keyword"])
        .groupBy("_text_no").agg(F.sum("mentions").alias("_score"))
    )
    scored = texts.join(scored, "_text_no", "left").withColumn("_score", F.coalesce("_score", F.lit(0)))
    best = top_k_per_group(scored, n_texts, [group], [F.col("_score").desc(), F.col("text").asc()])
    joined = best.groupBy(group).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "text"))), lambda x: F.trim(x["text"])), " | "
        ).alias("_s")
    )
    return joined.select(group, F.substring("_s", 1, SUMMARY_MAX_CHARS).alias("summary"))


# ------------------------------------------------------------ model replies

def _lines(reply: Column) -> Column:
    # Lines end at \n (a preceding \r removed); '*' is dropped and each
    # line trimmed of surrounding whitespace.
    return F.transform(
        F.split(reply, "\n"),
        lambda x: F.regexp_replace(F.regexp_replace(F.regexp_replace(x, r"\r$", ""), r"\*", ""), r"^\s+|\s+$", ""),
    )


def _after_prefix(lines: Column, prefix: str) -> Column:
    hit = F.get(F.filter(lines, lambda x: F.lower(x).startswith(prefix)), 0)
    rest = F.regexp_replace(F.substring(hit, len(prefix) + 1, 1 << 30), r"^\s+|\s+$", "")
    return rest


def parse_reply(kind: Column, reply: Column) -> Column:
    """Struct ``summary, sentiment, positive, neutral, negative`` of a model reply.

    ``digest`` replies give the text after the first ``summary:`` line and a
    label from the first ``overall sentiment:`` line; ``counts`` replies give
    three comma-separated integers.  Off-format parts are null.
    """
    lines = _lines(reply)
    summary = _after_prefix(lines, "summary:")
    summary = F.when(summary != "", summary)
    label_text = F.lower(F.regexp_replace(_after_prefix(lines, "overall sentiment:"), r"\.+$", ""))
    sentiment = F.when(label_text == "positive", "Positive").when(label_text == "neutral", "Neutral") \
        .when(label_text == "negative", "Negative")
    number = " *([+-]?[0-9]+) *"
    pattern = rf"^{number},{number},{number}$"
    trimmed = F.regexp_replace(reply, r"^\s+|\s+$", "")
    numbers = [F.regexp_extract(trimmed, pattern, i + 1).try_cast("bigint") for i in range(len(LABELS))]
    is_digest = kind == "digest"
    is_counts = (kind == "counts") & numbers[0].isNotNull() & numbers[1].isNotNull() & numbers[2].isNotNull()
    return F.struct(
        F.when(is_digest, summary).alias("summary"),
        F.when(is_digest, sentiment).alias("sentiment"),
        *[
            F.when(is_counts, number).alias(name.lower())
            for name, number in zip(LABELS, numbers, strict=True)
        ],
    )


def latest_usable(replies: DataFrame) -> DataFrame:
    """Per search the newest usable reply of each kind; ``replies`` have ``search_id, kind, reply, reply_id, received_at``.

    A digest is usable with a summary and a label, a count with its three numbers.
    Columns ``search_id, summary, sentiment, digest_at, positive, neutral,
    negative, counts_at``, null where no reply of that kind is usable.
    """
    parsed = replies.select("search_id", "received_at", "reply_id", parse_reply(F.col("kind"), F.col("reply")).alias("r"))
    digests, counts = F.col("r.summary").isNotNull() & F.col("r.sentiment").isNotNull(), F.col("r.positive").isNotNull()
    newest = lambda usable: F.max(F.when(usable, F.struct("received_at", "reply_id", "r")))
    best = parsed.groupBy("search_id").agg(newest(digests).alias("d"), newest(counts).alias("c"))
    return best.select("search_id", "d.r.summary", "d.r.sentiment", F.col("d.received_at").alias("digest_at"),
                       "c.r.positive", "c.r.neutral", "c.r.negative", F.col("c.received_at").alias("counts_at"))


def batch_prompts(searches: DataFrame, matched: DataFrame, size: int = POSTS_PER_PROMPT,
                   prompt: tuple[str, str] = COUNTS_PROMPT) -> DataFrame:
    """``search_id, batch, posts, prompt``: each search's posts in rank order, ``size`` to a prompt.

    A search without posts has one prompt without posts.  ``prompt`` is what
    stands before and after the texts.
    """
    dealt = matched.select("search_id", ((F.col("rank") - 1) / size).cast("int").alias("_b"), "rank", "text")
    texts = corpus(dealt, "search_id", "_b").join(dealt.groupBy("search_id", "_b").agg(F.count(F.lit(1)).alias("posts")), ["search_id", "_b"])
    before, after = prompt
    return searches.select("search_id").join(texts, "search_id", "left").select(
        "search_id", (F.coalesce("_b", F.lit(0)) + 1).alias("batch"), F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
        F.concat(F.lit(before), F.coalesce("corpus", F.lit("")), F.lit(after)).alias("prompt"))


def ask_model(prompts: DataFrame, model: Callable[[Sequence[str]], Sequence[str]]) -> DataFrame:
    """Add ``reply``: ``model`` applied to Arrow batches of the ``prompt`` column.

    ``model`` maps a list of prompts to a list of replies.  Task retries call
    it again, so callers that pay per call should persist the result.
    """
    schema = StructType([*prompts.schema.fields, StructField("reply", StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            replies = list(model(pdf["prompt"].tolist())) if len(pdf) else []
            yield pdf.assign(reply=pd.Series(replies, dtype="object", index=pdf.index))

    return prompts.mapInPandas(run, schema)


def lexicon_model(lexicon: DataFrame) -> Callable[[Sequence[str]], list[str]]:
    """A local stand-in for a language model, which answers all prompts from their posts and a word list.

    The summary is the most repeated post (ties: the shorter, then the smaller
    text); labels are the signs of the posts' summed word weights.  Pass a real
    client's function in production.
    """
    weights = {r["word"]: r["weight"] for r in lexicon.select("word", "weight").dropna().collect()}

    def reply(prompt: str) -> str:
        counting = prompt.startswith(COUNTS_PROMPT[0])
        form = next((f for f in (COUNTS_PROMPT, BATCH_PROMPT) if prompt.startswith(f[0])), None)
        texts = prompt[len(form[0]) : -len(form[1])] if form else prompt.split("Posts: ", 1)[-1]
        posts = [t.strip() for t in texts.split(";") if t.strip()]
        scores = [sum(weights.get(w, 0) for w in re.findall(r"\w+", post.lower())) for post in posts]
        positive, negative = sum(s > 0 for s in scores), sum(s < 0 for s in scores)
        if counting:
            return f"{positive}, {len(posts) - positive - negative}, {negative}"
        if not posts:
            return "I could not find posts to summarize."
        repeats = Counter(posts)
        head = min(repeats, key=lambda t: (-repeats[t], len(t), t))
        label = "Positive" if positive > negative else "Negative" if negative > positive else "Neutral"
        return f"Summary: {' '.join(head.split())}\nOverall Sentiment: {label}"

    return lambda prompts: [reply(p) for p in prompts]
