"""Property tests: tokens equal Python's split, and the ranking helpers equal brute force."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions.text import tokens
from postpulse.operators.ordering import expand_counts, largest_running_values, row_number_in_groups

ALPHABET = st.sampled_from(list("aB,!#é") + ["\t", "\n", " ", " ", "　", "​", " ", "\x1c", "\x85", " "])
SLOW = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.text(ALPHABET, max_size=30), min_size=1, max_size=20))
def test_tokens_equal_python_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: list(r.k) for r in df.select("i", tokens(F.col("t")).alias("k")).collect()}
    assert got == {i: t.split() for i, t in enumerate(texts)}


@SLOW
@given(st.dictionaries(st.sampled_from(list("abcdefgh")), st.integers(0, 40), max_size=8), st.integers(1, 7))
def test_running_values(spark, counts, k):
    df = spark.createDataFrame(list(counts.items()) or [("z", 0)], "key string, n long")
    expanded = Counter((r.key, r.i) for r in expand_counts(df, ["key"], "n", "i", chunk=7, num_partitions=3).collect())
    assert expanded == Counter((key, i) for key, n in counts.items() for i in range(1, n + 1))
    log = sorted(((key, i) for key, n in counts.items() for i in range(1, n + 1)), key=lambda x: (-x[1], x[0]))[:k]
    got = [(r.key, r.n) for r in largest_running_values(df, "key", "n", k).orderBy("rank").collect()]
    assert got == log


@SLOW
@given(st.lists(st.tuples(st.sampled_from("xyz"), st.integers(0, 1000)), min_size=1, max_size=60, unique=True))
def test_row_number_in_groups(spark, rows):
    df = spark.createDataFrame(rows, "g string, v long")
    got = {(r.g, r.v): r.rank for r in row_number_in_groups(df, ["g"], [F.col("v").desc()], num_partitions=4).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        for i, v in enumerate(sorted((v for gg, v in rows if gg == g), reverse=True), 1):
            want[(g, v)] = i
    assert got == want


@SLOW
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=25)), min_size=1, max_size=25), st.integers(1, 5))
def test_keyword_counts_ignore_partitioning(spark, texts, parts):
    from collections import Counter

    from postpulse.operators import keywords

    df = spark.createDataFrame([(t,) for t in texts], "text string")
    want = Counter(w for t in texts if t is not None for w in t.split()
                   if w.lower() not in {"a", "and", "as", "at", "i", "in", "is", "of", "on", "the", "this", "to",
                                        "who", "who's"})
    for frame in (df, df.repartition(parts)):
        got = {r.keyword: r.mentions for r in keywords.keyword_counts(keywords.keywords_of(frame)).collect()}
        assert got == dict(want)


def test_label_counts_add_up(spark):
    import os

    from conftest import data_root
    from postpulse.plans import sentiment as jobs
    from postpulse.tables import read_table

    folder = os.path.join(data_root(), "sf0.01")
    row = jobs.sentiment_counts(spark, folder).first()
    assert row.positive + row.neutral + row.negative == read_table(spark, folder, "tweets").count()
    per_location = jobs.location_sentiment_counts(spark, folder).collect()
    located = {r.location: r.positive + r.neutral + r.negative for r in per_location}
    from postpulse.plans import archive
    assert located == {r.location: r.post_count for r in archive.location_counts(spark, folder).collect()}
