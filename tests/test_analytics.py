"""Approximate aggregates within their bounds, exact graph jobs against brute force,
and the learned jobs' contracts."""

from __future__ import annotations

import itertools
import math
import os
import re
from collections import Counter

import numpy as np

import pyref
from conftest import data_root
from postpulse.functions.text import STOP_WORDS
from postpulse.plans import graph, learn, sketches
from postpulse.tables import read_table


def _folder(name="sf0.01"):
    return os.path.join(data_root(), name)


def _tweets(spark, name="sf0.01"):
    return read_table(spark, _folder(name), "tweets").collect()


def test_approx_distinct_within_five_percent(spark):
    exact = {}
    for r in _tweets(spark):
        if r.text is not None:
            exact.setdefault(r.lang, set()).update(pyref.keywords(r.text))
    got = {r.lang: r.distinct_keywords for r in sketches.approx_distinct_keywords(spark, _folder()).collect()}
    assert set(got) == {k for k, v in exact.items() if v}
    for lang, n in got.items():
        assert abs(n - len(exact[lang])) <= 0.05 * len(exact[lang])


def test_approx_quantiles_rank_error(spark):
    groups = {}
    for r in _tweets(spark):
        if r.favorite_count is not None:
            groups.setdefault(r.lang, []).append(r.favorite_count)
    for r in sketches.approx_like_quantiles(spark, _folder()).collect():
        vals = sorted(groups[r.lang])
        n = len(vals)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for v in vals if v < est)
            hi = sum(1 for v in vals if v <= est)
            target = q * n
            assert est in vals and (lo - 0.01 * n) <= target <= (hi + 0.01 * n)


def test_approx_top_keywords_bounds(spark):
    counts = Counter()
    for r in _tweets(spark):
        if r.text is not None:
            counts.update(pyref.keywords(r.text))
    total = sum(counts.values())
    k = 20
    kth = sorted(counts.values(), reverse=True)[k - 1]
    got = sketches.approx_top_keywords(spark, _folder(), k).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    names = {r.keyword for r in got}
    for r in got:
        assert abs(r.mentions - counts[r.keyword]) <= 0.001 * total
        assert counts[r.keyword] >= kth - 0.002 * total
    for w, c in counts.items():
        if c > kth + 0.002 * total:
            assert w in names


def test_sample_is_repeatable_and_sized(spark):
    n = read_table(spark, _folder("sf0.1"), "tweets").count()
    a = sketches.sample_posts(spark, _folder("sf0.1"), 0.01, 5)
    b = sketches.sample_posts(spark, _folder("sf0.1"), 0.01, 5)
    rows_a, rows_b = a.collect(), b.collect()
    assert sorted(map(str, rows_a)) == sorted(map(str, rows_b))
    assert abs(len(rows_a) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert a.columns == read_table(spark, _folder("sf0.1"), "tweets").columns


def _brute_pairs(spark, min_posts=5):
    pairs = Counter()
    for r in _tweets(spark):
        if r.text is None:
            continue
        kws = sorted(set(pyref.keywords(r.text)))
        pairs.update(itertools.combinations(kws, 2))
    return {p: c for p, c in pairs.items() if c >= min_posts}


def test_cooccurrence_and_centrality(spark):
    want = _brute_pairs(spark)
    got = {(r.keyword_a, r.keyword_b): r.posts for r in graph.keyword_cooccurrence(spark, _folder()).collect()}
    assert got == want
    nodes = sorted({x for p in want for x in p})
    index = {w: i for i, w in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), c in want.items():
        w[index[a], index[b]] = w[index[b], index[a]] = c
    share = w / w.sum(axis=1, keepdims=True)
    score = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        new = 0.15 / len(nodes) + 0.85 * share.T @ score
        done = np.abs(new - score).max() < 1e-12
        score = new
        if done:
            break
    got_rank = {r.keyword: r.score for r in graph.keyword_centrality(spark, _folder()).collect()}
    assert set(got_rank) == set(nodes)
    assert abs(sum(got_rank.values()) - 1) < 1e-9
    for wd, s in got_rank.items():
        assert abs(s - score[index[wd]]) < 1e-8


def test_cooccurrence_counts_copies_and_skips_odd_texts(spark):
    # Made-up texts: copies, a keyword at and one just below the bound, and texts without pairs.
    texts = ["sun sea sun #hot"] * 4 + ["sea sun rare1"] + ["wind rain"] * 4 + ["rain"] * 3 + [None, "", "  ", "the of", "alone"] * 2
    tweets = spark.createDataFrame([(t,) for t in texts], "text string")
    found = lambda *a, **b: {(r.keyword_a, r.keyword_b): r.posts for r in graph.cooccurrence(tweets, *a, **b).collect()}
    assert found(5) == {("sea", "sun"): 5}
    assert found(4) == {("sea", "sun"): 5, ("#hot", "sea"): 4, ("#hot", "sun"): 4, ("rain", "wind"): 4}
    assert found(1) == found(4) | {("rare1", "sea"): 1, ("rare1", "sun"): 1} == found(0)
    assert found(1, keep=graph.is_hashtag) == {}


def test_classifier_quality_and_output(spark, scratch):
    for name in ("sf0.01", "sf0.1"):
        folder = _folder(name)
        texts = learn.text_features(learn._latest_texts(read_table(spark, folder, "tweets")),
                                    read_table(spark, folder, "lexicon"))
        labels = learn.training_labels(read_table(spark, folder, "post_labels"))
        m = learn.cross_validate(texts.join(labels, "id_str"))
        assert m["macro_f1"] >= 0.60 and m["accuracy"] >= m["majority_accuracy"] + 0.15
    out = learn.train_sentiment_classifier(spark, _folder(), model_dir=os.path.join(scratch, "model"))
    rows = out.collect()
    assert len(rows) == read_table(spark, _folder(), "tweets").select("id_str").distinct().count()
    assert {r.sentiment for r in rows} <= {"Positive", "Neutral", "Negative"}
    assert os.path.isdir(os.path.join(scratch, "model", "pipeline"))


def test_training_labels_majority(spark):
    # Made-up labels: a clear majority, a tie, and unusable values.
    rows = [(1, "a", "Positive"), (2, "a", "positive "), (3, "a", "NEGATIVE"), (4, "b", "Neutral"),
            (5, "b", "negative"), (6, "c", None), (7, "c", "mixed"), (8, "d", " NEUTRAL ")]
    df = spark.createDataFrame(rows, "label_id long, id_str string, sentiment string")
    got = {r.id_str: r.label for r in learn.training_labels(df).collect()}
    assert got == {"a": "Positive", "d": "Neutral"}


def test_topics_and_stories(spark):
    topics = learn.discover_topics(spark, _folder(), k=5, max_iter=10).collect()
    assert len(topics) == read_table(spark, _folder(), "tweets").select("id_str").distinct().count()
    texts = {r.id_str: r.text for r in learn._latest_texts(read_table(spark, _folder(), "tweets")).collect()}
    for r in topics:
        has_words = set(re.findall(r"\w+", (texts[r.id_str] or "").lower())) - set(STOP_WORDS)
        assert 0 <= r.topic < 5 and r.topic_terms if has_words else r.topic is r.weight is r.topic_terms is None
    stories = learn.story_clusters(spark, _folder()).collect()
    rows = read_table(spark, _folder(), "tweets").where("text IS NOT NULL AND text <> ''").count()
    assert sum(r.posts for r in stories) == rows
    texts = Counter(r.text for r in _tweets(spark) if r.text)
    biggest = max(stories, key=lambda r: r.posts)
    assert biggest.representative in texts and biggest.posts >= texts.most_common(1)[0][1]
