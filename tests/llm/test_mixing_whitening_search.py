"""Source mixing, whitening and ranked search against plain versions, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm.ranked_search import Search, rank_documents
from postpulse.llm.source_mix import hypergeometric, mix_sources, mixed_texts, source_targets, words_taken
from postpulse.llm.whitening import whiten

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TERMS = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    say = lambda n: "".join(rng.choice(["ab", "Ä", "cd7", "x-y", "É", "zz", "q"]) + rng.choice([" ", "\n", "\t ", ". "]) for _ in range(n))
    odd = [None, "", " \n\t ", "one", "Ab ab AB", "日本 é\x00É", "w " * 5000]
    return {i: t for i, t in enumerate(odd + [say(rng.randint(1, 60)) for _ in range(150)] + ["same text"] * 20)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    """A hot source, a null one, one without words, and extra columns named like those that the operators make."""
    source = lambda i: "empty" if i in (1, 2) else None if i % 17 == 0 else "a" if i % 2 else f"s{i % 5}"
    return spark.createDataFrame([(i, source(i), t, 1, 2, "x") for i, t in texts.items()],
                                 "doc_id long, source string, text string, size int, id int, row string")


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, left, free = {}, float(sum(sizes.values())), set(names)
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > 3 * sizes[s]]
        if not above:
            return target | share
        for s in above:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
            free.remove(s)
    return target


def test_targets_share_what_small_sources_cannot_give(spark):
    sizes = {"a": 10, "b": 1000, "c": 0, "é": 70, "Z": 5, None: 400}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(plain_targets(sizes))


def test_mix_takes_each_source_to_its_target(documents, texts):
    about, mix = mix_sources(documents, block_words=7, shard_blocks=50)
    rows = {r["id"]: r for r in words_taken(about, mix).collect()}
    assert {i: r["size"] for i, r in rows.items()} == {i: len(WORDS.findall(t or "")) for i, t in texts.items()}
    source = {r["doc_id"]: r["source"] for r in documents.collect()}
    sizes, taken = Counter({s: 0 for s in source.values()}), Counter()
    for i, r in rows.items():
        sizes[source[i]] += r["size"]
        taken[source[i]] += r["taken"]
        assert r["taken"] <= 3 * r["size"]
    assert all(abs(taken[s] - target) <= 0.5 for s, target in plain_targets(sizes).items())
    pieces = mix.toPandas()
    assert pieces.shard.nunique() > 5 and not pieces.duplicated(["shard", "place"]).any()
    seen = set()
    for p in pieces.itertuples():
        words = {(p.id, p.copy, w) for w in range(p.from_word, p.from_word + p.words)}
        assert not words & seen
        seen |= words
    assert sorted(map(tuple, mix.collect())) == sorted(map(tuple, mix_sources(documents.repartition(3), block_words=7, shard_blocks=50)[1].collect()))
    for r in mixed_texts(documents, mix).join(mix.drop("id"), ["shard", "place"]).collect():
        assert WORDS.findall(r["text"]) == WORDS.findall(texts[r["id"]])[r["from_word"] : r["from_word"] + r["words"]]


def test_blocks_are_dealt_as_by_shuffling(spark):
    total, marked, taken = 40, 12, 15
    draws = spark.range(20000).select(hypergeometric(*[F.lit(v).cast("long") for v in (total, marked, taken)], (F.col("id") + 0.5) / 20000).alias("k"))
    shares = {r["k"]: r["count"] / 20000 for r in draws.groupBy("k").count().collect()}
    chance = {k: math.comb(marked, k) * math.comb(total - marked, taken - k) / math.comb(total, taken) for k in range(13)}
    assert all(abs(shares.get(k, 0) - p) < 2e-4 for k, p in chance.items())


def test_mix_of_nothing(documents):
    for rows in (documents.where("false"), documents.where("doc_id in (0, 1, 2)")):
        found = words_taken(*mix_sources(rows)).collect()
        assert len(found) == rows.count() and all(r["taken"] == 0 == r["target"] for r in found)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = [[float(c) for c in v] for v in rng.normal(size=(60, 6)) @ np.diag([3, 2, 1.5, 1, 0.5, 0.0])]
    good = vectors + vectors[:1] * 40 + [vectors[1][:3], [0.0] * 6]
    bad = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(good + bad)], "vec_id long, embedding array<double>, row string, n int")
    found = defaultdict(dict)
    for r in whiten(table).collect():
        found[r["vec_id"]][r["component"]] = r
    x = np.array([np.floor(256 * np.array(v + [0.0] * (6 - len(v)))) for v in good]).astype(int)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (x - sums / n) @ directions[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-9))
    assert sorted(found) == list(range(len(good)))
    for i, rows in found.items():
        assert sorted(rows) == [1, 2, 3, 4]
        for c, r in rows.items():
            assert (r["n"], r["deviation"]) == (n, ((n * x[i] - sums) ** 2).sum())
            assert abs(r["whitened"]) == pytest.approx(abs(expected[i, c - 1]), abs=1e-7)
            assert r["explained"] == pytest.approx(values[-c] / values.sum()) and r["identity_error"] < 1e-9
    assert whiten(table.where("false")).count() == whiten(table.where("vec_id = 0")).count() == 0
    line = spark.createDataFrame([(1, [-1.0, 0.0]), (2, [0.0, 0.0]), (3, [1.0, 0.0])], "vec_id int, embedding array<float>")
    assert {r["vec_id"]: round(r["whitened"] ** 2, 6) for r in whiten(line).collect()} == {1: 1.5, 2: 0.0, 3: 1.5}


def plain_ranking(texts: dict[int, str | None], items: list[tuple]) -> list[tuple]:
    found = {i: TERMS.findall((t or "").translate(LOWER)) for i, t in texts.items()}
    found = {i: t for i, t in found.items() if t}
    held = Counter(t for words in found.values() for t in set(words))
    total, rows = sum(map(len, found.values())), []
    for name, item in items:
        scores = []
        for i, words in found.items():
            counts, m = Counter(words), 25 + 75 * len(words) * len(found) // total
            score = sum(math.floor(1000 * math.log((2 * len(found) + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in TERMS.findall((item or "").translate(LOWER)) if counts[t])
            if score > 0:
                scores.append((-score, i))
        rows += [(name, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:10])]
    return sorted(rows, key=str)


def test_ranking_equals_all_pairs(spark, documents, texts):
    items = [(1, "ab Ä ä q"), (2, None), (3, "nothing here"), (4, "SAME text same"), (4, "cd7 one"), (None, "日本"), (5, " ".join(map(str, range(99)))), (6, "x y zz É")]
    items += [(10 + i, texts[20 + i]) for i in range(20)]
    queries = spark.createDataFrame(items, "item_id int, text string")
    found = sorted([tuple(r) for r in rank_documents(documents.repartition(3), queries).collect()], key=str)
    assert found == plain_ranking(texts, items)
    assert rank_documents(documents.where("false"), queries).count() == rank_documents(documents, queries.where("false")).count() == 0


def test_limits_skip_documents_but_no_result():
    rng = np.random.default_rng(1)
    documents = rng.integers(0, 900, (300, 40)) * (rng.random((300, 40)) < 0.2)
    queries = [{int(t): 1 for t in rng.choice(40, 3, replace=False)} for _ in range(19)]
    search = Search(queries, np.full(40, 7), 5, np.ones(19, np.int64))
    compared = []
    add = search._add
    search._add = lambda row, ids, *rest: (compared.extend(ids), add(row, ids, *rest))
    for start in range(0, 300, 50):
        search.look_at(np.arange(start, start + 50), documents[start : start + 50].astype(float), True)
    assert len(compared) < 19 * 300 * 0.8
    for row, i in enumerate(search.order):
        scores = documents[:, list(queries[i])].sum(axis=1) * 7
        assert list(search.scores[row]) == sorted(scores, reverse=True)[:5]
