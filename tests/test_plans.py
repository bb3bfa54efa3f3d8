"""Physical-plan properties the jobs rely on to scale: pruned scans, map-side
aggregation, distributed top-k, per-group limits and shuffle-free scoring."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from postpulse.operators import digest, sentiment
from postpulse.operators.topic_model import learn_topics
from postpulse.plans import archive, files, graph, topics
from postpulse.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _folder():
    return os.path.join(data_root(), "sf0.01")


def test_top_keywords_prunes_and_combines(spark):
    plan = _plan(archive.top_keywords(spark, _folder()))
    assert "ReadSchema: struct<text:string>" in plan or "struct<text:string>" in plan
    assert "partial_count" in plan
    assert "TakeOrderedAndProject" in plan


def test_location_counts_reads_one_nested_field(spark):
    plan = _plan(archive.location_counts(spark, _folder()))
    assert "struct<user:struct<location:string>>" in plan
    assert "partial_count" in plan


def test_per_search_top_k_limits_before_the_shuffle(spark):
    plan = _plan(topics.top_keywords_by_topic(spark, _folder()))
    assert "WindowGroupLimit" in plan


def test_lexicon_scoring_needs_no_shuffle(spark):
    scored = sentiment.score_posts(read_table(spark, _folder(), "tweets"), read_table(spark, _folder(), "lexicon"))
    # A round-robin spread of a small scan may appear; no shuffle by key does.
    assert "hashpartitioning" not in _plan(scored)


def test_cooccurrence_shuffles_a_few_texts_of_each_keyword(spark):
    plan = _plan(graph.keyword_cooccurrence(spark, _folder())).splitlines()
    below = [plan[i + 1] for i, line in enumerate(plan) if "Exchange hashpartitioning(keyword#" in line]
    assert below and all("WindowGroupLimit" in line for line in below)


def test_summaries_shuffle_keywords_without_their_texts(spark):
    posts = read_table(spark, _folder(), "tweets").select(F.col("lang").alias("search_id"), "text")
    exchanges = [line for line in _plan(digest.extractive_summary(posts)).splitlines() if "hashpartitioning" in line]
    assert any("keyword#" in line for line in exchanges)
    assert not any("keyword#" in line and "text#" in line for line in exchanges)


def test_file_rankings_decode_lines_once(spark, tmp_path):
    (tmp_path / "posts.jsonl").write_text('{"text":"goal","user":{"location":"Oslo"}}\nno post\n')
    (tmp_path / "empty.jsonl").write_text("")
    for ranked in (files.rank_events_changelog, files.rank_events_from_files):
        rankings = ranked(spark, str(tmp_path))
        assert "FileScan text" not in _plan(rankings)
        assert {(r.section, r["rank"], r.item, r.score) for r in rankings.collect()} == {
            ("keywords", 1, "goal", 1), ("locations", 1, "Oslo", 1), ("posts", 1, "goal", 0)}


def test_changelog_top_k_expands_only_leaders(spark):
    plan = _plan(archive.top_keyword_updates(spark, _folder()))
    assert "TakeOrderedAndProject" in plan
    assert "Window [row_number() windowspecdefinition(keyword" not in plan


def test_topics_learn_from_rare_words_and_all_posts(spark):
    texts = spark.createDataFrame([(i, [f"alpha{i}", f"beta{i % 10}"]) for i in range(17_000)], "id long, words array<string>")
    words, topics = learn_topics(texts, k=2, steps=1, seed=7)
    assert words.count() == 17_010
    assert words.agg(F.sum(F.col("t0") + F.col("t1"))).first()[0] == pytest.approx(34_000)
    assert topics.select("id").distinct().count() == topics.count() == 17_000


def test_learning_topics_keeps_the_vocabulary_off_the_driver(spark):
    texts = spark.range(40_000).select("id", F.array(F.concat(F.lit("word"), "id"), F.lit("all")).alias("words"))
    conf = spark.sparkContext._jsc.sc().conf()
    before = conf.get("spark.driver.maxResultSize", "1g")
    conf.set("spark.driver.maxResultSize", "1m")
    try:
        words, _ = learn_topics(texts, k=8, steps=2, seed=7)
        assert words.count() == 40_001
    finally:
        conf.set("spark.driver.maxResultSize", before)


def test_topics_part_texts_without_common_words(spark):
    # Made-up texts of two subjects.
    subjects = [["goal", "keeper", "match"], ["rain", "cloud", "storm"]]
    texts = spark.createDataFrame([(str(i), subjects[i % 2]) for i in range(200)], "id string, words array<string>")
    _, topics = learn_topics(texts, k=2, steps=20, seed=7)
    found = {(int(r.id) % 2, r.topic) for r in topics.collect()}
    assert len(found) == 2 and len({topic for _, topic in found}) == 2
