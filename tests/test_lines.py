"""Line parsing, quarantine and line files, checked against plain Python."""

from __future__ import annotations

import os

import pytest

import pyref
from compare import diff, rows_of_spark, same_rows
from conftest import data_root
from postpulse.plans import files
from postpulse.tables import read_table


def _folder(name):
    return os.path.join(data_root(), name)


def _raw(spark, folder):
    return [(r.path, r.line_no, r.value) for r in read_table(spark, folder, "tweet_lines").collect()]


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_parse_posts_follows_the_rules(spark, name):
    folder = _folder(name)
    want = []
    for path, line_no, value in _raw(spark, folder):
        obj = pyref.decode(value)
        if obj is not None:
            p = pyref.post(obj)
            want.append((path, line_no, *p.values()))
    got = rows_of_spark(files.parse_posts(spark, folder))
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_reject_lines_complements_parse(spark, name, scratch):
    folder = _folder(name)
    want = [(p, n, v, pyref.reason(v)) for p, n, v in _raw(spark, folder) if pyref.decode(v) is None]
    out = os.path.join(scratch, f"quarantine-{name}")
    got = rows_of_spark(files.reject_lines(spark, folder, quarantine_dir=out).select("path", "line_no", "value", "reason"))
    assert same_rows(got, want), diff(got, want)
    assert {r[3] for r in want} >= {"empty", "not_json", "not_object"}


def test_projections(spark):
    folder = _folder("sf0.01")
    parsed = [(p, n, pyref.post(o)) for p, n, v in _raw(spark, folder) if (o := pyref.decode(v)) is not None]
    texts = [(p, n, d["text"]) for p, n, d in parsed if d["text"]]
    locs = [(p, n, d["location"]) for p, n, d in parsed if d["location"]]
    eng = [(p, n, d["text"], d["favorite_count"], d["screen_name"], d["retweet_count"]) for p, n, d in parsed
           if d["text"] and d["favorite_count"] is not None and d["retweet_count"] is not None]
    assert same_rows(rows_of_spark(files.post_texts(spark, folder)), texts)
    assert same_rows(rows_of_spark(files.post_locations(spark, folder)), locs)
    assert same_rows(rows_of_spark(files.post_engagement(spark, folder)), eng)


def test_hand_made_lines(spark):
    # Made-up lines for the test, covering each decoding rule.
    rows = [
        ("f", 1, '{"id_str":"1","text":"Goal goal","user":{"screen_name":"u1","location":"Oslo"},"favorite_count":5,"retweet_count":1}'),
        ("f", 2, '{"text":" THE\\u00a0Goal\\tthe, ","user":{"location":"oslo"},"favorite_count":"12"}'),
        ("f", 3, '{"text":"x","favorite_count":"many"}'),
        ("f", 4, '{"text":"y","favorite_count":2.7,"retweet_count":true}'),
        ("f", 5, '{"text":"cut'),
        ("f", 6, '[1]'),
        ("f", 7, '{"text":"alone","favorite_count":null}'),
        ("f", 8, '{"text":"a","text":"b","favorite_count":NaN}'),
        ("f", 9, '{"text":"z"} trailing'),
        ("f", 10, '﻿{"text":"bom"}'),
        ("f", 11, '   '),
        ("f", 12, '{"text":"big","favorite_count":99999999999999999999}'),
        ("f", 13, '{"text":"neg","favorite_count":" -3 ","user":"nobody"}'),
        ("f", 14, '{"text":"s"}}'),
        ("f", 15, '{"text":"s"}]'),
    ]
    from postpulse.operators import posts
    lines = spark.createDataFrame(rows, "path string, line_no long, value string")
    got = {r.line_no: r for r in posts.parse_posts(lines).collect()}
    assert sorted(got) == [1, 2, 3, 4, 7, 8, 12, 13]
    assert got[2].text == " THE Goal\tthe, " and got[2].favorite_count == 12 and got[2].retweet_count == 0
    assert got[3].favorite_count is None
    assert (got[4].favorite_count, got[4].retweet_count) == (2, 1)
    assert got[7].favorite_count == 0
    assert got[8].text == "b" and got[8].favorite_count is None
    assert got[12].favorite_count is None
    assert got[13].favorite_count == -3 and got[13].screen_name is None
    reasons = {r.line_no: r.reason for r in posts.reject_lines(lines).collect()}
    assert reasons == {5: "not_json", 6: "not_object", 9: "not_json", 10: "not_json", 11: "empty",
                       14: "not_json", 15: "not_json"}
