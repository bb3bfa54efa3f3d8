"""Reading and writing folders of line files, and rankings over them."""

from __future__ import annotations

import os
from collections import Counter

import pyref
from compare import diff, rows_of_spark, same_rows
from conftest import data_root
from postpulse.plans import files
from postpulse.tables import read_table


def _land(rows, root):
    by_path = {}
    for path, line_no, value in rows:
        by_path.setdefault(path, []).append((line_no, value))
    for path, items in by_path.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            for _, v in sorted(items):
                fh.write(v + "\n")


def _sf_rows(spark):
    t = read_table(spark, os.path.join(data_root(), "sf0.01"), "tweet_lines")
    return [(r.path, r.line_no, r.value) for r in t.collect()]


def test_read_lines_round_trip(spark, scratch):
    # Made-up lines: a byte-order mark, blank lines, a carriage return inside a line.
    rows = [("a/one.jsonl", 1, "{\"text\":\"x\"}"), ("a/one.jsonl", 2, "﻿bom"), ("a/one.jsonl", 3, "  "),
            ("a/one.jsonl", 4, "carriage\rreturn"), ("b/two.jsonl", 1, "[1]"), ("b/two.jsonl", 2, "last")]
    root = os.path.join(scratch, "lines-small")
    _land(rows, root)
    got = rows_of_spark(files.read_lines(spark, root))
    assert same_rows(got, rows), diff(got, rows)


def test_read_lines_many_splits(spark, scratch):
    rows = _sf_rows(spark)
    root = os.path.join(scratch, "lines-sf")
    _land(rows, root)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        scanned = files.read_lines(spark, root)
        assert scanned.rdd.getNumPartitions() > 1
        got = rows_of_spark(scanned)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert same_rows(got, rows), diff(got, rows)


def test_write_lines_keeps_every_value(spark, scratch):
    lines = read_table(spark, os.path.join(data_root(), "sf0.01"), "tweet_lines")
    out = os.path.join(scratch, "archive-small-files")
    back = files.write_lines(lines, out, max_lines_per_file=300)
    assert Counter(r.value for r in back.collect()) == Counter(r.value for r in lines.collect())
    for name in os.listdir(out):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8", newline="") as fh:
                assert fh.read().count("\n") <= 300


def test_rank_events_from_files(spark, scratch):
    rows = _sf_rows(spark)
    root = os.path.join(scratch, "lines-rank")
    _land(rows, root)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        archive = os.path.join(scratch, "rank-archive")
        got = rows_of_spark(files.rank_events_from_files(spark, root, output_dir=archive))
        log = rows_of_spark(files.rank_events_changelog(spark, root))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = pyref.file_rankings(rows)
    assert same_rows(got, want), diff(got, want)
    want_log = pyref.file_rankings(rows, changelog=True)
    assert same_rows(log, want_log), diff(log, want_log)
    archived = Counter(r.value for r in spark.read.text(archive).collect())
    assert archived == Counter(v for _, _, v in rows)


def test_read_lines_as_a_stream(spark, scratch):
    from postpulse.plans import streams

    rows = _sf_rows(spark)
    root = os.path.join(scratch, "lines-stream")
    _land(rows, root)
    got = rows_of_spark(streams.read_lines_stream(spark, root, os.path.join(scratch, "lines-stream-job"),
                                                  max_files_per_trigger=1))
    assert same_rows(got, rows), diff(got, rows)
