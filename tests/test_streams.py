"""Streams equal batch, also when a job is stopped and restarted mid-input."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pyref
from compare import diff, rows_of_spark, same_rows
from conftest import data_root
from postpulse.plans import archive, streams
from postpulse.tables import read_table

SF = "sf0.01"


def _folder():
    return os.path.join(data_root(), SF)


def _pieces(spark, name, parts=4):
    root = tempfile.mkdtemp(prefix=f"pieces-{name}-")
    df = read_table(spark, _folder(), name).repartition(parts)
    df.write.parquet(os.path.join(root, "all"))
    files = sorted(f for f in os.listdir(os.path.join(root, "all")) if f.endswith(".parquet"))
    return root, [os.path.join(root, "all", f) for f in files]


def _arrive(src_files, watch, upto):
    os.makedirs(watch, exist_ok=True)
    for f in src_files[:upto]:
        target = os.path.join(watch, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)


def test_keyword_counts_restart(spark):
    root, files = _pieces(spark, "tweets")
    watch, out = os.path.join(root, "watch"), os.path.join(root, "job")
    _arrive(files, watch, 2)
    streams.stream_keyword_counts(spark, watch, out, max_files_per_trigger=1).count()
    _arrive(files, watch, len(files))
    got = rows_of_spark(streams.stream_keyword_counts(spark, watch, out, max_files_per_trigger=1))
    want = rows_of_spark(archive.keyword_counts(spark, _folder()))
    assert same_rows(got, want), diff(got, want)


def test_best_per_text_and_rankings_restart(spark):
    root, files = _pieces(spark, "tweets")
    watch = os.path.join(root, "watch")
    outs = {n: os.path.join(root, n) for n in ("best", "top", "totals")}
    for upto in (1, 3, len(files)):
        _arrive(files, watch, upto)
        best = streams.stream_best_per_text(spark, watch, outs["best"], max_files_per_trigger=1)
        top = streams.stream_top_keywords(spark, watch, outs["top"], max_files_per_trigger=1)
        totals = streams.upsert_keyword_totals(spark, watch, outs["totals"], max_files_per_trigger=1)
    assert same_rows(rows_of_spark(best), rows_of_spark(archive.best_per_text(spark, _folder())))
    assert same_rows(rows_of_spark(top), rows_of_spark(archive.top_keywords(spark, _folder())))
    got = rows_of_spark(totals.select("keyword", "mentions"))
    want = rows_of_spark(archive.keyword_counts(spark, _folder()))
    assert same_rows(got, want), diff(got, want)


def test_replayed_micro_batch_is_not_added_twice(spark):
    root, files = _pieces(spark, "tweets", parts=2)
    watch, out = os.path.join(root, "watch"), os.path.join(root, "job")
    _arrive(files, watch, len(files))
    streams.upsert_keyword_totals(spark, watch, out, max_files_per_trigger=1)
    # Forget that the last micro-batch committed, as after a crash between
    # the merge and the checkpoint commit: the batch is replayed.
    commits = os.path.join(out, "checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    totals = streams.upsert_keyword_totals(spark, watch, out, max_files_per_trigger=1)
    got = rows_of_spark(totals.select("keyword", "mentions"))
    want = rows_of_spark(archive.keyword_counts(spark, _folder()))
    assert same_rows(got, want), diff(got, want)


def test_archive_lines_restart(spark, scratch):
    lines = read_table(spark, _folder(), "tweet_lines").collect()
    root = tempfile.mkdtemp(prefix="watch-lines-")
    watch, out = os.path.join(root, "watch"), os.path.join(root, "job")
    by_path = {}
    for r in lines:
        by_path.setdefault(r.path, []).append((r.line_no, r.value))
    chunks = []
    for path, items in by_path.items():
        items.sort()
        for i in range(0, len(items), 400):
            chunks.append((f"{path}.{i:06d}", [v for _, v in items[i:i + 400]]))
    os.makedirs(watch)

    def land(n):
        for name, vals in chunks[:n]:
            target = os.path.join(watch, os.path.basename(name))
            if not os.path.exists(target):
                with open(target + ".tmp", "w", encoding="utf-8", newline="") as fh:
                    fh.write("".join(v + "\n" for v in vals))
                os.rename(target + ".tmp", target)

    land(2)
    streams.stream_archive_lines(spark, watch, out, max_files_per_trigger=1)
    land(len(chunks))
    back = streams.stream_archive_lines(spark, watch, out, max_files_per_trigger=1)
    assert Counter(r.value for r in back.collect()) == Counter(r.value for r in lines)
