"""Wire messages, model replies and per-search digests, checked against plain Python."""

from __future__ import annotations

import json
import os
import re

import pyref
from compare import diff, rows_of_spark, same_rows
from conftest import data_root
from postpulse.operators import digest
from postpulse.plans import messages, topics
from postpulse.tables import read_table


def _folder(name="sf0.01"):
    return os.path.join(data_root(), name)


def test_encode_messages(spark):
    want = []
    for r in read_table(spark, _folder(), "tweets").collect():
        ts = pyref.parse_time(r.created_at)
        if r.text and ts is not None:
            want.append((r.id_str, r.text, ts.strftime("%Y-%m-%d %H:%M:%S+00:00")))
    got = [(r.id_str, *(lambda d: (d["text"], d["created_at"]))(json.loads(r.value)))
           for r in messages.encode_messages(spark, _folder()).collect()]
    assert same_rows(got, want), diff(got, want)
    assert all(len(json.loads(r.value)) == 2 for r in messages.encode_messages(spark, _folder()).limit(50).collect())


def test_parse_wire_messages(spark):
    want = []
    for r in read_table(spark, _folder("odd"), "topic_records").where("topic = 'posts.wire'").collect():
        try:
            text = bytes(r.value).decode("utf-8") if r.value is not None else None
        except UnicodeDecodeError:
            continue
        obj = pyref.decode(text) if text is not None else None
        if obj is None:
            continue
        t = obj.get("text") if isinstance(obj.get("text"), str) else None
        c = obj.get("created_at")
        ts = None
        if isinstance(c, str) and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\+00:00", c):
            ts = pyref.parse_time(c)
        want.append((r.partition, r.offset, t, ts, r.timestamp.replace(tzinfo=None)))
    got = rows_of_spark(messages.parse_wire_messages(spark, _folder("odd")))
    assert same_rows(got, want), diff(got, want)


def _py_reply(kind, reply):
    lines = [re.sub(r"^\s+|\s+$", "", l[:-1] if l.endswith("\r") else l).replace("*", "") for l in reply.split("\n")]
    lines = [re.sub(r"^\s+|\s+$", "", l) for l in lines]

    def after(prefix):
        for l in lines:
            if l.lower().startswith(prefix):
                return l[len(prefix):].strip()
        return None
    summary = sentiment = None
    counts = (None, None, None)
    if kind == "digest":
        s = after("summary:")
        summary = s if s else None
        lab = after("overall sentiment:")
        if lab is not None:
            lab = lab.rstrip(".").lower()
            sentiment = {"positive": "Positive", "neutral": "Neutral", "negative": "Negative"}.get(lab)
    if kind == "counts":
        m = re.fullmatch(r"[ \t]*([+-]?\d+)[ \t]*,[ \t]*([+-]?\d+)[ \t]*,[ \t]*([+-]?\d+)[ \t]*", reply.strip())
        if m:
            counts = tuple(int(x) for x in m.groups())
    return summary, sentiment, *counts


def test_parse_model_replies(spark):
    rows = read_table(spark, _folder("sf0.1"), "model_replies").collect()
    want = [(r.reply_id, r.search_id, r.kind, *_py_reply(r.kind, r.reply)) for r in rows]
    got = rows_of_spark(topics.parse_model_replies(spark, _folder("sf0.1")))
    assert same_rows(got, want), diff(got, want)
    assert any(w[4] is None and w[2] == "digest" for w in want)


def test_model_digest_with_stub_model(spark):
    # Made-up replies for the test: one well-formed, one off-format.
    def stub(prompts):
        return ["**Summary:** Something happened.\r\nOverall Sentiment: positive." if i % 2 == 0
                else "I cannot help with that." for i, _ in enumerate(prompts)]
    out = topics.model_digest(spark, _folder(), model=stub).collect()
    assert len(out) == read_table(spark, _folder(), "searches").count()
    parsed = {(r.summary, r.sentiment) for r in out}
    assert parsed <= {("Something happened.", "Positive"), (None, None)}


def test_reply_parser_edge_cases(spark):
    # Made-up model replies covering the format rules.
    rows = [(1, "digest", "Summary: A.\nOverall Sentiment: Mixed"), (2, "digest", "summary:   \noverall sentiment: NEGATIVE.."),
            (3, "counts", " 1 , 2 ,3 \n"), (4, "counts", "1, 2"), (5, "counts", "one, 2, 3"), (6, "digest", "1, 2, 3")]
    df = spark.createDataFrame(rows, "id long, kind string, reply string")
    got = {r.id: tuple(r.p) for r in df.select("id", digest.parse_reply(df.kind, df.reply).alias("p")).collect()}
    assert got == {1: ("A.", None, None, None, None), 2: (None, "Negative", None, None, None),
                   3: (None, None, 1, 2, 3), 4: (None,) * 5, 5: (None,) * 5, 6: (None,) * 5}


def test_write_topic_round_trip(spark, scratch):
    from collections import Counter

    folder = os.path.join(scratch, "write-topic")
    back = messages.write_topic(spark, _folder(), record_folder=folder)
    assert back.columns == ["topic", "key", "value"]
    rows = back.collect()
    assert {r.topic for r in rows} == {"posts.wire"} and all(r.key is None for r in rows)
    sent = Counter(r.value for r in messages.encode_messages(spark, _folder()).collect())
    assert Counter(r.value for r in rows) == sent
