"""A hand-made landing file exercising the parsing, counting and tie rules.

The lines are made up for the test; the last two are a truncated line and a
JSON value that is not an object.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import rows_of_spark, same_rows
from postpulse.operators import engagement, keywords, posts
from postpulse.plans import files

LINES = [
    '{"id_str":"1","text":"Goal goal","user":{"screen_name":"u1","location":"Oslo"},"favorite_count":5,"retweet_count":1}',
    '{"id_str":"2","text":"Goal goal","user":{"screen_name":"u2","location":"Oslo"},"favorite_count":5,"retweet_count":9}',
    '{"id_str":"3","text":" THE\\u00a0Goal\\tthe, ","user":{"screen_name":"u3","location":"oslo"},"favorite_count":"12"}',
    '{"id_str":"4","text":"","user":{"screen_name":"u4","location":"Oslo"},"favorite_count":99}',
    '{"id_str":"5","text":"Who\'s Goal","user":{"screen_name":"u5","location":""},"favorite_count":"many"}',
    '{"id_str":"6","text":"save","user":{"screen_name":"u6","location":null},"favorite_count":2.7,"retweet_count":8}',
    '{"id_str":"7","text":"save","user":{"screen_name":"u7","location":"Lima"},"favorite_count":3,"retweet_count":2}',
    '{"id_str":"8","text":"cut off',
    '{"id_str":"9","text":"alone","favorite_count":null}',
    '[1]',
]
LINE3 = " THE Goal\tthe, "


def _lines(spark):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(LINES)], "path string, line_no long, value string")


def test_operators(spark):
    parsed = posts.parse_posts(_lines(spark))
    assert sorted(r.post_id for r in parsed.collect()) == ["1", "2", "3", "4", "5", "6", "7", "9"]
    kw = keywords.keyword_counts(keywords.keywords_of(posts.post_texts(parsed)))
    assert same_rows(rows_of_spark(kw), [("Goal", 4), ("goal", 2), ("save", 2), ("alone", 1), ("the,", 1)])
    loc = engagement.location_counts(posts.post_locations(parsed))
    assert same_rows(rows_of_spark(loc), [("Oslo", 3), ("Lima", 1), ("oslo", 1)])
    eng = posts.post_engagement(parsed)
    assert sorted(r.line_no for r in eng.collect()) == [1, 2, 3, 6, 7, 9]
    best = engagement.best_per_text(eng, [F.col("path"), F.col("line_no")])
    assert same_rows(rows_of_spark(best), [(LINE3, 12, "u3", 0), ("Goal goal", 5, "u1", 1), ("save", 3, "u7", 2),
                                            ("alone", 0, None, 0)])


def test_file_rankings(spark, scratch):
    root = os.path.join(scratch, "edge-lines")
    os.makedirs(root, exist_ok=True)
    with open(os.path.join(root, "part-0.jsonl"), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(v + "\n" for v in LINES))
    final = rows_of_spark(files.rank_events_from_files(spark, root))
    log = rows_of_spark(files.rank_events_changelog(spark, root))
    assert same_rows(
        [r for r in final if r[0] == "posts"],
        [("posts", 1, LINE3, 12, "u3", 0), ("posts", 2, "Goal goal", 5, "u1", 1), ("posts", 3, "save", 3, "u7", 2),
         ("posts", 4, "alone", 0, None, 0)])
    assert same_rows([r for r in log if r[0] == "keywords"],
                     [("keywords", 1, "Goal", 4, None, None), ("keywords", 2, "Goal", 3, None, None),
                      ("keywords", 3, "Goal", 2, None, None), ("keywords", 4, "goal", 2, None, None),
                      ("keywords", 5, "save", 2, None, None), ("keywords", 6, "Goal", 1, None, None)])
    assert same_rows([(r[3], r[4]) for r in log if r[0] == "posts"],
                     [(12, "u3"), (5, "u1"), (5, "u1"), (3, "u7"), (2, "u6"), (0, None)])
