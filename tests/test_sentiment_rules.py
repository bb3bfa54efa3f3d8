"""Lexicon scoring rules, with small and large lexicons."""

from __future__ import annotations

import pytest

from postpulse.operators import sentiment


@pytest.mark.parametrize("more_words", [0, 25_000])
def test_scores_and_labels(spark, more_words):
    # Made-up posts: repeated rows, case, punctuation, a null and an empty text.
    posts = spark.createDataFrame(
        [(1, "LOVE it"), (2, "love, love"), (2, "love, love"), (3, "unloved hate"), (4, None), (5, ""),
         (6, "Hate hate love")],
        "id int, text string")
    more = [(f"w\u00e9{i}", 5) for i in range(more_words)]
    lex = spark.createDataFrame([("love", 2), ("hate", -1), (None, 3), *more], "word string, weight int")
    got = sorted((r.id, r.score, r.sentiment) for r in sentiment.score_posts(posts, lex).collect())
    assert got == [(1, 2, "Positive"), (2, 4, "Positive"), (2, 4, "Positive"), (3, -1, "Negative"),
                   (4, 0, "Neutral"), (5, 0, "Neutral"), (6, 0, "Neutral")]


def test_folded_locations(spark):
    from postpulse.operators import engagement

    # Made-up locations: case, spacing and composed versus decomposed accents.
    rows = ["Harbor City, HC", " harbor city, hc ", "HARBOR  CITY, HC", "Harbor City,HC", "Harbor City",
            "Caf\u00e9 Town", "Cafe\u0301 town", "   ", "", None]
    df = spark.createDataFrame([(r,) for r in rows], "location string")
    got = {r.location_key: (r.post_count, r.variants) for r in engagement.folded_location_counts(df).collect()}
    assert got == {"harbor city, hc": (3, 3), "harbor city,hc": (1, 1), "harbor city": (1, 1),
                   "caf\u00e9 town": (2, 2)}
