"""Quality rules on repetition inside a document, by suffix arrays over its words.

Sorting all suffixes of a word sequence brings repeated substrings next to each
other: the longest common prefix of neighbours is the longest repeat at that
place.  The union of all repeats of some length tells how much of a document is
copied from itself, and the longest repeat how long its copies are.  Suffixes
are sorted by doubling: ranks by 1, 2, 4, ... words, for a block of documents
at once, and only suffixes that still tie are sorted again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.bytetext import blocks, mix, span_hasher, window_hashes, word_spans

#: Shorter repeats (in words) are ordinary language.
SHORTEST_REPEAT = 16
#: A document fails if repeats cover more than this share of its words ...
MOST_COVERED = 0.2
#: ... or if one repeat is longer than this number of words.
LONGEST_REPEAT = 100

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def repeat_lengths(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """For each place, how many words from there on also occur elsewhere in its document.

    ``words`` are numbers, equal for equal words; ``document`` numbers each
    word's document and must not fall.
    """
    size = len(words)
    longest = np.zeros(size, np.int64)
    if not size:
        return longest
    order = np.lexsort((words, document))
    new = np.r_[True, (words[order][1:] != words[order][:-1]) | (document[order][1:] != document[order][:-1])]
    # A rank is the place of the first suffix of its tie, so ranks of settled suffixes never change.
    ranks = np.empty(size, np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(size), 0))
    levels, reach = [ranks.copy()], 1
    last = np.searchsorted(document, document, "right")  # the end of each word's document
    tied = order[~(new & np.r_[new[1:], True])]
    while len(tied):
        beyond = tied + reach
        follow = np.where(beyond < last[tied], ranks[np.minimum(beyond, size - 1)], -1 - tied)
        # Suffixes that end here differ from all others; their own place keeps them apart.
        by = np.lexsort((follow, ranks[tied]))
        tied, follow = tied[by], follow[by]
        group = ranks[tied]
        fresh = np.r_[True, group[1:] != group[:-1]]
        new = fresh | np.r_[True, follow[1:] != follow[:-1]]
        place = np.arange(len(tied))
        ranks[tied] = group + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(fresh, place, 0))
        levels.append(ranks.copy())
        reach *= 2
        tied = tied[~(new & np.r_[new[1:], True])]
    order = np.argsort(ranks)
    left, right = order[:-1], order[1:]
    common = np.zeros(size - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < last[left]) & (b < last[right])
        same = inside & (levels[level][np.minimum(a, size - 1)] == levels[level][np.minimum(b, size - 1)])
        common[same] += 1 << level
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def _covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places the spans cover."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measure(batches):
    for batch in batches:
        for ids, data, bounds in blocks(batch.column(0), batch.column(1)):
            starts, ends, first = word_spans(data, bounds)
            words = span_hasher(data)(starts, ends)
            counts = np.diff(first)
            document = np.repeat(np.arange(len(ids)), counts)
            # A word's hash is mixed with its document's number, so windows of two documents never meet.
            windows = window_hashes(mix(words + document.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), 3)
            whole = np.flatnonzero(document[2:] == document[:-2]) if len(words) > 2 else np.zeros(0, np.int64)
            _, which, times = np.unique(windows[whole], return_inverse=True, return_counts=True)
            twice = whole[times[which] > 1]
            repeated = _covered(twice, np.full(len(twice), 3), len(words))
            longest = repeat_lengths(np.unique(words, return_inverse=True)[1], document)
            long = np.flatnonzero(longest >= SHORTEST_REPEAT)
            covered = _covered(long, longest[long], len(words))
            top = np.zeros(len(ids), np.int64)
            np.maximum.at(top, document, longest)
            letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            characters = np.concatenate([[0], np.cumsum(letters[ends] - letters[starts])])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                np.array(ids, np.int64), counts.astype(np.int64), np.diff(characters[first]), _sums(_SYMBOL[data], bounds),
                np.array([_repeated_lines(data[i:j].tobytes()) for i, j in zip(bounds[:-1], bounds[1:], strict=True)], np.int64),
                _sums(repeated, first), _sums(covered, first), top)],
                ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat"])


def apply_repetition_rules(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its counts and whether the rules keep it.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` describe the
    text; ``base_failed`` marks texts of fewer than 50 words and those of which
    more than half lies in repeated runs of three words.  ``covered_words`` and
    ``longest_repeat`` come from the suffix array and decide about the rest:
    ``kept``.  A null text has no words.  Ids must be whole numbers.
    """
    texts = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    sound = (F.col("covered_words") <= MOST_COVERED * F.col("n_words")) & (F.col("longest_repeat") <= LONGEST_REPEAT)
    return (texts.mapInArrow(_measure, "id long, " + ", ".join(f"{c} long" for c in counts))
            .select(F.col("id").alias(id_column), *counts[:5], failed.alias("base_failed"), (~failed & sound).alias("kept"), *counts[5:]))
