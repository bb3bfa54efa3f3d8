"""Column expressions over post text: tokens, words, stop words, folding.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: exactly the characters Python's
# ``str.split()`` treats as whitespace.  The zero-width space U+200B is
# deliberately absent, so it stays inside a token.
WHITESPACE_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# A token is a maximal run of non-whitespace characters.
TOKEN_PATTERN = f"[^{WHITESPACE_CLASS}]+"
# A run of whitespace, used to collapse spacing when folding strings.
WHITESPACE_RUN_PATTERN = f"[{WHITESPACE_CLASS}]+"
# A word is a maximal run of Unicode letters, numbers or underscores; words
# drive search matching and lexicon sentiment, and are taken from
# lower-cased text.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# The stop words removed before counting keywords, compared with the
# lower-cased token.
STOP_WORDS = (
    "a", "and", "as", "at", "i", "in", "is", "of", "on", "the", "this", "to",
    "who", "who's",
)


def tokens(text: Column) -> Column:
    """Array of whitespace-separated tokens of ``text`` (case and punctuation kept).

    A null text gives null, an empty or blank one an empty array.
    """
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def words(text: Column) -> Column:
    """Array of the words of the fully lower-cased ``text``."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def is_stop_word(token: Column, stop_words=STOP_WORDS) -> Column:
    """True where the lower-cased token is one of ``stop_words``."""
    return F.lower(token).isin(list(stop_words))


def collapse_whitespace(s: Column) -> Column:
    """Trim ``s`` and collapse each whitespace run (as tokens see it) to one space."""
    return F.array_join(tokens(s), " ")


def fold_location(location: Column) -> Column:
    """Fold a free-text location: NFC, full lower-casing, trimmed single spaces."""
    return collapse_whitespace(F.lower(nfc(location)))


def nfc(s: Column) -> Column:
    """Unicode NFC normalization of ``s``.

    Spark has no built-in for it, so a vectorized pandas function does the
    work, Arrow-batched.  Callers apply it to distinct values after a
    map-side aggregation, so Python sees each string once per task.
    """
    from postpulse.functions.unicode import nfc_udf

    return nfc_udf(s)
