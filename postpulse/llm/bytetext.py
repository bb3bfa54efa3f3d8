"""Vectorised access to UTF-8 text inside Arrow batches.

Tasks receive texts as Arrow string columns, whose bytes already lie end to
end in one buffer.  These helpers cut a batch into blocks of bounded size and
find and hash the words of a whole block at once with NumPy, so the cost per
byte stays far below that of a Python loop over words.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, as in ``[^\\x20\\x09-\\x0D]+``.  None of these bytes
occurs inside a longer UTF-8 sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def blocks(ids: pa.Array, texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Cut a column of texts into (ids, bytes, bounds) of about ``limit`` bytes, whole texts only.

    Text ``i`` of a block is ``bytes[bounds[i]:bounds[i + 1]]``.  A null text is
    an empty one.
    """
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield (
            ids.slice(first, last - first).to_pylist(),
            data[offsets[first] : offsets[last]],
            offsets[first : last + 1] - offsets[first],
        )
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (with a final bound)."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(IS_SPACE[data], out=inside[:-1])
    starts_here = inside[:-1].copy()
    starts_here[1:] &= ~inside[:-2]
    ends_here = inside[:-1] & ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    starts_here[edges] = inside[edges]
    ends_here[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(starts_here)
    return starts, np.flatnonzero(ends_here) + 1, np.searchsorted(starts, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends to 64-bit hashes of those byte spans.

    Equal bytes have equal hashes wherever they stand.  A running polynomial
    hash of ``data`` gives each span's hash by one subtraction.
    """
    steps = np.full(len(data) + 1, _BASE, np.uint64)
    steps[0] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * np.multiply.accumulate(steps)[:-1], out=sums[1:])
    steps[1:] = _INVERSE
    shifts = np.multiply.accumulate(steps)

    def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * shifts[starts] + (ends - starts).astype(np.uint64))

    return hashes


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring word hashes, by the index of its first word."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)
