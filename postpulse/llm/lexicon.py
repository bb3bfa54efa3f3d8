"""A minimal acyclic transducer from frequent words to their token ids.

The words share prefixes and suffixes in one automaton.  Each arc carries a
number, and the numbers along a word's path add up to the word's place in the
table of outputs.  The automaton is a set of flat arrays in one file, which
every Python worker of a machine maps into memory and shares.
"""

from __future__ import annotations

import numpy as np

_HEADER = 6


def compile_lexicon(outputs: dict[bytes, list[int]]) -> bytes:
    """The automaton of all words as the bytes of one file (words must not be empty)."""
    words = sorted(outputs)
    register: dict[tuple, int] = {}
    frozen: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def freeze(state: list) -> int:
        shape = (state[0], tuple(state[1]))
        if shape not in register:
            register[shape] = len(frozen)
            frozen.append(shape)
        return register[shape]

    # States on the path of the last word are open; a state is closed, and shared
    # with any equal one, when a word leaves its path.
    path: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            state = freeze(path.pop())
            path[-1][1].append((last[len(path) - 1], state))

    for word in words:
        common = 0
        while common < min(len(last), len(word)) and last[common] == word[common]:
            common += 1
        close(common)
        path.extend([False, []] for _ in word[common:])
        path[-1][0] = True
        last = word
    close(0)
    root = freeze(path[0])

    below = np.zeros(len(frozen), np.int64)  # words that end in or below a state; targets come before sources
    first, labels, targets, skips = np.zeros(len(frozen) + 1, np.int32), bytearray(), [], []
    for state, (final, arcs) in enumerate(frozen):
        passed = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            skips.append(passed)
            passed += int(below[target])
        below[state] = passed
        first[state + 1] = len(labels)
    offsets = np.zeros(len(words) + 1, np.int32)
    np.cumsum([len(outputs[w]) for w in words], out=offsets[1:])
    parts = [first, np.array(targets, np.int32), np.array(skips, np.int32), offsets,
             np.array([i for w in words for i in outputs[w]], np.int32),
             np.array([final for final, _ in frozen], np.uint8), np.frombuffer(bytes(labels), np.uint8)]
    header = np.array([root, len(frozen), len(labels), len(words), len(parts[4]), 0], np.int32)
    return header.tobytes() + b"".join(p.tobytes() for p in parts)


class Lexicon:
    """A compiled lexicon, read through a memory map."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        self._root, states, arcs, words, ids, _ = (int(x) for x in data[: 4 * _HEADER].view(np.int32))
        place = 4 * _HEADER

        def take(count: int, kind) -> np.ndarray:
            nonlocal place
            start, place = place, place + count * np.dtype(kind).itemsize
            return data[start:place].view(kind)

        first = take(states + 1, np.int32)
        self._targets = take(arcs, np.int32)
        self._skips = take(arcs, np.int32)
        #: The ids of all words, and where those of each word start (with a final bound).
        self.offsets = take(words + 1, np.int32).astype(np.int64)
        self.ids = take(ids, np.int32)
        self._final = take(states, np.uint8)
        # Arcs lie in order of state and label, so one search finds an arc.
        self._arcs = np.repeat(np.arange(states) << 8, np.diff(first)) | take(arcs, np.uint8)

    def places(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each word's place in ``offsets``, or -1 where the lexicon lacks it; all words take their steps together.

        ``data`` holds the bytes of all words, end to end.
        """
        starts = np.cumsum(lengths) - lengths
        states, places = np.full(len(lengths), self._root, np.int64), np.zeros(len(lengths), np.int64)
        on = np.flatnonzero(lengths > 0)
        found = np.zeros(len(lengths), bool)
        step = 0
        while len(on):
            keys = (states[on] << 8) | data[starts[on] + step]
            arcs = np.minimum(np.searchsorted(self._arcs, keys), len(self._arcs) - 1)
            there = self._arcs[arcs] == keys
            on, arcs = on[there], arcs[there]
            places[on] += self._skips[arcs]
            states[on] = self._targets[arcs]
            step += 1
            ended = lengths[on] == step
            found[on[ended]] = self._final[states[on[ended]]] > 0
            on = on[~ended]
        return np.where(found, places, -1)

    def find(self, words: list[bytes]) -> list[list[int] | None]:
        """Each word's ids, or None where the lexicon lacks it."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        places = self.places(np.frombuffer(b"".join(words), np.uint8), lengths)
        return [None if k < 0 else self.ids[self.offsets[k] : self.offsets[k + 1]].tolist() for k in places.tolist()]
