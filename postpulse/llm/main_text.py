"""Extract the main text of HTML pages with a recurrent block labeller.

A page is a sequence of text blocks.  A bidirectional LSTM reads for each block
the tags, classes and ids above it and the hashed words in it, and labels the
block as main text or not, knowing all blocks before and after.  It is small
enough for NumPy and is trained when needed, on page layouts that are put
together from the parts and names that web pages commonly use.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.bytetext import blocks
from postpulse.llm.page_blocks import Block, blocks_of

TAGS, WORDS, HIDDEN = 40, 12, 16
INPUTS = TAGS + WORDS + 3
#: Blocks read together: pages of similar length share a step.
STEP_BLOCKS = 20_000
RATE = 0.03

#: Names of the parts of a page, as tags or as words in classes and ids.
MAIN_NAMES = ["article", "main", "content", "post", "entry", "story", "body", "text", "single"]
OTHER_NAMES = {
    "nav": ["nav", "menu", "navbar", "breadcrumb", "links", "topbar"],
    "header": ["header", "masthead", "banner", "logo", "branding"],
    "footer": ["footer", "copyright", "legal", "bottom", "colophon"],
    "aside": ["sidebar", "aside", "widget", "related", "recommended", "trending", "tags"],
    "div": ["ad", "ads", "advert", "sponsored", "promo", "cookie", "notice", "consent", "popup", "newsletter", "subscribe", "alert", "share", "social"],
    "form": ["form", "search", "login", "signup", "contact"],
    "section": ["comments", "comment", "replies", "respond", "discussion", "reader"],
}


def _filler(rng: random.Random, words: int) -> str:
    """Nonsense text, so that the labeller learns from layout and length."""
    parts = ["an", "be", "cor", "de", "el", "fi", "gro", "ha", "in", "lo", "mi", "nu", "or", "pa", "re", "si", "ta", "un", "ver", "zo"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def example_page(rng: random.Random) -> tuple[list[Block], list[int]]:
    """A made-up page layout: its blocks, and which of them are main text."""
    found: list[tuple[Block, int]] = []
    outer = ["<div>", rng.choice(["page", "wrapper", "container", "site", "layout"])] if rng.random() < 0.4 else []

    def part(kind: str) -> None:
        name = rng.choice(OTHER_NAMES[kind])
        path = [*outer, f"<{kind}>"] if rng.random() < 0.5 else [*outer, rng.choice(["<div>", "<section>"]), name]
        path += [name] * (rng.random() < 0.3)
        listed = kind in ("nav", "aside", "footer") and rng.random() < 0.7
        for _ in range(rng.randint(1, 8 if listed else 3)):
            inner = ["<ul>", "<li>"] if listed else rng.choice([[], ["<p>"], ["<div>"], ["<h3>"]])
            words = rng.randint(1, 4) if listed else rng.choice([3, 8, 20, 50])
            found.append((Block((*path, *inner), _filler(rng, words), float(listed and rng.random() < 0.9)), 0))

    for kind in rng.sample(["nav", "header", "div", "form", "aside"], rng.randint(0, 4)):
        part(kind)
    style = rng.random()
    inside = ["<article>"] if style < 0.5 else ["<main>"] if style < 0.65 else ["<div>", rng.choice(MAIN_NAMES)]
    inside += ["<div>", rng.choice(MAIN_NAMES)] * (rng.random() < 0.3)
    if rng.random() < 0.8:
        found.append((Block((*outer, *inside, "<h1>"), _filler(rng, rng.randint(1, 12)), 0.0), 1))
    for _ in range(rng.choice([0, 1, 2, 5, 12, 30])):
        tag = rng.choice(["<p>"] * 8 + ["<h2>", "<blockquote>", "<pre>", ""])
        extra = ["<ul>", "<li>"] if rng.random() < 0.05 else [tag] * bool(tag)
        found.append((Block((*outer, *inside, *extra), _filler(rng, rng.choice([1, 2, 5, 15, 40, 120])), rng.choice([0.0] * 9 + [0.3])), 1))
        if rng.random() < 0.04:
            kept, outer[:] = list(outer), [*outer, *inside]
            part(rng.choice(["div", "aside", "form"]))
            outer[:] = kept
    for kind in rng.sample(["section", "aside", "div", "form", "nav"], rng.randint(0, 3)) + ["footer"] * (rng.random() < 0.9):
        part(kind)
    return [b for b, _ in found], [label for _, label in found]


def _hashed(name: str, size: int, salt: str) -> np.ndarray:
    """A fixed direction for each name."""
    return np.random.default_rng(crc32((salt + name).encode("utf-8", "replace"))).normal(0, 1, size).astype(np.float32)


class _Inputs:
    """Input vectors of blocks; directions of names seen before are kept."""

    def __init__(self) -> None:
        self._paths: dict[tuple, np.ndarray] = {}
        self._table = np.stack([_hashed(str(i), WORDS, "word") for i in range(256)])

    def of(self, page: list[Block]) -> np.ndarray:
        out = np.zeros((len(page), INPUTS), np.float32)
        for row, block in zip(out, page, strict=True):
            path = self._paths.get(block.path)
            if path is None:
                if len(self._paths) > 50_000:
                    self._paths.clear()
                path = self._paths[block.path] = sum((_hashed(n, TAGS, "tag") for n in set(block.path)), np.zeros(TAGS, np.float32)) / 2
            row[:TAGS] = path
            words = block.text.split()
            counts = np.bincount([crc32(w.encode("utf-8", "replace")) & 255 for w in words], minlength=256)
            row[TAGS:-3] = 0.3 * (counts @ self._table) / len(words)
            row[-3:] = np.log1p(len(words)) / 4, block.linked, 1.0
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _run(x: np.ndarray, w: np.ndarray, keep: bool = False):
    """One LSTM direction over ``x`` (steps, pages, inputs); ``w`` maps inputs and state to the four gates."""
    steps, pages, _ = x.shape
    into = x @ w[: x.shape[2]]
    state, cell = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
    out, trace = np.empty((steps, pages, HIDDEN), np.float32), []
    for t in range(steps):
        gates = into[t] + state @ w[x.shape[2] :]
        i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN :])
        before, cell = cell, f * cell + i * g
        squashed = np.tanh(cell)
        if keep:
            trace.append((state, before, i, f, o, g, squashed))
        state = out[t] = o * squashed
    return out, trace


def _learn(x: np.ndarray, w: np.ndarray, trace: list, push: np.ndarray) -> np.ndarray:
    """Gradient of ``w`` for the gradient ``push`` of the outputs."""
    grad = np.zeros_like(w)
    d_state = np.zeros(push.shape[1:], np.float32)
    d_cell = np.zeros_like(d_state)
    for t in range(len(x) - 1, -1, -1):
        state, before, i, f, o, g, squashed = trace[t]
        d_state = d_state + push[t]
        d_cell = d_cell + d_state * o * (1 - squashed**2)
        gates = np.concatenate([d_cell * g * i * (1 - i), d_cell * before * f * (1 - f),
                                d_state * squashed * o * (1 - o), d_cell * i * (1 - g**2)], axis=1)
        grad += np.concatenate([x[t], state], axis=1).T @ gates
        d_state, d_cell = gates @ w[x.shape[2] :].T, d_cell * f
    return grad


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, forwards and backwards, each from its own first step."""
    steps = max(map(len, pages))
    ahead, back = (np.zeros((steps, len(pages), INPUTS), np.float32) for _ in range(2))
    for k, page in enumerate(pages):
        ahead[: len(page), k], back[: len(page), k] = page, page[::-1]
    return ahead, back


def train_labeller(pages: int = 1_500, epochs: int = 6, seed: int = 4) -> list[np.ndarray]:
    """Weights of both directions and the output layer, fitted to example pages by Adam."""
    rng, inputs = random.Random(seed), _Inputs()
    examples = [(inputs.of(page), np.array(labels, np.float32)) for page, labels in (example_page(rng) for _ in range(pages)) if page]
    start = np.random.default_rng(seed)
    weights = [start.normal(0, 0.15, (INPUTS + HIDDEN, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
    weights.append(start.normal(0, 0.3, 2 * HIDDEN + 1).astype(np.float32))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    examples.sort(key=lambda e: len(e[0]))
    batches = [examples[k : k + 24] for k in range(0, len(examples), 24)]
    step = 0
    for _ in range(epochs):
        rng.shuffle(batches)
        for batch in batches:
            ahead, back = _padded([x for x, _ in batch])
            (out_a, trace_a), (out_b, trace_b) = _run(ahead, weights[0], True), _run(back, weights[1], True)
            push_a, push_b, layer = np.zeros_like(out_a), np.zeros_like(out_b), np.zeros_like(weights[2])
            total = sum(len(y) for _, y in batch)
            for k, (x, y) in enumerate(batch):
                both = np.concatenate([out_a[: len(x), k], out_b[: len(x), k][::-1], np.ones((len(x), 1), np.float32)], axis=1)
                error = (_sigmoid(both @ weights[2]) - y) / total
                layer += error @ both
                spread = np.outer(error, weights[2][:-1])
                push_a[: len(x), k], push_b[: len(x), k] = spread[:, :HIDDEN], spread[::-1, HIDDEN:]
            grads = [_learn(ahead, weights[0], trace_a, push_a), _learn(back, weights[1], trace_b, push_b), layer]
            step += 1
            rate = RATE * (1 - step / (epochs * len(batches) + 1))
            for w, g, (m, v) in zip(weights, grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return weights


def label_blocks(pages: list[np.ndarray], weights: list[np.ndarray]) -> list[np.ndarray]:
    """For each page, which blocks are main text."""
    labels: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = [k for k in sorted(range(len(pages)), key=lambda k: len(pages[k])) if len(pages[k])]
    while order:
        count = max(1, min(len(order), STEP_BLOCKS // len(pages[order[-1]])))
        group, order = order[-count:], order[:-count]
        ahead, back = _padded([pages[k] for k in group])
        out_a, out_b = _run(ahead, weights[0])[0], _run(back, weights[1])[0]
        for place, k in enumerate(group):
            size = len(pages[k])
            labels[k] = (out_a[:size, place] @ weights[2][:HIDDEN] + out_b[:size, place][::-1] @ weights[2][HIDDEN:-1] + weights[2][-1]) > 0
    return labels


def _extract(batches, weights: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    inputs = _Inputs()
    for batch in batches:
        done = 0
        for ids, data, bounds in blocks(batch.column(0), batch.column(2)):
            pages = [blocks_of(bytes(data[i:j]).decode()) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
            main = label_blocks([inputs.of(p) for p in pages], weights)
            texts = ["\n\n".join(b.text for b, yes in zip(p, m, strict=True) if yes) for p, m in zip(pages, main, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), batch.column(1).slice(done, len(ids)), pa.array(texts, pa.string())], ["id", "url", "text"])
            done += len(ids)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``id_column, url, text, n_chars`` for every page.

    ``text`` joins the blocks of main text in page order by an empty line; it is
    empty for null or empty pages and those without main text.
    """
    weights = train_labeller()
    found = pages.select(F.col(id_column).cast("long"), F.col(url_column).cast("string"), F.col(html_column).cast("string")).mapInArrow(
        partial(_extract, weights=weights), "id long, url string, text string")
    return found.select(F.col("id").alias(id_column), "url", "text", F.length("text").cast("long").alias("n_chars"))
