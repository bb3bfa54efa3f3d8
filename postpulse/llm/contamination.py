"""Find documents that contain test items, exactly or with a few edits.

An item may differ from its copy in a share of its characters, the error
budget.  Cut into one piece more than the budget allows errors, at least one
piece of every copy is untouched.  One pass finds all pieces in a text at once,
and only where a piece occurs is the whole item compared, by the bit-parallel
edit distance of Myers.  Case and white space don't count.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.bytetext import blocks

#: Edits allowed, as a share of an item's characters.
ERROR_RATE = 0.05
#: The table of items is sent to every task, so its size is checked.
MOST_ITEM_BYTES = 64 << 20


def plain(text: str) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join(text.lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of nearly equal length, with their places."""
    cuts = [len(item) * k // (errors + 1) for k in range(errors + 2)]
    return [(i, item[i:j]) for i, j in zip(cuts, cuts[1:])]


class Pattern:
    """An item prepared for finding its closest match in a text."""

    def __init__(self, item: str):
        self.length = len(item)
        self._full, self._top = (1 << len(item)) - 1, 1 << (len(item) - 1)
        self._letters: dict[str, int] = {}
        for i, letter in enumerate(item):
            self._letters[letter] = self._letters.get(letter, 0) | 1 << i

    def distance(self, text: str) -> int:
        """Fewest edits that turn some part of ``text`` into the item."""
        up, down, edits = self._full, 0, self.length
        best = edits
        for letter in text:
            match = self._letters.get(letter, 0)
            diagonal = (((match & up) + up) ^ up) | match | down
            rise, fall = down | ~(diagonal | up), up & diagonal
            if rise & self._top:
                edits += 1
            elif fall & self._top:
                edits -= 1
            rise, fall = (rise << 1) & self._full, (fall << 1) & self._full
            up, down = (fall | ~(diagonal | rise)) & self._full, rise & diagonal
            best = min(best, edits)
        return best


def find_test_items(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_id_column: str = "item_id", item_text_column: str = "text", error_rate: float = ERROR_RATE) -> DataFrame:
    """``id_column, item_id, edits`` for every document and test item it contains.

    ``edits`` is the least edit distance between the item and any part of the
    document, at most ``error_rate`` of the item's length.  Null and empty items
    and documents match nothing; equal items are found under each of their ids.
    ``items`` must be small enough for every task (64 MiB of text).
    """
    size = items.agg(F.sum(F.octet_length(item_text_column))).first()[0] or 0
    if size > MOST_ITEM_BYTES:
        raise ValueError(f"the test items hold {size} bytes; split them into tables of at most {MOST_ITEM_BYTES}")
    rows = items.select(item_id_column, item_text_column).dropna().collect()
    by_text: dict[str, list] = {}
    for item_id, text in rows:
        if plain(text):
            by_text.setdefault(plain(text), []).append(item_id)
    shared = documents.sparkSession.sparkContext.broadcast(by_text)

    def search(batches):
        automaton, patterns = ahocorasick.Automaton(), []
        places: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(shared.value):
            budget = int(error_rate * len(item))
            patterns.append((Pattern(item), budget))
            for start, piece in pieces(item, budget):
                places.setdefault(piece, []).append((number, start))
        for piece, where in places.items():
            automaton.add_word(piece, (len(piece), where))
        names = list(shared.value.values())
        if places:
            automaton.make_automaton()
        for batch in batches:
            found_docs, found_items, found_edits = [], [], []
            for ids, data, bounds in blocks(batch.column(0), batch.column(1)):
                for doc, i, j in zip(ids, bounds[:-1], bounds[1:], strict=True):
                    text = plain(bytes(data[i:j]).decode()) if places else ""
                    best: dict[int, int] = {}
                    looked: dict[int, list[int]] = {}
                    for end, (length, where) in automaton.iter(text) if text else ():
                        for number, start in where:
                            pattern, budget = patterns[number]
                            # Where the item would begin; with its edits a copy reaches at most ``budget`` further on both sides.
                            begin = end + 1 - length - start
                            # A look covers every copy that begins up to ``budget`` before or twice that after its own place.
                            begins = looked.setdefault(number, [])
                            near = bisect_left(begins, begin - 2 * budget)
                            if best.get(number) == 0 or near < len(begins) and begins[near] <= begin + budget:
                                continue
                            edits = pattern.distance(text[max(0, begin - 2 * budget) : begin + pattern.length + 3 * budget])
                            insort(begins, begin)
                            if edits <= min(budget, best.get(number, budget)):
                                best[number] = edits
                    for number, edits in best.items():
                        for name in names[number]:
                            found_docs.append(doc)
                            found_items.append(name)
                            found_edits.append(edits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found_docs, pa.int64()), pa.array(found_items, item_type), pa.array(found_edits, pa.int32())],
                ["id", "item", "edits"])

    kind = items.schema[item_id_column].dataType
    item_type = {"string": pa.string(), "int": pa.int32()}.get(kind.simpleString(), pa.int64())
    texts = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return (texts.mapInArrow(search, f"id long, item {kind.simpleString()}, edits int")
            .select(F.col("id").alias(id_column), F.col("item").alias("item_id"), "edits"))
