"""Remove byte strings that an earlier document already holds, keeping the first copy.

Every 50-byte string is judged: a byte goes if some 50-byte string that covers
it also starts in a document with a smaller id.  Two passes avoid comparing or
shuffling all strings:

1. A string's *anchor* is the 16-byte piece in it with the smallest hash, so
   equal strings have equal anchors at equal places.  Neighbouring strings
   share anchors, which leaves one row for about 18 bytes.  Only anchors that
   occur in several documents matter from there on.
2. For these, the strings around the anchor are brought together and put in
   suffix order.  The longest match of a string with an earlier document is at
   the nearest place before or after it, in that order, that belongs to a
   smaller document (its *longest previous factor*).  A string that matches in
   full is a later copy and goes; the first one stays.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.bytetext import blocks, mix, span_hasher

LENGTH = 50
PIECE = 16
#: Bits of an anchor that tell it from the others of its document.
SHORT = (1 << 31) - 1
_PLACE_BITS = 24


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """For runs of strings with the same anchor: its hash, the text's number, the first string's start, their count.

    The last array tells how far into the first string the anchor lies.  Hashes
    have 48 bits: two that agree by chance cost a needless comparison, no more.
    """
    size = len(data) - LENGTH + 1
    if size <= 0:
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 4
    places = np.arange(len(data) - PIECE + 1)
    hashes = span_hasher(data)(places, places + PIECE)
    # The place in the low bits makes the leftmost of equal pieces the smallest and tells where it is.
    bits = np.uint64(max(_PLACE_BITS, len(data).bit_length()))
    low = (hashes >> bits << bits) | places.astype(np.uint64)
    width, reach = LENGTH - PIECE + 1, 1
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[: size], low[width - reach : width - reach + size])
    at = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:size]
    whole = bounds[text + 1] - np.arange(size) >= LENGTH
    first = whole & np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])]
    starts = np.flatnonzero(first)
    counts = np.add.reduceat(whole.astype(np.int64), starts) if len(starts) else np.zeros(0, np.int64)
    # A string's place in relation to its anchor is part of what must agree.
    return hashes[at[starts]] >> np.uint64(16), text[starts], starts - bounds[text[starts]], counts, at[starts] - starts


def _anchor_rows(batches):
    """The distinct anchors of each document."""
    for batch in batches:
        for ids, data, bounds in blocks(batch.column(0), batch.column(1)):
            hashes, text, *_ = anchors(data, bounds)
            order = np.lexsort((hashes, text))
            hashes, text = hashes[order], text[order]
            new = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])] if len(order) else np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(ids, np.int64)[text[new]]), pa.array(hashes[new].view(np.int64))], ["id", "anchor"])


def _passages(batches):
    """The bytes that a shared anchor's strings span, cut out of the document."""
    for batch in batches:
        done = 0
        for ids, data, bounds in blocks(batch.column(0), batch.column(1)):
            shared = batch.column(2).slice(done, len(ids))
            done += len(ids)
            owner = np.repeat(np.arange(len(ids)), shared.value_lengths().to_numpy(zero_copy_only=False))
            own = lambda hashes, text: mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            anchor, text, start, strings, depth = anchors(data, bounds)
            wanted = np.isin(own(anchor & np.uint64(SHORT), text),
                             own(shared.flatten().to_numpy(zero_copy_only=False).astype(np.uint64), owner))
            text, start, strings, depth = text[wanted], start[wanted].astype(np.int32), strings[wanted], depth[wanted].astype(np.int8)
            first = bounds[text] + start
            lengths = strings.astype(np.int64) + LENGTH - 1
            offsets = np.zeros(len(first) + 1, np.int64)
            np.cumsum(lengths, out=offsets[1:])
            cut = data[np.repeat(first - offsets[:-1], lengths) + np.arange(offsets[-1])]
            passages = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(cut)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(ids, np.int64)[text]), pa.array(start), pa.array(depth), passages], ["id", "start", "depth", "passage"])


def _nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest one before it with a smaller value, or -1."""
    near = np.arange(len(values)) - 1
    unsure = np.arange(len(values))
    while len(unsure):
        unsure = unsure[near[unsure] >= 0]
        unsure = unsure[values[near[unsure]] >= values[unsure]]
        # Whatever lies between a place and the one it points to is no smaller, so it can be skipped.
        near[unsure] = near[near[unsure]]
    return near


def previous_factors(strings: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """How many first bytes each string shares, at most, with a string of an earlier document.

    ``strings`` has one row of bytes for each; a smaller number in ``documents``
    is an earlier document.
    """
    size, width = strings.shape
    longest = np.zeros(size, np.int64)
    # Of equal strings the later document comes first, which keeps the search for smaller ones short.
    later = np.argsort(-documents, kind="stable")
    order = later[np.argsort(np.ascontiguousarray(strings[later]).view(f"S{width}").ravel(), kind="stable")]
    text, owner = strings[order], documents[order]
    for near in (_nearest_smaller(owner), size - 1 - _nearest_smaller(owner[::-1])[::-1]):
        there = np.flatnonzero((near >= 0) & (near < size))
        differs = text[there] != text[near[there]]
        common = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
        longest[order[there]] = np.maximum(longest[order[there]], common)
    return longest


def _repeats(batches):
    """Spans to remove, from passages in order of anchor and document.

    An anchor's rows may go on over several batches: the first copy of each of
    its strings so far is carried along.
    """
    carried = (None, np.zeros((0, LENGTH), np.uint8), np.zeros(0, np.int64))
    for whole in batches:
        for k in range(0, whole.num_rows, 4_000):
            batch = whole.slice(k, 4_000)
            ids, start, depth = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in range(3))
            _, data, bounds = next(blocks(pa.array(np.arange(len(ids))), batch.column(3), 1 << 40))
            counts = np.diff(bounds) - LENGTH + 1
            # Equal passages hold equal strings: only the first, which is of the earliest document, is compared.
            kinds = batch.column(3).dictionary_encode().indices.to_numpy(zero_copy_only=False)
            _, first, kind = np.unique(kinds, return_index=True, return_inverse=True)
            row = np.repeat(first, counts[first])
            begins = np.r_[0, np.cumsum(counts[first])]
            at = np.arange(len(row)) - np.repeat(begins[:-1], counts[first]) + bounds[row]
            strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at]
            anchor = np.lib.stride_tricks.sliding_window_view(data, PIECE)[bounds[:-1] + depth]
            if carried[0] != anchor[0].tobytes():
                carried = (None, carried[1][:0], carried[2][:0])
            old = len(carried[1])
            copied = previous_factors(np.r_[carried[1], strings], np.r_[carried[2], ids[row]])[old:] == LENGTH
            new = ~copied & (anchor[row] == anchor[-1]).all(axis=1)
            same = carried[0] == anchor[-1].tobytes()
            carried = (anchor[-1].tobytes(), np.r_[carried[1] if same else carried[1][:0], strings[new]],
                       np.r_[carried[2] if same else carried[2][:0], ids[row[new]]])
            # All strings of a passage that an earlier document has go; another one shares its first copy's fate.
            row = np.repeat(np.arange(len(ids)), counts)
            place = np.arange(len(row)) - np.repeat(np.r_[0, np.cumsum(counts)[:-1]], counts)
            gone = np.flatnonzero((ids > ids[first[kind]])[row] | copied[begins[kind[row]] + place])
            if not len(gone):
                continue
            new = np.r_[True, (np.diff(gone) != 1) | (row[gone][1:] != row[gone][:-1])]
            ends = np.r_[new[1:], True]
            place = start[row[gone]] + place[gone]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row[gone[new]]]), pa.array(place[new].astype(np.int32)), pa.array((place[ends] + LENGTH).astype(np.int32))],
                ["id", "first", "last"])


def _cut(batches):
    """Each document without its spans, and what was cut."""
    for batch in batches:
        done = 0
        for ids, data, bounds in blocks(batch.column(0), batch.column(1)):
            spans = batch.column(2).slice(done, len(ids)).fill_null([]) if batch.num_rows else batch.column(2)
            done += len(ids)
            rows = []
            for i, j, own in zip(bounds[:-1], bounds[1:], spans, strict=True):
                edges = np.zeros(j - i + 1, np.int32)
                if len(own):
                    np.add.at(edges, own.values.field(0).to_numpy(), 1)
                    np.add.at(edges, own.values.field(1).to_numpy(), -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = data[i:j][~gone].tobytes()
                runs = int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]])) if j > i else 0
                rows.append((int(j - i), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3]), pa.array(columns[4], pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column, n_bytes, n_removed, n_spans, kept_sha256, kept``.

    ``kept`` is the text's UTF-8 bytes without the removed runs, of which there
    are ``n_spans``.  All strings are judged on the texts as they come.  Nothing
    is removed for repeats inside one document.  A null text counts as empty.
    Ids must be whole numbers and distinct; a document without one stays whole
    and is no other's earlier copy.
    """
    everything = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("content"))
    # All three joins with the texts read them in the same way, so Spark shuffles them once.
    # (A semi-join would be moved below the renaming of the columns and shuffle them again.)
    texts = everything.where("id is not null")
    # Of equal texts the first stands for all: whatever the others hold, it holds earlier.
    marks = texts.select("id", F.unhex(F.md5("content")).alias("digest"), F.octet_length("content").alias("last"))
    firsts = marks.groupBy("digest").agg(F.min("id").alias("id"))
    copies = (marks.join(firsts.withColumnRenamed("id", "earliest"), "digest")
              .where((F.col("id") > F.col("earliest")) & (F.col("last") >= LENGTH)).select("id", F.lit(0).alias("first"), "last"))
    same = Window.partitionBy("anchor")
    shared = (texts.join(firsts.select("id"), "id").select("id", "content")
              .mapInArrow(_anchor_rows, "id long, anchor long")
              .select("*", F.min("id").over(same).alias("low"), F.max("id").over(same).alias("high"))
              .where("low < high").groupBy("id").agg(F.collect_list(F.col("anchor").bitwiseAND(F.lit(SHORT)).cast("int")).alias("shared")))
    passages = (texts.join(shared, "id").select("id", "content", "shared")
                .mapInArrow(_passages, "id long, start int, depth byte, passage binary"))
    anchor = F.substring("passage", F.col("depth") + 1, PIECE)
    spans = (passages.repartition(anchor).sortWithinPartitions(anchor, "id")
             .mapInArrow(_repeats, "id long, first int, last int").unionByName(copies)
             .groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    return (texts.join(spans, "id", "left").select("id", "content", "spans")
            .unionByName(everything.where("id is null"), allowMissingColumns=True)
            .mapInArrow(_cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
            .withColumnRenamed("id", id_column))
