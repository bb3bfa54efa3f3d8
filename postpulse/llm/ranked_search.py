"""Rank all documents for a set of queries, exactly, with two trees.

Queries and documents are vectors with one coordinate for each term.  Both are
grouped into trees whose nodes hold, for each coordinate, the largest value of
any member.  The product of a query node and a document node therefore bounds
the score of every pair below them.  Where even the bound is below the weakest
result that each of the node's queries has found so far, the whole batch of
pairs is skipped, and no document that belongs into a result can be among them.

Documents are read once to find the queries' terms in them, which gives a small
table and the statistics of the whole corpus; the search itself reads that table
twice.  First each task compares each query with its most promising leaf only.
The scores found there tell what a document must reach at least to be among the
best of the whole corpus, and with these limits all documents are searched.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.stored import written
from postpulse.operators.ordering import top_k_per_group

#: Letters and digits of ASCII and every byte of other characters; all else parts terms.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
RESULTS = 10
#: The queries' terms are sent to every task, so texts are read once for each part of this size.
QUERY_BYTES = 4 << 20
#: A tree has a vector for each query, so each holds queries of about this size.
TREE_BYTES = 128 << 10
#: Queries of a query node, documents of a leaf, and leaves of a document node.
QUERIES, DOCUMENTS, LEAVES = 8, 4, 8
#: Document vectors that a task holds at a time, in entries.
TREE_ENTRIES = 1 << 23
#: Sums below this are exact in floating point.
EXACT = 1 << 53
#: Long texts are cut at spaces into parts of about this many bytes.
PART_BYTES = 1 << 20


def count_terms(text: bytes) -> Counter[bytes]:
    """Terms of a UTF-8 text, with A-Z as lower case (``bytes.lower`` changes no other letter)."""
    text, counts, start = text.lower(), Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + PART_BYTES) % (len(text) + 1)
        counts.update(TERM.findall(text, start, end))
        start = end
    return counts


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _found_terms(shared):
    """Per document: its id, its number of terms, and numbers and counts of the terms in the shared vocabulary."""
    def find(batches):
        for batch in batches:
            ids, texts = batch.columns
            lengths, numbers, counts = [], [], []
            for text in texts.cast(pa.large_binary()):
                found = count_terms(text.as_py() or b"")
                known = [(shared.value[term], n) for term, n in found.items() if term in shared.value]
                lengths.append(found.total())
                numbers.append([term for term, _ in known])
                counts.append([n for _, n in known])
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(lengths, pa.int64()), pa.array(numbers, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["id", "length", "terms", "counts"])
    return find


def _maxima(vectors: np.ndarray, size: int) -> np.ndarray:
    """Coordinate maxima of each ``size`` neighbouring rows."""
    return np.maximum.reduceat(vectors, np.arange(0, len(vectors), size))


def _below(nodes: np.ndarray, size: int, count: int) -> np.ndarray:
    """The members of ``nodes``, each of ``size`` neighbours, out of ``count``."""
    members = (nodes[:, None] * size + np.arange(size)).ravel()
    return members[members < count]


class Search:
    """The best documents of each query so far; ``look_at`` adds more documents.

    ``queries`` map terms to counts, and ``least`` is the score that a result of
    each query must have at least.
    """

    def __init__(self, queries: list[dict[int, int]], weights: np.ndarray, results: int, least: np.ndarray):
        # Queries whose heaviest terms are alike are neighbours.
        heaviest = [max(q, key=lambda t: (weights[t], t), default=-1) for q in queries]
        self.order = np.argsort(heaviest, kind="stable")
        self.results, self.least = results, least[self.order]
        self.queries = np.zeros((len(queries), len(weights)))
        for row, i in enumerate(self.order):
            for term, count in queries[i].items():
                self.queries[row, term] = count * weights[term]
        self.nodes = _maxima(self.queries, QUERIES)
        self.scores = np.zeros((len(queries), results), np.int64)
        self.ids = np.full((len(queries), results), np.iinfo(np.int64).max)

    def look_at(self, ids: np.ndarray, documents: np.ndarray, thorough: bool) -> None:
        """Compare documents (one row of term contributions for each id) with all queries.

        Unless ``thorough``, each query is compared with one leaf only, the one that may hold its best document.
        """
        # Neighbours have about as many terms, so that a leaf's maxima are not those of one long document.
        order = np.argsort(np.count_nonzero(documents, axis=1), kind="stable")
        ids, documents = ids[order], documents[order]
        leaves = _maxima(documents, DOCUMENTS)
        bounds = self.nodes @ _maxima(leaves, LEAVES).T
        for node, maxima in enumerate(self.nodes):
            rows, used = slice(node * QUERIES, (node + 1) * QUERIES), np.flatnonzero(maxima)
            near = _below(np.flatnonzero(self._hopeful(bounds[node], self._limits(rows).min())), LEAVES, len(leaves))
            if not len(near):
                continue
            queries = self.queries[rows, used]
            leaf_bounds = queries @ leaves[np.ix_(near, used)].T
            for i, limit in enumerate(self._limits(rows)):
                chosen = self._hopeful(leaf_bounds[i], limit) if thorough else [leaf_bounds[i].argmax()]
                inside = _below(near[chosen], DOCUMENTS, len(ids))
                if len(inside):
                    self._add(node * QUERIES + i, ids[inside], queries[i], documents[np.ix_(inside, used)])

    def _limits(self, rows: slice) -> np.ndarray:
        return np.maximum(self.least[rows], self.scores[rows, -1])

    @staticmethod
    def _hopeful(bounds: np.ndarray, limit: int) -> np.ndarray:
        # An equal score still counts, as the smaller id wins.  Very large sums are rounded.
        return bounds * (1 + 1e-9) >= limit

    def _add(self, row: int, ids: np.ndarray, query: np.ndarray, documents: np.ndarray) -> None:
        scores = documents @ query
        if scores.max() >= EXACT:
            scores = documents.astype(np.int64) @ query.astype(np.int64)
        scores, ids = np.append(self.scores[row], scores.astype(np.int64)), np.append(self.ids[row], ids)
        best = np.lexsort((ids, -scores))[: self.results]
        self.scores[row], self.ids[row] = scores[best], ids[best]


def _search(shared, thorough: bool):
    """Per task: ``query, id, score`` of the best documents of each query, or of those seen at a glance."""
    def run(batches):
        first, queries, columns, weights, total_documents, total_terms, results, least = shared.value
        search = Search(queries, weights, results, least)
        step = max(DOCUMENTS, TREE_ENTRIES // max(1, len(weights)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                ids, lengths = (part.column(i).to_numpy() for i in (0, 1))
                # Python's whole numbers have no limit; these products do not fit into 64 bits in a large corpus.
                norms = np.array([25 + 75 * int(n) * total_documents // total_terms for n in lengths])
                row = np.repeat(np.arange(len(ids)), pc.list_value_length(part.column(2)).to_numpy())
                column, count = columns[part.column(2).flatten().to_numpy()], part.column(3).flatten().to_numpy()
                row, column, count = (a[column >= 0] for a in (row, column, count))
                vectors = np.zeros((len(ids), len(weights)))
                vectors[row, column] = 1_000_000_000 * count // (1000 * count + 8 * norms[row])
                search.look_at(ids, vectors, thorough)
        query, place = np.nonzero(search.scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array(first + search.order[query]), pa.array(search.ids[query, place]), pa.array(search.scores[query, place])],
            ["query", "id", "score"])
    return run


def _ranked(found: DataFrame, results: int) -> DataFrame:
    return top_k_per_group(found, results, ["query"], [F.col("score").desc(), F.col("id")])


def _best_documents(texts: DataFrame, queries: list[str | None], results: int) -> DataFrame:
    """``query, id, score`` of the best documents of each query, named by its place in the list."""
    context = texts.sparkSession.sparkContext
    counted = [count_terms((text or "").encode()) for text in queries]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
    found = written(texts.mapInArrow(_found_terms(context.broadcast(vocabulary)), "id long, length long, terms array<int>, counts array<long>")
                    .where("length > 0"))
    documents, all_terms = found.agg(F.count(F.lit(1)), F.sum("length")).first()
    weights = np.full(len(vocabulary), term_weight(documents, 0))
    for term, holding in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(documents, holding)
    holders, best, first = found.where("id is not null and size(terms) > 0"), None, 0
    while first < len(queries):
        last, size = first, 0
        while last < len(queries) and (last == first or size + len(queries[last] or "") <= TREE_BYTES):
            size, last = size + len(queries[last] or ""), last + 1
        used = sorted(vocabulary[t] for t in set().union(*counted[first:last]))
        columns = np.full(len(vocabulary), -1)
        columns[used] = np.arange(len(used))
        vectors = [{int(columns[vocabulary[t]]): n for t, n in c.items()} for c in counted[first:last]]
        about = (first, vectors, columns, weights[used], documents, all_terms, results)
        found_by = lambda least, thorough: holders.mapInArrow(
            _search(context.broadcast((*about, least)), thorough), "query long, id long, score long")
        # No score of 0 is a result.
        least = np.ones(last - first, np.int64)
        for query, score in _ranked(found_by(least, False), results).where(F.col("rank") == results).select("query", "score").collect():
            least[query - first] = score
        part = found_by(least, True)
        best, first = part if best is None else best.unionByName(part), last
    return best


def rank_documents(documents: DataFrame, queries: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   query_id_column: str = "item_id", query_text_column: str = "text", results: int = RESULTS) -> DataFrame:
    """``query_id_column, rank, id_column, score``: the ``results`` best documents of each query.

    Terms are runs of ASCII letters and digits and of all other characters, with
    A-Z as lower case.  A rare term weighs more, repeats in a document add less
    and less, and long documents count less; a term that the query repeats counts
    each time.  Only documents with a score above 0 are results, and of equal
    scores the smaller id comes first.  Null and empty texts have no terms.
    Every query row is a query of its own, also where ids are missing or repeated.
    Documents without an id are no results, but count for the statistics.  Ids
    must be whole numbers; extra columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    size = queries.agg(F.sum(F.octet_length(query_text_column))).first()[0] or 0
    parts = -(-size // QUERY_BYTES) or 1
    part = F.pmod(F.xxhash64(query_id_column, query_text_column), F.lit(parts))
    kind = dict(queries.dtypes)[query_id_column]
    found = spark.createDataFrame([], f"`{query_id_column}` {kind}, rank int, `{id_column}` long, score long")
    for number in range(parts):
        rows = queries.where(part == number).select(query_id_column, query_text_column).collect()
        if rows:
            best = _best_documents(texts, [r[1] for r in rows], results)
            names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], f"query long, name {kind}")
            found = found.unionByName(_ranked(best, results).join(names, "query").select(
                F.col("name").alias(query_id_column), "rank", F.col("id").alias(id_column), "score"))
    return found
