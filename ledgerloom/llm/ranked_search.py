"""The best documents for each of a set of queries, by an exact sum of term scores.

A document is a sparse vector of term impacts, a query one of term weights, and
the score is their inner product. Each task arranges its documents in ball
trees: every node knows the centre of its documents and the greatest distance
from it. The product with the centre, and the length of the query times that
distance, bound the score of every document below, so nodes are opened in order
of their bounds until no bound reaches the worst of the best documents found.
Bounds are floating-point numbers, rounded up; scores are whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

LEAF = 32
#: Queries are searched in groups of about so many characters, which bounds what each task holds of them.
GROUP_CHARS = 5_000_000
#: What is added to computed bounds, as a share of the greatest number in the sum.
SLACK = 1e-9

#: Terms are runs of ASCII letters and digits and of all other characters; only A-Z are put in lower case.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order."""
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass
class Rows:
    """Sparse vectors: row ``i`` has ``terms[starts[i]:starts[i + 1]]`` with these values."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(starts[-1]) - np.repeat(starts[:-1] - self.starts[rows], sizes)
        return Rows(starts, self.terms[at], self.values[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of every row with a dense vector, in the type of both."""
        first, last = self.starts[0], self.starts[-1]
        products = self.values[first:last] * dense[self.terms[first:last]]
        sums = np.concatenate([np.zeros(1, dtype=products.dtype), np.cumsum(products)])
        return sums[self.starts[1:] - first] - sums[self.starts[:-1] - first]


class BallTree:
    """Documents halved again and again, with centre and radius of every part."""

    def __init__(self, impacts: Rows, size: int):
        self.size, self.order = size, []
        self.leaves: dict[int, tuple[int, int]] = {}
        self.children: dict[int, tuple[int, int]] = {}
        self.radius: list[float] = []
        centres: list[tuple[np.ndarray, np.ndarray]] = []
        if len(impacts.starts) > 1:
            self._grow(impacts, np.arange(len(impacts.starts) - 1), centres)
        self.radius = np.array(self.radius)
        # The documents of a leaf stand side by side.
        self.order = np.array(self.order, dtype=np.int64)
        self.impacts = impacts.take(self.order)
        term = np.concatenate([np.zeros(0, dtype=np.int64), *(terms for terms, _ in centres)])
        order = np.argsort(term, kind="stable")
        self.node = np.repeat(np.arange(len(centres)), [len(terms) for terms, _ in centres])[order]
        self.value = np.concatenate([np.zeros(0), *(values for _, values in centres)])[order]
        self.starts = np.searchsorted(term[order], np.arange(size + 1))

    def _grow(self, impacts: Rows, docs: np.ndarray, centres: list) -> int:
        here, rows = len(self.radius), impacts.take(docs)
        centre = np.bincount(rows.terms, rows.values, minlength=self.size) / len(docs)
        lengths = Rows(rows.starts, rows.terms, rows.values.astype(float) ** 2).dot(np.ones(self.size))
        apart = lengths - 2 * rows.dot(centre) + centre @ centre
        # Rounding errors grow with the sum over all rows, from which each row's part is taken.
        self.radius.append(math.sqrt(max(apart.max(), 0) + SLACK * lengths.sum()))
        known = np.flatnonzero(centre)
        centres.append((known, centre[known]))
        if len(docs) <= LEAF:
            self.leaves[here] = (len(self.order), len(self.order) + len(docs))
            self.order += docs.tolist()
            return here
        one = self._dense(rows, int(apart.argmax()))
        other = self._dense(rows, int((lengths - 2 * rows.dot(one)).argmax()))
        order = np.argsort(rows.dot(one - other), kind="stable")
        half = len(docs) // 2
        self.children[here] = tuple(self._grow(impacts, docs[part], centres) for part in (order[:half], order[half:]))
        return here

    def _dense(self, rows: Rows, i: int) -> np.ndarray:
        own = slice(rows.starts[i], rows.starts[i + 1])
        return np.bincount(rows.terms[own], rows.values[own], minlength=self.size)

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For every node, a number that no score below it exceeds.

        Terms that no document of a node has add nothing to scores there, so
        they do not count towards the length of the query.
        """
        at = np.concatenate([np.arange(self.starts[t], self.starts[t + 1]) for t in terms])
        weights = np.repeat(weights.astype(float), self.starts[terms + 1] - self.starts[terms])
        centre = np.bincount(self.node[at], self.value[at] * weights, minlength=len(self.radius))
        length = np.sqrt(np.bincount(self.node[at], weights**2, minlength=len(self.radius)))
        return (centre + length * self.radius) * (1 + SLACK) + 1

    def search(self, terms: np.ndarray, query: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Keep the k best documents in ``best``, a heap of (score, -id).

        ``query`` is the dense vector of weights, which only ``terms`` have.
        """
        if not len(self.order) or not len(terms):
            return
        bounds = (-self.bounds(terms, query[terms])).tolist()
        waiting = [(bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if len(best) == k and -bound < best[0][0]:
                return
            if node in self.children:
                for child in self.children[node]:
                    heapq.heappush(waiting, (bounds[child], child))
                continue
            start, stop = self.leaves[node]
            scores = Rows(self.impacts.starts[start : stop + 1], self.impacts.terms, self.impacts.values).dot(query)
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)).tolist():
                found = (int(scores[i]), -int(ids[self.order[start + i]]))
                if len(best) < k:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)


def _vectors(docs: DataFrame, place: dict[bytes, int]) -> DataFrame:
    """Documents with any term: number of terms, and the known ones with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                terms = terms_of(text.as_py())
                if terms:
                    known = Counter(place[t] for t in terms if t in place)
                    rows.append((doc, len(terms), list(known), list(known.values())))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def documents_having(vectors: DataFrame, size: int) -> np.ndarray:
    """Number of documents that hold each term, added up in every task first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having = np.zeros(size, dtype=np.int64)
        for batch in batches:
            having += np.bincount(batch["terms"].flatten(), minlength=size)
        known = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(having[known])], names=["term", "n"])

    out = np.zeros(size, dtype=np.int64)
    for row in vectors.select("terms").mapInArrow(add_up, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row.term] = row.n
    return out


def _groups(items: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """Items with the counts of their terms, in groups of bounded size."""
    items = items.where("text is not null").groupBy(F.col("item_id").cast("long").alias("item_id"))
    items = items.agg(F.concat_ws("\n", F.sort_array(F.collect_set("text"))).alias("text"))
    n_groups = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARS + 1
    for group in range(n_groups):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_groups)) == group).collect()
        found = [(r.item_id, Counter(terms_of(r.text.encode()))) for r in rows]
        yield [(i, terms) for i, terms in found if terms]


def _searcher(shared, n_docs: int, n_terms: int, k: int):
    """Search every batch of documents for every item, and return the best of a whole task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            starts = np.concatenate([[0], np.cumsum(batch["terms"].value_lengths())]).astype(np.int64)
            terms, counts = (batch[c].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "counts"))
            length = 100 - 25 + (25 * batch["n"].to_numpy() * n_docs) // n_terms
            impacts = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, np.diff(starts)))
            tree, ids = BallTree(Rows(starts, terms, impacts), len(weights)), batch["doc_id"].to_numpy()
            query = np.zeros(len(weights), dtype=np.int64)
            for (_, wanted, times), found in zip(queries, best, strict=True):
                query[wanted] = weights[wanted] * times
                tree.search(wanted, query, ids, found, k)
                query[wanted] = 0
        rows = [(item, -doc, score) for (item, _, _), found in zip(queries, best, strict=True) for score, doc in found]
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    return search


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k highest-scoring documents of every item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``. Documents
    that score 0 are left out; equal scores rank by ascending ``doc_id``. Null
    and empty texts have no terms: such documents are not counted and never
    found, such items find nothing. Documents without an id are left out; every
    other row is a document of its own. Items with the same id are one item,
    with the terms of all its different texts; a null id is an id like others.

    A term's weight is ``floor(1000 ln((2 N + 2) / (2 df + 1)))`` for N
    documents, df of them with the term. Its impact in a document grows with
    its count and falls with the document's length against the average.
    """
    schema = "item_id long, doc_id long, score long"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    found = docs.sparkSession.createDataFrame([], schema)
    for group in _groups(items):
        vocabulary = sorted(set().union(*(terms for _, terms in group)))
        place = {term: i for i, term in enumerate(vocabulary)}
        vectors = stored(_vectors(docs, place), "term-counts")
        n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n")).first()
        if not n_docs or not group:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in documents_having(vectors, len(place)).tolist()])
        queries = [(item, np.array([place[t] for t in terms]), np.array(list(terms.values()))) for item, terms in group]
        shared = docs.sparkSession.sparkContext.broadcast((weights, queries))
        found = found.union(vectors.mapInArrow(_searcher(shared, n_docs, n_terms, k), schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
