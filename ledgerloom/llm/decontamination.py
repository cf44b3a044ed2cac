"""Find passages of test items in training documents.

The test items form a BM25 index, and every passage of every document is a
query against it. An item is reported if a passage reaches ``MASS`` of the
score that the item's own text gets, and the passage also holds ``OVERLAP`` of
the question's five-word shingles (the whole question, if it has fewer than
five words) and of the answer's words. All impacts in the index are
divided by their item's threshold, so "above threshold" is a sum of 1.

The search skips what cannot get there. For each term the index keeps the
greatest impact over all items and over each block of items. If the greatest
impacts of a whole document's words add up to less than 1, so do those of
every passage in it. The rest are scored as a whole, looking only at blocks of
items whose greatest impacts reach 1, and then passage by passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.shingles import shingle_sets, shingles_in_order

K1, B = 1.2, 0.75
MASS = 0.8
OVERLAP = 0.8
BLOCK_ITEMS = 32
#: Test items are searched in groups of so many characters; an index takes about ten times that in memory.
GROUP_CHARS = 5_000_000
MATCHES = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"


class ItemIndex:
    """BM25 impacts of test items by term, with the greatest impact per block of items."""

    def __init__(self, items: pd.DataFrame):
        self.items = items["item_id"].to_numpy()
        question, answer = items["question"].fillna(""), items["answer"].fillna("")
        self.question, self.answer = _parts(question, 5), _parts(answer, 1)
        n_words = np.concatenate([s.n_words for s in shingle_sets(pa.array(question, pa.large_string()), size=1)])
        self.question_size = np.clip(n_words, 1, 5)
        sets = list(shingle_sets(pa.array(question + " " + answer, pa.large_string()), size=1))
        item = np.concatenate([s.rows + s.first_row for s in sets])
        count = np.concatenate([s.counts for s in sets])
        length = np.concatenate([s.n_words for s in sets])
        self.words, term = np.unique(np.concatenate([s.ids for s in sets]), return_inverse=True)
        self.longest = max(int(length.max()), 1)
        having = np.bincount(term, minlength=len(self.words))
        idf = np.log(1 + (len(items) - having + 0.5) / (having + 0.5))
        norm = K1 * (1 - B + B * length / max(length.mean(), 1))
        impact = idf[term] * count * (K1 + 1) / (count + norm[item])
        impact /= MASS * np.bincount(item, impact, minlength=len(items))[item]
        order = np.argsort(term, kind="stable")
        self.item, self.impact = item[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(len(self.words) + 1))
        self.block_top = np.zeros((len(self.words), len(items) // BLOCK_ITEMS + 1))
        np.maximum.at(self.block_top, (term, item // BLOCK_ITEMS), impact)
        self.top = self.block_top.max(axis=1)

    def terms(self, words: np.ndarray) -> np.ndarray:
        """Positions in the vocabulary, -1 for words of no item."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def above_threshold(self, terms: np.ndarray) -> Iterator[tuple[int, float]]:
        """Items for which a passage with these distinct terms reaches the threshold."""
        blocks = self.block_top[terms].sum(axis=0) >= 1 - 1e-9
        if blocks.any():
            at = np.concatenate([np.arange(self.starts[t], self.starts[t + 1]) for t in terms])
            at = at[blocks[self.item[at] // BLOCK_ITEMS]]
            scores = np.bincount(self.item[at], self.impact[at], minlength=len(self.items))
            for i in np.flatnonzero(scores >= 1 - 1e-9):
                yield int(i), float(scores[i])


def _parts(texts: pd.Series, size: int) -> list[np.ndarray]:
    sets = shingle_sets(pa.array(texts, pa.large_string()), size)
    return [s.ids[s.starts[i] : s.starts[i + 1]] for s in sets for i in range(len(s.starts) - 1)]


def _share(wanted: np.ndarray, inside: np.ndarray) -> float:
    """Share of the wanted shingles among those of a passage; 1 if none is wanted."""
    return float(np.isin(wanted, inside).mean()) if len(wanted) else 1.0


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of documents and test items they contain: ``doc_id, item_id`` with the best passage's figures.

    ``items`` has ``item_id, question, answer``; either part may be null or
    empty, and items without any word are never found. ``score`` is the
    passage's BM25 score as a share of the item's own. Null and empty texts
    contain nothing; repeated items and documents give one row per pair of ids.
    """
    found = None
    groups = items.select("item_id", "question", "answer").where("coalesce(question, answer) is not null")
    for group in _groups(groups.toPandas()):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(group))
        part = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            lambda batches, index=index: _search(batches, index.value), MATCHES
        )
        found = part if found is None else found.union(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], MATCHES)
    best = F.max_by(F.struct("score", "question_overlap", "answer_overlap", "first_word"), F.struct("score", -F.col("first_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def _groups(items: pd.DataFrame) -> Iterator[pd.DataFrame]:
    chars = sum(items[part].fillna("").str.len() for part in ("question", "answer"))
    for _, group in items.groupby((chars.cumsum() // GROUP_CHARS).astype(int)):
        if (group["question"].fillna("") + group["answer"].fillna("")).str.contains(r"\w").any():
            yield group.reset_index(drop=True)


def _search(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    rows = pa.schema([(f.split()[0], pa.float64() if "double" in f else pa.int64()) for f in MATCHES.split(", ")])
    for batch in batches:
        for sets in shingle_sets(batch["text"], size=1):
            terms = index.terms(sets.ids)
            bound = np.bincount(sets.rows, np.where(terms < 0, 0, index.top[terms]), minlength=len(sets.starts) - 1)
            found = []
            for i in np.flatnonzero(bound >= 1 - 1e-9):
                own = terms[sets.starts[i] : sets.starts[i + 1]]
                if next(index.above_threshold(own[own >= 0]), None) is None:
                    continue
                at = sets.first_row + int(i)
                doc = batch["doc_id"][at].as_py()
                found += [(doc, *match) for match in _matches(batch["text"].slice(at, 1), index)]
            columns = zip(*found, strict=True) if found else [[] for _ in rows]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, rows, strict=True)], schema=rows)


def _matches(text: pa.Array, index: ItemIndex) -> Iterator[tuple[int, float, float, float, int]]:
    """Items in one text. Passages of twice the longest item, half overlapping, hold every item whole."""
    words = shingles_in_order(text, size=1)[1]
    terms, shingles = index.terms(words), {}
    for start in range(0, len(words), index.longest):
        stop = start + 2 * index.longest
        known = np.unique(terms[start:stop])
        for i, score in index.above_threshold(known[known >= 0]):
            size = int(index.question_size[i])
            if size not in shingles:
                shingles[size] = shingles_in_order(text, size)[1]
            question = _share(index.question[i], shingles[size][start : max(stop - size + 1, start + 1)])
            answer = _share(index.answer[i], words[start:stop])
            if min(question, answer) >= OVERLAP:
                yield int(index.items[i]), min(score * MASS, 1.0), question, answer, start
