"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A document is the weighted set of its five-word shingles; a shingle weighs
its count times ``1 + ln(N / df)``. Improved consistent weighted sampling
draws the same sample from two sets with a probability equal to their
weighted Jaccard similarity, so documents with a similarity of 0.8 share at
least one band of samples almost surely. Documents that share a band are
compared exactly, and linked if their weighted or their plain Jaccard
similarity is high enough: in a large group of copies the shared shingles are
common and weigh little against the edits of each copy.

Every shingle weighs by its own document frequency. Those that at least a share
``COMMON`` of the documents have are few, and every task gets their weights: a
first pass counts shingles in every task with bounded memory and misses at most
a share ``COMMON / 2`` of the documents of any; those whose sums may reach
``COMMON`` are then counted exactly. All rarer shingles are dealt by ranges of
their hashes, counted there, and their frequencies go back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.linking import Classes, link_buckets
from ledgerloom.llm.shingles import HASH_BITS, ShingleSets, mix, shingle_sets
from ledgerloom.llm.storage import stored

SIMILARITY = 0.8
COMMON = 0.05
#: Two documents at 0.8 similarity share a band with probability 1 - (1 - 0.8 ** 2) ** 7 > 0.999.
BANDS, BAND_SAMPLES = 7, 2
#: Ranges of hashes that are counted apart; more than these if a range would have the shingles of over 32 MB of text.
RANGES, RANGE_BYTES = 1 << 10, 1 << 25
#: Bytes that tell the hashes of one range apart.
ID_BYTES = 5

#: Ids of common shingles in order, their weights, and the number of documents.
Common = tuple[np.ndarray, np.ndarray, int]


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document with the class of documents it repeats.

    Returns ``doc_id``, ``class_id`` (smallest doc_id of the class),
    ``n_in_class`` and ``exact_of`` (smallest doc_id with the same words).
    Texts are compared by their words in lower case, so copies that differ in
    white space, case or punctuation are exact. Null and empty texts, and
    texts without a word, are alone in their class. A text of fewer than five
    words is one shingle. Rows that repeat a doc_id share one result row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    common = shingle_weights(docs.select("text"))
    rare = rare_shingles(docs, common[0])
    sketches = stored(
        # Equal frequencies take little room in files but much in memory, so they are not sent to every task.
        docs.join(rare.hint("merge"), "row", "left").select("doc_id", "text", "rare").mapInArrow(
            lambda batches: _sketches(batches, common),
            "doc_id long, n_words long, content long, size long, bands array<long>",
        ),
        "document-sketches",
    )
    with_words = sketches.where("n_words > 0")
    copies = stored(
        with_words.groupBy("content", "n_words").agg(
            F.min("doc_id").alias("id"),
            F.min_by(F.struct("size", "bands"), "doc_id").alias("first"),
        ),
        "distinct-documents",
    )
    keys = copies.select(F.explode("first.bands").alias("key"), "id", F.col("first.size").alias("size"))
    texts = docs.withColumnRenamed("doc_id", "id")
    texts = texts.dropDuplicates(["id"]) if _ids_repeat(sketches) else texts
    classes = link_buckets(keys, texts, lambda rows: similar_texts(rows, common, similarity), rare)
    by_content = copies.join(classes, "id", "left").select(
        "content", "n_words", F.col("id").alias("exact_of"), F.coalesce("root", "id").alias("class_id")
    )
    result = (
        sketches.groupBy("doc_id")
        .agg(F.min_by(F.struct("content", "n_words"), F.struct("content", "n_words")).alias("text"))
        .select("doc_id", "text.*")
        .join(by_content, ["content", "n_words"], "left")
        .select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("exact_of", "doc_id").alias("exact_of"),
        )
    )
    sizes = result.groupBy("class_id").agg(F.count("*").alias("n_in_class"))
    return result.join(sizes, "class_id").select("doc_id", "class_id", "n_in_class", "exact_of")


def _ids_repeat(sketches: DataFrame) -> bool:
    return not sketches.groupBy("doc_id").count().where("count > 1").isEmpty()


def shingle_weights(texts: DataFrame) -> Common:
    """Ids of common shingles in order, their weights, and the number of documents with a word.

    At most (shingles per document / COMMON) shingles can be common, and twice
    as many be counted for it, however many documents there are, so both fit
    every task.
    """
    schema = "id long, n long"
    partly = stored(
        texts.mapInArrow(_often_in_task, schema).groupBy("id").agg(F.sum("n").alias("n")), "shingle-candidates"
    )
    documents = sum(r.n for r in partly.where("id = -1").collect())
    candidates = partly.where((F.col("id") >= 0) & (F.col("n") >= COMMON / 2 * documents))
    ids = np.sort(np.array([r.id for r in candidates.collect()], dtype=np.int64).astype(np.uint64))
    counted = texts.mapInArrow(lambda batches: _counted(batches, ids), schema).groupBy("id").agg(F.sum("n").alias("n"))
    found = {r.id: r.n for r in counted.collect()}
    total = max(found.pop(-1, 0), 1)
    common = sorted((i, n) for i, n in found.items() if n >= COMMON * total)
    idf = 1 + np.log(total / np.array([n for _, n in common], dtype=np.float64))
    return np.array([i for i, _ in common], dtype=np.uint64), idf, total


def _pairs(ids: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int64)), pa.array(n.astype(np.int64))], ["id", "n"])


def _often_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles of one task with the documents that have them, less one for every 2 / COMMON documents read.

    Under -1 stand the documents read, without those that have no word. What falls to zero is dropped on the way, so only shingles that many
    documents have stay in memory.
    """
    ids, n, read, taken = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, 0
    for batch in batches:
        for sets in shingle_sets(batch["text"]):
            every = np.concatenate([ids, sets.ids])
            order = np.argsort(every, kind="stable")
            starts = np.flatnonzero(np.diff(every[order], prepend=~every[order[:1]]))
            sums = np.add.reduceat(np.concatenate([n, np.ones(len(sets.ids), np.int64)])[order], starts) if len(every) else n
            read += int((np.diff(sets.starts) > 0).sum())
            sums = sums - (int(read * COMMON / 2) - taken)
            taken = int(read * COMMON / 2)
            ids, n = every[order][starts][sums > 0], sums[sums > 0]
    yield _pairs(np.append(ids.astype(np.int64), -1), np.append(n, read))


def _counted(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents that have each wanted shingle, and under -1 the documents with any."""
    n, total = np.zeros(len(wanted), dtype=np.int64), 0
    for batch in batches:
        for sets in shingle_sets(batch["text"]):
            total += int((np.diff(sets.starts) > 0).sum())
            if len(wanted):
                at = np.minimum(np.searchsorted(wanted, sets.ids), len(wanted) - 1)
                n += np.bincount(at[wanted[at] == sets.ids], minlength=len(wanted))
    yield _pairs(np.append(wanted.astype(np.int64), -1), np.append(n, total))


def rare_shingles(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """``row, rare``: for the shingles of a text that are not common, in order, how many documents have each.

    ``docs`` has ``row, text``; equal rows have equal texts. Texts with common
    shingles only have an empty list or are absent.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = min(max(RANGES, size // RANGE_BYTES), 1 << 16)
    dealt = docs.select("row", "text").mapInArrow(
        lambda batches: _by_range(batches, common, ranges), "slice long, range int, texts binary, rows binary, ids binary"
    )
    counted = dealt.groupBy("range").applyInArrow(_documents_with, "slice long, range int, texts binary, rows binary, n binary")
    found = counted.groupBy("slice").applyInArrow(_by_text, "row long, rare array<int>")
    return stored(found, "shingle-frequencies").dropDuplicates(["row"])


def _by_range(batches: Iterator[pa.RecordBatch], common: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    """One row for every slice of texts and range: shingles that are not common, and the place of the text of each.

    The first row of a slice has the keys of its texts.
    """
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        keys = batch["row"].to_numpy()
        for sets in shingle_sets(batch["text"]):
            n = len(sets.starts) - 1
            rare = _places(sets.ids, common) < 0
            ids, texts = sets.ids[rare], sets.rows[rare].astype(np.uint8 if n <= 256 else np.uint16)
            part = ((ids >> np.uint64(HASH_BITS - 32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            part = part[order].astype(np.int32)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            if not len(starts):
                continue
            number += 1
            low_bytes = ids[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :ID_BYTES]
            rows = [keys[sets.first_row : sets.first_row + n].tobytes()] + [None] * (len(starts) - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(starts), number)),
                    pa.array(part[starts]),
                    _cut(texts[order], starts),
                    pa.array(rows, pa.binary()),
                    _cut(low_bytes, starts),
                ],
                ["slice", "range", "texts", "rows", "ids"],
            )


def _cut(items: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of ``items`` in pieces that begin at ``starts``."""
    ends = np.append(starts, len(items)) * (items[:1].size * items.itemsize)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(items))]
    )


def _joined(pieces: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(pieces.to_pylist()), kind)


def _documents_with(dealt: pa.Table) -> pa.Table:
    """How many documents have each shingle of one range."""
    packed = _joined(dealt["ids"], np.uint8).reshape(-1, ID_BYTES)
    ids = np.zeros((len(packed), 8), np.uint8)
    ids[:, :ID_BYTES] = packed
    _, place, n = np.unique(ids.view("<u8").reshape(-1), return_inverse=True, return_counts=True)
    sizes = pa.compute.binary_length(dealt["ids"]).to_numpy().astype(np.int64) // ID_BYTES
    return dealt.drop_columns(["ids"]).append_column("n", _cut(n[place].astype(np.int32), np.cumsum(sizes) - sizes))


def _by_text(counted: pa.Table) -> pa.Table:
    """Frequencies of one slice, put back in the order of each text's shingles."""
    counted = counted.sort_by("range")
    rows = _joined(counted["rows"].drop_null(), np.int64)
    texts = _joined(counted["texts"], np.uint8 if len(rows) <= 256 else np.uint16)
    n = _joined(counted["n"], np.int32)[np.argsort(texts, kind="stable")]
    ends = np.cumsum(np.bincount(texts, minlength=len(rows)))
    return pa.table({"row": rows, "rare": pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(n))})


def _places(ids: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Where shingles stand among the common ones, -1 for all others."""
    if not len(common):
        return np.full(len(ids), -1)
    at = np.minimum(np.searchsorted(common, ids), len(common) - 1)
    return np.where(common[at] == ids, at, -1)


def _weights(sets: ShingleSets, common: Common, rare: np.ndarray) -> np.ndarray:
    """Weights of all shingles; ``rare`` has the document frequencies of those that are not common."""
    ids, idf, total = common
    at = _places(sets.ids, ids)
    w = np.empty(len(at))
    w[at >= 0] = idf[at[at >= 0]]
    w[at < 0] = 1 + np.log(total / rare)
    return w * sets.counts


def _sketches(batches: Iterator[pa.RecordBatch], common: Common) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pa.compute.binary_length(batch["text"]).cast(pa.int64())
        for sets in shingle_sets(batch["text"]):
            n = len(sets.starts) - 1
            full = np.diff(sets.starts) > 0
            bands = np.zeros((n, BANDS), dtype=np.uint64)
            if full.any():
                rare = batch["rare"].slice(sets.first_row, n).flatten().to_numpy()
                bands[full] = _bands(sets.ids, _weights(sets, common, rare), sets.starts[:-1][full])
            lengths = np.where(full, BANDS, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(sets.first_row, n),
                    pa.array(sets.n_words.astype(np.int64)),
                    pa.array(sets.content.view(np.int64)),
                    sizes.slice(sets.first_row, n),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)),
                        pa.array(bands[full].reshape(-1).view(np.int64)),
                    ),
                ],
                ["doc_id", "n_words", "content", "size", "bands"],
            )


def _uniform(x: np.ndarray, shift: int) -> np.ndarray:
    """A number in (0, 1) from 21 bits of a hash."""
    return (((x >> np.uint64(shift)) & np.uint64(0x1FFFFF)).astype(np.float32) + np.float32(0.5)) / np.float32(1 << 21)


def _bands(ids: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Band keys per set; sets begin at ``starts`` and leave no gap.

    For each sample, a shingle of weight w draws r and c from Gamma(2, 1) and b
    from (0, 1) by its hash alone, takes the step t = floor(ln w / r + b), and
    the set's sample is the (shingle, t) with the least
    ln c - r (t - b) - r.
    """
    log_w = np.log(weights).astype(np.float32)
    per_set = np.diff(np.append(starts, len(ids)))
    sets = np.repeat(np.arange(len(starts)), per_set)
    keys = np.zeros((len(starts), BANDS), dtype=np.uint64)
    for k in range(BANDS * BAND_SAMPLES):
        x = mix(ids + np.uint64((2 * k + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        y = x * np.uint64(0xD6E8FEB86659FD93)
        y ^= y >> np.uint64(32)
        r = -np.log(_uniform(x, 0) * _uniform(x, 21))
        log_c = np.log(-np.log(_uniform(y, 0) * _uniform(y, 21)))
        b = _uniform(x, 42)
        t = np.floor(log_w / r + b)
        value = log_c - r * (t - b) - r
        least = np.minimum.reduceat(value, starts)
        at = np.flatnonzero(value == np.repeat(least, per_set))
        at = at[np.searchsorted(sets[at], np.arange(len(starts)))]
        sample = mix(ids[at] ^ (t[at].astype(np.int64).view(np.uint64) << np.uint64(HASH_STEP)))
        band = k // BAND_SAMPLES
        keys[:, band] = mix(keys[:, band] * np.uint64(31) + sample + np.uint64(band))
    return keys


#: Where the step of a sample is put beside the 48 bits of its shingle.
HASH_STEP = 48


def similar_texts(rows: pd.DataFrame, common: Common, similarity: float = SIMILARITY) -> list[tuple[int, int]]:
    """Links that connect all texts with a weighted or plain Jaccard similarity of at least ``similarity``.

    ``rows`` has ``text``, ``label`` (the class a text is known to be in) and ``rare``.
    """
    texts, rare = rows["text"].tolist(), rows["rare"].tolist()
    ids, weights, lengths = [], [], []
    for sets in shingle_sets(pa.array(texts, pa.large_string())):
        here = rare[sets.first_row : sets.first_row + len(sets.starts) - 1]
        ids.append(sets.ids)
        weights.append(_weights(sets, common, np.concatenate([np.zeros(0), *(n for n in here if n is not None)])))
        lengths.append(np.diff(sets.starts))
    every, w, lengths = np.concatenate(ids), np.concatenate(weights), np.concatenate(lengths)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    owner = np.repeat(np.arange(len(texts)), lengths)
    total = np.bincount(owner, w, minlength=len(texts))
    order = np.argsort(every, kind="stable")
    in_order = every[order]
    left, right = np.searchsorted(in_order, every), np.searchsorted(in_order, every, side="right")
    classes = Classes(rows["label"].to_numpy())
    for (i,) in classes.unsettled():
        mine = slice(starts[i], starts[i + 1])
        n = (right - left)[mine]
        at = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - left[mine], n)]
        shared = np.bincount(owner[at], np.minimum(w[at], np.repeat(w[mine], n)), minlength=len(texts))
        alike = shared >= (similarity - 1e-9) * (total + total[i] - shared)
        both = np.bincount(owner[at], minlength=len(texts))
        alike |= both >= (similarity - 1e-9) * (lengths + lengths[i] - both)
        others = np.flatnonzero(alike & (total > 0))
        classes.unite(np.full(len(others), i), others)
    return classes.links
