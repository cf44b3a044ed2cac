"""Vectors compressed to short codes, one codebook entry per part of the vector.

A vector is cut into equal parts, and each part is replaced by the nearest
entry of the codebook for its position. Codebooks come from Lloyd's rounds over
all vectors, in whole numbers, so that every run gives the same codes.

Most entries soon stop moving. A part keeps the exact distance to its entry; if
that entry did not move, only entries that did can be nearer, and the part is
compared with those alone. Parts whose entry moved are compared with all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

#: Components are counted in steps of 1 / SCALE.
SCALE = 4096
#: Greatest component in steps. Squared distances of up to 2,048 components then fit 64 bits.
LARGEST = 1 << 25

STATE = "vec_id long, label int, steps array<int>, codes array<int>, distances array<long>"


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every part to every entry."""
    out = np.empty((len(parts), len(entries)), dtype=np.int64)
    for i, entry in enumerate(entries):
        apart = parts - entry
        out[:, i] = np.einsum("ij,ij->i", apart, apart)
    return out


def reassign(
    parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and its distance; of equally near entries the first.

    ``code`` and ``distance`` are right for the entries as they were before
    those marked in ``moved`` moved.
    """
    code, distance = code.copy(), distance.copy()
    unsettled = moved[code]
    rescan, settled, active = np.flatnonzero(unsettled), np.flatnonzero(~unsettled), np.flatnonzero(moved)
    if len(rescan):
        found = distances(parts[rescan], entries)
        code[rescan], distance[rescan] = found.argmin(axis=1), found.min(axis=1)
    if len(settled) and len(active):
        found = distances(parts[settled], entries[active])
        rival, apart = active[found.argmin(axis=1)], found.min(axis=1)
        nearer = (apart < distance[settled]) | ((apart == distance[settled]) & (rival < code[settled]))
        code[settled[nearer]], distance[settled[nearer]] = rival[nearer], apart[nearer]
    return code, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), kind))


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The state with the codes and distances that hold for these codebooks."""
    n_parts, _, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            steps = _matrix(batch["steps"], n_parts * width)
            codes, apart = _matrix(batch["codes"], n_parts), _matrix(batch["distances"], n_parts)
            for p in range(n_parts):
                part = steps[:, p * width : (p + 1) * width]
                codes[:, p], apart[:, p] = reassign(part, books[p], moved[p], codes[:, p], apart[:, p])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["steps"], _lists(codes, pa.int32()), _lists(apart, pa.int64())],
                names=["vec_id", "label", "steps", "codes", "distances"],
            )

    return state.mapInArrow(assign, STATE)


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with every used entry at the mean of its parts, rounded down.

    Each task adds up its own parts, so only sums reach the driver: one number
    per component of the codebooks, however many vectors there are.
    """
    n_parts, n_entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, width + 1), dtype=np.int64)
        for batch in batches:
            if not len(batch):
                continue
            steps, codes = _matrix(batch["steps"], n_parts * width), _matrix(batch["codes"], n_parts)
            for p in range(n_parts):
                for entry in np.unique(codes[:, p]):
                    own = steps[codes[:, p] == entry, p * width : (p + 1) * width]
                    sums[p, entry, :width] += own.sum(axis=0)
                    sums[p, entry, width] += len(own)
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.ravel()[slots])], names=["slot", "total"])

    sums = np.zeros((n_parts, n_entries, width + 1), dtype=np.int64)
    found = state.select("steps", "codes").mapInArrow(add_up, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total"))
    for row in found.collect():
        sums.flat[row.slot] = row.total
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), books)


def compressed(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Codes of all vectors: ``vec_id, code, error, label_error, codebooks_sha256``.

    ``vectors`` has ``vec_id, embedding, label``. Rows whose vector is null or
    holds a null, NaN or infinite component are left out; repeated rows each
    count and each get a row. Components become whole numbers of steps of
    1 / 4096, rounded down; beyond ``LARGEST`` steps they count as that many.
    Vectors shorter than the longest one, or than a multiple of ``parts``, are
    filled up with zeros. With fewer vectors than ``entries`` the codebooks are
    as much smaller; without any the result is empty.

    ``code`` has two hex digits per part. ``error`` is the squared distance, in
    steps, between a vector and what its code stands for; ``label_error`` adds
    it up over all vectors with the same label, null being one of them.
    """
    spark = vectors.sparkSession
    if not 1 <= entries <= 256:
        raise ValueError("two hex digits name up to 256 entries")
    flawed = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull() & ~flawed)
    width = -(-(kept.agg(F.max(F.size("embedding"))).first()[0] or 0) // parts) or 1
    in_steps = F.transform(
        "embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    )
    state = stored(
        kept.select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("label").cast("int").alias("label"),
            F.concat(in_steps, F.array_repeat(F.lit(0), parts * width - F.size("embedding"))).alias("steps"),
            F.array_repeat(F.lit(0), parts).alias("codes"),
            F.array_repeat(F.lit(0).cast("long"), parts).alias("distances"),
        ),
        "vector-steps",
    )
    first = np.array([r.steps for r in state.orderBy("vec_id", "steps").limit(entries).select("steps").collect()], dtype=np.int64)
    if not len(first):
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    books = first.reshape(len(first), parts, width).transpose(1, 0, 2)
    moved = np.ones(books.shape[:2], dtype=bool)
    for _ in range(rounds):
        state = stored(_assigned(state, books, moved), "vector-codes")
        means = _means(state, books)
        moved = (means != books).any(axis=2)
        books = means
    state = stored(_assigned(state, books, moved), "vector-codes")

    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    coded = state.select(
        "vec_id", "label", F.array_join(digits, "").alias("code"), F.aggregate("distances", F.lit(0).cast("long"), lambda a, d: a + d).alias("error")
    )
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
