"""Lines that repeat across documents, exactly or within a few edits.

Two lines within ``edits`` edits of each other share one of ``edits + 1``
segments unchanged: cut the shorter line into that many segments, and one of
them stands in the other line, moved by no more than the edits before and
after it allow. So every line is looked up under the segments it would have to
contain for each length it could match, and lines that meet under a segment
are compared by edit distance, column by column, on the band of cells within
``edits`` of the diagonal, which fits one machine word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.linking import Classes, link_buckets, maybe_among
from ledgerloom.llm.shingles import Powers, mix, shingles_in_order
from ledgerloom.llm.storage import stored

EDITS = 2
MIN_CHARS = 30
#: Jaccard similarity of five-word shingles from which a document is a copy of another.
COPY_SIMILARITY = 0.8
#: A document that loses less of its text is as like its original as before.
LEAST_LOSS = 0.1
#: Columns compared before pairs that differ too much are put aside.
STEP = 32


def lines_of(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Lines of at least ``min_chars`` code points that are not blank: ``doc_id, line_no`` from 0, ``id`` (hash), ``line``."""
    return (
        docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where((F.length("line") >= min_chars) & F.col("line").rlike(r"\S"))
        .select("doc_id", "line_no", F.xxhash64("line").alias("id"), "line")
    )


def repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Lines that equal or nearly equal a line elsewhere, one row per occurrence.

    Returns ``doc_id, line_no, class_doc, class_line`` (where the class of
    lines first occurs, in order of doc_id and line number), ``similar`` (the
    class holds different texts) and ``first`` (this row is that first
    occurrence). Lines are split at ``\\n`` and compared as they are; those of
    under ``min_chars`` code points and blank ones do not count. Lines of up to
    twice ``edits`` code points have no segments to meet under and repeat only
    exactly. Null and empty texts have no lines.
    """
    lines = lines_of(docs, min_chars)
    segments = "key long, id long, size long"
    keys = lines.where(F.length("line") > 2 * edits).select("id", "line").mapInArrow(lambda batches: _segment_keys(batches, edits), segments)
    # Lines that meet no other line under any segment go before anything is grouped.
    keys = keys.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_shared_keys, segments)
    wanted = stored(keys, "shared-segments")
    texts = maybe_among(lines, wanted).join(wanted.select("id").distinct(), "id").groupBy("id").agg(F.first("line").alias("text"))
    classes = link_buckets(wanted, texts, lambda rows: lines_within(rows["text"].tolist(), rows["label"].to_numpy(), edits))

    place = F.struct("doc_id", "line_no")
    found = lines.groupBy("id").agg(F.min(place).alias("place"), F.count("*").alias("n"))
    found = found.join(classes, "id", "left").select("id", "place", "n", F.coalesce("root", "id").alias("root"))
    by_class = (
        found.groupBy("root")
        .agg(F.min("place").alias("start"), F.sum("n").alias("n"), (F.count("*") > 1).alias("similar"))
        .where("n > 1")
    )
    repeated = stored(found.join(by_class.drop("n"), "root").select("id", "start", "similar"), "repeated-lines")
    return (
        lines.drop("line")
        .join(repeated, "id")
        .select(
            "doc_id",
            "line_no",
            F.col("start.doc_id").alias("class_doc"),
            F.col("start.line_no").alias("class_line"),
            "similar",
            (F.col("start") == place).alias("first"),
        )
    )


def without_repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents with only the first occurrence of each class of lines.

    Rows keep their columns and their other lines, those of under ``min_chars``
    code points included. A document goes only if it loses lines and no line
    with a letter or digit is left. Null and empty texts stay as they are.

    A copy of an earlier document that does not go keeps the lines it has from
    there. Without them, what is left of it could no longer be told to be a
    copy; whole, it is for a search for near-duplicates to find.
    """
    repeated = stored(repeated_lines(docs, edits, min_chars).where("not first").select("doc_id", "line_no", "class_doc"), "later-lines")
    copies = _copies(docs, repeated).withColumn("copied", F.lit(True))
    drops = (
        repeated.join(copies, ["doc_id", "class_doc"], "left")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_set("line_no").alias("_later"), F.collect_set(F.when(F.col("copied").isNull(), F.col("line_no"))).alias("_drop"))
    )
    without = lambda dropped: F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(dropped, i))
    whole = F.col("_later").isNull()
    return (
        docs.join(drops, F.col("doc_id") == F.col("_doc"), "left")
        .where(whole | F.exists(without("_later"), lambda line: line.rlike(r"[\p{L}\p{N}]")))
        .withColumn("text", F.when(whole, F.col("text")).otherwise(F.array_join(without("_drop"), "\n")))
        .select(docs.columns)
    )


def _copies(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Documents nearly equal to the earlier one that most of their repeated text is from: ``doc_id, class_doc``."""
    sizes = lines_of(docs, 1).select("doc_id", "line_no", F.length("line").alias("chars"))
    shared = repeated.where("class_doc <> doc_id").join(sizes, ["doc_id", "line_no"]).groupBy("doc_id", "class_doc")
    # One line alone may be a notice that many texts carry.
    shared = shared.agg(F.sum("chars").alias("shared"), F.count("*").alias("lines")).where("lines > 1")
    origin = F.max_by(F.struct("class_doc", "shared"), F.struct("shared", -F.col("class_doc")))
    lengths = docs.groupBy("doc_id").agg(F.max(F.length("text")).alias("chars"))
    pairs = (
        shared.groupBy("doc_id")
        .agg(origin.alias("origin"))
        .select("doc_id", "origin.*")
        .join(lengths, "doc_id")
        .join(lengths.select(F.col("doc_id").alias("class_doc"), F.col("chars").alias("theirs")), "class_doc")
        .where((F.col("shared") >= LEAST_LOSS * F.col("chars")) & F.col("chars").between(F.col("theirs") / 2, F.col("theirs") * 2))
        .select("doc_id", "class_doc")
    )
    texts = docs.select("doc_id", "text")
    pairs = pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("class_doc"), F.col("text").alias("original")), "class_doc")
    return pairs.select("doc_id", "class_doc", "text", "original").mapInArrow(_alike, "doc_id long, class_doc long").distinct()


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose two texts have nearly the same shingles."""
    for batch in batches:
        alike = np.zeros(len(batch), dtype=bool)
        for i in range(len(batch)):
            one, other = (np.unique(shingles_in_order(batch[name].slice(i, 1))[1]) for name in ("text", "original"))
            common = len(np.intersect1d(one, other, assume_unique=True))
            alike[i] = common >= COPY_SIMILARITY * max(len(one) + len(other) - common, 1)
        yield batch.select(["doc_id", "class_doc"]).filter(pa.array(alike))


def _codes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all lines, a line break behind each, and where each line starts."""
    codes = np.frombuffer("\n".join([*lines, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines)) + 1)])
    return codes, starts


def _segment_keys(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """Keys of the segments under which each line of a batch could meet a similar one."""
    powers = Powers()
    for batch in batches:
        ids, first = np.unique(np.asarray(batch["id"]), return_index=True)
        lines = batch["line"].take(pa.array(first))
        for part in range(0, len(ids), 4096):
            codes, starts = _codes(lines.slice(part, 4096).to_pylist())
            up, down = powers.upto(len(codes) + 1)
            sums = np.zeros(len(codes) + 1, dtype=np.uint64)
            np.cumsum((codes + np.uint64(1)) * up[: len(codes)], out=sums[1:])
            length = np.diff(starts) - 1
            for less, segment, begin, end in segment_places(length, edits):
                at, to = starts[:-1] + begin, starts[:-1] + end
                key = mix((sums[to] - sums[at]) * down[at])
                key = mix(key + (length - less).astype(np.uint64) * np.uint64(2 * edits + 3) + np.uint64(segment))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(ids[part : part + 4096]), pa.array(length)],
                    ["key", "id", "size"],
                )


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose key another id has too, each once, from rows sorted by key and id.

    The last row of each batch waits for the next one.
    """
    names = ["key", "id", "size"]
    waiting, met = np.zeros((3, 0), dtype=np.int64), np.zeros(0, dtype=bool)
    for batch in batches:
        rows = np.concatenate([waiting, np.stack([np.asarray(batch[name]) for name in names])], axis=1)
        new = np.ones(rows.shape[1], dtype=bool)
        new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        rows = rows[:, new]
        same = rows[0, 1:] == rows[0, :-1]
        shared = np.zeros(rows.shape[1], dtype=bool)
        shared[: len(met)] = met
        shared[1:] |= same
        shared[:-1] |= same
        waiting, met = rows[:, -1:], shared[-1:]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in rows[:, :-1][:, shared[:-1]]], names)
    yield pa.RecordBatch.from_arrays([pa.array(column) for column in waiting[:, met]], names)


def segment_places(length: np.ndarray, edits: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Where segments of a line ``less`` code points shorter can stand in lines of ``length``.

    With k segments before it and ``edits - k`` behind, a segment that is the
    first unchanged one has moved by at most k from the left end; seen from the
    right end, by at most the edits that remain.
    """
    for less in range(edits + 1):
        size = length - less
        for k in range(edits + 1):
            begin, end = size * k // (edits + 1), size * (k + 1) // (edits + 1)
            for move in range(max(-k, less - (edits - k)), min(k, less + (edits - k)) + 1):
                yield less, k, begin + move, end + move


def lines_within(lines: list[str], labels: np.ndarray, edits: int) -> list[tuple[int, int]]:
    """Links that connect all lines within ``edits`` edits of each other."""
    codes, starts = _codes(lines)
    length = np.diff(starts) - 1
    # An edit changes the counts of at most two characters, each by one.
    owner = np.repeat(np.arange(len(lines)), length + 1)
    counts = np.bincount(owner * 32 + codes % 32, minlength=32 * len(lines)).reshape(-1, 32).astype(np.int32)
    classes = Classes(labels)
    for some in classes.unsettled(at_once=64):
        alike = np.abs(length - length[some, None]) <= edits
        alike &= np.stack([np.abs(counts - counts[i]).sum(axis=1) <= 2 * edits for i in some])
        alike &= classes.of != classes.of[some, None]
        at, others = np.nonzero(alike)
        close = _close(codes, starts, length, some[at], others, edits)
        classes.unite(some[at][close], others[close])
    return classes.links


def _close(
    codes: np.ndarray, starts: np.ndarray, length: np.ndarray, one: np.ndarray, other: np.ndarray, edits: int
) -> np.ndarray:
    """Which pairs of lines ``one[k], other[k]`` are within ``edits`` edits.

    Bit b of a word is the cell b - edits below the diagonal in the column at
    hand; ``up`` and ``down`` hold where the distance grows or falls from the
    cell above. The distance is followed along the diagonal that ends in the
    last cell. Both lines go on with the same filler behind their ends, which
    changes no distance.
    """
    width = 2 * edits + 1
    word = np.uint8 if width <= 8 else np.uint64
    every, bit = word((1 << width) - 1), word(1)
    bits = (bit << np.arange(width, dtype=word)).astype(word)

    def characters(lines: np.ndarray, places: np.ndarray) -> np.ndarray:
        at = np.minimum(starts[lines, None] + np.maximum(places, 0), len(codes) - 1)
        found = np.where(places < length[lines, None], codes[at], 0)
        found[:, places < 0] = 0xFFFFFFFF
        return found

    active = np.arange(len(one))
    final = (length[other] - length[one] + edits).astype(word)
    distance = np.maximum(length[other] - length[one], 0)
    up = np.full(len(one), every & ~word((1 << edits) - 1), dtype=word)
    down = np.zeros(len(one), dtype=word)
    last = np.maximum(length[one], length[other])
    column = 0
    while len(active) and column < last[active].max():
        columns = characters(one[active], column + np.arange(STEP))
        rows = characters(other[active], column - edits + np.arange(STEP + 2 * edits))
        for j in range(STEP):
            same = ((rows[:, j : j + width] == columns[:, j, None]) * bits).sum(axis=1, dtype=word)
            flat = ((((same & up) + up) ^ up) | same | down) & every
            right_up = (down | ~(flat | up)) & every
            right_down = flat & up
            distance[active] += ((flat >> final[active]) & bit) == 0
            flat = flat >> bit
            up = (right_down | ~(flat | right_up)) & every
            down = flat & right_up
        near = distance[active] <= edits
        active, up, down = active[near], up[near], down[near]
        column += STEP
    return active
