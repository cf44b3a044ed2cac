"""Link similar rows that share a bucket, and join the links into classes.

A similarity join first gives every row some bucket keys, such that similar
rows share one. This module compares the rows of each bucket without writing
out their pairs: a comparison function gets the rows of one block of a bucket
and returns links that connect whatever is similar there. Buckets larger than
a block are cut into blocks; afterwards, rows that are not yet in the same
class as the rest of their bucket are compared with all of it. So every two
rows of a bucket end up either in one class or compared with each other, and
no task ever holds more than a block or two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

BLOCK_ROWS = 500
BLOCK_BYTES = 4_000_000
#: Buckets of up to SMALL rows are compared in packs of about PACK_ROWS rows, to spare calls.
SMALL, PACK_ROWS = 20, 200
#: Size of the bitmap that tells which texts are needed: 8 MB.
FILTER_BITS = 1 << 26

#: Gets rows with a ``text`` and the class it is known to be in as ``label``, returns positions (i, j) of linked rows.
Linker = Callable[[pd.DataFrame], list[tuple[int, int]]]


class Classes:
    """Union-find over positions 0..n-1, kept flat for numpy."""

    def __init__(self, labels: np.ndarray):
        self.of = np.unique(labels, return_inverse=True)[1].reshape(-1)
        self.links: list[tuple[int, int]] = []

    def unite(self, some: np.ndarray, others: np.ndarray) -> None:
        for i, j in zip(some.tolist(), others.tolist(), strict=True):
            if self.of[i] != self.of[j]:
                self.of[self.of == self.of[j]] = self.of[i]
                self.links.append((i, j))

    def unsettled(self, at_once: int = 1) -> Iterator[np.ndarray]:
        """Positions to compare with all others, so that nothing similar stays apart.

        They come in groups that double up to ``at_once``. Once a class holds a
        third of the texts its members are passed over: they need no comparison
        with each other, and the texts outside the class are compared with all
        of them.
        """
        lead, done, step = None, 0, 1
        while done < len(self.of):
            sizes = np.bincount(self.of)
            if sizes.max() == len(self.of):
                return
            if lead is None and 3 * sizes.max() > len(self.of) > 3:
                lead = int(np.argmax(self.of == sizes.argmax()))
            rest = np.arange(done, len(self.of))
            if lead is not None:
                rest = rest[self.of[rest] != self.of[lead]]
            if not len(rest):
                return
            yield rest[:step]
            done, step = int(rest[:step][-1]) + 1, min(2 * step, at_once)


def link_buckets(keys: DataFrame, texts: DataFrame, linker: Linker, details: DataFrame | None = None) -> DataFrame:
    """Class of every row that is linked to another: ``id``, ``root`` (the smallest id of the class).

    ``keys`` has ``key, id, size`` with the bytes of the text as size, each
    (key, id) once; ``texts`` has ``id, text``. If the linker needs more about a
    text, ``details`` has it by ``row``, which is then a column of ``texts`` too.
    Rows linked to none are absent.
    """
    buckets = (
        keys.groupBy("key")
        .agg(
            F.count("*").alias("n"),
            F.min("id").alias("low"),
            F.bit_xor(F.xxhash64("id")).alias("members"),
            F.sum("size").alias("bytes"),
        )
        .where("n > 1")
        # Buckets with the same members would only repeat each other's comparisons.
        .groupBy("n", "low", "members")
        .agg(F.min("key").alias("key"), F.max("bytes").alias("bytes"))
        .select(
            "key",
            "n",
            _blocks(F.col("n"), F.col("bytes")).alias("blocks"),
        )
    )
    members = stored(
        keys.join(buckets, "key").select(
            "key", "id", "size", "n", "blocks", F.pmod(F.xxhash64("id", "key"), F.col("blocks")).alias("block")
        ),
        "bucket-members",
    )
    packs = members.count() // PACK_ROWS + 1
    small = (F.col("n") <= SMALL) & (F.col("blocks") == 1)
    packed = members.select(
        F.when(small, F.pmod(F.xxhash64("key"), F.lit(packs))).otherwise(F.col("key")).alias("key"),
        F.when(small, -1).otherwise(F.col("block")).alias("block"),
        "id",
        F.col("id").alias("label"),
    ).distinct()
    first = components(_links(packed, texts, linker, details))
    rest = _unsettled(members.where("blocks > 1"), first)
    if rest.isEmpty():
        return first
    again = _links(rest, texts, linker, details)
    return components(again.union(first.select("id", "root")))


def maybe_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose ``id`` is in ``wanted``, and a few others.

    Spares a join with ``wanted`` the shuffle of texts that it would drop. The
    ids are marked in a bitmap of FILTER_BITS, which every task gets. With far
    more ids than bits, all rows pass.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1
    marks = (
        wanted.select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("_part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_marks"))
    )
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    found = rows.withColumn("_part", F.bitmap_bucket_number(slot)).join(F.broadcast(marks), "_part")
    return found.where(marked).select(rows.columns)


def _links(members: DataFrame, texts: DataFrame, linker: Linker, details: DataFrame | None) -> DataFrame:
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id").drop_duplicates("id")
        ids = rows["id"].to_numpy()
        pairs = linker(rows) if len(ids) > 1 else []
        at = np.array(pairs, dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[at[:, 0]], "b": ids[at[:, 1]]})

    found, more = maybe_among(texts, members), []
    if details is not None:
        found, more = found.join(details.hint("merge"), "row", "left"), [c for c in details.columns if c != "row"]
    with_text = members.join(found.hint("merge"), "id") if more else members.join(found, "id")
    with_text = with_text.select("key", "block", "id", "label", "text", *more)
    return stored(with_text.groupBy("key", "block").applyInPandas(link, "a long, b long"), "links")


def _unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Blocks that pair the rows outside a bucket's leading class with all rows of the bucket."""
    labelled = members.join(classes, "id", "left").select(
        "key", "id", "size", "block", "blocks", F.coalesce("root", "id").alias("label")
    )
    sizes = labelled.groupBy("key", "label").agg(F.count("*").alias("n"))
    leading = sizes.groupBy("key").agg(F.max_by("label", F.struct("n", "label")).alias("lead"))
    labelled = stored(labelled.join(leading, "key"), "bucket-classes")
    outside = labelled.where("label <> lead")
    # As few parts as the rows outside need, since each part meets the whole bucket.
    parts = outside.groupBy("key").agg(_blocks(F.count("*"), F.sum("size")).alias("parts"))
    outside = outside.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("key", "id"), F.col("parts")))
    columns = ["key", "id", "label", F.struct("block", "part").alias("block")]
    everyone = labelled.join(parts, "key").withColumn("part", F.explode(_upto("parts")))
    return everyone.select(columns).union(outside.withColumn("block", F.explode(_upto("blocks"))).select(columns))


def _blocks(rows: Column, size: Column) -> Column:
    """Blocks needed for so many rows and bytes."""
    return F.greatest(F.ceil(rows / BLOCK_ROWS), F.ceil(size / BLOCK_BYTES))


def _upto(name: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(name) - 1)


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``a, b``: ``id``, ``root`` for every id but the smallest of each.

    Alternates two steps that hang neighbours onto the smallest id in reach,
    until nothing changes. The number of rows never grows, and every step is
    an aggregate and a join over the links.
    """
    edges = links.toDF("a", "b").where("a <> b")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = stored(edges, "components")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return edges.toDF("id", "root")
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.union(lowest.select("a", "low")).distinct()
