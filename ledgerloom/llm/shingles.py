"""Five-word shingles of Arrow text columns, as hashes in numpy arrays.

A word is a run of letters and digits (any character outside ASCII counts as
a letter), in lower case. Shingles are hashed from a running polynomial sum
over the bytes of the words, so the cost per byte is the same for short and
very long texts. Texts are handled in slices of bounded size; no text is cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 15
#: Shingle hashes keep this many bits; the others hold the row while sorting.
HASH_BITS = 48

_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class ShingleSets:
    """Distinct shingles of consecutive rows: row ``i`` has ``ids[starts[i]:starts[i + 1]]``."""

    first_row: int
    starts: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray
    content: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit hashes, so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Powers:
    """Powers of the hash base and of its inverse, extended as texts need them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << int(n).bit_length()
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))
        return self.up, self.down


def text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of rows with bounded bytes; a longer text is a run of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + SLICE_BYTES, side="right"))
        stop = min(max(stop, start + 1), start + SLICE_ROWS)
        yield start, texts.slice(start, stop - start)
        start = stop


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[ShingleSets]:
    """Shingle sets with counts for every row; a shorter text is one shingle, an empty one none."""
    powers = Powers()
    for first, part in text_slices(texts):
        yield _sets_of(first, part, size, powers)


def shingles_in_order(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of a few rows as they stand in the texts, and the row of each."""
    row, ids, _, _ = _hashed(texts, size, Powers())
    return row, ids


def _sets_of(first: int, texts: pa.Array, size: int, powers: Powers) -> ShingleSets:
    n = len(texts)
    row, ids, n_words, content = _hashed(texts, size, powers)
    keyed = np.sort((row.astype(np.uint64) << np.uint64(HASH_BITS)) | ids)
    new = np.ones(len(keyed), dtype=bool)
    new[1:] = keyed[1:] != keyed[:-1]
    at = np.flatnonzero(new)
    keyed = keyed[at]
    return ShingleSets(
        first_row=first,
        starts=np.searchsorted(keyed, np.arange(n + 1, dtype=np.uint64) << np.uint64(HASH_BITS)),
        ids=keyed & np.uint64((1 << HASH_BITS) - 1),
        counts=np.diff(np.append(at, len(new))),
        n_words=n_words,
        content=content,
    )


def _hashed(texts: pa.Array, size: int, powers: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of every shingle, and words and content hash of every row."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    # The added blank ends the last word of each row.
    texts = pc.binary_join_element_wise(texts, pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string()))
    n = len(texts)
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]

    in_word = _WORD_BYTE[data]
    after_word = np.empty_like(in_word)
    after_word[0] = False
    after_word[1:] = in_word[:-1]
    after_word &= ~in_word
    words_before = np.searchsorted(np.flatnonzero(after_word), bounds)
    n_words = np.diff(words_before)
    # Words with exactly one blank behind each.
    kept = np.where(in_word, data, np.uint8(32))[in_word | after_word]
    ends = np.flatnonzero(kept == 32) + 1
    up, down = powers.upto(len(kept) + 1)
    sums = np.zeros(len(kept) + 1, dtype=np.uint64)
    np.cumsum((kept.astype(np.uint64) + np.uint64(1)) * up[: len(kept)], out=sums[1:])
    edges = np.concatenate([np.zeros(1, dtype=np.int64), ends])

    def hashed(from_word: np.ndarray, to_word: np.ndarray) -> np.ndarray:
        start = edges[from_word]
        return mix((sums[edges[to_word]] - sums[start]) * down[start])

    content = hashed(words_before[:-1], words_before[1:])
    per_row = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    row = np.repeat(np.arange(n), per_row)
    begin = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row) + words_before[row]
    ids = hashed(begin, np.minimum(begin + size, words_before[row + 1]))
    return row, ids >> np.uint64(64 - HASH_BITS), n_words, content
