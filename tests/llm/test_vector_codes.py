import hashlib
import math
import random

import numpy as np

from ledgerloom.llm.vector_codes import compressed, distances, reassign

VECTORS = "vec_id long, embedding array<float>, label int, codes string, distances int"


def plain_codes(rows, parts, entries, rounds):
    """Every part compared with every entry in every round."""
    kept = sorted((i, v, label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = -(-max(len(v) for _, v, _ in kept) // parts)
    whole = [[math.floor(4096 * x) for x in np.float32(v).tolist()] + [0] * (parts * width - len(v)) for _, v, _ in kept]
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        codes = [[nearest(v[p], books[p])[1] for p in range(parts)] for v in cut]
        for p in range(parts):
            for e in range(len(books[p])):
                own = [v[p] for v, c in zip(cut, codes, strict=True) if c[p] == e]
                if own:
                    books[p][e] = [sum(xs) // len(own) for xs in zip(*own, strict=True)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    errors = [sum(d for d, _ in f) for f in found]
    return sorted(
        (i, "".join(f"{c:02x}" for _, c in f), error, sum(e for e, (_, _, other) in zip(errors, kept, strict=True) if other == label), digest)
        for (i, _, label), f, error in zip(kept, found, errors, strict=True)
    )


def test_codes_equal_plain_rounds(spark):
    rand = random.Random(1)
    # Few distinct values give many ties.
    rows = [(i, [rand.choice([-1.5, -0.25, 0.0, 0.3, 2.0]) for _ in range(12)], rand.choice([None, 1, 2])) for i in range(150)]
    rows += [(200 + i, [rand.gauss(0, 1) for _ in range(12)], 3) for i in range(150)]
    rows += [(900, None, 1), (901, [1.0, None] * 6, 1), (902, [float("nan")] * 12, 1), (903, [float("-inf")] * 12, 1), (904, [0.5] * 11, 1), (905, [], None)]
    rand.shuffle(rows)
    table = spark.createDataFrame([(*r, "x", 7) for r in rows], VECTORS).repartition(5)
    for parts, entries, rounds in ((4, 6, 5), (5, 16, 2)):
        assert sorted(map(tuple, compressed(table, parts, entries, rounds).collect())) == plain_codes(rows, parts, entries, rounds)


def test_few_equal_huge_and_no_vectors(spark):
    rows = [(1, [1e30, -1e30], None, "x", 7), (2, [0.5, 0.5], None, "x", 7), (2, [0.5, 0.5], None, "x", 7)]
    found = compressed(spark.createDataFrame(rows, VECTORS), parts=2).collect()
    assert [r.error for r in found] == [0, 0, 0]
    assert sorted((r.vec_id, r.code) for r in found) == [(1, "0000"), (2, "0101"), (2, "0101")]
    assert compressed(spark.createDataFrame([], VECTORS)).count() == 0


def test_stored_distances_spare_only_needless_comparisons():
    rand = np.random.default_rng(2)
    parts, entries = rand.integers(-5, 5, (400, 3)), rand.integers(-5, 5, (9, 3))
    code, distance = reassign(parts, entries, np.ones(9, dtype=bool), np.zeros(400, dtype=int), np.zeros(400, dtype=int))
    for _ in range(20):
        moved = rand.random(9) < 0.3
        entries = entries + moved[:, None] * rand.integers(-2, 3, (9, 3))
        code, distance = reassign(parts, entries, moved, code, distance)
        every = distances(parts, entries)
        assert (code == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
