import math
import random
import re
from collections import Counter

import numpy as np

from ledgerloom.llm.ranked_search import BallTree, Rows, best_documents

DOCS, ITEMS = "doc_id long, text string, n long, score long, rank int", "item_id long, text string, doc_id long"


def plain_ranking(docs, items, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    docs = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    n_docs, n_terms = len(docs), sum(sum(c.values()) for _, c in docs)
    having = Counter(t for _, counts in docs for t in counts)
    out = set()
    for item, text in items:
        scores = []
        for doc, counts in docs:
            length = 75 + 25 * sum(counts.values()) * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
            score = sum(weight(t) * (10**9 * counts[t] // (1000 * counts[t] + 12 * length)) for t in terms(text) if t in counts)
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_best_documents_equal_a_full_scan(spark):
    rand = random.Random(1)
    words = ["the", "The", "été", "Été", "x1", "a_b", "naïve", "ß", "¡ole!", *(f"w{i}" for i in range(60))]
    text = lambda n: rand.choice([" ", "-", "\n"]).join(rand.choice(words[: rand.choice([5, 30, 99])]) for _ in range(n))
    docs = [(i, text(rand.randint(1, 50))) for i in range(700)]
    docs += [(1000 + i, docs[i % 3][1]) for i in range(90)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, "w1 the " * 20_000)]
    items = [(i, text(rand.randint(1, 12))) for i in range(40)] + [(50, "absent"), (51, ""), (52, None)]
    rand.shuffle(docs)
    found = best_documents(
        spark.createDataFrame([(*d, 1, 2, 3) for d in docs], DOCS).repartition(4), spark.createDataFrame([(*i, 9) for i in [*items, items[0]]], ITEMS)
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == plain_ranking(docs, items, 20)


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([(1, "a", 1, 2, 3)], DOCS), spark.createDataFrame([(1, "a", 9)], ITEMS)
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
    # One document with every term: its weight is floor(1000 ln(4 / 3)).
    assert [tuple(r) for r in best_documents(docs, items).collect()] == [(1, 1, 1, 287 * (10**9 // (1000 + 12 * 100)))]


def test_no_score_exceeds_its_bound():
    rand = np.random.default_rng(3)
    dense = rand.integers(0, 10**6, (300, 25)) * (rand.random((300, 25)) < 0.2)
    row, term = np.nonzero(dense)
    tree = BallTree(Rows(np.searchsorted(row, np.arange(301)), term, dense[row, term]), 25)
    assert len(tree.leaves) > 8 and sorted(tree.order) == list(range(300))
    for _ in range(50):
        query = rand.integers(0, 9000, 25) * (rand.random(25) < 0.3)
        bounds = tree.bounds(np.flatnonzero(query), query[query > 0])
        for node, (start, stop) in tree.leaves.items():
            assert (dense[tree.order[start:stop]] @ query).max() <= bounds[node]
