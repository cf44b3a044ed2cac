"""Toxicity by the nearest labelled examples.

Documents and labelled examples are TF-IDF vectors over the terms that tell
toxic examples from others, whichever of the two have them more often: words,
and word beginnings that stand for inflected forms. The examples most similar
by cosine vote on a document, each as much as it is similar, and are named as
evidence. How often examples with such a vote are toxic, each judged by the
others, turns votes into probabilities.

Examples are searched through an inverted index in blocks. The greatest weight
of each term in a block bounds the similarity of every example in it, so blocks
that cannot hold one of the nearest are skipped. All examples as similar as the
last of the nearest vote too, so their order decides nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.ranked_search import documents_having
from ledgerloom.llm.storage import stored

#: Bound of what is fitted: labelled examples.
MAX_EXAMPLES = 20_000
STEMS = (4, 5)
LEAST_EXAMPLES, LEAST_CHI2 = 4, 30.0
NEIGHBOURS, EVIDENCE, BLOCK = 15, 3, 256
#: Blocks that are read before the others are held against what they gave.
FIRST_BLOCKS = 4
#: Weight of the vote that stands for the share of toxic examples without any term.
PRIOR_VOTE = 0.1

_WORDS = re.compile(r"[^\W\d_]+")


def terms_of(text: str | None, heads: set[str] | None = None) -> Counter:
    """Words in lower case and the beginnings of longer words, with their counts.

    With ``heads`` only words that begin with one of these letters, which are
    as many as the shortest stem has, or fewer for a shorter word.
    """
    words = Counter(_WORDS.findall((text or "").lower()))
    if heads is not None:
        words = {word: n for word, n in words.items() if word[: STEMS[0]] in heads}
    found = Counter(words)
    for word, n in words.items():
        for size in STEMS:
            if len(word) > size:
                found[word[:size] + "-"] += n
    return found


def _term_labels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        toxic, every = Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"], strict=True):
            terms = terms_of(text).keys()
            every.update(terms)
            if label:
                toxic.update(terms)
        yield pd.DataFrame({"term": list(every), "n": list(every.values()), "n_toxic": [toxic[t] for t in every]})


def telling_terms(examples: DataFrame) -> list[str]:
    """Terms that depend on the label.

    The chi-squared statistic of term and label treats both labels alike, so it
    works at any share of toxic examples. Copies of a text are one observation.
    """
    examples = examples.dropDuplicates(["text", "toxic"])
    total, toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == total:
        return []
    rate = toxic / total
    expected = F.col("n") * rate
    return [
        row.term
        for row in examples.mapInPandas(_term_labels, "term string, n long, n_toxic long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .where((F.col("n") >= LEAST_EXAMPLES) & (F.col("n") < total))
        .withColumn("chi2", (F.col("n_toxic") - expected) ** 2 / (expected * (1 - rate) * (1 - F.col("n") / total)))
        .where(F.col("chi2") >= LEAST_CHI2)
        .orderBy("term")
        .collect()
    ]


class ExampleIndex:
    """Labelled examples by term, in blocks with the greatest weight of each term.

    Examples with equal terms and counts are one entry with several votes.
    """

    def __init__(self, examples: pd.DataFrame, idf: np.ndarray):
        self.idf = idf
        entries: dict[tuple, list[tuple[int, int]]] = {}
        for terms, counts, label, doc in zip(examples["terms"], examples["counts"], examples["toxic"], examples["doc_id"], strict=True):
            entries.setdefault((tuple(terms), tuple(counts)), []).append((int(label), int(doc)))
        rest = entries.pop(((), ()), [])
        self.base = (sum(label for label, _ in rest) + 0.5) / (len(rest) + 10)
        vectors = {key: self.vector(*key) for key in entries}
        # Examples with the same leading terms share blocks, which keeps the bounds tight.
        known = sorted(entries, key=lambda key: (tuple(vectors[key][0][np.argsort(-vectors[key][1], kind="stable")][:3]), key))
        self.place = {key: i for i, key in enumerate(known)}
        self.n = np.array([len(entries[key]) for key in known], dtype=float)
        self.n_toxic = np.array([sum(label for label, _ in entries[key]) for key in known], dtype=float)
        self.ids = [sorted(doc for _, doc in entries[key])[:EVIDENCE] for key in known]
        size = [len(terms) for terms, _ in known]
        entry = np.repeat(np.arange(len(known)), size)
        term = np.array([t for terms, _ in known for t in terms], dtype=np.int64)
        weight = np.concatenate([np.zeros(0), *(vectors[key][1] for key in known)])
        order = np.argsort(term, kind="stable")
        self.entry, self.weight = entry[order], weight[order]
        self.starts = np.searchsorted(term[order], np.arange(len(idf) + 1))
        self.top = np.zeros((len(idf), len(known) // BLOCK + 1), dtype=np.float32)
        np.maximum.at(self.top, (term, entry // BLOCK), weight)
        self.calibration = (0.0, 1.0)

    def vector(self, terms, counts) -> tuple[np.ndarray, np.ndarray]:
        terms = np.asarray(terms, dtype=np.int64)
        weights = (1 + np.log(np.asarray(counts, dtype=float))) * self.idf[terms]
        return terms, weights / np.sqrt((weights**2).sum()) if len(terms) else weights

    def nearest(self, terms, counts, without: int | None = None, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Entries with the k most similar examples and all as similar as the last of them, most similar first.

        ``without`` names an entry that has one example less.
        """
        terms, weights = self.vector(terms, counts)
        at = np.concatenate([np.zeros(0, dtype=np.int64), *(np.arange(self.starts[t], self.starts[t + 1]) for t in terms)])
        entry, product = self.entry[at], self.weight[at] * np.repeat(weights, self.starts[terms + 1] - self.starts[terms])
        n = self.n
        if without is not None:
            n = n.copy()
            n[without] -= 1
        bounds = weights @ self.top[terms]
        reads = np.zeros(len(bounds), dtype=bool)
        reads[np.argsort(-bounds, kind="stable")[:FIRST_BLOCKS]] = True
        last = 0.0
        for _ in range(2):
            wanted = reads[entry // BLOCK]
            similar = np.round(np.bincount(entry[wanted], product[wanted], minlength=len(n)), 6)
            found = np.flatnonzero((similar > 0) & (n > 0))
            found = found[np.argsort(-similar[found], kind="stable")]
            enough = np.searchsorted(np.cumsum(n[found]), k)
            last = similar[found[enough]] if enough < len(found) else 0.0
            reads = bounds >= last - 1e-5
        found = found[similar[found] >= last]
        return found, similar[found]

    def vote(self, terms, counts, label: int | None = None) -> tuple[float, list[int]]:
        """Share of toxic among the nearest examples, and their ids; for an example with its label, among the others."""
        own = None if label is None else self.place.get((tuple(terms), tuple(counts)))
        found, similar = self.nearest(terms, counts, own) if len(terms) and len(self.n) else (np.zeros(0, dtype=int), np.zeros(0))
        n, n_toxic = self.n[found], self.n_toxic[found]
        if own is not None:
            n, n_toxic = n - (found == own), n_toxic - label * (found == own)
        share = (similar @ n_toxic + PRIOR_VOTE * self.base) / (similar @ n + PRIOR_VOTE)
        return float(share), [doc for i in found[:EVIDENCE] for doc in self.ids[i]][:EVIDENCE]

    def probability(self, share: np.ndarray) -> np.ndarray:
        shift, slope = self.calibration
        return 1 / (1 + np.exp(-(shift + slope * _logit(share))))


def _logit(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def calibrated(shares: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Shift and slope on the scale of log-odds that turn votes into the probability of the label."""
    x = np.column_stack([np.ones(len(shares)), _logit(shares)])
    # A slight pull towards leaving votes as they are keeps perfect votes finite.
    start, pull = np.array([0.0, 1.0]), np.array([1.0, 1.0])
    fit = start.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (labels - p) - pull * (fit - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
        fit += np.clip(step, -1, 1)
    return float(fit[0]), float(max(fit[1], 0.1))


def toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column) -> DataFrame:
    """Toxicity of every document: ``doc_id, score, predicted, evidence``.

    ``labels`` has ``doc_id, toxic`` (0 or 1); only documents where
    ``may_learn`` holds serve as examples, MAX_EXAMPLES at most, chosen by a
    hash of their text. Scores run from 0 to 1, and ``predicted`` is 1 from 0.5.
    ``evidence`` has the ids of the nearest examples; ids decide nothing else. A text without any
    telling term (null and empty ones too) has no neighbour and gets the share
    of toxic among such examples. Without toxic examples every score is low.
    Each row is scored on its own, repeated ids included.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    labelled = docs.join(labels.where(may_learn), "doc_id")
    chosen = stored(labelled.select("doc_id", "toxic", digest.alias("digest")).distinct().orderBy("digest", "toxic").limit(MAX_EXAMPLES), "chosen-examples")
    chosen = chosen.select("doc_id", "toxic").distinct()
    examples = stored(docs.join(F.broadcast(chosen), "doc_id"), "labelled-examples")
    terms = telling_terms(examples)
    place = {term: i for i, term in enumerate(terms)}
    heads = {term[: STEMS[0]] for term in terms}

    def known_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted((place[t], n) for t, n in terms_of(text, heads).items() if t in place) for text in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "terms": [[t for t, _ in f] for f in found], "counts": [[n for _, n in f] for f in found]}
            )

    vectors = stored(docs.mapInPandas(known_terms, "doc_id long, terms array<int>, counts array<int>"), "term-vectors")
    idf = 1 + np.log((1 + vectors.count()) / (1 + documents_having(vectors, len(terms))))
    index = ExampleIndex(vectors.join(F.broadcast(chosen), "doc_id").toPandas(), idf)
    spark = docs.sparkSession
    plain = spark.sparkContext.broadcast(index)

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shares = [plain.value.vote(t, n, label)[0] for t, n, label in zip(batch["terms"], batch["counts"], batch["toxic"], strict=True)]
            yield pd.DataFrame({"share": np.array(shares, dtype=float), "toxic": batch["toxic"]})

    votes = vectors.join(F.broadcast(chosen), "doc_id").mapInPandas(judged, "share double, toxic int").toPandas()
    index.calibration = calibrated(votes["share"].to_numpy(), votes["toxic"].to_numpy())
    fitted = spark.sparkContext.broadcast(index)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple, tuple[float, list[int]]] = {}
            results = []
            for t, n in zip(batch["terms"], batch["counts"], strict=True):
                key = (tuple(t), tuple(n))
                if key not in seen:
                    seen[key] = fitted.value.vote(t, n)
                results.append(seen[key])
            score = fitted.value.probability(np.array([s for s, _ in results], dtype=float))
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "score": score, "predicted": (score >= 0.5).astype(int), "evidence": [e for _, e in results]}
            )

    return vectors.mapInPandas(scored, "doc_id long, score double, predicted int, evidence array<long>")
