"""Language of texts by a bidirectional gated recurrent network over bytes.

The network reads each word's bytes from both ends, its state starting anew
at every word, and gives every byte position a probability per language. The
document's probabilities are the geometric mean over all its positions. As a
word's labels do not depend on its neighbours, each distinct word of a batch
runs through the network once and counts as often as it occurs.

Training is plain numpy: the loss of every position is carried back through
time in both directions, with Adam steps over shuffled words of a bounded
sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The sample that is learnt from: documents per language, and words drawn from the whole of each.
SAMPLE_DOCS, SAMPLE_WORDS = 250, 80
HIDDEN, BATCH, EPOCHS, RATE = 16, 512, 3, 0.01
#: Longer words are read in pieces of this many bytes.
PIECE = 24
CHUNK = 2048
UNKNOWN = "und"


def _byte_rows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of bytes padded with 0, and their lengths."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    rows = np.zeros((len(words), int(length.max())), dtype=np.uint8)
    rows[np.arange(rows.shape[1]) < length[:, None]] = np.frombuffer(b"".join(words), dtype=np.uint8)
    return rows, length


def _mirrored(length: np.ndarray, width: int) -> np.ndarray:
    """For each position, the one that mirrors it within its word; padding stays in place."""
    at = np.arange(width)[None, :]
    return np.where(at < length[:, None], length[:, None] - 1 - at, at)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Parameters and passes of the network. Gates are held in the order update, reset, candidate."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.normal(size=shape) * 0.3).astype(np.float32)
        self.languages = languages
        self.weights = {"out": draw(2 * HIDDEN, len(languages)), "bias": np.zeros(len(languages), np.float32)}
        for side in ("forward", "backward"):
            self.weights |= {f"{side}_in": draw(256, 3 * HIDDEN), f"{side}_state": draw(HIDDEN, 3 * HIDDEN)}

    def _read(self, side: str, rows: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """States after each byte, and with ``keep`` what the way back needs."""
        table, recurrent = self.weights[f"{side}_in"], self.weights[f"{side}_state"]
        state = np.zeros((len(rows), HIDDEN), np.float32)
        states, steps = np.empty((rows.shape[1], len(rows), HIDDEN), np.float32), []
        for t in range(rows.shape[1]):
            given, carried = table[rows[:, t]], state @ recurrent
            gates = _sigmoid(given[:, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            candidate = np.tanh(given[:, 2 * HIDDEN :] + reset * carried[:, 2 * HIDDEN :])
            if keep:
                steps.append((state, update, reset, candidate, carried[:, 2 * HIDDEN :]))
            state = candidate + update * (state - candidate)
            states[t] = state
        return states, steps

    def _both(self, rows: np.ndarray, length: np.ndarray, keep: bool = False):
        mirror = _mirrored(length, rows.shape[1])
        ahead, steps = self._read("forward", rows, keep)
        back, back_steps = self._read("backward", np.take_along_axis(rows, mirror, 1), keep)
        back = back[mirror.T, np.arange(len(rows))]
        states = np.concatenate([ahead, back], axis=2)
        scores = states @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(axis=2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True)), states, (steps, back_steps), mirror

    def positions(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Log probabilities per byte position (position, word, language), and the words' lengths."""
        rows, length = _byte_rows(words)
        return self._both(rows, length)[0], length

    def gradients(self, words: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss per position, by backpropagation through time."""
        rows, length = _byte_rows(words)
        log_p, states, steps, mirror = self._both(rows, length, keep=True)
        real = (np.arange(rows.shape[1])[:, None] < length).astype(np.float32)[:, :, None]
        wrong = np.exp(log_p)
        wrong[:, np.arange(len(words)), labels] -= 1
        wrong *= real / real.sum()
        found = {"out": np.einsum("tnh,tnl->hl", states, wrong), "bias": wrong.sum(axis=(0, 1))}
        one_of = np.eye(256, dtype=np.float32)
        toward = wrong @ self.weights["out"].T
        for side, at, kept, order in (
            ("forward", slice(0, HIDDEN), steps[0], rows),
            ("backward", slice(HIDDEN, None), steps[1], np.take_along_axis(rows, mirror, 1)),
        ):
            own = toward[:, :, at]
            if side == "backward":
                own = own[mirror.T, np.arange(len(rows))]
            recurrent = self.weights[f"{side}_state"]
            table_change, state_change = np.zeros((256, 3 * HIDDEN), np.float32), np.zeros_like(recurrent)
            later = np.zeros((len(rows), HIDDEN), np.float32)
            for t in range(rows.shape[1] - 1, -1, -1):
                state, update, reset, candidate, carried = kept[t]
                total = own[t] + later
                of_candidate = total * (1 - update) * (1 - candidate**2)
                of_update = total * (state - candidate) * update * (1 - update)
                of_reset = of_candidate * carried * reset * (1 - reset)
                of_given = np.concatenate([of_update, of_reset, of_candidate], axis=1)
                of_carried = np.concatenate([of_update, of_reset, of_candidate * reset], axis=1)
                table_change += one_of[order[:, t]].T @ of_given
                state_change += state.T @ of_carried
                later = total * update + of_carried @ recurrent.T
            found |= {f"{side}_in": table_change, f"{side}_state": state_change}
        return found

    def fit(self, words: list[bytes], labels: np.ndarray, seed: int = 7) -> Network:
        random, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        spread = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for _ in range(EPOCHS):
            # Words of like length share a batch, so few steps are spent on padding.
            order = random.permutation(len(words))
            order = order[np.argsort(np.fromiter(map(len, words), np.int64, len(words))[order], kind="stable")]
            for start in random.permutation(np.arange(0, len(words), BATCH)):
                some = order[start : start + BATCH]
                step += 1
                for k, g in self.gradients([words[i] for i in some], labels[some]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    spread[k] = 0.99 * spread[k] + 0.01 * g * g
                    change = mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)
                    self.weights[k] -= np.float32(RATE) * change.astype(np.float32)
        return self


def pieces_of(text: str | None) -> list[bytes]:
    """Words in lower case as bytes, long ones in pieces."""
    words = (text or "").lower().encode("utf-8", "replace").split()
    if any(len(w) > PIECE for w in words):
        words = [w[i : i + PIECE] for w in words for i in range(0, len(w), PIECE)]
    return words


def _word_sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc, text, lang in zip(batch["doc_id"], batch["text"], batch["lang"], strict=True):
            words = pieces_of(text)
            random = np.random.default_rng(abs(int(doc)))
            some = random.choice(len(words), min(len(words), SAMPLE_WORDS), replace=False) if words else []
            yield pd.DataFrame({"lang": lang, "word": [words[i] for i in sorted(some)]}, columns=["lang", "word"])


def trained_network(docs: DataFrame, may_learn: Column) -> Network | None:
    """A network fitted to documents with a language where ``may_learn`` holds; None if there are none."""
    usable = docs.where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= SAMPLE_DOCS)
    chosen = F.broadcast(chosen.select("doc_id").distinct())
    sample = usable.join(chosen, "doc_id").select("doc_id", "text", "lang").mapInPandas(_word_sample, "lang string, word binary")
    sample = sample.toPandas().sort_values(["lang", "word"])
    if sample.empty:
        return None
    labels, languages = pd.factorize(sample["lang"], sort=True)
    return Network([str(x) for x in languages]).fit([bytes(w) for w in sample["word"]], labels)


def word_evidence(network: Network, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Per word: summed log probabilities of its positions, and positions labelled with each language."""
    n = len(network.languages)
    sums, labelled = np.zeros((len(words), n)), np.zeros((len(words), n), dtype=np.int64)
    order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
    for start in range(0, len(words), CHUNK):
        some = order[start : start + CHUNK]
        log_p, length = network.positions([words[i] for i in some])
        real = np.arange(len(log_p))[:, None] < length
        sums[some] = (log_p * real[:, :, None]).sum(axis=0)
        best = log_p.argmax(axis=2)
        labelled[some] = np.stack([((best == k) & real).sum(axis=0) for k in range(n)], axis=1)
    return sums, labelled


def languages(docs: DataFrame, may_learn: Column) -> DataFrame:
    """Language of every document: ``doc_id, lang_pred, score, labelled``.

    Learns from documents with a language where ``may_learn`` holds. ``score``
    is the probability of ``lang_pred``, and ``labelled`` counts the byte
    positions labelled with each language. Null texts and texts without a
    letter are ``und`` with score 0, as is everything if no language is known.
    Between equal languages the first by name wins.
    """
    session = docs.sparkSession
    shared = session.sparkContext.broadcast(trained_network(docs, may_learn))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network = shared.value
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.iloc[start : start + 500]
                found = [pieces_of(text) for text in batch["text"]]
                n_words = np.fromiter(map(len, found), np.int64, len(found))
                known = np.array([any(map(str.isalpha, text or "")) for text in batch["text"]], dtype=bool)
                if network is None or not known.any():
                    yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": UNKNOWN, "score": 0.0, "labelled": [{}] * len(batch)})
                    continue
                codes, distinct = pd.factorize(np.array([w for words in found for w in words], dtype=object))
                sums, labelled = word_evidence(network, list(distinct))
                ends = np.concatenate([[0], np.cumsum(n_words)])
                pooled = np.vstack([np.zeros(sums.shape[1]), np.cumsum(sums[codes], axis=0)])
                counts = np.vstack([np.zeros(sums.shape[1], int), np.cumsum(labelled[codes], axis=0)])
                pooled, counts = np.diff(pooled[ends], axis=0), np.diff(counts[ends], axis=0)
                share = np.exp(pooled / np.maximum(counts.sum(axis=1), 1)[:, None])
                share /= share.sum(axis=1, keepdims=True)
                best = share.argmax(axis=1)
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": np.where(known, np.array(network.languages, dtype=object)[best], UNKNOWN),
                        "score": np.where(known, share.max(axis=1), 0.0),
                        "labelled": [{k: int(n) for k, n in zip(network.languages, row, strict=True) if n} for row in counts],
                    }
                )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(
        predict, "doc_id long, lang_pred string, score double, labelled map<string, long>"
    )
