import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import queries
from ledgerloom.llm.decontamination import contaminated
from ledgerloom.llm.divergence import common_words, quality_verdicts
from ledgerloom.llm.language import Network, languages
from ledgerloom.llm.toxicity import ExampleIndex, calibrated, toxicity


def test_nearest_examples_equal_a_full_scan():
    import pandas as pd

    rand = random.Random(1)
    vectors = [{rand.randrange(40): rand.randint(1, 2) for _ in range(rand.randint(0, 4))} for _ in range(3000)]
    vectors = [dict(sorted(v.items())) for v in vectors]
    labels = [i % 2 for i in range(3000)]
    examples = pd.DataFrame({"doc_id": range(3000), "terms": [list(v) for v in vectors], "counts": [list(v.values()) for v in vectors], "toxic": labels})
    index = ExampleIndex(examples, np.linspace(1, 5, 40))
    assert index.top.shape[1] > 4
    dense = np.zeros((3000, 40))
    for i, v in enumerate(vectors):
        terms, weights = index.vector(list(v), list(v.values()))
        dense[i, terms] = weights
    for i in range(0, 3000, 17):
        if vectors[i]:
            similar = np.round(dense @ dense[i], 6)
            last = max(np.sort(similar)[-15], 1e-6)
            found, theirs = index.nearest(list(vectors[i]), list(vectors[i].values()))
            assert index.n[found].sum() == (similar >= last).sum()
            assert (theirs * index.n[found]).sum() == pytest.approx(similar[similar >= last].sum())
            assert (theirs * index.n_toxic[found]).sum() == pytest.approx(similar[(similar >= last) & (np.array(labels) == 1)].sum())


def test_ids_decide_no_score(spark):
    # All texts and labels here are made up for the test.
    rand = random.Random(5)
    told = {0: ["thanks", "lovely"], 1: ["idiot", "moron"]}
    texts = [(f"{rand.choice(told[i % 3 // 2])} {rand.choice(['it', 'was', 'so'])}", i % 3 // 2) for i in range(240)]
    texts += [("idiot lovely", i % 2) for i in range(40)]
    scores = []
    for order in (list(range(280)), rand.sample(range(10_000), 280)):
        docs = spark.createDataFrame([(order[i], text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
        labels = spark.createDataFrame([(order[i], label) for i, (_, label) in enumerate(texts)], "doc_id long, toxic int")
        found = {r.doc_id: r.score for r in toxicity(docs, labels, F.lit(True)).collect()}
        scores.append([round(found[order[i]], 9) for i in range(280)])
    assert scores[0] == scores[1]
    assert scores[0][-1] == pytest.approx(0.5, abs=0.25)


def test_votes_become_probabilities():
    rand = np.random.default_rng(1)
    shares = rand.choice([0.05, 0.3, 0.6, 0.95], 20_000)
    odds = np.exp(-1 + 0.5 * np.log(shares / (1 - shares)))
    shift, slope = calibrated(shares, (rand.random(20_000) < odds / (1 + odds)).astype(float))
    assert (shift, slope) == (pytest.approx(-1, abs=0.1), pytest.approx(0.5, abs=0.05))
    assert all(np.isfinite(calibrated(np.array([0.01, 0.99] * 9), np.array([0, 1] * 9))))
    assert calibrated(np.zeros(0), np.zeros(0)) == (0.0, 1.0)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "fine words"), (3, "fine words")]])
def test_odd_rows_get_low_toxicity_and_no_language(spark, rows):
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(3, 0), (3, None), (1, 0)], "doc_id long, toxic int")
    found = toxicity(docs, labels, F.lit(True)).collect()
    assert len(found) == len(rows) and all(r.predicted == 0 and 0 <= r.score < 0.5 for r in found)
    assert [r.lang_pred for r in languages(docs, F.lit(True)).collect()] == ["und"] * len(rows)
    assert quality_verdicts(docs).where("kept").count() == 0
    assert contaminated(docs, spark.createDataFrame([(1, None, "...")], "item_id long, question string, answer string")).count() == 0


def test_texts_without_a_letter_have_no_language(spark):
    rows = [(i, f"the word of number {i}", "en") for i in range(30)] + [(i, f"le mot du numéro {i}", "fr") for i in range(30, 60)]
    docs = spark.createDataFrame([*rows, (90, "½ ² ① Ⅷ 12", None), (91, "½ é", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in languages(docs, F.lit(True)).where("doc_id >= 90").collect()}
    assert found[90] == "und" and found[91] in ("en", "fr")


def test_held_out_toxicity_and_language(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scores = queries.toxicity_scores(spark, sf001).join(labels, "doc_id").where("held_out")
    right = scores.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("double"))).first()[0]
    assert right > 0.95
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).join(docs, "doc_id").where("held_out and lang_pred <> 'und'")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95


@pytest.mark.parametrize("toxic_of_ten", [1, 3, 6, 9])
def test_toxic_texts_are_told_apart_at_any_share_of_toxic_labels(spark, toxic_of_ten):
    # All texts and labels here are made up for the test.
    rand = random.Random(4)
    filler = [f"{a}{b}" for a in "bcdfg" for b in ("al", "em", "ir", "os")]
    toxic = {i: int(i % 10 < toxic_of_ten) for i in range(400)}
    told = {0: ["thanks", "lovely"], 1: ["idiot", "moron"]}
    rows = [(i, " ".join([*rand.sample(filler, 8), rand.choice(told[label])])) for i, label in toxic.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity(docs, labels, F.col("doc_id") < 300).collect()}
    assert found == toxic


def test_gradients_equal_differences():
    network, words, labels = Network(["a", "b", "c"]), [b"abc", b"z", b"hello"], np.array([0, 1, 2])
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}

    def loss():
        log_p, length = network.positions(words)
        real = np.arange(len(log_p))[:, None] < length
        return -(log_p[:, np.arange(3), labels] * real).sum() / real.sum()

    found = network.gradients(words, labels)
    for name, at in (("out", (20, 1)), ("forward_in", (98, 5)), ("forward_state", (2, 40)), ("backward_in", (108, 40))):
        value, losses = network.weights[name][at], []
        for change in (1e-3, -1e-3):
            network.weights[name][at] = value + change
            losses.append(loss())
        network.weights[name][at] = value
        assert found[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=0.02, abs=1e-5)


def test_items_are_found_anywhere_in_a_document(spark):
    rand = random.Random(2)
    words = [f"w{i}" for i in range(900)]
    text = lambda n: " ".join(rand.choice(words) for _ in range(n))
    items = [(i, text(rand.randint(3, 40)), text(4)) for i in range(80)]
    rows = [(i, f"{text(i * 7)} {items[i][1]} {items[i][2]} {text(60)}") for i in range(80)] + [(100 + i, text(400)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame(items, "item_id long, question string, answer string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(80)}


def test_an_item_of_one_sentence_is_found_by_its_order_of_words(spark):
    item = "What is the capital of France?"
    other = [f"Item {i} asks for number {i * 7}. It is {i}." for i in range(20)]
    items = spark.createDataFrame(list(enumerate([item, *other])), "item_id long, text string")
    texts = ["France is a country. The capital, what else, is of course Paris.", f"Quiz: {item} Paris."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contaminated(docs, queries.question_and_answer(items)).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 0)]


def test_a_short_question_is_found_by_its_order_of_words(spark):
    long = "This item is here to make the passages that are compared as long as they are in practice, with many words in them."
    items = spark.createDataFrame([(0, "What is DNA?", "A molecule."), (1, long, "Yes.")], "item_id long, question string, answer string")
    texts = ["DNA is long. We ask what a cell does with it, and how a molecule of this size fits.", "What is DNA? A molecule.", "Quiz: what is DNA? It is a molecule."]
    found = contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 0), (2, 0)]


def test_ordinary_texts_of_a_rare_language_are_kept(spark):
    rand = random.Random(8)
    english = lambda: " ".join(f"{rand.choice(['the', 'of', 'and'])} word{rand.randrange(10**6)}" for _ in range(40))
    rare = lambda: " ".join(f"sana{rand.randrange(10**6)}" for _ in range(80))
    rows = [(i, english(), "en") for i in range(1100)] + [(2000, rare(), "fi"), (2001, "sana " * 80, "fi"), (2002, rare(), "en")]
    verdicts = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("doc_id >= 2000")
    assert {r.doc_id: r.kept for r in verdicts.collect()} == {2000: True, 2001: False, 2002: False}


def test_quality_counts_equal_plain_python(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "a b c a b c"), (-4, " \n\x0b x y \n# x y \n\n"), (-5, "a a a a")], "doc_id long, text string")
    docs = docs.select("doc_id", "text", "lang").unionByName(odd, allowMissingColumns=True)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality_verdicts(docs).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_a_further_language_is_judged_by_its_own_words(spark):
    # All texts are made up for the test.
    rand = random.Random(6)

    def text(short, share=0.4):
        word = lambda: "".join(rand.choice("aeiklmnorstuv") for _ in range(7))
        return " ".join(rand.choice(short) if rand.random() < share else word() for _ in range(120))

    finnish, english = "ja on ei se oli hän".split(), "the of and to a in".split()
    rows = [(i, text(english), "en") for i in range(600)] + [(i, text(finnish), "fi") for i in range(600, 1200)]
    rows += [(2000, text(finnish), None), (2001, text(finnish, 0), "fi"), (2002, text(["qq"]), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(common_words(docs)) >= {*finnish, *english} - {"a"}
    kept = {r.doc_id: r.kept for r in quality_verdicts(docs).collect()}
    assert all(kept[i] for i in range(1200))
    assert (kept[2000], kept[2001], kept[2002]) == (True, False, False)
