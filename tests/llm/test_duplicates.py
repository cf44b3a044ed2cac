import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.linking import components, maybe_among
from ledgerloom.llm.near_duplicates import COMMON, near_duplicates, rare_shingles, shingle_weights
from ledgerloom.llm.repeated_lines import (
    _segment_keys,
    lines_within,
    repeated_lines,
    without_repeated_lines,
)
from ledgerloom.llm.shingles import shingle_sets

DOCS = "doc_id long, text string, source string, key long, id long"


def docs_of(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "s", 1, 2) for i, text in rows], DOCS)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(rand, text, n):
    letters = list(text)
    for _ in range(n):
        at, kind = rand.randrange(len(letters)), rand.random()
        if kind < 0.4:
            letters[at] = rand.choice("abcdé")
        elif kind < 0.7:
            letters.insert(at, rand.choice("abcdé"))
        else:
            del letters[at]
    return "".join(letters)


def classes_of(n, links):
    root = list(range(n))
    for i, j in links:
        a, b = root[i], root[j]
        root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_linked_lines_equal_plain_edit_distance():
    rand = random.Random(3)
    for edits in (1, 2, 4):
        lines = ["".join(rand.choice("abcdé") for _ in range(rand.randint(30, 80))) for _ in range(6)]
        lines += [edited(rand, rand.choice(lines), rand.randint(0, edits + 2)) for _ in range(25)]
        pairs = [(i, j) for i in range(31) for j in range(i) if distance(lines[i], lines[j]) <= edits]
        assert classes_of(31, lines_within(lines, np.arange(31), edits)) == classes_of(31, pairs)
        keys = {}
        batch = pa.RecordBatch.from_arrays([pa.array(range(31)), pa.array(lines)], ["id", "line"])
        for part in _segment_keys(iter([batch]), edits):
            for key, i in zip(part["key"].to_pylist(), part["id"].to_pylist(), strict=True):
                keys.setdefault(i, set()).add(key)
        assert all(lines[i] == lines[j] or keys[i] & keys[j] for i, j in pairs)


def test_repeated_lines_and_their_removal(spark):
    line = "The quick brown fox jumps over the lazy dog again"
    near = line.replace("quick", "quack").replace("again", "agains")
    own = "A line that no other document has in this small test"
    docs = docs_of(spark, [(1, f"{line}\nshort"), (2, f"short\n{own}\n{near}"), (3, line), (4, None), (5, ""), (6, "short")])
    found = {(r.doc_id, r.line_no): (r.class_doc, r.class_line, r.similar, r.first) for r in repeated_lines(docs).collect()}
    assert found == {(1, 0): (1, 0, True, True), (2, 2): (1, 0, True, False), (3, 0): (1, 0, True, False)}
    kept = without_repeated_lines(docs)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts == {1: f"{line}\nshort", 2: f"short\n{own}", 4: None, 5: "", 6: "short"}
    assert repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_repeat_too(spark):
    docs = docs_of(spark, [(1, "All rights reserved.\nyes\n\n  "), (2, "All right reserved.\nyet\n\n  "), (3, "yes\nAll rights reserved.\nOnce")])
    found = {(r.doc_id, r.line_no): (r.class_doc, r.class_line, r.similar) for r in repeated_lines(docs, min_chars=1).collect()}
    assert found == {(1, 0): (1, 0, True), (2, 0): (1, 0, True), (3, 1): (1, 0, True), (1, 1): (1, 1, False), (3, 0): (1, 1, False)}


def test_texts_of_short_lines_outlive_a_repeated_line(spark):
    notice = "This text may be copied and changed by anyone who names its author"
    docs = docs_of(spark, [(1, notice), (2, f"Roses are red\nViolets are blue\n{notice}"), (3, f"{notice}\n\n***"), (4, f"{notice}\n春眠")])
    kept = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert kept == {1: notice, 2: "Roses are red\nViolets are blue", 4: "春眠"}


def test_near_duplicates(spark):
    rand = random.Random(5)
    words = [f"word{i}" for i in range(4000)]
    text = " ".join(rand.sample(words, 300))
    near = text.split()
    near[100] = "changed"
    rows = [(1, text), (2, " ".join(near)), (3, text.upper() + "!"), (4, " ".join(rand.sample(words, 300)))]
    rows += [(5, None), (6, ""), (7, "..."), (8, "one two"), (9, "One, two."), (9, "One, two.")]
    result = {r.doc_id: (r.class_id, r.exact_of, r.n_in_class) for r in near_duplicates(docs_of(spark, rows)).collect()}
    assert result[1] == (1, 1, 3) and result[2] == (1, 2, 3) and result[3] == (1, 1, 3)
    assert all(result[i] == (i, i, 1) for i in (4, 5, 6, 7))
    assert result[8][0] == result[9][0] == 8
    assert near_duplicates(docs_of(spark, rows).limit(0)).count() == 0


def test_large_group_of_near_copies_is_one_class(spark):
    """A third of the documents are near copies of one text, more than fit one block."""
    rand = random.Random(6)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(700):
        copy = list(base)
        copy[rand.randrange(200)] = f"new{i}"
        rows.append((i, " ".join(copy)))
    rows += [(1000 + i, " ".join(f"v{i}x{j}" for j in range(30))) for i in range(1400)]
    result = near_duplicates(docs_of(spark, rows)).where("doc_id < 1000").groupBy("class_id").count().collect()
    assert [(r.class_id, r["count"]) for r in result] == [(0, 700)]


def test_copies_in_a_large_group_are_linked_by_plain_similarity(spark):
    """Two edits of their own leave any two copies about 0.81 alike, but less by weight."""
    rows = []
    for i in range(30):
        copy = [f"w{j}" for j in range(200)]
        copy[5 + 3 * i] = f"new{i}"
        copy[100 + 3 * i] = f"other{i}"
        rows.append((i, " ".join(copy)))
    rows += [(1000 + i, " ".join(f"v{i}x{j}" for j in range(30))) for i in range(60)]
    found = {r.doc_id: r.class_id for r in near_duplicates(docs_of(spark, rows)).collect()}
    assert found == {i: 0 if i < 1000 else i for i, _ in rows}


def test_components(spark):
    rand = random.Random(7)
    links = [(rand.randrange(300), rand.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 430)]
    found = {r.id: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    root = classes_of(500, links)
    assert all(found.get(i, i) == root[i] for i in range(500))


def test_shingles_do_not_depend_on_neighbours():
    texts = ["a b c d e f", None, "x", "A, b c D e f g", ""]
    together = [s.ids[s.starts[i] : s.starts[i + 1]].tolist() for s in shingle_sets(pa.array(texts)) for i in range(5)]
    alone = [next(shingle_sets(pa.array([t], pa.string()))).ids.tolist() for t in texts]
    assert together == alone
    assert set(together[0]) < set(together[3]) and together[1] == together[4] == []


def test_filter_by_bitmap_keeps_every_wanted_row_and_few_others(spark):
    rows = spark.range(-20_000, 20_000).withColumn("text", F.col("id").cast("string"))
    wanted = rows.where("id % 7 = 0").select("id")
    kept = maybe_among(rows, wanted.union(wanted))
    assert kept.columns == ["id", "text"]
    assert kept.join(wanted, "id").count() == wanted.count()
    assert kept.count() < 1.01 * wanted.count()
    assert maybe_among(rows, wanted.limit(0)).isEmpty()


def test_common_shingles_equal_a_full_count(spark):
    rand = random.Random(8)
    common = [" ".join(f"c{i}x{k}" for k in range(5)) for i in range(12)]
    texts = [
        " . ".join([*(c for i, c in enumerate(common) if rand.random() < 0.02 * (i + 1)), *(f"w{rand.random()}" for _ in range(9))])
        for _ in range(1500)
    ] + ["", None] * 700
    rand.shuffle(texts)
    often = Counter(int(i) for sets in shingle_sets(pa.array(texts, pa.large_string())) for i in sets.ids)
    want = {i: 1 + np.log(1500 / n) for i, n in often.items() if n >= COMMON * 1500}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    ids, weights, _ = shingle_weights(rows)
    assert len(want) > 5 and dict(zip(map(int, ids), weights)) == pytest.approx(want)


def test_every_shingle_has_its_own_document_frequency(spark):
    rand = random.Random(9)
    parts = [" ".join(f"p{i}x{k}" for k in range(6)) for i in range(60)]
    texts = [" . ".join(rand.sample(parts, rand.randint(1, 3))) for _ in range(600)] + ["one two", "", "..."]
    sets = [{int(i) for i in next(shingle_sets(pa.array([t]))).ids} for t in texts]
    often = Counter(i for s in sets for i in s)
    common = np.array(sorted(often)[::7], dtype=np.uint64)
    # One row stands there twice and counts twice.
    texts.append(texts[0])
    often.update(sets[0])
    docs = spark.createDataFrame([(texts.index(t), t) for t in texts], "row long, text string").repartition(2)
    found = {r.row: r.rare for r in rare_shingles(docs, common).collect() if r.rare}
    known = set(common.tolist())
    want = {texts.index(t): [often[i] for i in sorted(s - known)] for t, s in zip(texts, sets, strict=False) if s - known}
    assert len(set(often.values())) > 5 and found == want


def test_rare_shingles_link_documents_by_their_own_weight(spark):
    """Two texts are 0.76 alike, but 0.81 by weight: what differs stands in 45 other texts, what they share in none."""
    frequent = [" ".join(f"f{i}x{k}" for k in range(16)) for i in range(2)]
    own = " ".join(f"own{k}" for k in range(104))
    rows = [(1, f"{own} {frequent[0]}"), (2, f"{own} {frequent[1]}")]
    rows += [(100 + i, " ".join([frequent[i % 2], *(f"v{i}x{k}" for k in range(40))])) for i in range(90)]
    rows += [(1000 + i, " ".join(f"u{i}x{k}" for k in range(5))) for i in range(1200)]
    found = {r.doc_id: r.class_id for r in near_duplicates(docs_of(spark, rows)).collect()}
    assert found == {i: 1 if i == 2 else i for i, _ in rows}
