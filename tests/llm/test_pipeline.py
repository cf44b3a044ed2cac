import random

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents(spark):
    # All texts, labels and test items here are made up for the test.
    rand = random.Random(9)
    line = lambda n: " ".join(f"w{rand.randrange(9999)}" for _ in range(n))
    texts = {i: "\n".join([line(30), "* * *", line(25), "yes", line(40)]) for i in range(30)}
    notice = "This text may be copied and changed by anyone who names the author of it"
    texts[2] += f"\n{notice}"
    texts[3] += f"\n{notice}"
    texts[40] = texts[2]
    texts[41] = texts[5].replace("yes", "no").replace(texts[5].split()[3], "changed")
    texts |= {50: None, 51: "", 52: texts[7] + "\nWhich of these rivers is the longest one in all of Europe? The Volga."}
    return spark.createDataFrame([(i, t, "en", "web", 1) for i, t in texts.items()], COLUMNS)


def test_copies_leave_whole(spark, documents):
    lines = corpus_pipeline.drop_repeated_lines(spark, documents, "")
    assert lines.columns == documents.columns
    texts = {r.doc_id: r.text for r in lines.collect()}
    before = {r.doc_id: r.text for r in documents.collect()}
    assert texts.keys() == before.keys()
    assert "copied and changed" in texts[2] and "copied and changed" not in texts[3]
    assert texts[50] is None and texts[51] == "" and texts[40] == before[40]
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, lines, "").collect()}
    assert kept == set(before) - {40, 41, 52}


def test_stages_take_odd_and_no_rows(spark, documents, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, "Which of these rivers is the longest one in all of Europe? The Volga."), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    odd = documents.where("doc_id >= 50")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        want = {50, 51} if name == "decontamination" else {50, 51, 52}
        assert {r.doc_id for r in stage(spark, odd, folder).collect()} == want, name
        assert stage(spark, odd, folder).columns == odd.columns
        assert stage(spark, odd.limit(0), folder).count() == 0
    assert {r.doc_id for r in corpus_pipeline.mix_sources(spark, odd, folder).collect()} == {52}


def test_near_copies_leave_by_what_only_they_share(spark):
    """Two texts are 0.76 alike, but 0.81 by weight, since 45 other texts have what differs."""
    # All texts here are made up for the test.
    words = lambda name, n: " ".join(f"{name}x{k}" for k in range(n))
    texts = {i: f"{words('own', 104)} {words(f'f{i}', 16)}" for i in (1, 2)}
    texts |= {100 + i: f"{words(f'f{1 + i % 2}', 16)} {words(f'v{i}', 40)}" for i in range(90)}
    texts |= {1000 + i: words(f"u{i}", 5) for i in range(1200)}
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in texts.items()], COLUMNS)
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == set(texts) - {2}
