"""Quality verdict from how far a text's histograms are from its language.

Two histograms describe a document: its characters by class, and its words
over the commonest words of each language, which are counted in the documents
themselves. Each language's reference is the mean histogram of its documents.
A document is judged by its Jensen-Shannon distance (0 to 1) to the nearest
reference, so a wrong or missing language label does no harm.

The mean over few documents is not steady. It is drawn towards the mean of all
languages, and documents of that language may be farther from it, both as far
as PRIOR_DOCS outweighs the number of its documents. Texts with few words have
noisy histograms; the rules for short and repetitive texts settle them before
any distance counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored
from ledgerloom.llm.words import BLANK, WORD, bound, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Greatest distances of an ordinary text from its language.
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 0.15, 0.24
#: The mean of all languages counts like so many documents in each reference.
PRIOR_DOCS = 50
#: Words of each language that get a bin of their own.
COMMON_WORDS = 6

SYMBOL = "[#*$%&|<>]"
CHARACTER_CLASSES = {
    "upper": "[A-ZÀ-ÖØ-Þ]",
    "digit": "[0-9]",
    "stop": "[.,;:!?'\"()-]",
    "symbol": r"[#*$%&|<>@=+_~^/\\{}\[\]]",
}


def repeated_words(found: Column) -> Column:
    """Words within three-word windows that occur twice or more, the first time included.

    Windows are compared by a 64-bit hash.
    """

    def positions(windows: Column) -> Column:
        same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
        twice = F.filter(
            windows, lambda w, i: same(w, F.get(windows, i - 1)) | same(w, F.get(windows, i + 1))
        )
        return F.sort_array(F.transform(twice, lambda w: w["at"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(p - F.get(at, i - 1), F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    def hashes(found: Column) -> Column:
        starts = F.slice(found, F.lit(1), F.greatest(F.size(found) - 2, F.lit(0)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, F.get(found, i + 1), F.get(found, i + 2)))

    def repeated(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            bound(bound(placed, positions), covered)
        )

    return bound(bound(found, hashes), repeated)


def common_words(docs: DataFrame, per_language: int = COMMON_WORDS) -> list[str]:
    """The commonest words of letters in the texts of each language, without repeats.

    Every word of every text is counted; only these few per language come back.
    """
    counted = (
        docs.where("lang is not null and text is not null")
        .select("lang", F.explode(F.split("text", f"{BLANK}+")).alias("word"))
        .groupBy("lang", "word")
        .count()
        .where(F.col("word").rlike(r"^\p{L}+$"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    best = counted.withColumn("place", place).where(F.col("place") <= per_language)
    return sorted({r.word for r in best.select("word").distinct().collect()})


def _word_counts(found: Column, wanted: list[str]) -> Column:
    """How often each wanted word stands in the text, in the order of ``wanted``."""
    common = F.concat(F.lit(" "), F.array_join(F.filter(found, lambda w: w.isin(wanted)), "  "), F.lit(" "))
    count = lambda text, w: (F.length(text) - F.length(F.replace(text, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)
    return bound(common, lambda text: F.array(*[count(text, w) for w in wanted]).cast("array<double>"))


def text_measures(docs: DataFrame, wanted: list[str]) -> DataFrame:
    """Counts of every document, also of its characters by class and of the wanted words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    measured = bound(
        words(text),
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"),
            repeated_words(found).alias("n_repeat_words"),
            _word_counts(found, wanted).alias("words"),
        ),
    )
    classes = [F.regexp_count(text, F.lit(members)) for members in CHARACTER_CLASSES.values()]
    return docs.select(
        "doc_id",
        "lang",
        measured.alias("of_words"),
        (F.length(text) - F.regexp_count(text, F.lit(BLANK))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        F.array(*classes).alias("classes"),
    ).select("doc_id", "lang", "of_words.*", "word_chars", "n_symbols", "n_dup_lines", "classes")


def _shares(counts: Column, total: Column) -> Column:
    """Counts as shares of a total, and the share of everything else."""
    shares = F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))
    return F.concat(shares, F.array(F.greatest(1 - F.aggregate(shares, F.lit(0.0), lambda a, b: a + b), F.lit(0.0))))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of the same bins, from 0 to 1."""
    part = lambda x, y: F.when(x > 0, x * F.log(2 * x / (x + y))).otherwise(0.0)
    parts = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    total = F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(total, F.lit(0.0)) / (2 * math.log(2)))


def language_references(measures: DataFrame, n_words: int) -> DataFrame:
    """Mean histograms per language, of documents long enough to judge, in one row.

    ``room`` is the share that the mean of all languages has in a reference.
    """
    bins = {"classes": len(CHARACTER_CLASSES) + 1, "words": n_words + 1}
    sums = [F.array(*[F.sum(F.col(name)[i]) for i in range(n)]).alias(name) for name, n in bins.items()]
    judged = measures.where(~F.col("base_failed") & F.col("lang").isNotNull())
    languages = judged.groupBy("lang").agg(F.count("*").alias("n"), *sums)
    every = F.broadcast(judged.agg(F.count("*").alias("all_n"), *[total.alias(f"all_{name}") for total, name in zip(sums, bins)]))

    def smoothed(name: str) -> Column:
        drawn = lambda own, all_: (own + PRIOR_DOCS * all_ / F.col("all_n")) / (F.col("n") + PRIOR_DOCS)
        return F.zip_with(name, f"all_{name}", drawn).alias(name)

    room = (PRIOR_DOCS / (F.col("n") + PRIOR_DOCS)).alias("room")
    return languages.join(every).agg(
        F.collect_list(F.struct("lang", room, smoothed("classes"), smoothed("words"))).alias("references")
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict per document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed`` (fewer than MIN_WORDS words, or over
    MAX_REPEAT_PERCENT % of them in repeated windows), ``kept``,
    ``class_distance`` and ``word_distance``. Null texts have no words and
    fail. Where no document has a language, the basic rules alone decide.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    wanted = common_words(docs)
    measures = stored(
        text_measures(docs, wanted)
        .withColumn("base_failed", failed)
        .withColumn("classes", _shares(F.col("classes"), F.col("word_chars")))
        .withColumn("words", _shares(F.col("words"), F.col("n_words"))),
        "text-measures",
    )
    # One row of a few numbers per language.
    references = F.broadcast(language_references(measures, len(wanted)))
    nearest = lambda name: F.array_min(
        F.transform("references", lambda reference: js_distance(F.col(name), reference[name]))
    )

    def near(name: str, limit: float) -> Column:
        room = lambda r: F.when(r["lang"] == F.col("lang"), r["room"] * (1 - limit)).otherwise(0.0)
        fits = lambda r: js_distance(F.col(name), r[name]) <= limit + room(r)
        return (F.size("references") == 0) | F.exists("references", fits)

    return (
        measures.join(references)
        .withColumn("class_distance", nearest("classes"))
        .withColumn("word_distance", nearest("words"))
        .withColumn("kept", ~F.col("base_failed") & near("classes", MAX_CLASS_DISTANCE) & near("words", MAX_WORD_DISTANCE))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "class_distance", "word_distance",
        )
    )
