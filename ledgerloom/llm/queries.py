"""The corpus operators over a folder of Parquet tables.

Each function takes a session and a folder with ``documents``, ``labels``,
``pages`` and ``benchmark`` as ``<name>.parquet``, and applies its operator to
the whole table with production settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.credentials import credentials
from ledgerloom.llm.curriculum import curriculum
from ledgerloom.llm.decontamination import contaminated
from ledgerloom.llm.divergence import quality_verdicts
from ledgerloom.llm.language import languages
from ledgerloom.llm.main_text import page_texts
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.ranked_search import best_documents
from ledgerloom.llm.repeated_lines import repeated_lines
from ledgerloom.llm.toxicity import toxicity
from ledgerloom.llm.vector_codes import compressed
from ledgerloom.sources.tables import read_folder_table


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Test items split into question and answer: the last sentence is the answer.

    An item of one sentence is a question without an answer, so that the order
    of its words counts.
    """
    parts = r"(?s)^(.*?)([^.!?\n]*[.!?]?\s*)$"
    question, answer = (F.regexp_extract("text", parts, i) for i in (1, 2))
    several = question.rlike(r"[\p{L}\p{N}]")
    return benchmark.select(
        F.col("item_id").cast("long").alias("item_id"),
        F.when(several, question).otherwise(F.col("text")).alias("question"),
        F.when(several, answer).otherwise("").alias("answer"),
    )


def repeated_line_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of any length that repeat, exactly or within two edits, with the class each belongs to."""
    return repeated_lines(read_folder_table(spark, folder, "documents"), min_chars=1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    docs, labels = (read_folder_table(spark, folder, name) for name in ("documents", "labels"))
    held = held_out(5, 0)
    return toxicity(docs, labels, ~held).select("doc_id", held.alias("held_out"), "score", "predicted", "evidence")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    held = held_out(4, 2)
    found = languages(read_folder_table(spark, folder, "documents"), ~held)
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "labelled")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain test items, one row per document and item."""
    docs, benchmark = (read_folder_table(spark, folder, name) for name in ("documents", "benchmark"))
    return contaminated(docs, question_and_answer(benchmark))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_texts(read_folder_table(spark, folder, "pages"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicates(read_folder_table(spark, folder, "documents"))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return credentials(read_folder_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes from every document, in training order."""
    return curriculum(read_folder_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(read_folder_table(spark, folder, "documents"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that score highest for every test item."""
    return best_documents(*(read_folder_table(spark, folder, name) for name in ("documents", "benchmark")))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes of all embeddings, with their errors."""
    return compressed(read_folder_table(spark, folder, "embeddings"))
