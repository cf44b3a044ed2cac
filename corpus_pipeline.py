"""From raw documents to a training mix, stage by stage.

Each stage gets the documents that the one before it kept, written as Parquet
and read again. The first four filter or clean and return the columns of
``documents``; the last returns a row per use of a document, in training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.curriculum import training_order
from ledgerloom.llm.decontamination import contaminated
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.queries import held_out, question_and_answer
from ledgerloom.llm.repeated_lines import without_repeated_lines
from ledgerloom.llm.storage import stored
from ledgerloom.llm.toxicity import toxicity
from ledgerloom.sources.tables import read_folder_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected = rejected.select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, F.col("doc_id") == F.col("_rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents not predicted to be toxic."""
    labels = read_folder_table(spark, folder, "labels")
    return _without(docs, toxicity(docs, labels, ~held_out(5, 0)).where("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier document has, exactly or nearly."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("doc_id <> class_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any test item."""
    return _without(docs, contaminated(docs, question_and_answer(read_folder_table(spark, folder, "benchmark"))))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as the training run reads them, each source near its target."""
    return training_order(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` of the folder."""
    docs = read_folder_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
