"""Health and recovery of streaming rollups from their state and staged micro-batches.

Micro-batches of a stream fold into its state in order of ``batch_id``, and a
state row carries the id of the last one that changed it. So the largest id in
a stream's state is the last micro-batch folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAIN = ["stream_id", "party_id", "business_card_account_nbr"]


def state_report(state: DataFrame, staged: DataFrame) -> DataFrame:
    """Per stream: last folded micro-batch, rows of state, micro-batches staged and still waiting."""
    folded = state.groupBy("stream_id").agg(F.max("batch_id").alias("last_folded_batch"), F.count("*").alias("state_rows"))
    batches = staged.select("stream_id", "batch_id").distinct()
    waiting = F.col("last_folded_batch").isNull() | (F.col("batch_id") > F.col("last_folded_batch"))
    return (
        folded.join(batches, "stream_id", "full_outer")
        .groupBy("stream_id", "last_folded_batch", F.coalesce("state_rows", F.lit(0)).alias("state_rows"))
        .agg(
            F.count("batch_id").alias("staged_batches"),
            F.count_if(F.col("batch_id").isNotNull() & waiting).alias("waiting_batches"),
        )
    )


def recovered_state(state: DataFrame, staged: DataFrame) -> DataFrame:
    """The state with every waiting micro-batch folded in once.

    Staged rows equal in all columns were staged again after a stop and count
    once. Folding the same staged rows into the result changes nothing.
    """
    folded = state.groupBy("stream_id").agg(F.max("batch_id").alias("last"))
    waiting = (
        staged.distinct()
        .join(folded, "stream_id", "left")
        .where("last is null or batch_id > last")
        .select(state.columns)
    )
    return (
        state.union(waiting)
        .groupBy(*GRAIN)
        .agg(
            F.sum("usd_amt").cast("decimal(28,2)").alias("usd_amt"),
            F.sum("tnx_count").alias("tnx_count"),
            F.min("first_tnx_date").alias("first_tnx_date"),
            F.max("last_tnx_date").alias("last_tnx_date"),
            F.max("batch_id").alias("batch_id"),
        )
    )
