"""Whole-table rewrites: sandbox copies, a keyed copy, and layouts by month and by merchant key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.keys import party_key
from ledgerloom.functions.sizes import parts_for
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.schema import ACCOUNT, CARD_TXN_COLUMNS, KEY, KEY_PARTS, POSTED


def sandbox_snapshot(
    wh: Warehouse,
    facts: DataFrame,
    target: DataFrame,
    facts_copy: str = "card_txn_sandbox",
    frozen_copy: str = "merchant_target_frozen",
    working_copy: str = "merchant_target_sandbox",
) -> DataFrame:
    """Replace three sandbox tables with full copies for trial loads.

    A copy of the transactions, a frozen copy of the target to compare
    against, and a working copy of the target to load into. Each copy is
    published in one step, so an earlier table of that name is replaced
    whole. Returns one row per copy with its source and row count.
    """
    rows = []
    for name, source, df in (
        (facts_copy, "card_txn", facts),
        (frozen_copy, "merchant_target", target),
        (working_copy, "merchant_target", target),
    ):
        rows.append((name, source, wh.publish(name, df)))
    return wh.spark.createDataFrame(rows, "copy_name string, source_table string, row_count bigint")


def with_party_key(facts: DataFrame) -> DataFrame:
    """Every transaction with ``party_id`` recomputed from its ten key parts."""
    return facts.withColumn(KEY, party_key()).select(facts.columns)


def backfill_party_id(wh: Warehouse, facts: DataFrame, name: str = "card_txn_keyed") -> DataFrame:
    """Write the keyed copy of the transactions as a new table and return it.

    The original stays readable and unchanged; the new table only appears
    once it is complete.
    """
    wh.publish(name, with_party_key(facts))
    return wh.read(name)


def month_layout(facts: DataFrame) -> DataFrame:
    """Transactions with ``posted_month``, the first day of their posting month."""
    return facts.withColumn("posted_month", month_start(POSTED))


def write_month_layout(
    wh: Warehouse, facts: DataFrame, name: str = "card_txn_by_month", files_per_month: int = 0
) -> DataFrame:
    """Rewrite transactions partitioned by posting month, sorted by merchant key.

    Rows are range-partitioned on (month, key parts, account, posting date)
    before the write, so a busy month, and even a single merchant holding a
    large share of a month, is spread over several tasks instead of landing
    in one. Each file holds a sorted run of merchants: parquet min/max
    statistics then let merchant lookups skip most row groups, and a month
    filter prunes whole folders. The number of ranges follows the size of the
    table, or ``files_per_month`` if given.
    """
    laid = month_layout(facts)
    n = parts_for(laid)
    if files_per_month and files_per_month > 0:
        months = laid.select("posted_month").distinct().count()
        n = max(months * int(files_per_month), 1)
    order = ["posted_month", *KEY_PARTS, ACCOUNT, POSTED]
    ordered = laid.repartitionByRange(n, *order).sortWithinPartitions(*order)
    wh.publish(name, ordered, partition_by=["posted_month"])
    return wh.read(name).select(*CARD_TXN_COLUMNS, "posted_month")


def read_months(laid_out: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of the month layout posted in ``[start, end)``.

    Adds the month predicate that the partition folders can be pruned on;
    a filter on the posting date alone would not prune them.
    """
    first_month = start.replace(day=1)
    return laid_out.where(
        (F.col("posted_month") >= F.lit(first_month))
        & (F.col("posted_month") < F.lit(end))
        & (F.col(POSTED) >= F.lit(start))
        & (F.col(POSTED) < F.lit(end))
    )


def write_buckets(wh: Warehouse, df: DataFrame, name: str, buckets: int, *by: str) -> DataFrame:
    """Write ``df`` as a table in ``buckets`` buckets by the hash of the ``by`` columns.

    Jobs that group or join by these columns then read rows of one key
    together and need no shuffle of the table. An earlier table of that name
    is replaced in the catalog; its files stay.
    """
    (
        df.repartition(buckets, *by)
        .write.mode("overwrite")
        .bucketBy(buckets, *by)
        .sortBy(*by)
        .option("path", wh.new_location(name))
        .saveAsTable(wh.qualified(name), format="parquet")
    )
    return wh.read(name)


def write_key_layout(
    wh: Warehouse,
    facts: DataFrame,
    target: DataFrame,
    buckets: int = 0,
    facts_name: str = "card_txn_by_key",
    target_name: str = "merchant_target_by_key",
) -> tuple[DataFrame, DataFrame]:
    """Lay out transactions and target by merchant key, for jobs that match the two again and again.

    Transactions get their key recomputed and are bucketed by key and account:
    one merchant with a third of all transactions is spread over all buckets,
    and accounts can still be told apart without a shuffle. The target has a
    row per merchant and is bucketed by key alone. Both have the same number
    of buckets, by default one for each part of the transactions.
    """
    n = buckets if buckets > 0 else parts_for(facts)
    return (
        write_buckets(wh, with_party_key(facts), facts_name, n, KEY, ACCOUNT),
        write_buckets(wh, target, target_name, n, KEY),
    )


def spread_writers(df: DataFrame, writers: int, *keys: str) -> DataFrame:
    """Spread rows over ``writers`` tasks (one output file or connection each).

    With keys, rows with the same key go to the same writer, so parallel
    writers never touch the same key; ``writers <= 0`` leaves the
    partitioning alone.
    """
    if not writers or writers <= 0:
        return df
    return df.repartition(int(writers), *keys) if keys else df.repartition(int(writers))
