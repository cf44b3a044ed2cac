"""Merchant rollups: card transactions to one row per merchant.

A merchant is a distinct tuple of the ten key parts; NULL counts as its own
value and text is compared exactly. Every rollup here is a plain
``groupBy().agg()``, so Spark aggregates map-side before the shuffle and the
one exact distinct count is planned as a two-level aggregate on
(merchant, account) and then (merchant). A merchant holding a large share of
the rows is therefore pre-combined in every task and never lands whole in one
task. The key text is built after grouping, once per merchant.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import (
    DEFAULT_END,
    DEFAULT_START,
    in_window,
    parse_date,
    plan_span,
    window_index,
    window_plan,
)
from ledgerloom.functions.keys import party_key
from ledgerloom.functions.sizes import parts_for
from ledgerloom.functions.validity import is_valid_merchant
from ledgerloom.schema import (
    ACCOUNT,
    AMOUNT,
    KEY,
    KEY_PARTS,
    LOAD_DATE,
    MONEY_SUM,
    POSTED,
    TARGET_SCHEMA,
)


def valid_facts(facts: DataFrame) -> DataFrame:
    """Transactions with a usable merchant number and category code."""
    return facts.where(is_valid_merchant())


def window_facts(facts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Valid transactions posted in ``[start, end)``."""
    return valid_facts(facts).where(in_window(POSTED, start, end))


def measures(
    account: str = ACCOUNT, amount: str = AMOUNT, posted: str = POSTED
) -> list[Column]:
    """The five merchant measures over raw transactions."""
    return [
        F.count_distinct(F.col(account)).alias("counter_party_cnt"),
        F.sum(F.col(amount)).cast(MONEY_SUM).alias("total_usd_amount"),
        F.count(F.lit(1)).alias("total_tnx_count"),
        F.max(F.col(posted)).alias("last_tnx_date"),
        F.min(F.col(posted)).alias("first_occur_date"),
    ]


def conform_to_target(
    df: DataFrame, load_date: dt.date | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Name, order and type the columns as the 55-column merchant target.

    Columns the frame lacks (network and enrichment) become typed NULLs. When
    ``load_date`` is given it is stamped on every row as ``record_load_date``.
    Columns named in ``keep`` follow the target columns unchanged.
    """
    if load_date is not None:
        df = df.withColumn(LOAD_DATE, F.lit(load_date))
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in TARGET_SCHEMA.fields
        ]
        + [F.col(c) for c in keep]
    )


def merchant_rollup(
    facts: DataFrame,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    load_date: dt.date | str | None = None,
) -> DataFrame:
    """Roll valid transactions of ``[start_date, end_date)`` up per merchant.

    One row per distinct tuple of the ten key parts, in the target shape:
    distinct non-NULL accounts, the sum of amounts (NULL if all are NULL), the
    row count with repeated rows counted, the first and last posting date,
    and ``load_date`` (today when not given). Two tuples may share a key
    text; both rows are returned.
    """
    start = parse_date(start_date, DEFAULT_START)
    end = parse_date(end_date, DEFAULT_END)
    stamp = parse_date(load_date, dt.date.today())
    rolled = window_facts(facts, start, end).groupBy(*KEY_PARTS).agg(*measures())
    return conform_to_target(rolled.withColumn(KEY, party_key()), stamp)


def merchant_rollup_prekeyed(
    facts: DataFrame,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    load_date: dt.date | str | None = None,
    key_col: str = KEY,
) -> DataFrame:
    """The merchant rollup grouped on a stored key column, trusted as stored.

    Rows whose stored key is NULL are left out. One row per distinct (stored
    key, ten parts); the stored text is kept even where it disagrees with the
    parts.
    """
    start = parse_date(start_date, DEFAULT_START)
    end = parse_date(end_date, DEFAULT_END)
    stamp = parse_date(load_date, dt.date.today())
    rolled = (
        window_facts(facts, start, end)
        .where(F.col(key_col).isNotNull())
        .groupBy(F.col(key_col).alias(KEY), *KEY_PARTS)
        .agg(*measures())
    )
    return conform_to_target(rolled, stamp)


def _batched_facts(
    facts: DataFrame,
    start_date,
    end_date,
    window_days: int,
    max_batches: int,
    clamp_end: bool = True,
) -> DataFrame:
    """Valid transactions inside the planned windows, tagged with ``batch_start``."""
    start = parse_date(start_date, DEFAULT_START)
    end = parse_date(end_date, DEFAULT_END)
    w = max(int(window_days), 1)
    span = plan_span(window_plan(start, end, w, max_batches, clamp_end))
    if span is None:
        return valid_facts(facts).where(F.lit(False)).withColumn("batch_start", F.lit(start))
    lo, hi = span
    idx = window_index(POSTED, start, w)
    return (
        window_facts(facts, lo, hi)
        .withColumn("batch_start", F.date_add(F.lit(start), idx * F.lit(w)))
    )


def window_batch_rollup(
    facts: DataFrame,
    start_date=None,
    end_date=None,
    window_days: int = 1,
    max_batches: int = 0,
    clamp_end: bool = True,
) -> DataFrame:
    """Per-window merchant figures in one pass.

    The window is a grouping column, so all windows are rolled up by one
    aggregate instead of one job per window. One row per (window, merchant
    tuple) with ``batch_start``, the key text and the five measures.
    """
    tagged = _batched_facts(facts, start_date, end_date, window_days, max_batches, clamp_end)
    rolled = tagged.groupBy("batch_start", *KEY_PARTS).agg(*measures())
    return rolled.select(
        "batch_start",
        party_key().alias(KEY),
        *KEY_PARTS,
        "counter_party_cnt",
        "total_usd_amount",
        "total_tnx_count",
        "first_occur_date",
        "last_tnx_date",
    )


STAGE_COLUMNS = ["batch_start", *KEY_PARTS, ACCOUNT, "usd_sum", "row_cnt", "first_dt", "last_dt"]


def stage_batch_partials(
    facts: DataFrame,
    start_date=None,
    end_date=None,
    window_days: int = 1,
    max_batches: int = 0,
) -> DataFrame:
    """Per-window partial results at account grain.

    Keeping the account in the grain lets a later merge count distinct
    accounts exactly across windows; amounts, counts and dates simply add up
    or take extremes. A window's rows depend only on that window's facts.
    """
    tagged = _batched_facts(facts, start_date, end_date, window_days, max_batches)
    return (
        tagged.groupBy("batch_start", *KEY_PARTS, ACCOUNT)
        .agg(
            F.sum(AMOUNT).cast(MONEY_SUM).alias("usd_sum"),
            F.count(F.lit(1)).alias("row_cnt"),
            F.min(POSTED).alias("first_dt"),
            F.max(POSTED).alias("last_dt"),
        )
        .select(*STAGE_COLUMNS)
    )


def cluster_by_window(partials: DataFrame) -> DataFrame:
    """Arrange staged partials for a write partitioned by ``batch_start``.

    Range partitioning on (window, key parts, account) gives each task a
    contiguous run of windows, so the write makes about one file per task
    plus one per window boundary instead of one per task and window, and a
    busy window is still spread over several tasks.
    """
    return partials.repartitionByRange(parts_for(partials), "batch_start", *KEY_PARTS, ACCOUNT)


def write_staged_partials(partials: DataFrame, path: str) -> None:
    """Write staged partials partitioned by ``batch_start``, replacing only their windows.

    Dynamic partition overwrite replaces the folders of the windows present
    in ``partials`` and leaves every other staged window as it was, so a
    window can be re-staged on its own.
    """
    (
        cluster_by_window(partials)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_start")
        .parquet(path)
    )


def merge_staged_partials(partials: DataFrame, load_date=None) -> DataFrame:
    """Merge staged partials of any set of windows into exact merchant rows.

    Partials of one (merchant, account) from several windows are first
    combined, so each account is counted once per merchant; then the
    merchant rows are built in the target shape.
    """
    stamp = parse_date(load_date, dt.date.today())
    per_account = partials.groupBy(*KEY_PARTS, ACCOUNT).agg(
        F.sum("usd_sum").alias("usd_sum"),
        F.sum("row_cnt").alias("row_cnt"),
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
    )
    merged = per_account.groupBy(*KEY_PARTS).agg(
        F.count(ACCOUNT).alias("counter_party_cnt"),
        F.sum("usd_sum").cast(MONEY_SUM).alias("total_usd_amount"),
        F.sum("row_cnt").cast("bigint").alias("total_tnx_count"),
        F.max("last_dt").alias("last_tnx_date"),
        F.min("first_dt").alias("first_occur_date"),
    )
    return conform_to_target(merged.withColumn(KEY, party_key()), stamp)


def approx_counterparties(
    facts: DataFrame,
    start_date=None,
    end_date=None,
    relative_sd: float = 0.01,
) -> DataFrame:
    """Estimated distinct accounts per merchant with a HyperLogLog sketch.

    One aggregate with no distinct-count shuffle: each task builds a small
    sketch per merchant and only sketches are shuffled. A sketch grows with
    the accounts it has seen, so the many merchants with few accounts take
    little memory. Groups and key columns are exact; with ``relative_sd=0.01``
    nearly all estimates fall within a few percent of the exact count, and an
    empty set gives 0.
    """
    start = parse_date(start_date, DEFAULT_START)
    end = parse_date(end_date, DEFAULT_END)
    # The error is 1.04 / sqrt(2 ** size); Spark takes sizes from 4 to 21.
    size = min(max(math.ceil(2 * math.log2(1.04 / relative_sd)), 4), 21)
    # Sketches pass over empty text, which is an account like any other; its hash is not empty.
    account = F.when(F.col(ACCOUNT).isNotNull(), F.xxhash64(ACCOUNT))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(account, F.lit(size)))
    rolled = (
        window_facts(facts, start, end).groupBy(*KEY_PARTS).agg(estimate.cast("bigint").alias("approx_counterparty_cnt"))
    )
    return rolled.select(party_key().alias(KEY), *KEY_PARTS, "approx_counterparty_cnt")


def facts_by_key(facts: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Measures of valid transactions over all dates, per key text.

    Tuples that share a key text are combined, so distinct accounts are
    counted once per key. ``extra`` adds more aggregate columns.
    """
    keyed = valid_facts(facts).withColumn(KEY, party_key())
    return keyed.groupBy(KEY).agg(*measures(), *extra)
