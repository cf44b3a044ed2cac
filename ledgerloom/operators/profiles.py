"""Profiles of the transactions, used to plan loads and review dirty input.

All are aggregates with map-side combining; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import (
    DEFAULT_END,
    DEFAULT_START,
    in_window,
    month_start,
    parse_date,
    window_index,
)
from ledgerloom.functions.keys import legacy_key, party_key
from ledgerloom.functions.validity import invalid_reason, is_valid_merchant
from ledgerloom.schema import CARD_TXN_COLUMNS, KEY, KEY_PARTS, LOAD_DATE, POSTED


def partition_bounds(facts: DataFrame) -> DataFrame:
    """Earliest and latest posting date of valid transactions (one row)."""
    return facts.where(is_valid_merchant()).agg(
        F.min(POSTED).alias("min_dt"), F.max(POSTED).alias("max_dt")
    )


def monthly_histogram(facts: DataFrame) -> DataFrame:
    """Valid transactions per posting month, months ascending, NULL month last."""
    return (
        facts.where(is_valid_merchant())
        .groupBy(month_start(POSTED).alias("month"))
        .agg(F.count(F.lit(1)).alias("row_cnt"))
        .orderBy(F.asc_nulls_last("month"))
    )


def balanced_read_slices(facts: DataFrame, num: int = 64) -> DataFrame:
    """Posting-date cut points giving slices of about equal valid volume.

    Valid rows are counted per day (one row per calendar day survives the
    aggregate) and a running total gives each day its position. A day's
    slice is its position times ``num / N``, held back so that slice numbers
    rise by at most one per day and, when there are at least ``num`` days,
    every slice gets a day. Slices are half-open and contiguous from the
    first valid day to the day after the last, so every valid row falls in
    exactly one; each holds about ``N / num`` rows, off by at most the
    largest single day.
    """
    num = max(int(num), 1)
    days = (
        facts.where(is_valid_merchant() & F.col(POSTED).isNotNull())
        .groupBy(F.col(POSTED).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The day table is bounded by the calendar, so windows over all of it
    # stay small whatever the number of transactions.
    order = Window.orderBy("day")
    everything = Window.partitionBy()
    ranked = (
        days.withColumn("i", F.row_number().over(order))
        .withColumn("before", F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("total", F.sum("n").over(everything))
        .withColumn("day_cnt", F.count(F.lit(1)).over(everything))
        .withColumn("end", F.date_add(F.max("day").over(everything), 1))
        .withColumn("ideal", F.least(F.floor(F.col("before") * F.lit(num) / F.col("total")), F.lit(num - 1)))
        .withColumn("held", F.col("i") - 1 + F.min(F.col("ideal") - F.col("i") + 1).over(order))
        .withColumn("slot", F.greatest(F.col("held"), F.lit(num) - F.col("day_cnt") + F.col("i") - 1))
    )
    per_slot = ranked.groupBy("slot").agg(F.min("day").alias("lower"), F.max("end").alias("end"))
    w = Window.orderBy("slot")
    return per_slot.select(
        (F.row_number().over(w) - 1).cast("int").alias("slice_no"),
        "lower",
        F.coalesce(F.lead("lower").over(w), F.col("end")).alias("upper"),
    )


def late_arrival_profile(facts: DataFrame) -> DataFrame:
    """Rows and share per number of days between posting and loading."""
    both = facts.where(F.col(POSTED).isNotNull() & F.col(LOAD_DATE).isNotNull())
    per_lag = both.groupBy(F.datediff(LOAD_DATE, POSTED).cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("row_cnt")
    )
    return per_lag.select(
        "lag_days",
        "row_cnt",
        (F.col("row_cnt") / F.sum("row_cnt").over(Window.partitionBy())).cast("double").alias("share"),
    )


def duplicate_txn_report(facts: DataFrame) -> DataFrame:
    """Transactions that arrived more than once, with their number of copies.

    Rows are compared on all columns with NULL equal to NULL, which is what
    grouping does.
    """
    cols = [c for c in CARD_TXN_COLUMNS if c in facts.columns]
    return (
        facts.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def invalid_txn_quarantine(facts: DataFrame) -> DataFrame:
    """Rejected transactions with the first rule each breaks."""
    return facts.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def merchant_volume_top_k(facts: DataFrame, start_date=None, end_date=None, k: int = 10) -> DataFrame:
    """The ``k`` key texts with the most valid transactions in a window.

    Counted per key with map-side combining; only the per-key counts reach
    the top-k step, which Spark runs as a partial top-k per task.
    """
    start = parse_date(start_date, DEFAULT_START)
    end = parse_date(end_date, DEFAULT_END)
    valid = facts.where(is_valid_merchant() & in_window(POSTED, start, end))
    counts = valid.groupBy(party_key().alias(KEY)).agg(F.count(F.lit(1)).alias("row_cnt"))
    # The total is summed from the per-key counts, whose shuffle it reuses.
    total = counts.select(F.sum("row_cnt")).scalar()
    top = counts.orderBy(F.desc("row_cnt"), F.asc(KEY)).limit(int(k))
    w = Window.orderBy(F.desc("row_cnt"), F.asc(KEY))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        KEY,
        "row_cnt",
        (F.col("row_cnt") / total).cast("double").alias("share"),
    )


def merchant_nbr_variants(facts: DataFrame) -> DataFrame:
    """Merchant numbers seen under more than one spelling of the key.

    Tuples are first reduced to one row each, so the per-number step sees at
    most one row per spelling.
    """
    tuples = facts.where(is_valid_merchant()).groupBy(*KEY_PARTS).agg(F.count(F.lit(1)).alias("n"))
    return (
        tuples.groupBy("merchant_nbr")
        .agg(
            F.count(F.lit(1)).alias("variant_cnt"),
            F.count_distinct(party_key()).alias("party_cnt"),
            F.sum("n").cast("bigint").alias("row_cnt"),
        )
        .where(F.col("variant_cnt") > 1)
    )


def legacy_key_collisions(facts: DataFrame) -> DataFrame:
    """Separator-less keys that merge two or more current key texts."""
    tuples = facts.where(is_valid_merchant()).groupBy(*KEY_PARTS).agg(F.count(F.lit(1)).alias("n"))
    keyed = tuples.select(legacy_key().alias("legacy_key"), party_key().alias(KEY), "n")
    return (
        keyed.groupBy("legacy_key")
        .agg(F.count_distinct(KEY).alias("party_cnt"), F.sum("n").cast("bigint").alias("row_cnt"))
        .where(F.col("party_cnt") > 1)
    )


def key_collision_report(facts: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Key texts produced by more than one merchant tuple in a window."""
    start = parse_date(start_date, DEFAULT_START)
    end = parse_date(end_date, DEFAULT_END)
    tuples = (
        facts.where(is_valid_merchant() & in_window(POSTED, start, end))
        .groupBy(*KEY_PARTS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        tuples.groupBy(party_key().alias(KEY))
        .agg(F.count(F.lit(1)).alias("tuple_cnt"), F.sum("n").cast("bigint").alias("total_tnx_count"))
        .where(F.col("tuple_cnt") > 1)
    )


def pending_load_dates(facts: DataFrame, target: DataFrame) -> DataFrame:
    """Load dates of valid transactions that the target has not seen, with volume."""
    loaded = target.select(F.col(LOAD_DATE)).where(F.col(LOAD_DATE).isNotNull()).distinct()
    valid = facts.where(is_valid_merchant() & F.col(LOAD_DATE).isNotNull())
    # One row per calendar day on the target side: a size bound by the calendar.
    pending = valid.join(F.broadcast(loaded), on=LOAD_DATE, how="left_anti")
    return pending.groupBy(LOAD_DATE).agg(
        F.count(F.lit(1)).alias("row_cnt"), F.count_distinct(party_key()).alias("merchant_cnt")
    )


def late_rows_after_load(
    facts: DataFrame,
    audit: DataFrame,
    anchor,
    window_days: int = 7,
    job_name: str = "card_merchants_windowed",
) -> DataFrame:
    """Per successfully loaded window, the valid rows that arrived after its last load.

    A windowed load only sees the rows loaded before it ran; rows posted in
    its window but loaded on a later day are missing from the target until
    the window is loaded again. Windows are the ``window_days``-long windows
    from ``anchor``, or shorter where the load's end date cut them, that the audit log records as successful for
    ``job_name`` (status compared trimmed and ignoring case). Transactions are
    first counted per (posting date, load date), so only that small table meets
    the window summary in the join.
    """
    start = parse_date(anchor)
    w = max(int(window_days), 1)
    ok = audit.where(
        (F.col("job_name") == F.lit(job_name)) & (F.upper(F.trim(F.col("run_status"))) == F.lit("SUCCESS"))
    )
    windows = ok.groupBy("window_start", "window_end").agg(F.max("final_ts").alias("last_load_ts")).where(
        F.col("window_start").isNotNull()
        & (F.col("window_end") > F.col("window_start"))
        & (F.col("window_end") <= F.date_add("window_start", w))
        & (F.pmod(F.datediff("window_start", F.lit(start)), F.lit(w)) == 0)
    )
    per_day = (
        facts.where(is_valid_merchant() & F.col(POSTED).isNotNull())
        .withColumn("window_start", F.date_add(F.lit(start), window_index(POSTED, start, w) * F.lit(w)))
        .groupBy("window_start", POSTED, LOAD_DATE)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("usd_amt").alias("usd"))
        .withColumnRenamed("window_start", "_start")
    )
    in_window = (F.col("_start") == F.col("window_start")) & (F.col(POSTED) < F.col("window_end"))
    late = F.col(LOAD_DATE) > F.to_date(F.col("last_load_ts"))
    return (
        windows.join(per_day, in_window, "left")
        .groupBy("window_start", "window_end", "last_load_ts")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("posted_rows"),
            F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("bigint").alias("late_rows"),
            F.sum(F.when(late, F.col("usd"))).cast("decimal(28,2)").alias("late_usd"),
        )
    )
