"""Checks of the merchant target before and after a load, and of load history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import in_window, parse_date
from ledgerloom.functions.keys import party_key
from ledgerloom.functions.validity import is_valid_merchant
from ledgerloom.operators.rollup import facts_by_key
from ledgerloom.schema import AMOUNT, ENRICHMENT_COLUMNS, KEY, LOAD_DATE, METRICS, POSTED


def target_totals(target: DataFrame) -> DataFrame:
    """Rows, total amount and total transactions of the target (one row)."""
    return target.agg(
        F.count(F.lit(1)).alias("tgt_rows"),
        F.sum("total_usd_amount").cast("decimal(38,2)").alias("tgt_total_usd"),
        F.sum("total_tnx_count").cast("bigint").alias("tgt_total_tnx"),
    )


def expected_totals(facts: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """The same three figures from valid transactions (one row).

    Without a window every valid row counts, NULL posting dates included;
    with one only rows posted in ``[start_date, end_date)`` count. Rows are
    distinct key texts.
    """
    valid = facts.where(is_valid_merchant())
    if start_date is not None or end_date is not None:
        valid = valid.where(in_window(POSTED, parse_date(start_date), parse_date(end_date)))
    return valid.agg(
        F.count_distinct(party_key()).alias("expected_rows"),
        F.sum(AMOUNT).cast("decimal(28,2)").alias("expected_total_usd"),
        F.count(F.lit(1)).alias("expected_total_tnx"),
    )


def date_coverage(target: DataFrame) -> DataFrame:
    """Earliest first-seen and latest last-transaction date in the target."""
    return target.agg(
        F.min("first_occur_date").alias("min_first_occur"), F.max("last_tnx_date").alias("max_last_tnx")
    )


def post_load_validation(target: DataFrame, facts: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Target totals next to expected totals, their matches and the date coverage.

    Target rows and valid transactions are stacked into one frame and
    summarised by a single aggregate, so each table is scanned once and no
    join is planned. Two NULLs count as equal.
    """
    valid = facts.where(is_valid_merchant())
    if start_date is not None or end_date is not None:
        valid = valid.where(in_window(POSTED, parse_date(start_date), parse_date(end_date)))
    tgt = target.select(
        F.lit(True).alias("_tgt"),
        F.col("total_usd_amount").cast("decimal(38,2)").alias("_tusd"),
        F.col("total_tnx_count").alias("_ttnx"),
        F.col("first_occur_date").alias("_first"),
        F.col("last_tnx_date").alias("_last"),
    )
    exp = valid.select(F.lit(False).alias("_tgt"), party_key().alias("_key"), F.col(AMOUNT).alias("_amt"))
    both = tgt.unionByName(exp, allowMissingColumns=True)
    totals = both.agg(
        F.count_if(F.col("_tgt")).alias("tgt_rows"),
        F.sum("_tusd").cast("decimal(38,2)").alias("tgt_total_usd"),
        F.sum("_ttnx").cast("bigint").alias("tgt_total_tnx"),
        F.count_distinct("_key").alias("expected_rows"),
        F.sum("_amt").cast("decimal(28,2)").alias("expected_total_usd"),
        F.count_if(~F.col("_tgt")).alias("expected_total_tnx"),
        F.min("_first").alias("min_first_occur"),
        F.max("_last").alias("max_last_tnx"),
    )
    return totals.select(
        "tgt_rows",
        "tgt_total_usd",
        "tgt_total_tnx",
        "expected_rows",
        "expected_total_usd",
        "expected_total_tnx",
        F.col("tgt_rows").eqNullSafe(F.col("expected_rows")).alias("rows_match"),
        F.col("tgt_total_usd").eqNullSafe(F.col("expected_total_usd")).alias("usd_match"),
        F.col("tgt_total_tnx").eqNullSafe(F.col("expected_total_tnx")).alias("tnx_match"),
        "min_first_occur",
        "max_last_tnx",
    )


def target_key_validation(target: DataFrame) -> DataFrame:
    """Counts of key problems in the target (one row).

    Rows are first counted per key, then the per-key counts are summed, so
    the target is read once.
    """
    mismatch = F.col(KEY) != party_key()
    per_key = target.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(mismatch, F.lit(False))).alias("mismatched"),
        F.count_if(F.col(LOAD_DATE).isNull()).alias("null_dates"),
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_cnt"),
        F.coalesce(F.sum(F.when(F.col(KEY).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(KEY).isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
        F.coalesce(F.sum("mismatched"), F.lit(0)).cast("bigint").alias("mismatched_keys"),
        F.coalesce(F.sum("null_dates"), F.lit(0)).cast("bigint").alias("null_load_dates"),
    )


def merchant_metric_drift(target: DataFrame, facts: DataFrame) -> DataFrame:
    """Target merchants whose stored metrics differ from a recomputation."""
    fresh = facts_by_key(facts).select(KEY, *[F.col(m).alias(f"new_{m}") for m in METRICS])
    old = target.select(KEY, *[F.col(m).alias(f"old_{m}") for m in METRICS])
    both = old.join(fresh, on=KEY, how="inner")
    differs = reduce(
        lambda a, b: a | b, [~F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}")) for m in METRICS]
    )
    cols = [KEY] + [f"{side}_{m}" for m in METRICS for side in ("old", "new")]
    return both.where(differs).select(cols)


def target_change_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each key of either table as added, updated or unchanged, with changed columns.

    A full outer join on the key at merchant grain; columns are compared
    with NULL equal to NULL.
    """
    cols = [c for c in before.columns if c != KEY]
    b = before.select(KEY, *[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_in_b"))
    a = after.select(KEY, *[F.col(c).alias(f"_a_{c}") for c in cols], F.lit(True).alias("_in_a"))
    joined = b.join(a, on=KEY, how="full_outer")
    changed = reduce(
        lambda x, y: x + y,
        [(~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))).cast("int") for c in cols],
    )
    return joined.select(
        KEY,
        F.when(F.col("_in_b").isNull(), F.lit("added"))
        .when(F.col("_in_a").isNull(), F.lit("removed"))
        .when(changed > 0, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
        .alias("change"),
        F.when(F.col("_in_b").isNull() | F.col("_in_a").isNull(), F.lit(0))
        .otherwise(changed)
        .cast("int")
        .alias("changed_cols"),
    )


def enrichment_coverage(target: DataFrame) -> DataFrame:
    """Filled values per enrichment column, in one pass over the target."""
    counts = target.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in ENRICHMENT_COLUMNS]
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in ENRICHMENT_COLUMNS)
    long = counts.selectExpr("_rows", f"stack({len(ENRICHMENT_COLUMNS)}, {pairs}) AS (column_name, filled_cnt)")
    return long.select(
        "column_name",
        F.col("filled_cnt").cast("bigint").alias("filled_cnt"),
        F.when(F.col("_rows") > 0, F.col("filled_cnt") / F.col("_rows")).cast("double").alias("filled_share"),
    )


def dormant_merchants(target: DataFrame, facts: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Target merchants with no valid transaction posted in the window."""
    from ledgerloom.functions.dates import DEFAULT_END, DEFAULT_START

    start = parse_date(start_date, DEFAULT_START)
    end = parse_date(end_date, DEFAULT_END)
    active = (
        facts.where(is_valid_merchant() & in_window(POSTED, start, end))
        .select(party_key().alias(KEY))
        .distinct()
    )
    return target.join(active, on=KEY, how="left_anti").select(KEY, "last_tnx_date", LOAD_DATE)


def audit_run_summary(audit: DataFrame) -> DataFrame:
    """Runs, outcomes, unfinished runs and last success per job."""
    status = F.upper(F.trim(F.col("run_status")))
    ok = status == F.lit("SUCCESS")
    return (
        audit.distinct()
        .groupBy("job_name")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(ok).alias("successes"),
            F.count_if(status == F.lit("FAILED")).alias("failures"),
            F.count_if(F.col("final_ts").isNull()).alias("unfinished"),
            F.max(F.when(ok, F.col("final_ts"))).alias("last_success_ts"),
            F.sum(F.when(ok, F.col("record_count_diff"))).cast("bigint").alias("rows_added"),
        )
    )


def window_load_history(
    audit: DataFrame, windows: list, job_name: str = "card_merchants_windowed"
) -> DataFrame:
    """Per planned window, how often the batched job loaded it and with what outcome.

    Log rows equal in all columns count once; status is compared trimmed and
    ignoring case. ``state`` is ``loaded`` when some run succeeded, else
    ``failed`` when some run failed, else ``running`` when a run never ended,
    else ``never``. The planned windows come from the calendar (at most one
    per day of the range), so they are a small table.
    """
    spark = audit.sparkSession
    plan = spark.createDataFrame(windows, "window_start date, window_end date")
    status = F.upper(F.trim(F.col("run_status")))
    runs = (
        audit.where(F.col("job_name") == F.lit(job_name))
        .distinct()
        .groupBy("window_start", "window_end")
        .agg(
            F.count_if(status == F.lit("SUCCESS")).alias("success_runs"),
            F.count_if(status == F.lit("FAILED")).alias("failed_runs"),
            F.count_if(status == F.lit("RUNNING")).alias("running_runs"),
            F.max(F.when(status == F.lit("SUCCESS"), F.col("final_ts"))).alias("last_success_ts"),
        )
    )
    joined = plan.join(runs, on=["window_start", "window_end"], how="left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("success_runs", "failed_runs", "running_runs")]
    out = joined.select("window_start", "window_end", *counts, "last_success_ts")
    return out.withColumn(
        "state",
        F.when(F.col("success_runs") > 0, F.lit("loaded"))
        .when(F.col("failed_runs") > 0, F.lit("failed"))
        .when(F.col("running_runs") > 0, F.lit("running"))
        .otherwise(F.lit("never")),
    )
