"""Ready-made runs over a folder of parquet tables.

Each function takes a Spark session and a folder holding the tables as
``<name>.parquet`` (``card_txn``, ``merchant_target``, ``copy_lines``,
``audit_log``) and returns its result as a DataFrame, using the default
parameters of the job it runs. Loads run in a fresh sandbox warehouse below
the session's shared checkpoint folder: the source tables are attached in
place and never written, the audit log is copied, and the returned frame is
the target as the load published it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import activity, checks, profiles, repair, versions
from ledgerloom.operators import merge as M
from ledgerloom.operators import rollup as R
from ledgerloom.plans import loads as L
from ledgerloom.plans import period_loads, sql_jobs, transfer
from ledgerloom.plans.audit import AUDIT_TABLE
from ledgerloom.plans.warehouse import Warehouse, shared_dir
from ledgerloom.schema import ENRICHMENT_COLUMNS, KEY
from ledgerloom.sinks import csv_export, tables
from ledgerloom.sources import copy_format as C
from ledgerloom.sources.record_files import RecordFormat
from ledgerloom.sources.sql_template import merchant_rollup_template, run_sql_template
from ledgerloom.sources.tables import read_folder_table, table_path
from ledgerloom.streaming import recovery

# A fixed run date, so that repeated runs give identical rows.
RUN_DATE = dt.date(2026, 1, 1)
# Batched runs: weekly windows over the two years of transactions.
BATCH_START = dt.date(2024, 1, 1)
BATCH_END = dt.date(2026, 1, 1)
BATCH_DAYS = 7


def facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_folder_table(spark, folder, "card_txn")


def target(spark: SparkSession, folder: str) -> DataFrame:
    return read_folder_table(spark, folder, "merchant_target")


def copy_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_folder_table(spark, folder, "copy_lines")


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_folder_table(spark, folder, "audit_log")


def sandbox(spark: SparkSession, folder: str, root: str | None = None) -> Warehouse:
    """A new warehouse with the folder's tables, ready for a trial load.

    Transactions, target and load files are attached where they are; loads
    publish new target versions inside the warehouse. The audit log is
    copied so that runs can append to it.
    """
    wh = Warehouse.create(spark, root)
    wh.attach(L.FACTS_TABLE, table_path(folder, "card_txn"))
    wh.attach(L.TARGET_TABLE, table_path(folder, "merchant_target"))
    wh.attach(L.COPY_LINES_TABLE, table_path(folder, "copy_lines"))
    wh.publish(AUDIT_TABLE, audit_log(spark, folder))
    return wh


def lasting_warehouse(spark: SparkSession, folder: str, root: str) -> Warehouse:
    """The warehouse at ``root``, which keeps its target and audit log from run to run.

    Transactions are read from ``folder`` each time; target and audit log are
    copied from there only when the warehouse has none yet.
    """
    wh = Warehouse.open(spark, root)
    wh.point(L.FACTS_TABLE, table_path(folder, "card_txn"))
    for name, read in ((L.TARGET_TABLE, target), (AUDIT_TABLE, audit_log)):
        if not wh.exists(name):
            wh.publish(name, read(spark, folder))
    return wh


def _target_after(wh: Warehouse) -> DataFrame:
    return wh.read(L.TARGET_TABLE)


# Rollups ------------------------------------------------------------------


def merchant_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: all valid transactions rolled up per merchant, target shape."""
    return R.merchant_rollup(facts(spark, folder), load_date=RUN_DATE)


def merchant_rollup_prekeyed(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup grouped on the stored ``party_id``."""
    return R.merchant_rollup_prekeyed(facts(spark, folder), load_date=RUN_DATE)


def sql_template_query(spark: SparkSession, folder: str) -> DataFrame:
    """The shipped merchant template run by Spark SQL over ``card_txn``."""
    facts(spark, folder).createOrReplaceTempView("card_txn")
    return run_sql_template(spark, merchant_rollup_template())


def window_batch_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly per-window merchant figures over the two years."""
    return R.window_batch_rollup(facts(spark, folder), BATCH_START, BATCH_END, BATCH_DAYS)


def stage_batch_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly partials at account grain, written partitioned by window and read back."""
    wh = Warehouse.create(spark)
    path = f"{wh.root}/merchant_stage"
    partials = R.stage_batch_partials(facts(spark, folder), BATCH_START, BATCH_END, BATCH_DAYS)
    R.write_staged_partials(partials, path)
    return spark.read.schema(partials.schema).parquet(path).select(*R.STAGE_COLUMNS)


def merge_staged_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly partials merged into exact merchant rows."""
    partials = R.stage_batch_partials(facts(spark, folder), BATCH_START, BATCH_END, BATCH_DAYS)
    return R.merge_staged_partials(partials, RUN_DATE)


def approx_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct accounts per merchant."""
    return R.approx_counterparties(facts(spark, folder))


# Loads ----------------------------------------------------------------------


def merchant_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full-range rollup upserted into the target by key, replacing whole rows."""
    wh = sandbox(spark, folder)
    L.full_refresh(wh, load_date=RUN_DATE)
    return _target_after(wh)


def replace_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Strict upsert; a NULL or repeated incoming key fails and leaves the target."""
    wh = sandbox(spark, folder)
    try:
        L.strict_replace(wh, load_date=RUN_DATE)
    except M.KeyConflictError:
        pass
    return _target_after(wh)


def bulk_append(spark: SparkSession, folder: str) -> DataFrame:
    """Plain insert; any key conflict fails and leaves the target."""
    wh = sandbox(spark, folder)
    try:
        L.append_load(wh, load_date=RUN_DATE)
    except M.KeyConflictError:
        pass
    return _target_after(wh)


def insert_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Full-range rollup rows added only where the target lacks their key."""
    wh = sandbox(spark, folder)
    L.insert_new(wh, load_date=RUN_DATE)
    return _target_after(wh)


def merchant_windowed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly windows loaded in date order; each key keeps its latest window."""
    wh = sandbox(spark, folder)
    L.windowed_load(wh, BATCH_START, BATCH_END, BATCH_DAYS, 0, RUN_DATE)
    return _target_after(wh)


def merchant_windowed_load_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The old batched load: a 30-day last window runs past the end date."""
    wh = sandbox(spark, folder)
    L.windowed_load(wh, BATCH_START, dt.date(2025, 12, 15), 30, 0, RUN_DATE, clamp_end=False)
    return _target_after(wh)


def merchant_staged_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly partials staged by window, merged into exact totals and upserted once."""
    wh = sandbox(spark, folder)
    L.staged_merge(wh, BATCH_START, BATCH_END, BATCH_DAYS, 0, RUN_DATE)
    return _target_after(wh)


def merchant_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """New load dates merged in: new merchants inserted, metrics refreshed, enrichment kept."""
    wh = sandbox(spark, folder)
    L.incremental_merge(wh, RUN_DATE)
    return _target_after(wh)


def windowed_load_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the weekly load recorded in the audit log."""
    wh = sandbox(spark, folder)
    return L.windowed_load_resume(wh, BATCH_START, BATCH_END, BATCH_DAYS, 0, RUN_DATE)


def copy_load_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """COPY load files parsed, bad lines quarantined, last line per key applied."""
    wh = sandbox(spark, folder)
    L.copy_load_ingest(wh)
    return _target_after(wh)


def query_copy_job(spark: SparkSession, folder: str) -> DataFrame:
    """The template job with the shipped merchant template, replace on, batching off."""
    wh = sandbox(spark, folder)
    L.query_copy_job(wh, L.JobSettings(sql=merchant_rollup_template()), load_date=RUN_DATE)
    return _target_after(wh)


def refresh_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows with their four metrics recomputed over all valid transactions."""
    return M.refresh_metrics(target(spark, folder), facts(spark, folder))


def key_layout_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The refreshed target from tables laid out by merchant key, which the refresh need not shuffle."""
    by_key = tables.write_key_layout(Warehouse.create(spark), facts(spark, folder), target(spark, folder))
    return M.refresh_metrics_by_key(by_key[1], by_key[0])


def fill_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows with missing first-seen dates filled from the transactions."""
    return M.fill_first_seen(target(spark, folder), facts(spark, folder))


def skip_loaded_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose load date the target has not seen yet (SQL NOT IN)."""
    return M.skip_loaded_dates(facts(spark, folder), target(spark, folder))


# Import, export and layout --------------------------------------------------


def copy_line_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted COPY lines typed as target rows, with their positions."""
    return C.parse_copy_lines(copy_lines(spark, folder))


def copy_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """COPY lines that cannot load, with the first reason each fails."""
    return C.copy_line_rejects(copy_lines(spark, folder))


def resent_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """COPY loads that repeat an earlier load line for line."""
    return C.resent_load_report(copy_lines(spark, folder))


def csv_bulk_export(spark: SparkSession, folder: str) -> DataFrame:
    """COPY CSV lines of the target, written as text files and returned with their keys."""
    wh = Warehouse.create(spark)
    tgt = target(spark, folder)
    csv_export.export_copy_csv(tgt, f"{wh.root}/merchant_target_csv")
    return csv_export.copy_csv_lines(tgt)


def sandbox_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Sandbox copies of the transactions and a frozen and a working target."""
    wh = Warehouse.create(spark)
    return tables.sandbox_snapshot(wh, facts(spark, folder), target(spark, folder))


def backfill_party_id(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions with the merchant key stored on every row, as a new table."""
    wh = Warehouse.create(spark)
    return tables.backfill_party_id(wh, facts(spark, folder))


def read_optimized_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions rewritten by posting month, sorted by merchant key."""
    wh = Warehouse.create(spark)
    return tables.write_month_layout(wh, facts(spark, folder))


# Profiles and checks --------------------------------------------------------


def partition_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest posting date of valid transactions."""
    return profiles.partition_bounds(facts(spark, folder))


def monthly_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions per posting month, in month order."""
    return profiles.monthly_histogram(facts(spark, folder))


def balanced_read_slices(spark: SparkSession, folder: str) -> DataFrame:
    """64 posting-date slices with about equal valid volume."""
    return profiles.balanced_read_slices(facts(spark, folder), 64)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per number of days between posting and loading."""
    return profiles.late_arrival_profile(facts(spark, folder))


def duplicate_txn_report(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that arrived more than once, with their copies."""
    return profiles.duplicate_txn_report(facts(spark, folder))


def invalid_txn_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected transactions with reasons, written as their own table."""
    wh = Warehouse.create(spark)
    wh.publish("card_txn_quarantine", profiles.invalid_txn_quarantine(facts(spark, folder)))
    return wh.read("card_txn_quarantine")


def merchant_volume_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest merchant keys and their share of volume."""
    return profiles.merchant_volume_top_k(facts(spark, folder), k=10)


def merchant_nbr_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant numbers seen under several spellings of the key."""
    return profiles.merchant_nbr_variants(facts(spark, folder))


def legacy_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Separator-less keys that merge several current keys."""
    return profiles.legacy_key_collisions(facts(spark, folder))


def key_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Key texts produced by more than one merchant tuple."""
    return profiles.key_collision_report(facts(spark, folder))


def pending_load_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Load dates of valid transactions the target has not seen, with volume."""
    return profiles.pending_load_dates(facts(spark, folder), target(spark, folder))


def post_load_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Target totals against totals expected from the transactions."""
    return checks.post_load_validation(target(spark, folder), facts(spark, folder))


def target_key_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of NULL, repeated and inconsistent keys in the target."""
    return checks.target_key_validation(target(spark, folder))


def merchant_metric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants whose stored metrics differ from a recomputation."""
    return checks.merchant_metric_drift(target(spark, folder), facts(spark, folder))


def target_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Frozen target against the target after a trial full refresh."""
    wh = sandbox(spark, folder)
    L.full_refresh(wh, load_date=RUN_DATE)
    return checks.target_change_report(target(spark, folder), _target_after(wh))


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Filled values per enrichment column of the target."""
    return checks.enrichment_coverage(target(spark, folder))


def dormant_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Target merchants without valid transactions in the full range."""
    return checks.dormant_merchants(target(spark, folder), facts(spark, folder))


def late_rows_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each successfully loaded weekly window missed by arriving later."""
    return profiles.late_rows_after_load(facts(spark, folder), audit_log(spark, folder), BATCH_START, BATCH_DAYS)


def window_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load history of each planned weekly window of the batched job."""
    from ledgerloom.functions.dates import window_plan

    plan = window_plan(BATCH_START, BATCH_END, BATCH_DAYS)
    return checks.window_load_history(audit_log(spark, folder), plan)


def merchant_load_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Logged load runs against the target versions they published, and versions without a run."""
    runs, changes = (read_folder_table(spark, folder, name) for name in ("load_run", "target_change"))
    return versions.load_audit_trail(runs, changes)


def target_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Every target as it stood before its latest version, published beside the version history."""
    wh = Warehouse.create(spark)
    wh.publish("restored_targets", versions.content_before(read_folder_table(spark, folder, "target_change"), undo=1))
    return wh.read("restored_targets")


# Repairs and recovery -------------------------------------------------------


def txn_feed_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """The last delivery of each transaction; deliveries it replaced go to a table of their own."""
    wh = Warehouse.create(spark)
    feed = read_folder_table(spark, folder, "txn_feed")
    wh.publish("txn_clean", repair.clean_feed(feed))
    wh.publish("txn_superseded", repair.superseded_deliveries(feed, wh.read("txn_clean")))
    return wh.read("txn_clean")


def rejected_txn_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant numbers restored where the rest of the key leaves no doubt.

    Repaired transactions and those still rejected are written as two tables.
    """
    wh = Warehouse.create(spark)
    txn = facts(spark, folder)
    wh.publish("missing_numbers", repair.missing_numbers(txn))
    missing = wh.read("missing_numbers")
    rejected = repair.with_restored_numbers(txn, missing)
    wh.publish("card_txn_repaired", rejected.where("repaired").drop("repaired"))
    wh.publish("card_txn_quarantine", rejected.where("not repaired").drop("repaired"))
    return missing


def stream_state_report(spark: SparkSession, folder: str) -> DataFrame:
    """Health of each streaming rollup: state size, staged and waiting micro-batches."""
    state, staged = (read_folder_table(spark, folder, name) for name in ("stream_state", "stream_staged"))
    return recovery.state_report(state, staged)


def stream_state_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """State of stopped streaming rollups with their waiting micro-batches folded in."""
    wh = Warehouse.create(spark)
    state, staged = (read_folder_table(spark, folder, name) for name in ("stream_state", "stream_staged"))
    wh.publish("stream_state", recovery.recovered_state(state, staged))
    return wh.read("stream_state")


def audit_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, outcomes and last success per load job in the audit log."""
    return checks.audit_run_summary(audit_log(spark, folder))


# Loads over periods, files and several targets ----------------------------------


def target_file_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """The target moved to another warehouse through tab-separated text files."""
    wh = Warehouse.create(spark)
    form = RecordFormat(delimiter="\t", quote='"', escape="\\", null_token="NULL")
    path = f"{wh.root}/merchant_target_files"
    transfer.export_target(target(spark, folder), path, form)
    transfer.load_files(wh, path, form)
    return _target_after(wh)


def sql_job_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction volumes by three columns, each in a target of its own, and one job that fails."""
    wh = sandbox(spark, folder)
    columns = {"by_category": "merchant_sic_cde", "by_country": "merchant_country_cde", "broken": "no_such_column", "by_load_date": "record_load_date"}
    jobs = [sql_jobs.SqlJob(name, sql_jobs.volume_by(column)) for name, column in columns.items()]
    return sql_jobs.job_report(wh, sql_jobs.run_sql_jobs(wh, jobs))


def lasting_target_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The target loaded period by period, each load in a process of its own."""
    root = f"{shared_dir(spark)}/merchants_{uuid.uuid4().hex[:12]}"
    lasting_warehouse(spark, folder, root)
    return period_loads.load_periods(spark, folder, root, load_date=RUN_DATE, writers=2)


def undoable_target_loads(spark: SparkSession, folder: str) -> DataFrame:
    """What three loads and the undo of the last one changed in the target."""
    wh = sandbox(spark, folder)
    for start, end in period_loads.periods(("2025-01-01", "2025-07-01")):
        period_loads.logged_refresh(wh, start, end, RUN_DATE)
    period_loads.undo_last_load(wh)
    return period_loads.change_log(wh)


def touched_merchant_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """New figures of the merchants that the latest transactions touch, loaded into the target."""
    wh = sandbox(spark, folder)
    held = target(spark, folder).select(KEY, F.lit(True).alias("held"))
    touched = L.materialize(wh, activity.touched_merchants(facts(spark, folder), RUN_DATE), "merchant_touched")
    L.run_audited(wh, "card_merchants_touched", lambda current: activity.with_metrics(current, touched))
    return touched.join(held, KEY, "left").select(*touched.columns, F.col("held").isNotNull().alias("in_target"))


def procedure_parity_check(spark: SparkSession, folder: str) -> DataFrame:
    """What the full refresh would change for each merchant against the incremental merge."""
    merged, refreshed = sandbox(spark, folder), sandbox(spark, folder)
    L.incremental_merge(merged, load_date=RUN_DATE)
    L.full_refresh(refreshed, load_date=RUN_DATE)
    shared = R.merchant_rollup(facts(spark, folder), load_date=RUN_DATE).groupBy(KEY).count().where("count > 1")
    return activity.load_differences(_target_after(merged), _target_after(refreshed), shared, ENRICHMENT_COLUMNS)


def merchant_spelling_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One row per merchant number with its main spelling, which is stored for every spelling."""
    wh = Warehouse.create(spark)
    grain = L.materialize(wh, activity.spelling_grain(facts(spark, folder)), "merchant_grain")
    spellings = L.materialize(wh, activity.main_spellings(grain), "merchant_main_spelling")
    return activity.merged_spellings(grain, spellings, target(spark, folder))


def merchant_trailing_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Each merchant's trailing twelve months at every month end, from stored monthly parts."""
    parts = L.materialize(Warehouse.create(spark), activity.monthly_parts(facts(spark, folder)), "merchant_months")
    return activity.trailing_activity(parts)
