"""Load jobs for the merchant target.

Each job reads the transactions and the current target from a
:class:`~ledgerloom.plans.warehouse.Warehouse`, builds the whole new target
as one Spark plan, publishes it in one step and appends audit rows. If
anything fails, a FAILED audit row with the error is written, the old target
stays in place and the error is raised again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import (
    DEFAULT_END,
    DEFAULT_START,
    in_window,
    parse_date,
    plan_span,
    window_index,
    window_plan,
)
from ledgerloom.operators import merge as M
from ledgerloom.operators import rollup as R
from ledgerloom.plans.audit import AUDIT_TABLE, AuditRecord, audit_frame, now
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.schema import KEY, POSTED
from ledgerloom.sinks.tables import spread_writers

FACTS_TABLE = "card_txn"
TARGET_TABLE = "merchant_target"
STAGE_TABLE = "merchant_stage"
WINDOWS_TABLE = "merchant_windows"


@dataclass
class LoadOutcome:
    """What a load did: target rows before and after, and its audit rows."""

    rows_before: int
    rows_after: int
    audit: list[AuditRecord] = field(default_factory=list)


def _default_load_date(load_date) -> dt.date:
    return parse_date(load_date, dt.date.today())


def run_audited(
    wh: Warehouse,
    job_name: str,
    build: Callable[[DataFrame], DataFrame],
    target: str = TARGET_TABLE,
    windows: list[tuple[dt.date, dt.date]] | None = None,
    window_counts: Callable[[DataFrame], list[int]] | None = None,
    writers: int = 0,
    tag: str | None = None,
) -> LoadOutcome:
    """Build the new target from the current one, publish it and audit the run.

    ``writers`` is the number of tasks that write the target; 0 leaves it to Spark.
    ``tag`` ends the name of the new version's folder.

    ``windows`` makes one audit row per window instead of one per run;
    ``window_counts`` then gives the target size after each window.
    """
    started = now()
    before: int | None = None
    records: list[AuditRecord] = []
    try:
        before = wh.count(target)
        current = wh.read(target)
        new_target = build(current).select(current.columns)
        counts = window_counts(current) if (windows and window_counts) else None
        after = wh.publish(target, spread_writers(new_target, writers), tag=tag)
    except Exception as err:
        text = f"{type(err).__name__}: {err}"
        spans = windows or [(None, None)]
        records = [
            AuditRecord(job_name, "FAILED", text, started, now(), before, None, lo, hi)
            for lo, hi in spans
        ]
        wh.append(AUDIT_TABLE, audit_frame(wh.spark, records))
        raise
    finished = now()
    if windows:
        sizes = counts or [after] * len(windows)
        prev = before
        for (lo, hi), size in zip(windows, sizes):
            records.append(
                AuditRecord(job_name, "SUCCESS", "load complete", started, finished, prev, size, lo, hi)
            )
            prev = size
    else:
        records.append(
            AuditRecord(job_name, "SUCCESS", "load complete", started, finished, before, after)
        )
    wh.append(AUDIT_TABLE, audit_frame(wh.spark, records))
    return LoadOutcome(before, after, records)


def full_refresh(
    wh: Warehouse,
    start_date=None,
    end_date=None,
    load_date=None,
    job_name: str = "card_merchants_full_refresh",
) -> LoadOutcome:
    """Roll up a date window and replace whole target rows by key.

    Replaced rows lose their enrichment columns and take the incoming first
    seen date; new keys are added; nothing is deleted. Incoming rows sharing
    a key text keep one row. Running it twice gives the same target.
    """
    start = parse_date(start_date, DEFAULT_START)
    end = parse_date(end_date, DEFAULT_END)
    stamp = _default_load_date(load_date)

    def build(current: DataFrame) -> DataFrame:
        incoming = R.merchant_rollup(wh.read(FACTS_TABLE), start, end, stamp)
        return M.replace_by_key(current, incoming, on_duplicate="pick")

    return run_audited(wh, job_name, build)


def materialize(wh: Warehouse, rows: DataFrame, name: str = "merchant_incoming") -> DataFrame:
    """Write rows as a warehouse table and read them back.

    Steps that read the rows more than once (key checks and the load, or two
    branches of one plan) then read the stored rows instead of recomputing
    them from the transactions, and the written table cuts the lineage, so a
    lost executor costs a re-read, not a recomputation.
    """
    wh.publish(name, rows)
    return wh.read(name)


def strict_replace(
    wh: Warehouse, start_date=None, end_date=None, load_date=None,
    job_name: str = "card_merchants_replace",
) -> LoadOutcome:
    """Upsert a window's rollup, failing on a NULL or repeated incoming key."""
    start = parse_date(start_date, DEFAULT_START)
    end = parse_date(end_date, DEFAULT_END)
    stamp = _default_load_date(load_date)

    def build(current: DataFrame) -> DataFrame:
        incoming = materialize(wh, R.merchant_rollup(wh.read(FACTS_TABLE), start, end, stamp))
        return M.replace_by_key(current, incoming, on_duplicate="fail")

    return run_audited(wh, job_name, build)


def append_load(
    wh: Warehouse, start_date=None, end_date=None, load_date=None,
    job_name: str = "card_merchants_append",
) -> LoadOutcome:
    """Insert a window's rollup; any key conflict refuses the whole load."""
    start = parse_date(start_date, DEFAULT_START)
    end = parse_date(end_date, DEFAULT_END)
    stamp = _default_load_date(load_date)

    def build(current: DataFrame) -> DataFrame:
        incoming = materialize(wh, R.merchant_rollup(wh.read(FACTS_TABLE), start, end, stamp))
        return M.bulk_append(current, incoming)

    return run_audited(wh, job_name, build)


def insert_new(
    wh: Warehouse, start_date=None, end_date=None, load_date=None,
    job_name: str = "card_merchants_insert_new",
) -> LoadOutcome:
    """Add only merchants the target lacks; existing rows stay as they are."""
    start = parse_date(start_date, DEFAULT_START)
    end = parse_date(end_date, DEFAULT_END)
    stamp = _default_load_date(load_date)

    def build(current: DataFrame) -> DataFrame:
        incoming = R.merchant_rollup(wh.read(FACTS_TABLE), start, end, stamp)
        return M.insert_new_keys(current, incoming)

    return run_audited(wh, job_name, build)


def last_window_rows(per_window: DataFrame, load_date: dt.date) -> DataFrame:
    """Per key text, the merchant row of the latest window holding it.

    Equals loading the windows one by one in date order with replacement:
    a later window overwrites every earlier figure of the key. Rows that
    share a key text inside that window keep one row. It is one aggregate, so
    every task hands on one row per key and not one per window.
    """
    latest_first = F.struct(F.negative(F.unix_date("batch_start")), M.merchant_preference(per_window))
    return R.conform_to_target(M.pick_one_per_key(per_window, prefer=latest_first), load_date)


def _cumulative_sizes(
    current: DataFrame, per_window: DataFrame, windows: list[tuple[dt.date, dt.date]]
) -> list[int]:
    """Target size after each window, as loading the windows in order would leave it.

    When a key first appears in window ``i``, its target rows (none, one, or
    several if the target repeats the key) become one row. The change per
    window is summed over keys by their first window and collected: one row
    per window at most.
    """
    first_seen = per_window.groupBy(KEY).agg(F.min("batch_start").alias("batch_start"))
    held = current.groupBy(KEY).agg(F.count(F.lit(1)).alias("_held"))
    change = (
        first_seen.join(held, on=KEY, how="left")
        .groupBy("batch_start")
        .agg(F.sum(F.lit(1) - F.coalesce(F.col("_held"), F.lit(0))).alias("_change"))
    )
    by_window = {r["batch_start"]: r["_change"] for r in change.collect()}
    total = current.count()
    sizes = []
    for lo, _ in windows:
        total += int(by_window.get(lo, 0))
        sizes.append(total)
    return sizes


def windowed_load(
    wh: Warehouse,
    start_date=None,
    end_date=None,
    window_days: int = 1,
    max_batches: int = 0,
    load_date=None,
    clamp_end: bool = True,
    job_name: str = "card_merchants_windowed",
    only_windows: list[tuple[dt.date, dt.date]] | None = None,
) -> LoadOutcome:
    """Load the rollup window by window in date order, replacing rows by key.

    All windows are rolled up by one aggregate with the window as a grouping
    column, and the latest window of each key is kept, which is exactly the
    target that loading the windows one after another would leave. One audit
    row per window records the target size after that window.
    ``clamp_end=False`` lets the last window run past ``end_date`` as older
    batched loads did. ``only_windows`` restricts the load to some planned
    windows (for resuming a stopped run).
    """
    start = parse_date(start_date, DEFAULT_START)
    end = parse_date(end_date, DEFAULT_END)
    stamp = _default_load_date(load_date)
    windows = window_plan(start, end, window_days, max_batches, clamp_end)
    if only_windows is not None:
        keep = set(only_windows)
        windows = [w for w in windows if w in keep]
    if not windows:
        return LoadOutcome(wh.count(TARGET_TABLE), wh.count(TARGET_TABLE))
    span = plan_span(window_plan(start, end, window_days, max_batches, clamp_end))

    def build(current: DataFrame) -> DataFrame:
        # Merchant-by-window figures feed both the new target and the per-window
        # audit counts; they are written once as a table and read back by both.
        per_window = materialize(
            wh,
            R.window_batch_rollup(
                _window_union(wh.read(FACTS_TABLE), windows, start, window_days),
                span[0], end, window_days, max_batches, clamp_end,
            ),
            name=WINDOWS_TABLE,
        )
        return M.replace_by_key(current, last_window_rows(per_window, stamp), on_duplicate="unique")

    return run_audited(
        wh, job_name, build, windows=windows,
        window_counts=lambda current: _cumulative_sizes(current, wh.read(WINDOWS_TABLE), windows),
    )


def _window_union(
    facts: DataFrame, windows: list[tuple[dt.date, dt.date]], start: dt.date, window_days: int
) -> DataFrame:
    """Facts posted in any of the planned windows.

    The scan is limited to the windows' overall span. Rows are matched to the
    wanted windows by window number, an equi-join with a broadcast table that
    has at most one row per day of the span.
    """
    w = max(int(window_days), 1)
    wanted = facts.sparkSession.createDataFrame([((lo - start).days // w,) for lo, _ in windows], "_window int")
    in_span = facts.where(in_window(POSTED, windows[0][0], windows[-1][1])).withColumn(
        "_window", window_index(POSTED, start, w)
    )
    return in_span.join(F.broadcast(wanted), on="_window", how="left_semi").drop("_window")


def staged_merge(
    wh: Warehouse,
    start_date=None,
    end_date=None,
    window_days: int = 1,
    max_batches: int = 0,
    load_date=None,
    job_name: str = "card_merchants_staged",
    staging: str | None = None,
    repeat: list[dt.date] | None = None,
) -> LoadOutcome:
    """Stage per-window partials, merge them into exact totals, upsert once.

    The merge counts each account once per merchant over all windows and
    replaces target rows by key. The result does not depend on ``window_days``.

    A run without ``staging`` stages all its windows for itself. With a name,
    staged windows stay for later runs of that name: ``repeat`` gives the first
    days of the windows to stage again, and the others are merged as they are.
    A window that was staged more than once counts as it was staged last.
    """
    start = parse_date(start_date, DEFAULT_START)
    end = parse_date(end_date, DEFAULT_END)
    stamp = _default_load_date(load_date)
    windows = window_plan(start, end, window_days, max_batches)
    todo = windows if repeat is None else [w for w in windows if w[0] in {parse_date(d, DEFAULT_START) for d in repeat}]
    path = f"{wh.root}/{STAGE_TABLE}/{staging or uuid.uuid4().hex}"

    def build(current: DataFrame) -> DataFrame:
        if not windows:
            return current
        planned = wh.spark.createDataFrame(windows, "batch_start date, batch_end date")
        run = _last_run(wh, path) + 1
        if todo:
            facts = _window_union(wh.read(FACTS_TABLE), todo, start, window_days)
            partials = R.stage_batch_partials(facts, start, end, window_days, max_batches)
            R.write_staged_partials(partials, f"{path}/rows/run={run}")
            # The windows are entered last, so a run that stopped before counts for none.
            done = wh.spark.createDataFrame([(run, *w) for w in todo], "run int, batch_start date, batch_end date")
            done.coalesce(1).write.mode("append").parquet(f"{path}/windows")
        elif run == 1:
            raise ValueError(f"no window is staged under {staging!r}")
        staged = wh.spark.read.parquet(f"{path}/windows").groupBy("batch_start", "batch_end").agg(F.max("run").alias("run"))
        latest = planned.join(staged, ["batch_start", "batch_end"], "left")
        missing = latest.where("run is null").agg(F.min("batch_start")).first()[0]
        if missing:
            raise ValueError(f"the window from {missing} has not been staged")
        schema = R.stage_batch_partials(wh.read(FACTS_TABLE), start, end, window_days, max_batches).schema.add("run", T.IntegerType())
        rows = wh.spark.read.schema(schema).parquet(f"{path}/rows")
        # One row per window, at most one per day.
        rows = rows.join(F.broadcast(latest.select("batch_start", "run")), ["batch_start", "run"], "left_semi")
        return M.replace_by_key(current, R.merge_staged_partials(rows, stamp), on_duplicate="pick")

    return run_audited(wh, job_name, build)


def _last_run(wh: Warehouse, path: str) -> int:
    """Number of the last run that began to stage windows below ``path``."""
    return max((int(child.split("=")[1]) for child in wh.children(f"{path}/rows") if child.startswith("run=")), default=0)


def incremental_merge(
    wh: Warehouse, load_date=None, job_name: str = "card_merchants_incremental"
) -> LoadOutcome:
    """Insert new merchants, refresh four metrics and fill first-seen dates."""
    stamp = _default_load_date(load_date)

    def build(current: DataFrame) -> DataFrame:
        # The figures refresh known merchants and tell which ones are new; they
        # have one row per merchant, are written once and read back by both.
        facts = wh.read(FACTS_TABLE)
        figures = materialize(wh, M.merge_figures(current, facts), name="merchant_figures")
        return M.apply_merge_figures(current, figures, R.valid_facts(facts), stamp)

    return run_audited(wh, job_name, build)


def done_windows(
    audit: DataFrame, windows: list[tuple[dt.date, dt.date]], job_name: str
) -> set[tuple[dt.date, dt.date]]:
    """Planned windows that the audit log records as successfully loaded.

    A window is done when a row of ``job_name`` with status SUCCESS (any
    case, surrounding blanks ignored) has exactly its bounds. The answer has
    at most one entry per planned window.
    """
    if not windows:
        return set()
    spark = audit.sparkSession
    plan = spark.createDataFrame(windows, "window_start date, window_end date")
    ok = audit.where(
        (F.col("job_name") == F.lit(job_name)) & (F.upper(F.trim(F.col("run_status"))) == F.lit("SUCCESS"))
    ).select("window_start", "window_end")
    hits = plan.join(ok, on=["window_start", "window_end"], how="left_semi").collect()
    return {(r["window_start"], r["window_end"]) for r in hits}


def windowed_load_resume(
    wh: Warehouse,
    start_date=None,
    end_date=None,
    window_days: int = 1,
    max_batches: int = 0,
    load_date=None,
    job_name: str = "card_merchants_windowed",
) -> DataFrame:
    """Restart a stopped windowed load: skip windows already loaded, load the rest.

    Returns one row per planned window with its action, ``skipped`` or
    ``loaded``. Skipped windows are not read again.
    """
    start = parse_date(start_date, DEFAULT_START)
    end = parse_date(end_date, DEFAULT_END)
    windows = window_plan(start, end, window_days, max_batches)
    done = done_windows(wh.read(AUDIT_TABLE), windows, job_name)
    todo = [w for w in windows if w not in done]
    if todo:
        windowed_load(
            wh, start, end, window_days, max_batches, load_date,
            job_name=job_name, only_windows=todo,
        )
    rows = [(lo, hi, "skipped" if (lo, hi) in done else "loaded") for lo, hi in windows]
    return wh.spark.createDataFrame(rows, "window_start date, window_end date, action string")


COPY_LINES_TABLE = "copy_lines"
REJECTS_TABLE = "copy_rejects"
PARSED_TABLE = "copy_lines_parsed"


def copy_load_ingest(
    wh: Warehouse, lines: DataFrame | None = None, job_name: str = "card_merchants_copy_load"
) -> LoadOutcome:
    """Load COPY-format files into the target in arrival order.

    Lines are parsed with the fixed 55-column schema; rejected lines go to
    the quarantine table with their position and reason. Per key the last
    accepted line in (load_id, line_no) order replaces the whole target row
    or adds one; other rows stay.
    """
    from ledgerloom.sources import copy_format as C

    def build(current: DataFrame) -> DataFrame:
        source = lines if lines is not None else wh.read(COPY_LINES_TABLE)
        # Parse once: the parsed lines are written as a table and read back
        # for both the quarantine and the load.
        wh.publish(PARSED_TABLE, C.classify_lines(source))
        classified = wh.read(PARSED_TABLE)
        wh.append(
            REJECTS_TABLE,
            classified.where(F.col("reason").isNotNull()).select("load_id", "line_no", "line", "reason"),
        )
        latest = C.latest_per_key(C.typed_rows(classified))
        return M.replace_by_key(current, latest, on_duplicate="unique")

    return run_audited(wh, job_name, build)


@dataclass
class JobSettings:
    """Settings of a template load; text values are trimmed, blanks are unset."""

    sql: str | None = None
    target: str | None = TARGET_TABLE
    start_date: str | dt.date | None = None
    end_date: str | dt.date | None = None
    replace: bool | str | None = True
    batching: bool | str | None = False
    window_days: int | str | None = 1
    max_batches: int | str | None = 0
    writers: int | str | None = 0
    job_name: str = "card_merchants_query_copy"

    def validated(self) -> JobSettings:
        """Checked, normalised settings; raises ``ValueError`` on a bad value."""

        def blank(v):
            return v is None or (isinstance(v, str) and not v.strip())

        def flag(v, default):
            if blank(v):
                return default
            if isinstance(v, bool):
                return v
            text = str(v).strip().lower()
            if text in ("true", "1", "yes"):
                return True
            if text in ("false", "0", "no"):
                return False
            raise ValueError(f"not a true/false setting: {v!r}")

        def number(v, default):
            return default if blank(v) else int(str(v).strip())

        if blank(self.sql):
            raise ValueError("the SQL template is required")
        if blank(self.target):
            raise ValueError("the target table is required")
        return JobSettings(
            sql=self.sql,
            target=str(self.target).strip(),
            start_date=parse_date(self.start_date, DEFAULT_START),
            end_date=parse_date(self.end_date, DEFAULT_END),
            replace=flag(self.replace, True),
            batching=flag(self.batching, False),
            window_days=number(self.window_days, 1),
            max_batches=number(self.max_batches, 0),
            writers=number(self.writers, 0),
            job_name=self.job_name,
        )


def query_copy_job(wh: Warehouse, settings: JobSettings, load_date=None) -> LoadOutcome:
    """Render a dated SQL template, run it and load its rows into the target.

    Settings are checked before anything is read. With ``replace`` the rows
    replace target rows by key (one survives per repeated key); without it
    they are appended and any key conflict refuses the load. With batching
    the template runs once per window and the target is published once,
    each key taking its rows from the latest window, as loading the windows
    in date order would leave it. The template sees the warehouse tables as views
    under their plain names; ``CURRENT_DATE`` in it is pinned to ``load_date``
    when one is given.
    """
    from ledgerloom.sources.sql_template import render_sql

    s = settings.validated()
    stamp = parse_date(load_date, dt.date.today()) if load_date is not None else None
    for name in (FACTS_TABLE, s.target):
        wh.read(name).createOrReplaceTempView(name)

    def run(lo: dt.date, hi: dt.date) -> DataFrame:
        rows = wh.spark.sql(render_sql(s.sql, lo, hi))
        if stamp is not None and "record_load_date" in rows.columns:
            rows = rows.withColumn("record_load_date", F.lit(stamp))
        return rows

    if not s.batching:
        def build(current: DataFrame) -> DataFrame:
            rows = run(s.start_date, s.end_date)
            if s.replace:
                return M.replace_by_key(current, rows.select(current.columns), on_duplicate="pick")
            return M.bulk_append(current, materialize(wh, rows))

        return run_audited(wh, s.job_name, build, target=s.target, writers=s.writers)

    windows = window_plan(s.start_date, s.end_date, s.window_days, s.max_batches)
    if not windows:
        n = wh.count(s.target)
        return LoadOutcome(n, n)
    # Arbitrary SQL cannot be rolled up across windows in one plan, so the
    # template runs once per window; each run stages its windows' rows in a
    # folder of its own, and the target is published once from all of them,
    # each key taking its rows from the latest window that has it.
    stage = wh.new_location(f"{s.target}_query_stage")

    def build(current: DataFrame) -> DataFrame:
        for lo, hi in windows:
            run(lo, hi).withColumn("batch_start", F.lit(lo)).write.mode("append").parquet(stage)
        rows = wh.spark.read.parquet(stage).select(*current.columns, "batch_start")
        latest = rows.groupBy(KEY).agg(F.max("batch_start").alias("_last"))
        newest = rows.join(latest, on=KEY).where(F.col("batch_start") == F.col("_last")).select(current.columns)
        if s.replace:
            return M.replace_by_key(current, newest, on_duplicate="pick")
        return M.bulk_append(current, materialize(wh, rows.select(current.columns)))

    return run_audited(
        wh, s.job_name, build, target=s.target, windows=windows, writers=s.writers,
        window_counts=lambda current: _cumulative_sizes(current, wh.spark.read.parquet(stage), windows),
    )
