"""Loads of one period after another: each in a process of its own, or each logged so that it can be undone."""

from __future__ import annotations

import datetime as dt
import os
import re
import subprocess
import sys
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import DEFAULT_END, DEFAULT_START, parse_date
from ledgerloom.operators import merge as M
from ledgerloom.operators import rollup as R
from ledgerloom.plans.loads import FACTS_TABLE, TARGET_TABLE, LoadOutcome, run_audited
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.schema import ENRICHMENT_COLUMNS, KEY, LOAD_DATE, METRICS
from ledgerloom.sources.tables import local_rows

CHANGES_TABLE = "merchant_changes"
#: Settings of a session that only hold for its own process.
OWN_SETTINGS = ("spark.app.", "spark.driver.host", "spark.driver.port", "spark.executor.id", "spark.repl.", "spark.submit.", "spark.sql.warehouse.dir")


def periods(cut_dates) -> list[tuple[dt.date, dt.date]]:
    """The half-open periods between the cut dates, from the earliest to the latest date there is."""
    cuts = sorted({parse_date(d, DEFAULT_START) for d in cut_dates})
    edges = [DEFAULT_START, *(d for d in cuts if DEFAULT_START < d < DEFAULT_END), DEFAULT_END]
    return list(zip(edges, edges[1:]))


def start_load(spark: SparkSession, arguments: list[str]) -> subprocess.Popen:
    """Start the command-line load job in a Python process and Spark session of its own.

    The new session gets the settings of this one. It gets ready at once, but
    loads only after :func:`begin`, so that processes of later loads can start
    while an earlier load is running.
    """
    settings = {k: v for k, v in spark.sparkContext.getConf().getAll() if not k.startswith(OWN_SETTINGS)}
    settings["spark.checkpoint.dir"] = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or ""
    settings["spark.sql.session.timeZone"] = spark.conf.get("spark.sql.session.timeZone")
    settings["spark.sql.shuffle.partitions"] = spark.conf.get("spark.sql.shuffle.partitions")
    quoted = lambda text: "'" + text.replace("'", "'\\''") + "'"
    submit = [f"--conf {quoted(f'{k}={v}')}" for k, v in settings.items() if v and "\n" not in v]
    # These tie a Python process to the session of the one that started it.
    env = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "SPARK_ENV_LOADED"))}
    env["PYSPARK_SUBMIT_ARGS"] = " ".join([*submit, "pyspark-shell"])
    env["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).parents[2]), env.get("PYTHONPATH")]))
    command = [sys.executable, "-m", "ledgerloom", "--wait", *arguments]
    return subprocess.Popen(command, env=env, stdin=subprocess.PIPE, stdout=subprocess.PIPE, stderr=subprocess.PIPE, text=True)


def begin(process: subprocess.Popen) -> None:
    """Let a started process load as soon as it is ready."""
    try:
        process.stdin.write("\n")
        process.stdin.flush()
    except BrokenPipeError:
        # It has failed already; finish() tells why.
        pass


def finish(process: subprocess.Popen) -> None:
    """Wait for the end of a load process and raise its error, if any. One that was not begun ends without a load."""
    _, errors = process.communicate()
    if process.returncode:
        raise RuntimeError(f"the load process failed: {errors[-2000:]}")


def load_periods(
    spark: SparkSession, folder: str, root: str, cut_dates=("2025-01-01", "2025-07-01"), load_date=None, writers: int = 0
) -> DataFrame:
    """Load each period into the lasting warehouse at ``root``, every load in a new process.

    ``folder`` holds the transactions, and the target that a new warehouse
    starts with. A load finds the target by the warehouse's location alone,
    and begins once the one before has ended.
    One row per period tells how many merchants the target had, how many the
    period brought, how many of them were new, and how many it has then.
    """
    spans, rows = periods(cut_dates), []
    stamp = ["--load-date", str(load_date)] if load_date else []

    def start(number: int) -> subprocess.Popen | None:
        if number > len(spans):
            return None
        first, end = map(str, spans[number - 1])
        return start_load(
            spark, ["--tables", folder, "--warehouse", root, "--start", first, "--end", end, "--writers", str(writers), *stamp]
        )

    loading, upcoming = None, start(1)
    try:
        for number, (first, end) in enumerate(spans, 1):
            held = Warehouse.open(spark, root).read(TARGET_TABLE).select(KEY, F.lit(True).alias("held"))
            loading, upcoming = upcoming, None
            begin(loading)
            # The load writes a new version, so the one it found can be counted meanwhile.
            facts = spark.read.parquet(f"{folder.rstrip('/')}/{FACTS_TABLE}.parquet")
            keys = R.merchant_rollup(facts, first, end).select(KEY).distinct().join(held, KEY, "left")
            before, (incoming, known) = held.count(), keys.agg(F.count("*"), F.count("held")).first()
            # The next process starts after this one has its session, so it cannot take the executors first.
            loading.stdout.readline()
            upcoming = start(number + 1)
            finish(loading)
            after = Warehouse.open(spark, root).count(TARGET_TABLE)
            rows.append((number, first, end, before, incoming, incoming - known, after))
    finally:
        for process in (loading, upcoming):
            if process and process.poll() is None:
                process.communicate()
    schema = "load_no long, period_start date, period_end date, rows_before long, incoming long, added long, rows_after long"
    return local_rows(spark, rows, schema)


def _change_number(version: str | None) -> int:
    found = re.search(r"_change(\d+)$", version or "")
    return int(found[1]) if found else 0


def _publish_version(wh: Warehouse, job_name: str, changes_of: Callable[[DataFrame], DataFrame]) -> LoadOutcome:
    """Write what a version changes, and build the target from just that.

    The change rows get a folder with the version's number, and the target's
    new folder carries the same number, so both count from the moment the
    target is switched to it.
    """
    number = max([0, *map(_change_number, wh.versions(CHANGES_TABLE))]) + 1
    path = f"{wh.root}/{CHANGES_TABLE}/v_change{number}"

    def build(current: DataFrame) -> DataFrame:
        changes = changes_of(current)
        changes.write.mode("errorifexists").parquet(path)
        written = wh.spark.read.schema(changes.schema).parquet(path)
        kept = current.join(written.select(KEY), KEY, "left_anti").select(current.columns)
        return kept.unionByName(written.where("after is not null").select("after.*"))

    return run_audited(wh, job_name, build, tag=f"change{number}")


def logged_refresh(wh: Warehouse, start_date=None, end_date=None, load_date=None, job_name: str = "card_merchants_logged_refresh") -> LoadOutcome:
    """A full refresh over a date window that logs the rows it adds and replaces, as they were and as they are."""

    def changes(current: DataFrame) -> DataFrame:
        incoming = M.pick_one_per_key(R.merchant_rollup(wh.read(FACTS_TABLE), start_date, end_date, load_date))
        row = lambda df, name: df.select(KEY, F.struct(*current.columns).alias(name))
        both = row(incoming, "after").join(row(current, "before"), KEY, "left")
        change = F.when(F.col("before").isNull(), "added").otherwise("replaced")
        return both.select(KEY, change.alias("change"), "before", "after")

    return _publish_version(wh, job_name, changes)


def undo_last_load(wh: Warehouse, job_name: str = "card_merchants_undo") -> LoadOutcome:
    """Take back the last load from its change rows alone: replaced rows return, added ones go.

    The undo is a version with change rows of its own. It is refused if the
    current target came from a load that logged no changes.
    """
    number = _change_number(wh.location(TARGET_TABLE))
    if not number:
        raise ValueError("the last load of the target logged no changes")
    last = wh.spark.read.parquet(f"{wh.root}/{CHANGES_TABLE}/v_change{number}")
    change = F.when(F.col("before").isNull(), "removed").when(F.col("after").isNull(), "added").otherwise("replaced")
    undone = last.select(KEY, change.alias("change"), F.col("after").alias("before"), F.col("before").alias("after"))
    return _publish_version(wh, job_name, lambda current: undone)


def change_log(wh: Warehouse) -> DataFrame:
    """Every merchant that each published version touched, and its figures after it (null if removed).

    ``enrichment_cnt`` is the number of enrichment columns that hold a value.
    """
    published = {_change_number(v) for v in wh.versions(TARGET_TABLE)} - {0}
    out = None
    for number in sorted(published):
        rows = wh.spark.read.parquet(f"{wh.root}/{CHANGES_TABLE}/v_change{number}")
        filled = sum(F.col(f"after.{c}").isNotNull().cast("int") for c in ENRICHMENT_COLUMNS)
        rows = rows.select(
            F.lit(number).cast("long").alias("version_no"),
            KEY,
            "change",
            *[F.col(f"after.{c}").alias(c) for c in (LOAD_DATE, *METRICS)],
            F.when(F.col("after").isNotNull(), filled).alias("enrichment_cnt"),
        )
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        raise ValueError("no version of the target has logged changes")
    return out
