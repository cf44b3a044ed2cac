"""Several SQL-template jobs in one go, each filling a target of its own."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.audit import AUDIT_TABLE, AuditRecord, audit_frame, now
from ledgerloom.plans.loads import FACTS_TABLE
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.sql_template import render_sql


@dataclass(frozen=True)
class SqlJob:
    """A dated SQL template and the target that takes its rows, whatever their columns are."""

    name: str
    sql: str


def volume_by(column: str) -> str:
    """Template that counts and adds up the transactions of a date window per value of a column."""
    return f"""SELECT {column}, count(*) AS tnx_count, sum(usd_amt) AS usd_amt
FROM card_txn
WHERE transaction_posted_dt >= DATE '{{{{start_date}}}}' AND transaction_posted_dt < DATE '{{{{end_date}}}}'
GROUP BY {column}"""


def run_sql_jobs(wh: Warehouse, jobs: list[SqlJob], start_date=None, end_date=None) -> list[AuditRecord]:
    """Run every job; each publishes its target in one step, new or in place of the old version.

    A job that fails leaves its target as it was, is logged with its error,
    and does not keep the others from running. Returns the audit rows in the
    order of the jobs, which the audit log gets one by one.
    """
    wh.read(FACTS_TABLE).createOrReplaceTempView(FACTS_TABLE)
    records = []
    for job in jobs:
        started, before = now(), None
        try:
            before = wh.count(job.name)
            after = wh.publish(job.name, wh.spark.sql(render_sql(job.sql, start_date, end_date)))
            record = AuditRecord(job.name, "SUCCESS", "load complete", started, now(), before, after)
        except Exception as error:
            record = AuditRecord(job.name, "FAILED", f"{type(error).__name__}: {error}", started, now(), before, None)
        wh.append(AUDIT_TABLE, audit_frame(wh.spark, [record]))
        records.append(record)
    return records


def job_report(wh: Warehouse, records: list[AuditRecord]) -> DataFrame:
    """One row per job: ``job_no, job_name, run_status, target_rows, total_tnx_count``, both null for a failed job."""
    rows = []
    for number, record in enumerate(records, 1):
        found = (None, None)
        if record.run_status == "SUCCESS":
            found = wh.read(record.job_name).agg(F.count("*"), F.coalesce(F.sum("tnx_count"), F.lit(0))).first()
        rows.append((number, record.job_name, record.run_status, *found))
    return wh.spark.createDataFrame(rows, "job_no long, job_name string, run_status string, target_rows long, total_tnx_count long")
