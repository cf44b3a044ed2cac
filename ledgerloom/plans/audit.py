"""Audit records of load runs: one row per run (or per loaded window)."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schema import AUDIT_SCHEMA
from ledgerloom.sources.tables import local_rows

AUDIT_TABLE = "audit_log"


@dataclass
class AuditRecord:
    job_name: str
    run_status: str
    audit_text: str
    initial_ts: dt.datetime
    final_ts: dt.datetime | None
    initial_record_count: int | None
    final_record_count: int | None
    window_start: dt.date | None = None
    window_end: dt.date | None = None

    def as_row(self) -> tuple:
        diff = (
            None
            if self.final_record_count is None or self.initial_record_count is None
            else self.final_record_count - self.initial_record_count
        )
        return (
            self.job_name,
            self.run_status,
            self.audit_text or "",
            self.initial_ts,
            self.final_ts,
            self.initial_record_count,
            self.final_record_count,
            diff,
            self.window_start,
            self.window_end,
        )


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def audit_frame(spark: SparkSession, records: list[AuditRecord]) -> DataFrame:
    """The audit rows of one run; a run writes a handful of rows at most."""
    return local_rows(spark, [r.as_row() for r in records], AUDIT_SCHEMA)
