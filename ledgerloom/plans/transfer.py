"""Moving the merchant target between warehouses through text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import merge as M
from ledgerloom.plans.loads import REJECTS_TABLE, TARGET_TABLE, LoadOutcome, materialize, run_audited
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.schema import TARGET_SCHEMA
from ledgerloom.sinks.csv_export import export_copy_csv
from ledgerloom.sources.record_files import RecordFormat, read_target_records


def export_target(target: DataFrame, path: str, form: RecordFormat, num_files: int = 0) -> None:
    """Write the target as UTF-8 text files, one record per row, in a new folder."""
    options = {"delimiter": form.delimiter, "quote": form.quote, "escape": form.escape, "null_token": form.null_token}
    export_copy_csv(target, path, num_files, **options)


def load_files(wh: Warehouse, path: str, form: RecordFormat, job_name: str = "card_merchants_file_load") -> LoadOutcome:
    """Load record files into the target, replacing rows by key; a missing target starts empty.

    Records that do not parse go to the quarantine table with their file,
    position and reason. Of records with the same key one is kept.
    """
    if not wh.exists(TARGET_TABLE):
        wh.publish(TARGET_TABLE, wh.spark.createDataFrame([], TARGET_SCHEMA))

    def build(current: DataFrame) -> DataFrame:
        records = materialize(wh, read_target_records(wh.spark, path, form), "merchant_file_records")
        bad = records.where(F.col("reason").isNotNull())
        wh.append(f"{REJECTS_TABLE}_files", bad.select("file", "record_no", "record", "reason"))
        return M.replace_by_key(current, records.where(F.col("reason").isNull()).select("row.*"), on_duplicate="pick")

    return run_audited(wh, job_name, build)
