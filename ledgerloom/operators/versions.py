"""Published target versions: their sizes, the load runs behind them, and going back.

A change table holds, per target and version, the merchants that the version
added, replaced or took out. Versions apply in order of ``version_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION = ["target_id", "version_id"]


def version_sizes(changes: DataFrame) -> DataFrame:
    """Merchants in the target just before and after each version."""
    of_merchant = Window.partitionBy("target_id", "party_id").orderBy("version_id")
    in_order = Window.partitionBy("target_id").orderBy("version_id")
    present = changes.select(*VERSION, "party_id", F.when(F.col("removed"), 0).otherwise(1).alias("present"))
    return (
        present.withColumn("grown", F.col("present") - F.lag("present", 1, 0).over(of_merchant))
        .groupBy(*VERSION)
        .agg(F.sum("grown").alias("grown"))
        .withColumn("rows_after", F.sum("grown").over(in_order))
        .select(*VERSION, (F.col("rows_after") - F.col("grown")).alias("rows_before"), "rows_after")
    )


def load_audit_trail(runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Each logged load run next to the size of the version it claims, and versions nobody logged.

    ``result`` is ``unpublished`` for a run without a version, ``missing`` if
    the version never arrived, ``unaudited`` for a version without a run, else
    ``match`` or ``mismatch`` of the logged and the actual sizes. Log rows
    equal in all columns count once.
    """
    logged = runs.distinct().withColumn("_logged", F.lit(True))
    both = logged.join(version_sizes(changes), VERSION, "full_outer")
    matches = (F.col("initial_record_count") == F.col("rows_before")) & (
        F.col("final_record_count") == F.col("rows_after")
    )
    result = (
        F.when(F.col("_logged").isNull(), "unaudited")
        .when(F.col("version_id").isNull(), "unpublished")
        .when(F.col("rows_after").isNull(), "missing")
        .when(matches, "match")
        .otherwise("mismatch")
    )
    return both.select(*runs.columns, "rows_before", "rows_after", result.alias("result"))


def content_before(changes: DataFrame, undo: int = 1) -> DataFrame:
    """Each target's merchants as they stood before its latest ``undo`` versions.

    With ``undo=0`` this is the current content. A target with no more
    versions than that has no rows.
    """
    latest_first = Window.partitionBy("target_id").orderBy(F.desc("version_id"))
    last_kept = (
        changes.select(*VERSION)
        .distinct()
        .withColumn("age", F.row_number().over(latest_first))
        .where(F.col("age") == undo + 1)
        .select("target_id", F.col("version_id").alias("last_kept"))
    )
    row = F.struct("version_id", "removed", "counter_party_cnt", "total_usd_amount", "total_tnx_count", "last_tnx_date")
    return (
        changes.join(last_kept, "target_id")
        .where("version_id <= last_kept")
        .groupBy("target_id", "party_id")
        .agg(F.max_by(row, "version_id").alias("row"))
        .select("target_id", "party_id", "row.*")
        .where(~F.coalesce("removed", F.lit(False)))
        .drop("removed")
    )
