"""How many parts to cut a table into, from Spark's own estimate of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame

PART_BYTES = 128 * 1024 * 1024
#: Joins make Spark's estimate far too high; more parts than this help no job.
MOST_PARTS = 100_000


def parts_for(df: DataFrame, part_bytes: int = PART_BYTES) -> int:
    """Parts of about ``part_bytes`` each, at least as many as a shuffle makes."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, min(-(-size // part_bytes), MOST_PARTS))
