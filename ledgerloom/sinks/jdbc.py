"""Loading a DataFrame into a database table in parallel, published in one step.

Spark's JDBC writer opens one connection per non-empty partition and commits
each partition on its own, so a failed job could leave some partitions
written. Loads therefore go to a staging table first; one statement,
supplied by the caller because its dialect is the database's own (``MERGE``,
``INSERT ... ON CONFLICT``), then moves the staged rows into the target in a
single transaction. If the staging write fails, the target is untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.operators.merge import check_unique_keys, pick_one_per_key


def stage_and_publish(
    df: DataFrame,
    url: str,
    staging_table: str,
    publish: Callable[[str], None],
    key: str = "party_id",
    mode: str = "replace",
    writers: int = 0,
    batch_size: int = 20000,
    properties: dict | None = None,
) -> None:
    """Write ``df`` to ``staging_table`` in parallel, then call ``publish``.

    ``mode="replace"`` keeps one row per key (repeats are resolved before
    the write); ``mode="insert"`` refuses repeated or NULL keys. ``writers``
    spreads the rows over that many connections by key, so two writers never
    hold the same key. ``publish(staging_table)`` must move the staged rows
    into the target in one transaction.
    """
    if mode == "insert":
        check_unique_keys(df, key)
    elif mode == "replace":
        df = pick_one_per_key(df, key)
    else:
        raise ValueError(f"mode must be 'replace' or 'insert', not {mode!r}")
    if writers and writers > 0:
        df = df.repartition(int(writers), key)
    props = dict(properties or {})
    props.setdefault("batchsize", str(int(batch_size)))
    props.setdefault("isolationLevel", "READ_COMMITTED")
    df.write.jdbc(url, staging_table, mode="overwrite", properties=props)
    publish(staging_table)
