"""Catalog tables stored under one shared folder, published by relocation.

A load never overwrites the data it reads. It writes the new version of a
table to a fresh folder and then points the catalog table at it with
``ALTER TABLE ... SET LOCATION``, so readers see either the old or the new
version and a failed write leaves the old one in place. Writing the version
out also cuts the lineage of long load plans.

The name of the current version is also kept beside the versions, in a marker
file, so a warehouse outlives the process and its catalog:
:meth:`Warehouse.open` enters the tables of an existing folder again.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the folder given to ``SparkContext.setCheckpointDir``. Jobs
    write their tables below it, never to a machine-local folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


#: Folder beside the versions of a table; the last name in it tells the current one.
CURRENT = "_current"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A catalog database whose tables live below ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._markers: dict[str, str] = {}

    @classmethod
    def open(cls, spark: SparkSession, root: str, database: str | None = None) -> Warehouse:
        """The warehouse in folder ``root``, with every table at its current version.

        An empty or missing folder gives an empty warehouse, which the next
        ``open`` finds again. ``database`` defaults to the folder's name.
        Tables attached from elsewhere are not part of the folder and must be
        attached again.
        """
        root = root.rstrip("/")
        database = database or re.sub(r"\W", "_", root.rsplit("/", 1)[-1])
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION {_literal(root)}")
        wh = cls(spark, root, database)
        held = spark.catalog.getDatabase(database).locationUri
        if wh._qualified_path(held) != wh._qualified_path(root):
            raise ValueError(f"database {database} belongs to {held}; name another one for {root}")
        for name in wh.children(root):
            marks = wh.children(f"{root}/{name}/{CURRENT}")
            if marks:
                wh.point(name, f"{root}/{name}/{max(marks).split('-', 1)[1]}")
        return wh

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None, prefix: str = "ledgerloom") -> Warehouse:
        """A new, empty warehouse in a fresh folder below ``root``.

        ``root`` defaults to :func:`shared_dir`.
        """
        run = f"{prefix}_{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}_{uuid.uuid4().hex[:8]}"
        base = f"{(root or shared_dir(spark)).rstrip('/')}/{run}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(run)} LOCATION {_literal(base)}")
        return cls(spark, base, run)

    def qualified(self, name: str) -> str:
        return f"{_quote(self.database)}.{_quote(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def attach(self, name: str, path: str, fmt: str = "parquet") -> None:
        """Register existing data at ``path`` as table ``name`` without copying it."""
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} USING {fmt} LOCATION {_literal(path)}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0

    def new_location(self, name: str, tag: str | None = None) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        suffix = f"_{tag}" if tag else ""
        return f"{self.root}/{name}/v{stamp}_{uuid.uuid4().hex[:8]}{suffix}"

    def location(self, name: str) -> str | None:
        """The folder the catalog table ``name`` currently points at, if it exists."""
        if not self.exists(name):
            return None
        for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect():
            if row[0] == "Location":
                return row[1]
        return None

    def versions(self, name: str) -> list[str]:
        """Folder names of all versions of ``name`` that were written to their end, oldest first."""
        folder = f"{self.root}/{name}"
        return sorted(v for v in self.children(folder) if v != CURRENT and "_SUCCESS" in self.children(f"{folder}/{v}"))

    def publish(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None, tag: str | None = None
    ) -> int:
        """Write ``df`` as the next version of ``name`` and switch to it in one step.

        ``tag`` is appended to the version's folder name, so that facts about
        the version (such as the last micro-batch it includes) switch together
        with it. Returns the number of rows written, counted while writing.
        """
        path = self.new_location(name, tag)
        seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = int(seen.get.get("rows", 0) or 0)
        self._mark_current(name, path)
        self.point(name, path)
        return rows

    def point(self, name: str, path: str) -> None:
        """Make the catalog table ``name`` read the version at ``path``.

        A partitioned table is entered anew, since the catalog would keep the
        partitions of the old version; no file is touched.
        """
        partitioned = any("=" in child for child in self.children(path))
        if self.exists(name) and not partitioned and not self._is_partitioned(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION {_literal(path)}")
            self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.attach(name, path)
        if partitioned:
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(name)}")

    def _is_partitioned(self, name: str) -> bool:
        return any(c.isPartition for c in self.spark.catalog.listColumns(f"{self.database}.{name}"))

    def _file_system(self, path: str):
        """Hadoop file system of ``path``, which reaches whatever store Spark reaches, and the path."""
        context = self.spark.sparkContext
        where = context._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(context._jsc.hadoopConfiguration()), where

    def _qualified_path(self, path: str) -> str:
        files, where = self._file_system(path)
        return files.makeQualified(where).toString()

    def children(self, path: str) -> list[str]:
        """Names of the files and folders in ``path``; none if it is missing."""
        files, where = self._file_system(path)
        return [entry.getPath().getName() for entry in files.listStatus(where)] if files.exists(where) else []

    def _mark_current(self, name: str, path: str) -> None:
        """Record ``path`` as the current version: one new file, so it happens wholly or not at all."""
        folder = f"{self.root}/{name}/{CURRENT}"
        last = max(self.children(folder), default="0-")
        marker = f"{folder}/{int(last.split('-', 1)[0]) + 1:012d}-{path.rsplit('/', 1)[-1]}"
        files, where = self._file_system(marker)
        files.create(where, False).close()
        older = self._markers.get(name)
        self._markers[name] = marker
        if older:
            files.delete(self._file_system(older)[1], False)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to table ``name``, creating it on first use."""
        if self.exists(name):
            df.select(self.read(name).columns).write.insertInto(self.qualified(name))
        else:
            self.publish(name, df)
