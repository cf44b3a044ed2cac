"""Reading the tables a load works on, by path or by catalog name."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in a folder of parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """A catalog table by name, or parquet data by path (anything with a '/')."""
    if "/" in source:
        return spark.read.parquet(source)
    return spark.read.table(source)


def read_folder_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` from a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(folder, name))


def register_views(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Register folder tables as temporary views under their own names."""
    for name in names:
        read_folder_table(spark, folder, name).createOrReplaceTempView(name)


def local_rows(spark: SparkSession, rows: list[tuple], schema: str | T.StructType) -> DataFrame:
    """A handful of rows as a DataFrame that Spark reads without starting Python workers."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)
    columns = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(arrow)]
    return spark.createDataFrame(pa.Table.from_arrays(columns, schema=arrow), schema)
