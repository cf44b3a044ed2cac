"""Reading a query's result from a database over JDBC, in one task or in slices.

The query text is wrapped as a derived table, so any ``SELECT`` the database
accepts can be read. Integer slices use Spark's own stride over
``[lower, upper]``: the bounds only set the slice width and every row is read
exactly once. Date slices default to the same (Spark's date stride keeps rows
outside the bounds and NULL dates); ``bounded=True`` instead reads half-open
slices ``[lower + i*s, lower + (i+1)*s)`` cut at ``upper``, returning only
rows inside the bounds.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.dates import parse_date

DEFAULT_FETCH_SIZE = 10000


def _options(user=None, password=None, driver=None, fetch_size=DEFAULT_FETCH_SIZE, extra=None) -> dict:
    props = {"fetchsize": str(int(fetch_size))}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    props.update({k: str(v) for k, v in (extra or {}).items()})
    return props


def derived_table(sql: str, alias: str = "src") -> str:
    """A ``SELECT`` as a derived table for the JDBC reader."""
    text = sql.strip().rstrip(";").strip()
    return f"({text}) {alias}"


def read_query(spark: SparkSession, url: str, sql: str, **options) -> DataFrame:
    """The query's rows read in one task, with its column names and types."""
    return spark.read.jdbc(url, derived_table(sql), properties=_options(**options))


def read_query_int_slices(
    spark: SparkSession, url: str, sql: str, column: str, lower: int, upper: int, num: int, **options
) -> DataFrame:
    """The query's rows read in ``num`` parallel slices of an integer column.

    Rows below ``lower`` or above ``upper`` fall into the first or last slice;
    each row is read exactly once.
    """
    if num < 2:
        return read_query(spark, url, sql, **options)
    return spark.read.jdbc(
        url,
        derived_table(sql),
        column=column,
        lowerBound=int(lower),
        upperBound=int(upper),
        numPartitions=int(num),
        properties=_options(**options),
    )


def date_slice_bounds(lower: dt.date, upper: dt.date, num: int) -> list[tuple[dt.date, dt.date]]:
    """Half-open date slices of ``max(1, ceil(days / num))`` days, the last cut at ``upper``."""
    if lower >= upper:
        return []
    days = (upper - lower).days
    step = max(1, math.ceil(days / max(int(num), 1)))
    out, lo = [], lower
    while lo < upper:
        hi = min(lo + dt.timedelta(days=step), upper)
        out.append((lo, hi))
        lo = hi
    return out


def quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def date_slice_predicates(column: str, lower, upper, num: int) -> list[str]:
    """WHERE clauses for :func:`date_slice_bounds`, one per slice.

    Dates are parsed first and written as plain ``'YYYY-MM-DD'`` literals,
    which databases compare with a date column.
    """
    lo, hi = parse_date(lower), parse_date(upper)
    col = quote_identifier(column)
    return [f"{col} >= '{a.isoformat()}' AND {col} < '{b.isoformat()}'" for a, b in date_slice_bounds(lo, hi, num)]


def require_column(spark: SparkSession, url: str, sql: str, column: str, **options) -> None:
    """Fail, naming the column, when the query does not output ``column``."""
    names = [f.name.lower() for f in read_query(spark, url, sql, **options).schema.fields]
    if column.lower() not in names:
        raise ValueError(f"partition column {column!r} is not an output of the query")


def read_query_date_slices(
    spark: SparkSession,
    url: str,
    sql: str,
    column: str,
    lower,
    upper,
    num: int,
    bounded: bool = False,
    **options,
) -> DataFrame:
    """The query's rows read in parallel date slices of ``column``.

    By default Spark's date stride is used and every row is returned once,
    NULL and out-of-range dates included. ``bounded=True`` reads the
    half-open slices of :func:`date_slice_predicates` only.
    """
    require_column(spark, url, sql, column, **options)
    lo, hi = parse_date(lower), parse_date(upper)
    if not bounded:
        if num < 2 or lo >= hi:
            return read_query(spark, url, sql, **options)
        return (
            spark.read.format("jdbc")
            .option("url", url)
            .option("dbtable", derived_table(sql))
            .option("partitionColumn", column)
            .option("lowerBound", lo.isoformat())
            .option("upperBound", hi.isoformat())
            .option("numPartitions", int(num))
            .options(**_options(**options))
            .load()
        )
    predicates = date_slice_predicates(column, lo, hi, num)
    if not predicates:
        return read_query(spark, url, sql, **options).limit(0)
    return spark.read.jdbc(url, derived_table(sql), predicates=predicates, properties=_options(**options))
