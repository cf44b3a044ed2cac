"""Slice planning of the JDBC date reader, checked by applying the predicates in Spark."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.sources import jdbc


def test_slices_cover_the_range_once():
    lo, hi = dt.date(2024, 1, 1), dt.date(2024, 1, 11)
    assert jdbc.date_slice_bounds(lo, hi, 3) == [
        (dt.date(2024, 1, 1), dt.date(2024, 1, 5)),
        (dt.date(2024, 1, 5), dt.date(2024, 1, 9)),
        (dt.date(2024, 1, 9), dt.date(2024, 1, 11)),
    ]
    assert jdbc.date_slice_bounds(hi, lo, 3) == []
    assert jdbc.date_slice_bounds(lo, dt.date(2024, 1, 3), 10) == [
        (dt.date(2024, 1, 1), dt.date(2024, 1, 2)),
        (dt.date(2024, 1, 2), dt.date(2024, 1, 3)),
    ]


@pytest.mark.parametrize("num", [1, 3, 7, 64])
def test_bounded_predicates_return_each_row_inside_the_bounds_once(spark, sf001, num):
    facts = spark.read.parquet(f"{sf001}/card_txn.parquet").withColumn("_row", F.monotonically_increasing_id())
    preds = jdbc.date_slice_predicates("transaction_posted_dt", "2024-03-01", "2025-06-15", num)
    picked = None
    for p in preds:
        part = facts.where(F.expr(p.replace('"', "`")))
        picked = part if picked is None else picked.unionByName(part)
    want = facts.where(
        (F.col("transaction_posted_dt") >= F.lit(dt.date(2024, 3, 1)))
        & (F.col("transaction_posted_dt") < F.lit(dt.date(2025, 6, 15)))
    )
    assert sorted(r["_row"] for r in picked.select("_row").collect()) == sorted(
        r["_row"] for r in want.select("_row").collect()
    )


def test_derived_table_drops_one_final_semicolon():
    assert jdbc.derived_table(" SELECT 1; ") == "(SELECT 1) src"
