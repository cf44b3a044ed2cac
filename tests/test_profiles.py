"""Profiles and layouts checked against brute-force recomputation."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.validity import is_valid_merchant
from ledgerloom.operators import profiles
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sinks import tables
from tests.factories import D, facts_df, txn


@pytest.mark.parametrize("num", [1, 5, 64, 5000])
def test_balanced_slices_cover_every_valid_row_once(spark, sf001, num):
    facts = spark.read.parquet(f"{sf001}/card_txn.parquet")
    slices = sorted(tuple(r) for r in profiles.balanced_read_slices(facts, num).collect())
    days = Counter(
        r[0]
        for r in facts.where(is_valid_merchant() & F.col("transaction_posted_dt").isNotNull())
        .select("transaction_posted_dt")
        .collect()
    )
    total, biggest = sum(days.values()), max(days.values())
    assert [s[0] for s in slices] == list(range(len(slices)))
    assert slices[0][1] == min(days) and slices[-1][2] == max(days) + dt.timedelta(days=1)
    for (_, _, hi), (_, lo, _) in zip(slices, slices[1:]):
        assert hi == lo
    assert len(slices) == min(num, len(days))
    for _, lo, hi in slices:
        n = sum(c for d, c in days.items() if lo <= d < hi)
        assert abs(n - total / num) <= total / 100 + biggest


def test_balanced_slices_split_a_single_busy_day_alone(spark):
    rows = [txn(posted=D(2024, 1, 1))] * 50 + [txn(posted=D(2024, 1, 2 + i)) for i in range(5)]
    got = [tuple(r) for r in profiles.balanced_read_slices(facts_df(spark, rows), 3).orderBy("slice_no").collect()]
    assert len(got) == 3 and got[0][1] == D(2024, 1, 1) and got[-1][2] == D(2024, 1, 7)


def test_quarantine_reasons_in_order(spark):
    from tests.factories import parts

    rows = [
        txn(parts=parts(merchant_nbr=None, merchant_sic_cde="0000")),
        txn(parts=parts(merchant_nbr="000000000000000")),
        txn(parts=parts(merchant_sic_cde=None)),
        txn(parts=parts(merchant_sic_cde="0000")),
        txn(),
    ]
    got = [r["reason"] for r in profiles.invalid_txn_quarantine(facts_df(spark, rows)).collect()]
    assert sorted(got) == ["merchant_nbr_null", "merchant_nbr_zero", "sic_null", "sic_zero"]


def test_month_layout_round_trips_and_prunes(spark, sf001):
    facts = spark.read.parquet(f"{sf001}/card_txn.parquet")
    wh = Warehouse.create(spark)
    laid = tables.write_month_layout(wh, facts)
    want = facts.withColumn("posted_month", F.trunc("transaction_posted_dt", "month"))
    assert laid.exceptAll(want).count() == 0 and want.exceptAll(laid).count() == 0
    window = tables.read_months(laid, dt.date(2025, 3, 10), dt.date(2025, 4, 20))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = window._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pruning = plan[plan.index("PartitionFilters: [") :].split("]")[0]
    assert "posted_month" in pruning and ">= 2025-03-01" in pruning and "< 2025-04-20" in pruning
    direct = facts.where(
        (F.col("transaction_posted_dt") >= F.lit(dt.date(2025, 3, 10)))
        & (F.col("transaction_posted_dt") < F.lit(dt.date(2025, 4, 20)))
    )
    assert window.drop("posted_month").exceptAll(direct).count() == 0
    assert direct.exceptAll(window.drop("posted_month")).count() == 0


def test_snapshot_and_backfill_copy_every_row(spark, odd_dir):
    facts = spark.read.parquet(f"{odd_dir}/card_txn.parquet")
    target = spark.read.parquet(f"{odd_dir}/merchant_target.parquet")
    wh = Warehouse.create(spark)
    counts = {r["copy_name"]: r["row_count"] for r in tables.sandbox_snapshot(wh, facts, target).collect()}
    assert counts == {
        "card_txn_sandbox": facts.count(),
        "merchant_target_frozen": target.count(),
        "merchant_target_sandbox": target.count(),
    }
    assert wh.read("card_txn_sandbox").exceptAll(facts).count() == 0
    tables.sandbox_snapshot(wh, facts.limit(3), target)
    assert wh.read("card_txn_sandbox").count() == 3
    keyed = tables.backfill_party_id(wh, facts)
    assert keyed.count() == facts.count()
    assert keyed.columns == facts.columns
