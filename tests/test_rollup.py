"""Rollups on small hand-built transactions, including NULLs and repeats."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.dates import window_plan
from ledgerloom.functions.keys import legacy_key, party_key
from ledgerloom.operators import rollup as R
from tests.factories import D, facts_df, parts, txn


def test_key_skips_nulls_and_keeps_empty_strings(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "", "b"), (None, None, None)], "x string, y string, z string")
    got = [r[0] for r in df.select(party_key(["x", "y", "z"])).collect()]
    assert got == ["a|b", "a||b", ""]
    assert [r[0] for r in df.select(legacy_key(["x", "y", "z"])).collect()] == ["ab", "ab", ""]


def test_window_is_half_open_and_drops_null_dates(spark):
    rows = [txn(posted=D(2024, 1, 1)), txn(posted=D(2024, 2, 1)), txn(posted=None)]
    out = R.merchant_rollup(facts_df(spark, rows), "2024-01-01", "2024-02-01", "2026-01-01").collect()
    assert len(out) == 1 and out[0]["total_tnx_count"] == 1


@pytest.mark.parametrize(
    "change",
    [
        {"merchant_nbr": None},
        {"merchant_nbr": "000000000000000"},
        {"merchant_sic_cde": None},
        {"merchant_sic_cde": "0000"},
    ],
)
def test_invalid_merchants_are_dropped(spark, change):
    rows = [txn(parts=parts(**change))]
    assert R.merchant_rollup(facts_df(spark, rows), load_date="2026-01-01").count() == 0


def test_padded_sentinels_are_valid(spark):
    rows = [txn(parts=parts(merchant_sic_cde=" 0000")), txn(parts=parts(merchant_nbr="00000000000000"))]
    assert R.merchant_rollup(facts_df(spark, rows), load_date="2026-01-01").count() == 2


def test_measures_with_null_amounts_and_accounts(spark):
    rows = [txn(account=None, amount=None), txn(account=None, amount=None, posted=D(2024, 3, 1))]
    (row,) = R.merchant_rollup(facts_df(spark, rows), load_date="2026-01-01").collect()
    assert row["total_usd_amount"] is None
    assert row["counter_party_cnt"] == 0
    assert row["total_tnx_count"] == 2
    assert row["first_occur_date"] == D(2024, 1, 5) and row["last_tnx_date"] == D(2024, 3, 1)


def test_repeated_rows_count_and_accounts_count_once(spark):
    rows = [txn(), txn(), txn(account="acct-2", amount="-2.50")]
    (row,) = R.merchant_rollup(facts_df(spark, rows), load_date="2026-01-01").collect()
    assert row["total_tnx_count"] == 3
    assert row["counter_party_cnt"] == 2
    assert row["total_usd_amount"] == Decimal("17.50")
    assert row["record_load_date"] == D(2026, 1, 1)
    assert row["card_network"] is None and row["phone_number"] is None


def test_colliding_tuples_both_appear(spark):
    a = parts(merchant_city_nm="X", merchant_state_nm=None)
    b = parts(merchant_city_nm=None, merchant_state_nm="X")
    out = R.merchant_rollup(facts_df(spark, [txn(parts=a), txn(parts=b)]), load_date="2026-01-01")
    assert out.count() == 2
    assert out.select("party_id").distinct().count() == 1


def test_spelling_variants_are_separate_merchants(spark):
    rows = [txn(), txn(parts=parts(merchant_nm="shop")), txn(parts=parts(merchant_nm="Shop "))]
    assert R.merchant_rollup(facts_df(spark, rows), load_date="2026-01-01").count() == 3


def test_prekeyed_trusts_the_stored_key(spark):
    rows = [txn(party_id="stored"), txn(party_id=None)]
    out = R.merchant_rollup_prekeyed(facts_df(spark, rows), load_date="2026-01-01").collect()
    assert [r["party_id"] for r in out] == ["stored"]


def test_window_plan_edges():
    s = D(2024, 1, 1)
    assert window_plan(s, D(2024, 1, 4), 0) == [(s, D(2024, 1, 2)), (D(2024, 1, 2), D(2024, 1, 3)), (D(2024, 1, 3), D(2024, 1, 4))]
    assert window_plan(s, D(2024, 3, 1), 30, 2) == [(s, D(2024, 1, 31)), (D(2024, 1, 31), D(2024, 3, 1))]
    assert window_plan(s, s, 7) == []
    assert window_plan(s, D(2024, 1, 10), 7) == [(s, D(2024, 1, 8)), (D(2024, 1, 8), D(2024, 1, 10))]
    assert window_plan(s, D(2024, 1, 10), 7, clamp_end=False)[-1] == (D(2024, 1, 8), D(2024, 1, 15))


def test_staged_merge_counts_an_account_once_across_windows(spark):
    rows = [txn(posted=D(2024, 1, 2)), txn(posted=D(2024, 1, 20)), txn(account="acct-2", posted=D(2024, 1, 21))]
    facts = facts_df(spark, rows)
    partials = R.stage_batch_partials(facts, "2024-01-01", "2024-02-01", 7)
    (merged,) = R.merge_staged_partials(partials, "2026-01-01").collect()
    assert merged["counter_party_cnt"] == 2
    assert merged["total_tnx_count"] == 3
    per_window = R.window_batch_rollup(facts, "2024-01-01", "2024-02-01", 7)
    assert sum(r["counter_party_cnt"] for r in per_window.collect()) == 3


@pytest.mark.parametrize("days", [1, 3, 7, 30, 400])
def test_merged_partials_do_not_depend_on_window_days(spark, sf001, days):
    facts = spark.read.parquet(f"{sf001}/card_txn.parquet")
    merged = R.merge_staged_partials(R.stage_batch_partials(facts, "2024-03-01", "2025-03-01", days), "2026-01-01")
    direct = R.merchant_rollup(facts, "2024-03-01", "2025-03-01", "2026-01-01")
    assert merged.exceptAll(direct).count() == 0 and direct.exceptAll(merged).count() == 0


def test_max_batches_limits_the_staged_span(spark):
    rows = [txn(posted=D(2024, 1, 2)), txn(posted=D(2024, 1, 9)), txn(posted=D(2024, 1, 16))]
    partials = R.stage_batch_partials(facts_df(spark, rows), "2024-01-01", "2024-02-01", 7, 2)
    assert sorted(r["batch_start"] for r in partials.collect()) == [D(2024, 1, 1), D(2024, 1, 8)]


def test_approximate_counts_are_close(spark, sf001):
    facts = spark.read.parquet(f"{sf001}/card_txn.parquet")
    approx = R.approx_counterparties(facts)
    exact = R.merchant_rollup(facts, load_date="2026-01-01")
    a, e = approx.alias("a"), exact.alias("e")
    cond = None
    for c in R.KEY_PARTS:
        c_eq = F.col(f"a.{c}").eqNullSafe(F.col(f"e.{c}"))
        cond = c_eq if cond is None else cond & c_eq
    joined = a.join(e, cond, how="full_outer")
    rows = joined.select("a.approx_counterparty_cnt", "e.counter_party_cnt").collect()
    assert all(r[0] is not None and r[1] is not None for r in rows)
    close = sum(1 for a, e in rows if (e == 0 and a == 0) or (e > 0 and abs(a - e) <= 0.05 * e))
    assert all(a == 0 for a, e in rows if e == 0)
    assert close >= 0.95 * len(rows)


def test_sketches_grow_with_their_accounts(spark):
    approx = R.approx_counterparties(facts_df(spark, [txn(account=a) for a in ("", "a", "a", None)]))
    assert [r.approx_counterparty_cnt for r in approx.collect()] == [2]
    assert "hll_sketch_agg" in approx._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udfs(spark, sf001):
    facts = spark.read.parquet(f"{sf001}/card_txn.parquet")
    plan = R.merchant_rollup(facts, "2024-01-01", "2025-01-01", "2026-01-01")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(transaction_posted_dt), IsNotNull(merchant_nbr)" in plan


def test_month_bucket_is_a_date(spark):
    df = spark.createDataFrame([(dt.date(2024, 5, 17),), (None,)], "d date")
    from ledgerloom.functions.dates import month_start

    assert [r[0] for r in df.select(month_start("d")).collect()] == [dt.date(2024, 5, 1), None]
    assert dict(df.select(month_start("d").alias("m")).dtypes)["m"] == "date"
