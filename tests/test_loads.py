"""Keyed loads, audit rows and one-step publishing on small hand-built tables."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerloom import runs
from ledgerloom.operators import merge as M
from ledgerloom.operators import rollup as R
from ledgerloom.plans import loads as L
from ledgerloom.plans.audit import AUDIT_TABLE
from ledgerloom.plans.warehouse import Warehouse, shared_dir
from ledgerloom.schema import AUDIT_SCHEMA
from ledgerloom.sources.sql_template import merchant_rollup_template, render_sql
from tests.factories import D, facts_df, parts, target_df, txn


def _warehouse(spark, facts, target):
    wh = Warehouse.create(spark)
    wh.publish(L.FACTS_TABLE, facts)
    wh.publish(L.TARGET_TABLE, target)
    wh.publish(AUDIT_TABLE, spark.createDataFrame([], AUDIT_SCHEMA))
    return wh


def _rows(df, key="party_id"):
    return {r[key]: r for r in df.collect()}


def test_replace_by_key_replaces_whole_rows_and_keeps_others(spark):
    target = target_df(
        spark,
        [
            {"party_id": "k1", "phone_number": "555", "total_tnx_count": 1},
            {"party_id": "k2", "phone_number": "556", "total_tnx_count": 2},
        ],
    )
    incoming = target_df(spark, [{"party_id": "k1", "total_tnx_count": 9}, {"party_id": "k3", "total_tnx_count": 3}])
    out = _rows(M.replace_by_key(target, incoming))
    assert set(out) == {"k1", "k2", "k3"}
    assert out["k1"]["phone_number"] is None and out["k1"]["total_tnx_count"] == 9
    assert out["k2"]["phone_number"] == "556"
    again = M.replace_by_key(M.replace_by_key(target, incoming), incoming)
    assert again.exceptAll(M.replace_by_key(target, incoming)).count() == 0


def test_replace_by_key_refuses_repeated_or_null_keys(spark):
    target = target_df(spark, [{"party_id": "k1"}])
    with pytest.raises(M.KeyConflictError):
        M.replace_by_key(target, target_df(spark, [{"party_id": "k2"}, {"party_id": "k2"}]))
    with pytest.raises(M.KeyConflictError):
        M.replace_by_key(target, target_df(spark, [{"party_id": None, "url": "x"}]))
    empty = target_df(spark, [])
    assert M.replace_by_key(target, empty).count() == 1


def test_pick_keeps_the_most_active_tuple(spark):
    incoming = target_df(
        spark,
        [
            {"party_id": "k", "merchant_city_nm": "X", "total_tnx_count": 1},
            {"party_id": "k", "merchant_state_nm": "X", "total_tnx_count": 5},
        ],
    )
    (row,) = M.replace_by_key(target_df(spark, []), incoming, on_duplicate="pick").collect()
    assert row["total_tnx_count"] == 5 and row["merchant_state_nm"] == "X"


def test_bulk_append_refuses_conflicts_and_adds_otherwise(spark):
    target = target_df(spark, [{"party_id": "k1"}])
    with pytest.raises(M.KeyConflictError):
        M.bulk_append(target, target_df(spark, [{"party_id": "k1"}]))
    assert M.bulk_append(target, target_df(spark, [{"party_id": "k2"}])).count() == 2


def test_not_in_semantics_of_skip_loaded_dates(spark):
    facts = facts_df(spark, [txn(loaded=D(2024, 1, 2)), txn(loaded=D(2024, 1, 3)), txn(posted=None, loaded=None)])
    target = target_df(spark, [{"party_id": "k", "record_load_date": D(2024, 1, 2)}])
    assert [r["record_load_date"] for r in M.skip_loaded_dates(facts, target).collect()] == [D(2024, 1, 3)]
    with_null = target.unionByName(target_df(spark, [{"party_id": "n"}]))
    assert M.skip_loaded_dates(facts, with_null).count() == 0
    assert M.skip_loaded_dates(facts, target_df(spark, [])).count() == 3


def test_incremental_merge_keeps_enrichment(spark):
    p1 = parts()
    p2 = parts(merchant_nbr="100000000000002")
    key1 = "|".join(x for x in p1 if x is not None)
    key2 = "|".join(x for x in p2 if x is not None)
    target = target_df(
        spark,
        [{"party_id": key1, "phone_number": "555", "record_load_date": D(2024, 1, 6), "total_tnx_count": 99}],
    )
    facts = facts_df(
        spark,
        [
            txn(parts=p1, posted=D(2024, 1, 5)),
            txn(parts=p1, account="acct-2", posted=D(2024, 2, 1)),
            txn(parts=p2, posted=D(2024, 1, 5)),
            txn(parts=p2, posted=D(2024, 3, 1), loaded=D(2024, 3, 2)),
        ],
    )
    out = _rows(M.incremental_merge(target, facts, "2026-01-01"))
    assert out[key1]["phone_number"] == "555"
    assert out[key1]["total_tnx_count"] == 2 and out[key1]["counter_party_cnt"] == 2
    assert out[key1]["first_occur_date"] == D(2024, 1, 5)
    assert out[key1]["record_load_date"] == D(2024, 1, 6)
    assert out[key2]["record_load_date"] == D(2026, 1, 1)
    assert out[key2]["total_tnx_count"] == 2 and out[key2]["merchant_nbr"] == "100000000000002"


def test_full_refresh_publishes_audits_and_is_idempotent(spark):
    facts = facts_df(spark, [txn(), txn(parts=parts(merchant_nbr="100000000000002"))])
    wh = _warehouse(spark, facts, target_df(spark, [{"party_id": "old", "phone_number": "1"}]))
    first = L.full_refresh(wh, load_date="2026-01-01")
    snapshot = wh.read(L.TARGET_TABLE).collect()
    second = L.full_refresh(wh, load_date="2026-01-01")
    assert (first.rows_before, first.rows_after, second.rows_after) == (1, 3, 3)
    assert sorted(map(tuple, wh.read(L.TARGET_TABLE).collect())) == sorted(map(tuple, snapshot))
    audit = wh.read(AUDIT_TABLE).collect()
    assert [(r["run_status"], r["initial_record_count"], r["final_record_count"], r["record_count_diff"]) for r in sorted(audit, key=lambda r: r["initial_ts"])] == [
        ("SUCCESS", 1, 3, 2),
        ("SUCCESS", 3, 3, 0),
    ]


def test_failed_load_leaves_the_target_and_logs_the_error(spark):
    facts = facts_df(spark, [txn()])
    wh = _warehouse(spark, facts, target_df(spark, [{"party_id": "old"}]))
    before = sorted(map(tuple, wh.read(L.TARGET_TABLE).collect()))

    def explode(current):
        return current.withColumn("party_id", F.raise_error(F.lit("made-up failure for the test")))

    with pytest.raises(Exception):
        L.run_audited(wh, "test_job", explode)
    assert sorted(map(tuple, wh.read(L.TARGET_TABLE).collect())) == before
    (row,) = wh.read(AUDIT_TABLE).collect()
    assert row["run_status"] == "FAILED" and "made-up failure" in row["audit_text"]
    assert row["final_record_count"] is None


def test_windowed_load_keeps_the_latest_window_and_audits_each(spark):
    p = parts()
    facts = facts_df(
        spark,
        [
            txn(parts=p, posted=D(2024, 1, 2), amount="1.00"),
            txn(parts=p, posted=D(2024, 1, 9), amount="2.00"),
            txn(parts=parts(merchant_nbr="100000000000002"), posted=D(2024, 1, 3)),
        ],
    )
    wh = _warehouse(spark, facts, target_df(spark, []))
    out = L.windowed_load(wh, "2024-01-01", "2024-01-15", 7, 0, "2026-01-01")
    rows = _rows(wh.read(L.TARGET_TABLE))
    key = "|".join(x for x in p if x is not None)
    assert str(rows[key]["total_usd_amount"]) == "2.00"
    assert rows[key]["first_occur_date"] == D(2024, 1, 9)
    assert [(a.window_start, a.window_end, a.final_record_count) for a in out.audit] == [
        (D(2024, 1, 1), D(2024, 1, 8), 2),
        (D(2024, 1, 8), D(2024, 1, 15), 2),
    ]


def test_resume_skips_windows_the_log_records(spark):
    facts = facts_df(spark, [txn(posted=D(2024, 1, 2)), txn(posted=D(2024, 1, 9))])
    wh = _warehouse(spark, facts, target_df(spark, []))
    log = spark.createDataFrame(
        [
            ("card_merchants_windowed", " success ", "ok", dt.datetime(2024, 1, 1), None, 0, 0, 0, D(2024, 1, 1), D(2024, 1, 8)),
            ("card_merchants_windowed", "FAILED", "x", dt.datetime(2024, 1, 1), None, 0, None, None, D(2024, 1, 8), D(2024, 1, 15)),
        ],
        AUDIT_SCHEMA,
    )
    wh.append(AUDIT_TABLE, log)
    plan = L.windowed_load_resume(wh, "2024-01-01", "2024-01-15", 7, 0, "2026-01-01")
    assert [tuple(r) for r in plan.collect()] == [
        (D(2024, 1, 1), D(2024, 1, 8), "skipped"),
        (D(2024, 1, 8), D(2024, 1, 15), "loaded"),
    ]
    (row,) = wh.read(L.TARGET_TABLE).collect()
    assert row["first_occur_date"] == D(2024, 1, 9)


def test_template_rendering():
    text = " SELECT '{{start_date}}', '{{start_date}}', '{{end_date}}' ;  "
    assert render_sql(text, "2024-01-01", "2024-02-01") == "SELECT '2024-01-01', '2024-01-01', '2024-02-01'"
    with pytest.raises(ValueError):
        render_sql(text, "2024-02-30", "2024-03-01")
    with pytest.raises(ValueError):
        render_sql(text, "2024-01-01'; DROP", "2024-03-01")


def test_query_copy_job_validates_before_reading(spark):
    wh = Warehouse.create(spark)
    with pytest.raises(ValueError):
        L.query_copy_job(wh, L.JobSettings(sql="  "))
    with pytest.raises(ValueError):
        L.query_copy_job(wh, L.JobSettings(sql="SELECT 1", start_date="2024-13-01"))


def test_staged_merge_restages_a_window_without_double_counting(spark):
    facts = facts_df(spark, [txn(posted=D(2024, 1, 2)), txn(posted=D(2024, 1, 9))])
    wh = _warehouse(spark, facts, target_df(spark, []))
    L.staged_merge(wh, "2024-01-01", "2024-01-15", 7, 0, "2026-01-01")
    L.staged_merge(wh, "2024-01-01", "2024-01-15", 7, 0, "2026-01-01")
    (row,) = wh.read(L.TARGET_TABLE).collect()
    assert row["total_tnx_count"] == 2
    assert R.merchant_rollup(facts, "2024-01-01", "2024-01-15", "2026-01-01").count() == 1


def test_restaging_one_window_replaces_only_its_partition(spark, sf001):
    from collections import Counter

    facts = spark.read.parquet(f"{sf001}/card_txn.parquet")
    wh = Warehouse.create(spark)
    path = f"{wh.root}/stage"
    everything = R.stage_batch_partials(facts, "2024-01-01", "2024-03-04", 7)

    def staged():
        return Counter(map(tuple, spark.read.schema(everything.schema).parquet(path).select(everything.columns).collect()))

    R.write_staged_partials(everything, path)
    snapshot = staged()
    R.write_staged_partials(R.stage_batch_partials(facts, "2024-01-15", "2024-01-22", 7), path)
    assert staged() == snapshot
    only_new = R.stage_batch_partials(facts.where(F.col("usd_amt") > 0), "2024-01-15", "2024-01-22", 7)
    R.write_staged_partials(only_new, path)
    window = D(2024, 1, 15)
    after = staged()
    assert Counter({k: v for k, v in after.items() if k[0] != window}) == Counter(
        {k: v for k, v in snapshot.items() if k[0] != window}
    )
    assert Counter({k: v for k, v in after.items() if k[0] == window}) == Counter(map(tuple, only_new.collect()))
    assert after != snapshot


def test_prekeyed_rollup_on_the_keyed_copy_equals_the_flagship(spark, odd_dir):
    from ledgerloom.sinks.tables import with_party_key

    facts = spark.read.parquet(f"{odd_dir}/card_txn.parquet")
    keyed = with_party_key(facts)
    a = R.merchant_rollup_prekeyed(keyed, load_date="2026-01-01")
    b = R.merchant_rollup(facts, load_date="2026-01-01")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fused_incremental_merge_equals_its_four_steps(spark, sf001):
    from ledgerloom.functions.keys import party_key
    from ledgerloom.functions.validity import is_valid_merchant
    from ledgerloom.schema import KEY_PARTS

    facts = spark.read.parquet(f"{sf001}/card_txn.parquet")
    target = spark.read.parquet(f"{sf001}/merchant_target.parquet")
    fused = M.incremental_merge(target, facts, "2026-01-01")

    valid = facts.where(is_valid_merchant())
    new_keys = (
        M.skip_loaded_dates(valid, target)
        .select(party_key().alias("party_id"))
        .distinct()
        .join(target.select("party_id"), on="party_id", how="left_anti")
    )
    tuples = M.pick_one_per_key(
        valid.groupBy(party_key().alias("party_id"), *KEY_PARTS).agg(F.count(F.lit(1)).alias("total_tnx_count"))
    ).select("party_id", *KEY_PARTS)
    inserted = R.conform_to_target(new_keys.join(tuples, on="party_id"), D(2026, 1, 1))
    step1 = target.unionByName(inserted)
    step2 = M.refresh_metrics(step1, facts)
    step3 = M.fill_first_seen(step2, facts)
    assert fused.exceptAll(step3).count() == 0 and step3.exceptAll(fused).count() == 0


def test_resume_with_many_gaps_reads_only_the_wanted_windows(spark, sf001):
    facts = spark.read.parquet(f"{sf001}/card_txn.parquet")
    wh = _warehouse(spark, facts, target_df(spark, []))
    plan = L.window_plan(D(2024, 1, 1), D(2025, 1, 1), 2)
    todo = plan[::2]
    L.windowed_load(wh, "2024-01-01", "2025-01-01", 2, 0, "2026-01-01", only_windows=todo)
    got = wh.read(L.TARGET_TABLE)
    wanted = None
    for lo, hi in todo:
        part = facts.where((F.col("transaction_posted_dt") >= F.lit(lo)) & (F.col("transaction_posted_dt") < F.lit(hi)))
        wanted = part if wanted is None else wanted.unionByName(part)
    per_window = R.window_batch_rollup(wanted, "2024-01-01", "2025-01-01", 2)
    expected = L.last_window_rows(per_window, D(2026, 1, 1))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    plan_text = L._window_union(facts, todo, D(2024, 1, 1), 2)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan_text and "CartesianProduct" not in plan_text


def test_window_audit_sizes_end_at_the_published_size_with_repeated_target_keys(spark):
    p = parts()
    key = "|".join(x for x in p if x is not None)
    facts = facts_df(spark, [txn(parts=p, posted=D(2024, 1, 2)), txn(parts=parts(merchant_nbr="100000000000002"), posted=D(2024, 1, 9))])
    target = target_df(spark, [{"party_id": key}, {"party_id": key}, {"party_id": "other"}])
    wh = _warehouse(spark, facts, target)
    out = L.windowed_load(wh, "2024-01-01", "2024-01-15", 7, 0, "2026-01-01")
    assert [a.final_record_count for a in out.audit] == [2, 3]
    assert out.rows_after == 3 == wh.read(L.TARGET_TABLE).count()


def test_batched_template_job_equals_the_windowed_load(spark, sf001):
    from ledgerloom.sources.sql_template import merchant_rollup_template

    facts = spark.read.parquet(f"{sf001}/card_txn.parquet")
    target = spark.read.parquet(f"{sf001}/merchant_target.parquet")
    a = _warehouse(spark, facts, target)
    settings = L.JobSettings(
        sql=merchant_rollup_template(), start_date="2025-01-01", end_date="2025-03-01",
        batching="true", window_days="14",
    )
    out = L.query_copy_job(a, settings, load_date="2026-01-01")
    b = _warehouse(spark, facts, target)
    L.windowed_load(b, "2025-01-01", "2025-03-01", 14, 0, "2026-01-01")
    _a, _b = a.read(L.TARGET_TABLE), b.read(L.TARGET_TABLE)
    assert _a.exceptAll(_b).count() == 0 and _b.exceptAll(_a).count() == 0
    assert len(out.audit) == 5 and out.audit[-1].final_record_count == _a.count()


def test_reconciliation_matches_only_for_the_loaded_window(spark):
    from ledgerloom.operators.checks import post_load_validation

    facts = facts_df(
        spark,
        [
            txn(posted=D(2025, 1, 5), amount="10.00"),
            txn(parts=parts(merchant_nbr="100000000000002"), posted=D(2025, 2, 5), amount="5.00"),
            txn(posted=D(2025, 6, 5), amount="7.00"),
            txn(posted=None, amount="1.00"),
        ],
    )
    wh = _warehouse(spark, facts, target_df(spark, []))
    L.full_refresh(wh, "2025-01-01", "2025-04-01", "2026-01-01")
    loaded = wh.read(L.TARGET_TABLE)
    (same,) = post_load_validation(loaded, facts, "2025-01-01", "2025-04-01").collect()
    assert same["rows_match"] and same["usd_match"] and same["tnx_match"]
    (whole,) = post_load_validation(loaded, facts).collect()
    assert whole["rows_match"] and not whole["usd_match"] and not whole["tnx_match"]
    assert whole["expected_total_tnx"] == 4 and str(whole["expected_total_usd"]) == "23.00"


def test_staged_merge_does_not_depend_on_earlier_runs(spark):
    """Windows of another length, and a window that has become empty, leave nothing behind."""
    facts = [txn(posted=D(2024, 1, day)) for day in (1, 2, 9)]
    wh = _warehouse(spark, facts_df(spark, facts), target_df(spark, []))
    for days in (1, 7):
        L.staged_merge(wh, D(2024, 1, 1), D(2024, 1, 15), window_days=days)
        assert wh.read(L.TARGET_TABLE).first()["total_tnx_count"] == 3
    wh.publish(L.FACTS_TABLE, facts_df(spark, facts[:2]))
    L.staged_merge(wh, D(2024, 1, 1), D(2024, 1, 15), window_days=7)
    assert wh.read(L.TARGET_TABLE).first()["total_tnx_count"] == 2


def test_a_failing_aggregate_is_audited_per_window(spark, monkeypatch):
    def fail(*args):
        raise ValueError("no such column " + "x" * 5000)

    wh = _warehouse(spark, facts_df(spark, [txn(posted=D(2024, 1, 1))]), target_df(spark, []))
    monkeypatch.setattr(L.R, "window_batch_rollup", fail)
    with pytest.raises(ValueError):
        L.windowed_load(wh, D(2024, 1, 1), D(2024, 1, 15), window_days=7)
    rows = wh.read("audit_log").where("run_status = 'FAILED'").collect()
    assert sorted(r["window_start"] for r in rows) == [D(2024, 1, 1), D(2024, 1, 8)]
    assert all(r["audit_text"].endswith("x" * 5000) for r in rows)


def test_partitioned_tables_are_whole_in_the_catalog(spark):
    wh = _warehouse(spark, facts_df(spark, [txn(posted=D(2024, 1, 1)), txn(posted=D(2024, 2, 1))]), target_df(spark, []))
    rows = wh.read(L.FACTS_TABLE).selectExpr("merchant_nbr", "month(transaction_posted_dt) m")
    for _ in range(2):
        wh.publish("by_month", rows, partition_by=["m"])
        assert spark.table(wh.qualified("by_month")).count() == 2
        assert spark.table(wh.qualified("by_month")).where("m = 2").count() == 1


def test_a_target_lasts_from_run_to_run(spark, sf001):
    root = f"{shared_dir(spark)}/lasting_{uuid.uuid4().hex}"
    settings = L.JobSettings(sql=merchant_rollup_template(), end_date="2025-01-01", writers="3")
    first = L.query_copy_job(runs.lasting_warehouse(spark, sf001, root), settings)
    again = runs.lasting_warehouse(spark, sf001, root)
    assert again.count("merchant_target") == first.rows_after > first.rows_before
    assert len(again.read("merchant_target").inputFiles()) == 3
    assert L.query_copy_job(again, settings).rows_before == first.rows_after


def test_staged_merge_repeats_one_window_and_keeps_the_others(spark):
    wh = _warehouse(spark, facts_df(spark, [txn(posted=D(2024, 1, 2)), txn(account="b", posted=D(2024, 1, 9))]), target_df(spark, []))
    run = lambda **more: L.staged_merge(wh, "2024-01-01", "2024-01-15", 7, 0, "2026-01-01", staging="year", **more)
    with pytest.raises(ValueError, match="no window is staged"):
        run(repeat=[])
    run()
    # Both windows change, but only the second one is staged again.
    wh.publish(L.FACTS_TABLE, facts_df(spark, [txn(account=a, posted=D(2024, 1, day)) for a in "cd" for day in (3, 10)]))
    run(repeat=["2024-01-08"])
    assert [(r.counter_party_cnt, r.total_tnx_count) for r in wh.read(L.TARGET_TABLE).collect()] == [(3, 3)]
    wh.publish(L.FACTS_TABLE, facts_df(spark, []))
    run(repeat=["2024-01-08"])
    assert wh.read(L.TARGET_TABLE).first().total_tnx_count == 1
    with pytest.raises(ValueError, match="2024-01-15 has not been staged"):
        L.staged_merge(wh, "2024-01-01", "2024-01-22", 7, 0, "2026-01-01", staging="year", repeat=["2024-01-08"])


def test_the_incremental_merge_stores_one_row_per_merchant(spark):
    rows = [txn(parts=parts(merchant_nbr=n), account=a) for n in ("1", "2") for a in "abc"]
    wh = _warehouse(spark, facts_df(spark, rows), target_df(spark, []))
    L.incremental_merge(wh, "2026-01-01")
    assert wh.read("merchant_figures").count() == 2
    assert [r.counter_party_cnt for r in wh.read(L.TARGET_TABLE).collect()] == [3, 3]


def test_the_last_window_of_a_merchant_is_found_in_one_aggregate(spark):
    rows = [txn(posted=D(2024, 1, 2)), txn(posted=D(2024, 1, 3)), txn(posted=D(2024, 1, 9))]
    per_window = R.window_batch_rollup(facts_df(spark, rows), "2024-01-01", "2024-02-01", 7)
    last = L.last_window_rows(per_window, D(2026, 1, 1))
    assert [(r.total_tnx_count, r.first_occur_date) for r in last.collect()] == [(1, D(2024, 1, 9))]
    assert "Join" not in last._jdf.queryExecution().executedPlan().toString()
