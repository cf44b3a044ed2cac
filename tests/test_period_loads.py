import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerloom import runs
from ledgerloom.operators import activity
from ledgerloom.plans import loads as L
from ledgerloom.plans import period_loads, sql_jobs, transfer
from ledgerloom.plans.audit import AUDIT_TABLE, AuditRecord, audit_frame
from ledgerloom.plans.warehouse import Warehouse, shared_dir
from ledgerloom.sources.record_files import RecordFormat, read_records
from tests.factories import D, facts_df, parts, target_df, txn

FORMATS = [
    RecordFormat("\t", '"', "\\", "NULL"),
    RecordFormat(",", '"', '"', "\\N"),
    RecordFormat("|", "'", "^", ""),
    RecordFormat(";", "$", "$", "-"),
    RecordFormat("\\", '"', "~", "null"),
]
TEXTS = ["", " a ", "a,b", "a\tb", 'say "hi"', "back\\slash", "\\", '\\"', '"', "two\nlines\n", "\r\n", "\\.", "\\N", "NULL", "null", "-", "^'$~;|", "é", "x" * 20_000]


@pytest.mark.parametrize("form", FORMATS)
def test_files_give_back_every_text(spark, form):
    rows = [{"party_id": f"{i}{a}", "merchant_nm": a, "url": b, "spgid_match_confidence_score": 0.1 + i * 1e-7} for i, a in enumerate(TEXTS) for b in [*TEXTS, None]]
    rows = [r | {"party_id": f"{i}-{r['party_id']}"} for i, r in enumerate(rows)]
    target = target_df(spark, rows)
    wh = Warehouse.create(spark)
    transfer.export_target(target, f"{wh.root}/files", form, num_files=3)
    outcome = transfer.load_files(wh, f"{wh.root}/files", form)
    loaded = wh.read(L.TARGET_TABLE)
    assert outcome.rows_after == len(rows) and wh.count(f"{L.REJECTS_TABLE}_files") == 0
    assert loaded.exceptAll(target).isEmpty() and target.exceptAll(loaded).isEmpty()


def test_records_are_whole_across_splits(spark, tmp_path):
    texts = [f'{i},"line {"x" * (i % 90)}\nof ""{i}""\n\nend"' if i % 3 else f"{i},plain" for i in range(3000)]
    (tmp_path / "a.csv").write_text("\n".join(texts) + "\n")
    (tmp_path / "b.csv").write_text('1,"never closed\n2,fine\n3,fine\n')
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = read_records(spark, str(tmp_path), RecordFormat()).orderBy("file", "record_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r.record for r in found if r.file.endswith("a.csv")] == texts
    assert [r.record for r in found if r.file.endswith("b.csv")] == ['1,"never closed', "2,fine", "3,fine"]


def test_bad_records_are_quarantined_with_file_and_reason(spark, tmp_path):
    good = "\t".join(["k1", *["NULL"] * 54])
    bad = "\t".join(["k2", *["NULL"] * 14, "2024-13-01", *["NULL"] * 39])
    (tmp_path / "load.txt").write_text(f"{good}\nk3\tshort\n{bad}\n")
    wh = Warehouse.create(spark)
    transfer.load_files(wh, str(tmp_path), FORMATS[0])
    assert [r.party_id for r in wh.read(L.TARGET_TABLE).collect()] == ["k1"]
    found = wh.read(f"{L.REJECTS_TABLE}_files").orderBy("record_no").collect()
    assert [(r.record_no, r.reason) for r in found] == [(2, "field_count"), (3, "bad_date")]
    assert all(r.file.endswith("load.txt") for r in found)


def test_formats_that_cannot_be_read_back_are_refused():
    for bad in ({"delimiter": '"'}, {"quote": "ab"}, {"delimiter": "\n"}, {"null_token": "a,b"}):
        with pytest.raises(ValueError):
            RecordFormat(**bad)


def _warehouse(spark):
    wh = Warehouse.create(spark)
    rows = [txn(posted=D(2024, 3, 1)), txn(account="b", posted=D(2025, 3, 1)), txn(parts(merchant_nbr="2"), posted=D(2025, 3, 1))]
    wh.publish(L.FACTS_TABLE, facts_df(spark, rows))
    wh.publish(L.TARGET_TABLE, target_df(spark, [{"party_id": "old", "url": "u"}]))
    return wh


def test_an_undone_load_leaves_the_target_as_it_was(spark):
    wh = _warehouse(spark)
    with pytest.raises(ValueError, match="logged no changes"):
        period_loads.undo_last_load(wh)
    period_loads.logged_refresh(wh, "2024-01-01", "2025-01-01", "2026-01-01")
    enriched = wh.read(L.TARGET_TABLE).withColumn("phone_number", F.lit("7"))
    before = L.materialize(wh, enriched, "copy_before")
    period_loads.logged_refresh(wh, "2025-01-01", "2026-01-01", "2026-01-01")
    assert wh.count(L.TARGET_TABLE) == 3
    period_loads.undo_last_load(wh)
    after = wh.read(L.TARGET_TABLE).withColumn("phone_number", F.lit("7"))
    assert after.exceptAll(before).isEmpty() and before.exceptAll(after).isEmpty()
    log = {(r.version_no, r.change): r.total_tnx_count for r in period_loads.change_log(wh).collect()}
    assert log == {(1, "added"): 1, (2, "added"): 1, (2, "replaced"): 1, (3, "removed"): None, (3, "replaced"): 1}
    assert [r.run_status for r in wh.read(AUDIT_TABLE).collect()] == ["SUCCESS"] * 3


def test_jobs_go_on_after_a_failure(spark):
    wh = _warehouse(spark)
    jobs = [sql_jobs.SqlJob("bad", "SELECT nothing FROM card_txn"), sql_jobs.SqlJob("good", sql_jobs.volume_by("merchant_nbr"))]
    report = sql_jobs.job_report(wh, sql_jobs.run_sql_jobs(wh, jobs, "2025-01-01", "2026-01-01")).collect()
    assert [tuple(r) for r in report] == [(1, "bad", "FAILED", None, None), (2, "good", "SUCCESS", 2, 2)]
    assert not wh.exists("bad") and "nothing" in wh.read(AUDIT_TABLE).where("job_name = 'bad'").first().audit_text


def test_trailing_figures_for_any_length_of_period(spark):
    rows = [txn(account=a, amount=v, posted=D(2024, m, 9)) for a, v, m in [("a", "1", 1), ("a", "2", 3), ("b", None, 3), (None, "4", 6), ("a", "8", 7)]]
    found = activity.trailing_activity(activity.monthly_parts(facts_df(spark, rows)), 3).orderBy("month").collect()
    assert [(r.month.month, r.counter_party_cnt, r.total_usd_amount, r.total_tnx_count, r.active_months) for r in found] == [
        (1, 1, 1, 1, 1), (2, 1, 1, 1, 1), (3, 2, 3, 3, 2), (4, 2, 2, 2, 1), (5, 2, 2, 2, 1), (6, 0, 4, 1, 1), (7, 1, 12, 2, 2)
    ]
    single = activity.trailing_activity(activity.monthly_parts(facts_df(spark, rows)), 0)
    assert single.agg(F.sum("total_tnx_count")).first()[0] == 5


def test_trailing_figures_do_not_shuffle_stored_parts_by_account(spark):
    wh = Warehouse.create(spark)
    rows = [txn(account=a, posted=D(2024, m, 9)) for a, m in [("a", 1), ("a", 3), ("b", 3), (None, 3), ("a", 7)]]
    wh.publish("parts", activity.monthly_parts(facts_df(spark, rows)))
    stored = wh.read("parts")
    again = {(r.account, r.month.month): r.again and r.again.month for r in stored.collect()}
    assert again == {("a", 1): 3, ("a", 3): 7, ("a", 7): None, ("b", 3): None, (None, 3): None}
    plan = activity.trailing_activity(stored)._jdf.queryExecution().executedPlan().toString()
    assert not any("hashpartitioning" in line and "account" in line for line in plan.splitlines())


def test_a_touched_merchant_keeps_its_other_columns(spark):
    facts = facts_df(spark, [txn(loaded=D(2025, 1, 1)), txn(account="b", loaded=D(2026, 1, 2)), txn(parts(merchant_nbr="2"), loaded=D(2025, 1, 1))])
    fresh = activity.touched_merchants(facts, D(2026, 1, 1))
    row = fresh.collect()
    assert [(r.new_rows, r.counter_party_cnt, r.total_tnx_count) for r in row] == [(1, 2, 2)]
    target = target_df(spark, [{"party_id": row[0].party_id, "url": "u", "total_tnx_count": 9}, {"party_id": "z", "total_tnx_count": 9}])
    assert {(r.url, r.total_tnx_count) for r in activity.with_metrics(target, fresh).collect()} == {("u", 2), (None, 9)}


def test_parity_of_merge_and_refresh(spark, sf001):
    found = runs.procedure_parity_check(spark, sf001)
    by = {r.presence: r for r in found.groupBy("presence").agg(F.count("*").alias("n"), F.max("enrichment_lost").alias("lost")).collect()}
    assert by["both"].n > 0 and by["both"].lost > 0
    assert found.count() == found.select("party_id").distinct().count()


def test_periods():
    assert period_loads.periods([]) == [(dt.date(1970, 1, 1), dt.date(2100, 1, 1))]
    assert [a for a, _ in period_loads.periods(["2025-07-01", "2025-01-01", "2025-01-01"])][1:] == [dt.date(2025, 1, 1), dt.date(2025, 7, 1)]


def test_a_load_process_gets_ready_and_waits_for_its_turn(spark, sf001):
    root = f"{shared_dir(spark)}/waiting_{uuid.uuid4().hex}"
    process = period_loads.start_load(spark, ["--tables", sf001, "--warehouse", root])
    assert process.stdout.readline() == "ready\n"
    assert process.poll() is None
    period_loads.finish(process)
    assert not Warehouse.open(spark, root).exists(L.TARGET_TABLE)


def test_audit_rows_need_no_python_workers(spark):
    when = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = audit_frame(spark, [AuditRecord("job", "SUCCESS", "done", when, None, 2, 5, D(2025, 1, 1))])
    assert "LocalTableScan" in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.select("initial_ts", "record_count_diff", "window_start").first()[1:] == (3, D(2025, 1, 1))
    assert rows.where("initial_ts = timestamp'2025-03-01 12:00:00'").count() == 1


def test_a_busy_merchant_is_spread_by_account(spark):
    rows = [txn(account=a, loaded=D(2025, 1, 1 + i % 3)) for i, a in enumerate([*map(str, range(200)), None, "7"])]
    facts = facts_df(spark, rows)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = activity.touched_merchants(facts, D(2025, 1, 3))
        read = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
        assert any("_part" in line for line in read)
        row = found.first()
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert (row.new_rows, row.counter_party_cnt, row.total_tnx_count) == (67, 200, 202)
