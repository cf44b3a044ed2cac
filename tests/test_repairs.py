"""Rules of repairs, rollbacks and stream recovery on small made-up rows."""

import datetime as dt
from decimal import Decimal

from ledgerloom.operators import repair, versions
from ledgerloom.schema import KEY_PARTS
from ledgerloom.streaming.recovery import recovered_state

DAY = dt.date(2025, 1, 1)
FACTS = ", ".join(f"{c} string" for c in KEY_PARTS) + ", usd_amt decimal(18,2), party_id string"
STATE = (
    "stream_id long, batch_id long, party_id string, business_card_account_nbr string, usd_amt decimal(28,2), "
    "tnx_count long, first_tnx_date date, last_tnx_date date"
)
CHANGES = (
    "version_id long, target_id long, party_id string, removed boolean, counter_party_cnt long, "
    "total_tnx_count long, total_usd_amount decimal(28,2), last_tnx_date date"
)


def txn(number, name, sic="5411"):
    parts = {c: "x" for c in KEY_PARTS} | {"mvv_id": None, "merchant_nbr": number, "merchant_nm": name}
    parts["merchant_sic_cde"] = sic
    return (*[parts[c] for c in KEY_PARTS], Decimal("1.00"), None)


def test_only_unambiguous_merchant_numbers_are_restored(spark):
    rows = [txn("7", "a"), txn(None, "a"), txn("7", "b"), txn("8", "b"), txn(None, "b"), txn(None, "a", None)]
    facts = spark.createDataFrame(rows, FACTS)
    missing = repair.missing_numbers(facts)
    found = {r.merchant_nm: (r.candidates, r.merchant_nbr, r.row_cnt) for r in missing.collect()}
    assert found == {"a": (1, "7", 1), "b": (2, None, 1)}
    rejected = repair.with_restored_numbers(facts, missing).collect()
    assert sorted((r.merchant_nm, r.merchant_nbr, r.repaired) for r in rejected if r.repaired) == [("a", "7", True)]
    assert len(rejected) == 3
    assert next(r.party_id for r in rejected if r.repaired) == "x|x|7|a|x|x|x|x|5411"


def test_folding_the_same_batches_again_changes_nothing(spark):
    state = spark.createDataFrame([(1, 3, "p", None, Decimal(5), 2, DAY, DAY)], STATE)
    # Batch 3 is folded already; batch 4 was staged twice; stream 2 has no state yet.
    waiting = (1, 4, "p", None, Decimal(1), 1, DAY, DAY)
    staged = spark.createDataFrame(
        [(1, 3, "p", None, Decimal(9), 9, DAY, DAY), waiting, waiting, (2, 0, "q", "c", None, None, None, None)], STATE
    )
    once = recovered_state(state, staged)
    assert {(r.stream_id, r.usd_amt, r.tnx_count, r.batch_id) for r in once.collect()} == {
        (1, Decimal(6), 3, 4),
        (2, None, None, 0),
    }
    again = recovered_state(once.select(state.columns), staged)
    assert sorted(again.collect(), key=str) == sorted(once.collect(), key=str)


def test_targets_go_back_by_any_number_of_versions(spark):
    changes = spark.createDataFrame(
        [
            (1, 1, "a", False, 1, 1, None, DAY),
            (1, 1, "b", False, 1, 1, None, DAY),
            (4, 1, "a", True, None, None, None, None),
            (6, 1, "a", False, 2, 2, None, DAY),
        ],
        CHANGES,
    )
    for undo, content in [(0, {("a", 6), ("b", 1)}), (1, {("b", 1)}), (2, {("a", 1), ("b", 1)}), (3, set())]:
        assert {(r.party_id, r.version_id) for r in versions.content_before(changes, undo).collect()} == content
    sizes = versions.version_sizes(changes).orderBy("version_id").collect()
    assert [(r.rows_before, r.rows_after) for r in sizes] == [(0, 2), (2, 1), (1, 2)]
