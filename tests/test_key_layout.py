"""Tables laid out by merchant key: same figures, and neither table is shuffled."""

import re

from ledgerloom import runs
from ledgerloom.functions.sizes import parts_for
from ledgerloom.operators import merge as M
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sinks import tables


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_from_the_layout_equals_the_plain_one(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        _same(runs.key_layout_refresh(spark, folder), runs.refresh_metrics(spark, folder))


def test_neither_table_is_shuffled(spark, sf001):
    facts, target = runs.facts(spark, sf001), runs.target(spark, sf001)
    facts, target = tables.write_key_layout(Warehouse.create(spark), facts, target)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = M.refresh_metrics_by_key(target, facts)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The one exchange moves figures per merchant, after accounts were told apart.
    assert len(re.findall(r"\bExchange\b", plan)) == 1, plan
    below = plan[plan.index("Exchange") :]
    assert below.count("HashAggregate") >= 2 and "card_txn_by_key" in below and "merchant_target_by_key" not in below


def test_parts_follow_the_size_of_the_table(spark, sf001):
    facts = runs.facts(spark, sf001)
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert parts_for(facts) == least
    assert parts_for(facts, part_bytes=10_000) > least
