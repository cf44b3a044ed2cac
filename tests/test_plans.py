"""Plan checks over every ready-made run: no Python in the plan, no cross products."""

import pytest

from ledgerloom import runs

RUNS = sorted(
    name
    for name in dir(runs)
    if not name.startswith("_")
    and getattr(getattr(runs, name), "__module__", None) == runs.__name__
    and name not in {"facts", "target", "copy_lines", "audit_log", "sandbox", "lasting_warehouse"}
)

PYTHON_NODES = ["PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]
PAIR_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", RUNS)
def test_plan_stays_in_the_jvm_without_cross_products(spark, data_root, name):
    df = getattr(runs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in plan, f"{name} plans {node}"


LOADS = [
    "merchant_full_refresh",
    "replace_by_key",
    "bulk_append",
    "insert_new_keys",
    "merchant_windowed_load",
    "merchant_staged_merge",
    "merchant_incremental_merge",
    "windowed_load_resume",
    "copy_load_ingest",
    "query_copy_job",
    "read_optimized_layout",
]


@pytest.mark.parametrize("name", LOADS)
def test_every_table_a_load_writes_is_planned_in_the_jvm(spark, data_root, name, monkeypatch):
    from ledgerloom.plans.warehouse import Warehouse

    written = []
    publish = Warehouse.publish

    def watch(self, table, df, partition_by=None, tag=None):
        written.append((table, df._jdf.queryExecution().executedPlan().toString()))
        return publish(self, table, df, partition_by, tag)

    monkeypatch.setattr(Warehouse, "publish", watch)
    getattr(runs, name)(spark, f"{data_root}/sf0.001")
    assert written
    for table, plan in written:
        for node in PYTHON_NODES + PAIR_NODES:
            assert node not in plan, f"{name} writes {table} with {node}"
