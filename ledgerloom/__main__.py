"""Run the template load job from the command line.

    python -m ledgerloom --tables /data/tables --sql rollup.sql \\
        --start 2025-01-01 --end 2025-07-01 [--append] [--batch --window-days 7]

(or ``spark-submit ledgerloom/__main__.py ...`` with the package on the path).

The transactions are read from a folder of parquet tables. With ``--warehouse``
the target lives in that folder from run to run, taken from the tables at first;
without it, the run loads a copy in a new warehouse below
``spark.checkpoint.dir``. The audit rows of the run are printed. ``--sql`` defaults to the shipped merchant rollup
template.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="ledgerloom", description="Load a dated SQL template's rows into the target.")
    p.add_argument("--tables", required=True, help="folder holding card_txn.parquet, merchant_target.parquet, ...")
    p.add_argument("--sql", help="file with the SQL template; default: the merchant rollup template")
    p.add_argument("--target", default="merchant_target")
    p.add_argument("--start", default=None, help="first day, YYYY-MM-DD (default 1970-01-01)")
    p.add_argument("--end", default=None, help="day after the last, YYYY-MM-DD (default 2100-01-01)")
    p.add_argument("--append", action="store_true", help="append instead of replacing rows by key")
    p.add_argument("--batch", action="store_true", help="run the template once per window")
    p.add_argument("--window-days", default="1")
    p.add_argument("--max-batches", default="0")
    p.add_argument("--writers", default="0", help="tasks that write the target (default: left to Spark)")
    p.add_argument("--load-date", default=None, help="run date stamped on loaded rows (default today)")
    p.add_argument("--warehouse", default=None, help="folder of the lasting warehouse to load into (default: a new one)")
    p.add_argument("--wait", action="store_true", help="get ready, print a line, and load once a line comes on standard input")
    return p.parse_args(argv)


def told_to_load(spark: SparkSession, tables: str) -> bool:
    """Get the session ready and wait for a line on standard input; false if the input ends without one.

    A rollup over no transactions makes Spark start its executors and load and
    compile what the load needs.
    """
    from ledgerloom import runs
    from ledgerloom.operators.rollup import merchant_rollup

    print("ready", flush=True)
    merchant_rollup(runs.facts(spark, tables), "1970-01-01", "1970-01-01").write.format("noop").mode("overwrite").save()
    return bool(sys.stdin.readline())


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    from ledgerloom import runs
    from ledgerloom.plans import loads
    from ledgerloom.sources.sql_template import merchant_rollup_template

    sql = merchant_rollup_template()
    if args.sql:
        with open(args.sql, encoding="utf-8") as fh:
            sql = fh.read()
    settings = loads.JobSettings(
        sql=sql,
        target=args.target,
        start_date=args.start,
        end_date=args.end,
        replace=not args.append,
        batching=args.batch,
        window_days=args.window_days,
        max_batches=args.max_batches,
        writers=args.writers,
    ).validated()
    spark = SparkSession.builder.appName("ledgerloom").getOrCreate()
    if args.wait and not told_to_load(spark, args.tables):
        return 0
    if args.warehouse:
        wh = runs.lasting_warehouse(spark, args.tables, args.warehouse)
    else:
        wh = runs.sandbox(spark, args.tables)
    outcome = loads.query_copy_job(wh, settings, load_date=args.load_date)
    for record in outcome.audit:
        print(record)
    print(f"target rows: {outcome.rows_before} -> {outcome.rows_after}; warehouse {wh.root}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
