"""User SQL with date placeholders, run by Spark SQL over registered tables.

A template may contain ``{{start_date}}`` and ``{{end_date}}`` any number of
times. Only dates that parse as real calendar dates are substituted, so the
placeholders cannot inject SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.dates import DEFAULT_END, DEFAULT_START, parse_date
from ledgerloom.functions.validity import ZERO_MERCHANT_NBR, ZERO_SIC
from ledgerloom.schema import ACCOUNT, AMOUNT, KEY, KEY_PARTS, LOAD_DATE, POSTED, TARGET_SCHEMA

START_PLACEHOLDER = "{{start_date}}"
END_PLACEHOLDER = "{{end_date}}"


def render_sql(text: str, start_date=None, end_date=None) -> str:
    """Fill both placeholders with ``YYYY-MM-DD``, trim, drop one final ``;``.

    A value that is not a real date raises ``ValueError`` before any SQL runs.
    """
    if text is None or not text.strip():
        raise ValueError("the SQL template is empty")
    start = parse_date(start_date, DEFAULT_START)
    end = parse_date(end_date, DEFAULT_END)
    rendered = text.replace(START_PLACEHOLDER, start.isoformat()).replace(
        END_PLACEHOLDER, end.isoformat()
    )
    rendered = rendered.strip()
    if rendered.endswith(";"):
        rendered = rendered[:-1].rstrip()
    return rendered


def run_sql_template(
    spark: SparkSession, text: str, start_date: dt.date | str | None = None, end_date=None
) -> DataFrame:
    """The rows of a rendered template, planned by Catalyst like any query."""
    return spark.sql(render_sql(text, start_date, end_date))


def merchant_rollup_template() -> str:
    """SQL of the merchant rollup over a table or view ``card_txn``, in the target's columns.

    Transactions are grouped by the key parts; the key text is built from them
    once per merchant. Target columns the rollup does not fill are NULL.
    """
    parts = ", ".join(KEY_PARTS)
    filled = {name: name for name in KEY_PARTS} | {
        KEY: f"concat_ws('|', {parts})",
        "counter_party_cnt": f"count(DISTINCT {ACCOUNT})",
        "total_usd_amount": f"sum({AMOUNT})",
        "total_tnx_count": "count(*)",
        "last_tnx_date": f"max({POSTED})",
        LOAD_DATE: "current_date",
        "first_occur_date": f"min({POSTED})",
    }
    columns = [f"CAST({filled.get(c.name, 'NULL')} AS {c.dataType.simpleString()}) AS {c.name}" for c in TARGET_SCHEMA]
    return f"""SELECT {", ".join(columns)}
FROM card_txn
WHERE merchant_nbr <> '{ZERO_MERCHANT_NBR}' AND merchant_sic_cde <> '{ZERO_SIC}'
  AND {POSTED} >= DATE '{START_PLACEHOLDER}' AND {POSTED} < DATE '{END_PLACEHOLDER}'
GROUP BY {parts}"""
