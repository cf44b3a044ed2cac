"""Small hand-built tables for operator tests.

Merchant names, accounts and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerloom.schema import CARD_TXN_COLUMNS, CARD_TXN_SCHEMA, KEY_PARTS

D = dt.date


def txn(
    parts=("A1", "I1", None, "100000000000001", "Shop", "City", "ST", "00001", "US", "5411"),
    account="acct-1",
    amount="10.00",
    posted=D(2024, 1, 5),
    party_id=None,
    loaded=None,
):
    """One transaction row in card_txn column order."""
    loaded = loaded if loaded is not None else (posted + dt.timedelta(days=1) if posted else None)
    amt = Decimal(amount) if amount is not None else None
    return tuple(parts) + (account, amt, posted, party_id, loaded)


def facts_df(spark, rows):
    return spark.createDataFrame(rows, CARD_TXN_SCHEMA)


def parts(**changes):
    base = dict(zip(KEY_PARTS, ("A1", "I1", None, "100000000000001", "Shop", "City", "ST", "00001", "US", "5411")))
    base.update(changes)
    return tuple(base[c] for c in KEY_PARTS)


def target_df(spark, rows: list[dict]):
    """A merchant target from partial rows; missing columns are NULL."""
    from ledgerloom.schema import TARGET_SCHEMA

    names = TARGET_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], TARGET_SCHEMA)


__all__ = ["CARD_TXN_COLUMNS", "D", "facts_df", "parts", "target_df", "txn"]
