"""Merchant key texts built from the ten key parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.schema import KEY_PARTS

KEY_SEPARATOR = "|"


def party_key(parts: Sequence[str] = KEY_PARTS, sep: str = KEY_SEPARATOR) -> Column:
    """The merchant key: the parts joined by ``sep``.

    NULL parts are skipped, empty strings are kept and nothing is escaped or
    trimmed, so ``('a', NULL, 'b')`` gives ``a|b`` and ``('a', '', 'b')`` gives
    ``a||b``. Distinct tuples can therefore share one key text.
    """
    return F.concat_ws(sep, *[F.col(c) for c in parts])


def legacy_key(parts: Sequence[str] = KEY_PARTS) -> Column:
    """The older procedure's key: the same parts run together with no separator.

    NULL parts are skipped, as with :func:`party_key`; Spark's ``concat`` would
    instead return NULL for any NULL part.
    """
    return F.concat_ws("", *[F.col(c) for c in parts])
