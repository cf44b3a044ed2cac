"""A plain-Python reading of COPY CSV lines, used to check the Spark parser."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal, InvalidOperation

from ledgerloom.schema import TARGET_SCHEMA

HEADER = ",".join(TARGET_SCHEMA.fieldNames())


def split(line: str):
    """Fields as (text, quoted) pairs, or None when a quote is left open."""
    fields, cur, in_quotes, quoted, i = [], [], False, False, 0
    while i < len(line):
        ch = line[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                cur.append(ch)
            i += 1
            continue
        if ch == '"':
            in_quotes = quoted = True
        elif ch == ",":
            fields.append(("".join(cur), quoted))
            cur, quoted = [], False
        else:
            cur.append(ch)
        i += 1
    if in_quotes:
        return None
    fields.append(("".join(cur), quoted))
    return fields


def _date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(text)
    return dt.date.fromisoformat(text)


def _count(text):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        raise ValueError(text)
    n = int(text)
    if not -(2**63) <= n < 2**63:
        raise ValueError(text)
    return n


def _amount(text):
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2})?", text):
        raise ValueError(text)
    d = Decimal(text)
    if abs(d) >= Decimal(10) ** 26:
        raise ValueError(text)
    return d


def _score(text):
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        raise ValueError(text)
    x = float(text)
    if math.isinf(x) or math.isnan(x):
        raise ValueError(text)
    return x


def parse(line: str):
    """(reason, typed values); reason is None for a line that loads."""
    fields = split(line)
    if fields is None:
        return "unclosed_quote", None
    if len(fields) != len(TARGET_SCHEMA.fields):
        return "field_count", None
    values = [None if (t == "\\N" and not q) else t for t, q in fields]
    if values[0] is None or values[0] == "":
        return "null_key", None
    typed = list(values)
    for reason, kind, conv in (
        ("bad_date", "date", _date),
        ("bad_count", "long", _count),
        ("bad_amount", "decimal", _amount),
        ("bad_score", "double", _score),
    ):
        for i, f in enumerate(TARGET_SCHEMA.fields):
            if f.dataType.typeName() == kind and values[i] is not None:
                try:
                    typed[i] = conv(values[i])
                except (ValueError, InvalidOperation):
                    return reason, None
    return None, tuple(typed)


def in_scope(rows):
    """(load_id, line_no, line) rows that count, in load and line order."""
    ends = {}
    for load_id, line_no, line in rows:
        if line == "\\.":
            ends[load_id] = min(ends.get(load_id, line_no), line_no)
    out = []
    for load_id, line_no, line in sorted(rows, key=lambda r: (r[0], r[1])):
        if load_id in ends and line_no >= ends[load_id]:
            continue
        if line == "" or line == HEADER:
            continue
        out.append((load_id, line_no, line))
    return out
