"""Date windows: half-open filters, month buckets and fixed-length batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_START = dt.date(1970, 1, 1)
DEFAULT_END = dt.date(2100, 1, 1)


def parse_date(value: str | dt.date | None, default: dt.date | None = None) -> dt.date:
    """A calendar date from a ``YYYY-MM-DD`` text or a date.

    Text is trimmed and a blank counts as unset, falling back to ``default``.
    Anything that is not a real calendar date raises ``ValueError`` before any
    Spark work is planned.
    """
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = (value or "").strip()
    if not text:
        if default is None:
            raise ValueError("a date is required")
        return default
    if len(text) != 10 or text[4] != "-" or text[7] != "-":
        raise ValueError(f"not a YYYY-MM-DD date: {value!r}")
    try:
        return dt.date.fromisoformat(text)
    except ValueError as err:
        raise ValueError(f"not a real calendar date: {value!r}") from err


def in_window(col: str | Column, start: dt.date, end: dt.date) -> Column:
    """``start <= col < end``; NULL dates fail the test."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(start)) & (c < F.lit(end))


def month_start(col: str | Column) -> Column:
    """First day of the month of a date, as a date (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def window_index(col: str | Column, start: dt.date, window_days: int) -> Column:
    """Number of the fixed-length window from ``start`` that holds the date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.datediff(c, F.lit(start)) / F.lit(max(int(window_days), 1))).cast("int")


def window_plan(
    start: dt.date,
    end: dt.date,
    window_days: int = 1,
    max_batches: int = 0,
    clamp_end: bool = True,
) -> list[tuple[dt.date, dt.date]]:
    """The half-open windows that cut ``[start, end)`` into batches.

    Windows are ``[start + i*w, start + (i+1)*w)`` for every ``i`` whose window
    starts before ``end``; ``w`` below 1 counts as 1 and at most
    ``max_batches`` windows are made when it is positive. With ``clamp_end``
    the last window is cut at ``end``; without it the last window keeps its
    full length and may run up to ``w - 1`` days past ``end``, as older batched
    loads did. ``start >= end`` gives no windows.

    The list is bounded by the number of days in the range, not by data size.
    """
    w = max(int(window_days), 1)
    if start >= end:
        return []
    total = ((end - start).days + w - 1) // w
    if max_batches and max_batches > 0:
        total = min(total, int(max_batches))
    out = []
    for i in range(total):
        lo = start + dt.timedelta(days=i * w)
        hi = lo + dt.timedelta(days=w)
        out.append((lo, min(hi, end) if clamp_end else hi))
    return out


def plan_span(windows: list[tuple[dt.date, dt.date]]) -> tuple[dt.date, dt.date] | None:
    """First day and end of the union of contiguous windows, or None if empty."""
    if not windows:
        return None
    return windows[0][0], windows[-1][1]
