"""Column expressions shared by the operators: keys, validity, dates, COPY text."""

from ledgerloom.functions.dates import in_window, month_start, parse_date, window_index
from ledgerloom.functions.keys import legacy_key, party_key
from ledgerloom.functions.validity import invalid_reason, is_valid_merchant

__all__ = [
    "in_window",
    "invalid_reason",
    "is_valid_merchant",
    "legacy_key",
    "month_start",
    "parse_date",
    "party_key",
    "window_index",
]
