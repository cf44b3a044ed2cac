"""Properties of the window and slice planners, checked against day-by-day enumeration."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.functions.dates import window_plan
from ledgerloom.sources.jdbc import date_slice_bounds

dates = st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 12, 31))


@settings(max_examples=300, deadline=None)
@given(start=dates, span=st.integers(-5, 400), w=st.integers(-2, 40), cap=st.integers(-1, 30), clamp=st.booleans())
def test_window_plan_matches_day_by_day_assignment(start, span, w, cap, clamp):
    end = start + dt.timedelta(days=span)
    plan = window_plan(start, end, w, cap, clamp)
    width = max(w, 1)
    if start >= end:
        assert plan == []
        return
    # Day d belongs to window (d - start) // width; windows start before end.
    expected_starts = sorted({start + dt.timedelta(days=((d - start).days // width) * width)
                              for d in (start + dt.timedelta(days=i) for i in range(span))})
    if cap > 0:
        expected_starts = expected_starts[:cap]
    assert [lo for lo, _ in plan] == expected_starts
    for lo, hi in plan:
        full = lo + dt.timedelta(days=width)
        assert hi == (min(full, end) if clamp else full)
    for (_, hi), (lo, _) in zip(plan, plan[1:]):
        assert hi == lo


@settings(max_examples=300, deadline=None)
@given(lower=dates, span=st.integers(-3, 800), num=st.integers(1, 100))
def test_date_slices_cover_each_day_once(lower, span, num):
    upper = lower + dt.timedelta(days=span)
    slices = date_slice_bounds(lower, upper, num)
    if lower >= upper:
        assert slices == []
        return
    covered = [d for lo, hi in slices for d in range((lo - lower).days, (hi - lower).days)]
    assert covered == list(range(span))
    assert len(slices) <= num
    assert all(lo < hi for lo, hi in slices)
