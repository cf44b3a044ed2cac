"""Every query that ships expected-result SQL returns exactly those rows."""

import pytest

from ledgerloom import runs
from ledgerloom.oracles import expected_sql
from tests.helpers import assert_same_rows

QUERIES = [
    name
    for name in dir(runs)
    if not name.startswith("_")
    and getattr(getattr(runs, name), "__module__", None) == runs.__name__
    and expected_sql(name) is not None
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_expected_sql(spark, sf001, name):
    df = getattr(runs, name)(spark, sf001)
    assert_same_rows(df, sf001, expected_sql(name))


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(runs, name)(spark, odd_dir)
    assert_same_rows(df, odd_dir, expected_sql(name))
