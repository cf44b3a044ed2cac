"""Expected-result SQL shipped beside the queries it describes.

Some queries come with a ``<query name>.sql`` file in the same package as
their code: plain SQL over the tables ``card_txn``, ``merchant_target``,
``copy_lines`` and ``audit_log`` that states the rows the query must return.
The tests run it with DuckDB and compare.
"""

from __future__ import annotations

from importlib.resources import files

PACKAGES = [
    f"ledgerloom.{package}" for package in ("operators", "plans", "sinks", "sources", "streaming")
]


def expected_sql(name: str) -> str | None:
    """The expected-result SQL of query ``name``, or None if it has none."""
    for pkg in PACKAGES:
        path = files(pkg).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text("utf-8")
    return None


def all_expected_sql(names) -> dict[str, str]:
    out = {}
    for name in names:
        sql = expected_sql(name)
        if sql is not None:
            out[name] = sql
    return out
