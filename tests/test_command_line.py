"""Command-line settings are checked before Spark starts."""

import pytest

from ledgerloom.__main__ import main, parse_args


def test_flags_become_settings():
    args = parse_args(["--tables", "/x", "--start", " 2025-01-01 ", "--append", "--batch", "--window-days", "7"])
    assert args.tables == "/x" and args.append and args.batch and args.window_days == "7"


def test_a_bad_date_stops_before_any_read():
    with pytest.raises(ValueError):
        main(["--tables", "/nowhere", "--start", "2025-02-30"])


def test_a_missing_template_file_stops_before_any_read(tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["--tables", "/nowhere", "--sql", str(tmp_path / "missing.sql")])
