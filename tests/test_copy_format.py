"""The Spark COPY parser against a plain-Python reading of the same lines."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.schema import COPY_LINES_SCHEMA, TARGET_SCHEMA
from ledgerloom.sinks.csv_export import copy_csv_lines
from ledgerloom.sources import copy_format as C
from tests import copy_plain as plain


def _lines(spark, folder):
    return spark.read.parquet(f"{folder}/copy_lines.parquet")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_accepted_lines_match_plain_python(spark, data_root, which):
    folder = f"{data_root}/{which}"
    rows = [tuple(r) for r in _lines(spark, folder).collect()]
    want = {}
    for load_id, line_no, line in plain.in_scope(rows):
        reason, typed = plain.parse(line)
        if reason is None:
            want[(load_id, line_no)] = typed
    got = {
        (r["load_id"], r["line_no"]): tuple(r)[2:]
        for r in C.parse_copy_lines(_lines(spark, folder)).collect()
    }
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_rejects_match_plain_python(spark, data_root, which):
    folder = f"{data_root}/{which}"
    rows = [tuple(r) for r in _lines(spark, folder).collect()]
    want = set()
    for load_id, line_no, line in plain.in_scope(rows):
        reason, _ = plain.parse(line)
        if reason is not None:
            want.add((load_id, line_no, line, reason))
    got = {tuple(r) for r in C.copy_line_rejects(_lines(spark, folder)).collect()}
    assert got == want


def test_hand_made_lines(spark):
    n = len(TARGET_SCHEMA.fields)
    base = ["k1"] + ["\\N"] * (n - 1)

    def line(**changes):
        vals = list(base)
        for name, v in changes.items():
            vals[TARGET_SCHEMA.fieldNames().index(name)] = v
        return ",".join(vals)

    rows = [
        (1, 1, plain.HEADER),
        (1, 2, ""),
        (1, 3, line(merchant_nm='"a,b ""q"" \\N"')),
        (1, 4, line(merchant_nm='"\\N"')),
        (1, 5, line(merchant_nm='"open')),
        (1, 6, line(last_tnx_date="2025-02-30")),
        (1, 7, line(total_tnx_count="12.0")),
        (1, 8, line(total_usd_amount="1.234")),
        (1, 9, line(duns_match_confidence_score="high")),
        (1, 10, line(party_id="")),
        (1, 11, ",".join(base[:-1])),
        (1, 12, "\\."),
        (1, 13, line(merchant_nm="after the end")),
        (2, 1, line(merchant_nm='"line\nbreak"', total_usd_amount="-5.5", counter_party_cnt="+7")),
    ]
    df = spark.createDataFrame(rows, COPY_LINES_SCHEMA)
    rejects = {(r["load_id"], r["line_no"]): r["reason"] for r in C.copy_line_rejects(df).collect()}
    assert rejects == {
        (1, 5): "unclosed_quote",
        (1, 6): "bad_date",
        (1, 7): "bad_count",
        (1, 8): "bad_amount",
        (1, 9): "bad_score",
        (1, 10): "null_key",
        (1, 11): "field_count",
    }
    parsed = {(r["load_id"], r["line_no"]): r for r in C.parse_copy_lines(df).collect()}
    assert set(parsed) == {(1, 3), (1, 4), (2, 1)}
    assert parsed[(1, 3)]["merchant_nm"] == 'a,b "q" \\N'
    assert parsed[(1, 4)]["merchant_nm"] == "\\N"
    assert parsed[(1, 4)]["mvv_id"] is None
    assert parsed[(2, 1)]["merchant_nm"] == "line\nbreak"
    assert parsed[(2, 1)]["total_usd_amount"] == Decimal("-5.50")
    assert parsed[(2, 1)]["counter_party_cnt"] == 7


def test_export_round_trips_through_the_parser(spark, odd_dir):
    target = spark.read.parquet(f"{odd_dir}/merchant_target.parquet")
    lines = copy_csv_lines(target)
    as_copy = lines.select(
        F.lit(1).cast("bigint").alias("load_id"),
        F.monotonically_increasing_id().alias("line_no"),
        "line",
    )
    back = C.parse_copy_lines(as_copy).drop("load_id", "line_no")
    assert C.copy_line_rejects(as_copy).count() == 0
    want = sorted(tuple(r) for r in target.collect())
    got = sorted(tuple(r) for r in back.collect())
    assert got == want


def test_export_quotes_only_where_needed(spark):
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("party_id", T.StringType()),
            T.StructField("t", T.StringType()),
            T.StructField("d", T.DateType()),
            T.StructField("m", T.DecimalType(28, 2)),
        ]
    )
    rows = [
        ("1", None, dt.date(2024, 1, 2), Decimal("-3.5")),
        ("2", "", None, None),
        ("3", "\\N", None, None),
        ("4", "a,b", None, None),
        ("5", 'a"b', None, None),
        ("6", "x\ny", None, None),
        ("7", "  padded  ", None, None),
        ("8", "\\.", None, None),
    ]
    got = dict(copy_csv_lines(spark.createDataFrame(rows, schema)).collect())
    assert got == {
        "1": "1,\\N,2024-01-02,-3.50",
        "2": "2,,\\N,\\N",
        "3": '3,"\\N",\\N,\\N',
        "4": '4,"a,b",\\N,\\N',
        "5": '5,"a""b",\\N,\\N',
        "6": '6,"x\ny",\\N,\\N',
        "7": "7,  padded  ,\\N,\\N",
        "8": '8,"\\.",\\N,\\N',
    }


def test_random_text_round_trips(spark):
    import random

    from ledgerloom.schema import TARGET_SCHEMA

    rng = random.Random(7)
    alphabet = ['a', 'Z', ' ', ',', '"', '""', '\n', '\r', '|', '\\', 'N', '\\N', '\\.', 'é', 'ß', '中', '\t', "'"]
    text_cols = [f.name for f in TARGET_SCHEMA.fields if f.dataType.typeName() == "string" and f.name != "party_id"]
    names = TARGET_SCHEMA.fieldNames()
    rows = []
    for i in range(400):
        row = {"party_id": f"k{i}"}
        for c in rng.sample(text_cols, 6):
            row[c] = rng.choice([None, ""]) if rng.random() < 0.2 else "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12)))
        row["total_usd_amount"] = Decimal(rng.randint(-10**9, 10**9)) / 100
        row["counter_party_cnt"] = rng.randint(-(2**63), 2**63 - 1)
        row["spgid_match_confidence_score"] = rng.choice([None, rng.random(), rng.uniform(-1e300, 1e300), 1e-9])
        row["last_tnx_date"] = rng.choice([None, dt.date(1, 1, 1), dt.date(9999, 12, 31), dt.date(2024, 2, 29)])
        rows.append(tuple(row.get(c) for c in names))
    target = spark.createDataFrame(rows, TARGET_SCHEMA)
    lines = copy_csv_lines(target).select(
        F.lit(1).cast("bigint").alias("load_id"), F.monotonically_increasing_id().alias("line_no"), "line"
    )
    assert C.copy_line_rejects(lines).count() == 0
    back = C.parse_copy_lines(lines).drop("load_id", "line_no")
    assert back.exceptAll(target).count() == 0 and target.exceptAll(back).count() == 0


def test_export_with_tab_delimiter_and_a_separate_escape(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("party_id", T.StringType()), T.StructField("t", T.StringType())])
    rows = [("1", "a\tb"), ("2", 'say "hi"'), ("3", "back\\slash"), ("4", "plain"), ("5", None)]
    got = dict(copy_csv_lines(spark.createDataFrame(rows, schema), delimiter="\t", escape="\\").collect())
    assert got == {
        "1": '1\t"a\tb"',
        "2": '2\t"say \\"hi\\""',
        "3": "3\tback\\slash",
        "4": "4\tplain",
        "5": "5\t\\N",
    }
    with pytest.raises(ValueError):
        copy_csv_lines(spark.createDataFrame(rows, schema), delimiter=",,")


def test_resent_load_is_found_although_its_numbers_have_gaps(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (2, 7, "b"), (3, 1, "b"), (3, 2, "a")]
    lines = spark.createDataFrame(rows, "load_id long, line_no long, line string")
    assert [tuple(r) for r in C.resent_load_report(lines).collect()] == [(2, 1, 2)]


def test_zero_padded_counts_load_and_trailing_line_breaks_do_not(spark):
    values = spark.createDataFrame([("00000000000000000005",), ("5\n",)], "v string")
    assert [r[0] for r in values.select(F.col("v").rlike(C.COUNT_TEXT)).collect()] == [True, False]
    assert [r[0] for r in values.select(F.col("v").rlike(C.AMOUNT_TEXT)).collect()] == [True, False]
