"""COPY-format CSV load files for the merchant target, parsed by Spark.

A load file arrives as rows ``(load_id, line_no, line)``. Fields are
separated by ``,`` outside double quotes; inside quotes a doubled quote is
one quote and a quoted field may hold commas and line breaks. An unquoted
``\\N`` is NULL, a quoted one is the text ``\\N``, and an unquoted empty field
is the empty string. Empty lines and header lines are skipped, and a line
``\\.`` ends its load.

Everything here is built from Spark's own string, regex and array
functions, so parsing runs as JVM expressions on the executors with no
Python. The regexes use possessive quantifiers, which keeps matching linear
even for malformed lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.schema import KEY, TARGET_SCHEMA

NULL_TOKEN = "\\N"
END_MARKER = "\\."
HEADER_LINE = ",".join(TARGET_SCHEMA.fieldNames())

# One field: runs of plain characters and quoted sections, with "" inside quotes.
_FIELD = r'(?:[^",]++|"(?:[^"]|"")*+")*+'
# A line whose every quote is closed.
WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# Each field, preceded by the comma that a leading ',' supplies for the first one.
_EACH_FIELD = rf",({_FIELD})"
_QUOTED_SECTION = r'"((?:[^"]|"")*+)"'

# \z ends a pattern at the very end; $ would allow a line break behind the value.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COUNT_TEXT = r"^[+-]?[0-9]+\z"
AMOUNT_TEXT = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
SCORE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Reasons a line is quarantined, in the order they are checked.
REJECT_REASONS = [
    "unclosed_quote",
    "field_count",
    "null_key",
    "bad_date",
    "bad_count",
    "bad_amount",
    "bad_score",
]


def split_fields(line: Column) -> Column:
    """The raw field texts of a well-formed line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_EACH_FIELD), 1)


def field_value(raw: Column) -> Column:
    """A raw field as text: NULL for a bare ``\\N``, otherwise unquoted."""
    unquoted = F.replace(
        F.regexp_replace(raw, _QUOTED_SECTION, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(raw == F.lit(NULL_TOKEN), F.lit(None).cast("string")).otherwise(
        F.when(F.instr(raw, '"') > 0, unquoted).otherwise(raw)
    )


def in_scope_lines(lines: DataFrame) -> DataFrame:
    """Lines that count: not empty, not a header, and before their load's end marker.

    End markers are found with an aggregate per load (one row per load that
    has a marker) and joined back on the load id. That side is small, so
    adaptive execution broadcasts it when it measures it small enough, and
    otherwise splits a very large load with its skew-join handling.
    """
    ends = (
        lines.where(F.col("line") == F.lit(END_MARKER))
        .groupBy("load_id")
        .agg(F.min("line_no").alias("_end"))
    )
    return (
        lines.join(ends, on="load_id", how="left")
        .where(F.col("_end").isNull() | (F.col("line_no") < F.col("_end")))
        .where((F.col("line") != F.lit("")) & (F.col("line") != F.lit(HEADER_LINE)))
        .drop("_end")
    )


def _reject_reason(v: Column) -> Column:
    """The first reason a line with field values ``v`` cannot load, else NULL.

    ``v`` is NULL for a line with an unclosed quote.
    """
    fields = TARGET_SCHEMA.fields

    def any_bad(conds: list[Column]) -> Column:
        out = F.lit(False)
        for c in conds:
            out = out | F.coalesce(c, F.lit(False))
        return out

    dates, counts, amounts, scores = [], [], [], []
    for i, f in enumerate(fields):
        x = F.get(v, i)
        kind = f.dataType.typeName()
        if kind == "date":
            ok = x.rlike(DATE_TEXT) & F.try_to_date(x, "yyyy-MM-dd").isNotNull()
            dates.append(x.isNotNull() & ~ok)
        elif kind == "long":
            ok = x.rlike(COUNT_TEXT) & x.try_cast("bigint").isNotNull()
            counts.append(x.isNotNull() & ~ok)
        elif kind == "decimal":
            ok = x.rlike(AMOUNT_TEXT) & x.try_cast(f.dataType).isNotNull()
            amounts.append(x.isNotNull() & ~ok)
        elif kind == "double":
            d = x.try_cast("double")
            ok = x.rlike(SCORE_TEXT) & d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
            scores.append(x.isNotNull() & ~ok)
    key = F.get(v, fields.index(TARGET_SCHEMA[KEY]))
    return (
        F.when(v.isNull(), F.lit("unclosed_quote"))
        .when(F.size(v) != F.lit(len(fields)), F.lit("field_count"))
        .when(key.isNull() | (key == F.lit("")), F.lit("null_key"))
        .when(any_bad(dates), F.lit("bad_date"))
        .when(any_bad(counts), F.lit("bad_count"))
        .when(any_bad(amounts), F.lit("bad_amount"))
        .when(any_bad(scores), F.lit("bad_score"))
    )


def _typed(v: Column) -> Column:
    """The 55 field values typed as the merchant target, as one struct."""
    cols = []
    for i, f in enumerate(TARGET_SCHEMA.fields):
        x = F.get(v, i)
        kind = f.dataType.typeName()
        if kind == "date":
            x = F.try_to_date(x, "yyyy-MM-dd")
        elif kind != "string":
            x = x.try_cast(f.dataType)
        cols.append(x.cast(f.dataType).alias(f.name))
    return F.struct(*cols)


def parse_line(line: Column) -> Column:
    """A line parsed into ``struct(values, reason, row)``.

    ``values`` holds the field texts (NULL for a bare ``\\N``), ``reason`` the
    first reject reason or NULL, and ``row`` the typed target row. The field
    array is bound once as a lambda argument, so the line is split a single
    time however many checks read it.
    """
    closed = line.rlike(WELL_FORMED)
    return typed_record(F.transform(F.when(closed, split_fields(line)), field_value))


def typed_record(values: Column) -> Column:
    """Field texts checked and typed as a target row: ``struct(values, reason, row)``; null for an unclosed quote."""
    return F.get(
        F.transform(
            F.array(values),
            lambda v: F.struct(v.alias("values"), _reject_reason(v).alias("reason"), _typed(v).alias("row")),
        ),
        0,
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """In-scope lines with their parse: ``_parsed`` and the first ``reason``.

    ``reason`` is NULL for a line that loads.
    """
    return (
        in_scope_lines(lines)
        .withColumn("_parsed", parse_line(F.col("line")))
        .withColumn("reason", F.col("_parsed.reason"))
    )


def typed_rows(classified: DataFrame) -> DataFrame:
    """Accepted lines as ``load_id``, ``line_no`` and the 55 typed target columns."""
    ok = classified.where(F.col("reason").isNull())
    return ok.select("load_id", "line_no", "_parsed.row.*")


def parse_copy_lines(lines: DataFrame) -> DataFrame:
    """Accepted COPY lines, typed as the merchant target, with their positions."""
    return typed_rows(classify_lines(lines))


def copy_line_rejects(lines: DataFrame) -> DataFrame:
    """In-scope lines that cannot be loaded, with the first reason each fails."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "load_id", "line_no", "line", "reason"
    )


def latest_per_key(parsed: DataFrame, key: str = KEY) -> DataFrame:
    """Per key, the accepted line that comes last in (load_id, line_no) order.

    A partial aggregate in every task keeps only the latest line per key
    before the shuffle, so a key sent in many loads is never gathered whole.
    """
    cols = [c for c in parsed.columns if c not in ("load_id", "line_no")]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("load_id", "line_no")).alias("_l")
    return parsed.groupBy(key).agg(latest).select([F.col(f"_l.{c}").alias(c) for c in cols])


POSITION_SLICE = 100_000


def with_positions(lines: DataFrame) -> DataFrame:
    """Lines numbered from 1 in the order of ``line_no``, gaps in the numbers closed.

    Positions are counted within slices of line numbers and across a load's
    slices, so one huge load is spread over many tasks.
    """
    sliced = lines.withColumn("_slice", F.floor(F.col("line_no") / POSITION_SLICE))
    sizes = sliced.groupBy("load_id", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("load_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("load_id", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("load_id", "_slice").orderBy("line_no"))
    numbered = sliced.withColumn("_place", place).join(starts, ["load_id", "_slice"])
    return numbered.select("load_id", (F.col("_start") + F.col("_place")).alias("line_no"), "line")


def load_fingerprints(lines: DataFrame) -> DataFrame:
    """Per load, an order-aware fingerprint of its content and its line count.

    Each line is hashed together with its position, twice with different
    seeds, and the hashes are summed per load. Sums combine map-side, so a
    load of any size costs one small aggregate row; equal loads always get
    equal fingerprints.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("second")).cast("decimal(38,0)")
    return lines.groupBy("load_id").agg(
        F.sum(h1).alias("fp1"), F.sum(h2).alias("fp2"), F.count(F.lit(1)).alias("line_cnt")
    )


def resent_load_report(lines: DataFrame) -> DataFrame:
    """Loads that repeat an earlier load line for line.

    Loads are matched to the earliest load with the same fingerprint and line
    count, and each match is then confirmed exactly by joining the two loads'
    lines on their position and requiring every line to be equal.
    """
    lines = with_positions(lines)
    prints = load_fingerprints(lines)
    first = prints.groupBy("fp1", "fp2", "line_cnt").agg(F.min("load_id").alias("original_load_id"))
    pairs = prints.join(first, on=["fp1", "fp2", "line_cnt"]).where(
        F.col("load_id") > F.col("original_load_id")
    ).select("load_id", "original_load_id", "line_cnt")
    a = lines.select("load_id", "line_no", F.col("line").alias("_a"))
    b = lines.select(F.col("load_id").alias("original_load_id"), "line_no", F.col("line").alias("_b"))
    same = (
        pairs.join(a, on="load_id")
        .join(b, on=["original_load_id", "line_no"])
        .where(F.col("_a") == F.col("_b"))
        .groupBy("load_id", "original_load_id", "line_cnt")
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    return same.where(F.col("_same") == F.col("line_cnt")).select("load_id", "original_load_id", "line_cnt")
