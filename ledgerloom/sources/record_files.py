"""Text files of delimited records with a chosen delimiter, quote, escape and null token.

A quoted field may hold line breaks, so a record may span lines. Files are
still read in splits: a line starts a record if the quotes before it in its
file are closed, which is a running count over the lines of a split, carried
from one split to the next by one number each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.sources.copy_format import typed_record


@dataclass(frozen=True)
class RecordFormat:
    """How records are written. With ``escape`` equal to ``quote``, quotes in fields are doubled."""

    delimiter: str = ","
    quote: str = '"'
    escape: str = '"'
    null_token: str = "\\N"

    def __post_init__(self) -> None:
        for name in ("delimiter", "quote", "escape"):
            value = getattr(self, name)
            if len(value) != 1 or value in "\r\n":
                raise ValueError(f"{name} must be one character within a line, not {value!r}")
        if self.delimiter in (self.quote, self.escape):
            raise ValueError("the delimiter cannot be the quote or the escape character as well")
        if any(c in self.null_token for c in (self.delimiter, self.quote, "\r", "\n")):
            raise ValueError("the null token cannot hold the delimiter, the quote or a line break")

    def _patterns(self) -> tuple[str, str]:
        """Regular expressions of a field, and of a quoted section with its content as group 1."""
        d, q, e = (rf"\x{{{ord(c):x}}}" for c in (self.delimiter, self.quote, self.escape))
        inner = f"[^{q}]*+(?:{q}{q}[^{q}]*+)*+" if self.quote == self.escape else f"[^{q}{e}]*+(?:{e}.[^{q}{e}]*+)*+"
        return f"(?:[^{q}{d}]++|{q}{inner}{q})*+", f"(?s){q}({inner}){q}"

    def values(self, record: Column) -> Column:
        """Field texts of a record, null for a bare null token; null for a record with an unclosed quote."""
        field, section = self._patterns()
        d, e = (rf"\x{{{ord(c):x}}}" for c in (self.delimiter, self.escape))
        fields = F.regexp_extract_all(F.concat(F.lit(self.delimiter), record), F.lit(f"(?s){d}({field})"), 1)

        def value(raw: Column) -> Column:
            plain = F.regexp_replace(raw, F.lit(section), F.lit("$1"))
            plain = F.regexp_replace(plain, F.lit(f"(?s){e}(.)"), F.lit("$1"))
            return F.when(raw != F.lit(self.null_token), F.when(F.instr(raw, self.quote) > 0, plain).otherwise(raw))

        return F.when(record.rlike(rf"(?s)^{field}(?:{d}{field})*+\z"), F.transform(fields, value))

    def open_quotes(self, line: Column) -> Column:
        """1 if a line changes whether text is within quotes, else 0."""
        if self.escape != self.quote:
            line = F.regexp_replace(line, F.lit(rf"\x{{{ord(self.escape):x}}}."), F.lit(""))
        return (F.length(line) - F.length(F.replace(line, F.lit(self.quote), F.lit("")))) % 2


def read_records(spark: SparkSession, path: str, form: RecordFormat) -> DataFrame:
    """Records of all files below ``path``: ``file, record_no, record``.

    ``record_no`` grows along a file. Empty records are left out. If the quotes of a file do not close,
    each of its lines is taken as a record, so that one bad line does not
    swallow the rest.
    """
    block = ["file", "block"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
        form.open_quotes(F.col("value")).alias("turns"),
    )
    in_block = Window.partitionBy(*block).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(earlier), F.lit(0))

    turns = lines.groupBy(*block).agg(F.sum("turns").alias("n"))
    turns = turns.select(*block, before("n").alias("turned"), (F.sum("n").over(Window.partitionBy("file")) % 2 == 1).alias("unclosed"))
    closed = (F.col("turned") + F.sum("turns").over(in_block) - F.col("turns")) % 2 == 0
    lines = lines.join(turns, block).withColumn("starts", (F.col("unclosed") | closed).cast("long"))

    starts = lines.groupBy(*block).agg(F.sum("starts").alias("n")).select(*block, before("n").alias("started"))
    lines = lines.join(starts, block).withColumn("record_no", F.col("started") + F.sum("starts").over(in_block))
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "value")))
    return (
        lines.groupBy("file", "record_no")
        .agg(F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("record"))
        .where("record <> ''")
    )


def read_target_records(spark: SparkSession, path: str, form: RecordFormat) -> DataFrame:
    """Records as merchant target rows: ``file, record_no, record, reason, row``.

    ``reason`` says why a record cannot be loaded and is null for the others.
    """
    parsed = typed_record(form.values(F.col("record")))
    return read_records(spark, path, form).withColumn("_parsed", parsed).select(
        "file", "record_no", "record", F.col("_parsed.reason").alias("reason"), F.col("_parsed.row").alias("row")
    )
