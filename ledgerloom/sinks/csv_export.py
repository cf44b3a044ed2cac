"""COPY-ready CSV text for any table, built with column expressions.

Every value is rendered by Spark: NULL becomes the NULL token, dates are
``YYYY-MM-DD``, integers plain, decimals at their scale, and text unchanged.
A field is wrapped in quotes (inner quotes doubled) only when it holds the
delimiter, a quote, CR or LF, or when it equals the NULL token or the end
marker, so that those texts do not read back as NULL or end of data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.copy_format import END_MARKER, NULL_TOKEN


def _one_char(name: str, value: str) -> str:
    if len(value) != 1:
        raise ValueError(f"{name} must be one character, not {value!r}")
    return value


def field_text(col: Column, dtype: T.DataType) -> Column:
    """A value as text, before quoting; NULL stays NULL."""
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.BinaryType)):
        raise TypeError(f"cannot write {dtype.simpleString()} as COPY text")
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def encode_field(
    col: Column,
    dtype: T.DataType,
    delimiter: str = ",",
    quote: str = '"',
    escape: str = '"',
    null_token: str = NULL_TOKEN,
) -> Column:
    """One field of a COPY CSV line."""
    text = field_text(col, dtype)
    needs_quotes = (
        (F.instr(text, delimiter) > 0)
        | (F.instr(text, quote) > 0)
        | (F.instr(text, "\r") > 0)
        | (F.instr(text, "\n") > 0)
        | (text == F.lit(null_token))
        | (text == F.lit(END_MARKER))
    )
    escaped = text
    if escape != quote:
        escaped = F.replace(escaped, F.lit(escape), F.lit(escape + escape))
    escaped = F.replace(escaped, F.lit(quote), F.lit(escape + quote))
    quoted = F.concat(F.lit(quote), escaped, F.lit(quote))
    return F.when(text.isNull(), F.lit(null_token)).when(needs_quotes, quoted).otherwise(text)


def copy_csv_line(
    df: DataFrame,
    delimiter: str = ",",
    quote: str = '"',
    escape: str = '"',
    null_token: str = NULL_TOKEN,
) -> Column:
    """The COPY CSV line of a row: every column, in order, joined by the delimiter."""
    delimiter = _one_char("delimiter", delimiter)
    quote = _one_char("quote", quote)
    escape = _one_char("escape", escape)
    fields = [
        encode_field(F.col(f.name), f.dataType, delimiter, quote, escape, null_token)
        for f in df.schema.fields
    ]
    return F.concat_ws(delimiter, *fields)


def copy_csv_lines(df: DataFrame, key: str | None = "party_id", **options) -> DataFrame:
    """Rows as ``(key, line)`` (or just ``line`` without a key column)."""
    line = copy_csv_line(df, **options).alias("line")
    return df.select(key, line) if key else df.select(line)


def export_copy_csv(df: DataFrame, path: str, num_files: int = 0, **options) -> None:
    """Write COPY CSV as UTF-8 text files, one line per row, no header.

    ``num_files > 0`` spreads the rows over that many files (one writer
    each); otherwise the input partitioning is kept.
    """
    from ledgerloom.sinks.tables import spread_writers

    out = spread_writers(copy_csv_lines(df, key=None, **options), num_files)
    out.write.mode("errorifexists").option("lineSep", "\n").text(path)
