"""Delimited text members read with a declared all-string schema, binding columns by position.

Rules: the first line is a header and is skipped; LF and CRLF end a line and never belong to a
value; a final empty line is not a row; a quoted field may hold the delimiter, a doubled quote
inside quotes is one quote; short rows are padded with NULL and extra values dropped; empty fields
are NULL; all other text is kept unchanged.

:func:`data_lines` and :func:`parse_fields` work on member bytes in a DataFrame and number the data
lines, so every row keeps ``(archive, entry, row_no)``. The split and the CSV parser (``from_csv``)
run in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"


def _csv_options(delimiter: str) -> dict[str, str]:
    # from_csv builds a fresh reader per line; a small read-ahead buffer (it refills, so long lines
    # still parse) avoids allocating the parser's default million-character buffer every time.
    return {"sep": delimiter, "quote": '"', "escape": '"', "mode": "PERMISSIVE", "inputBufferSize": "4096"}


def member_text(content: Column) -> Column:
    """A member's bytes as text. Bytes that are not valid UTF-8 become replacement characters."""
    return F.make_valid_utf8(content.cast("string"))


def header_of(content: Column) -> Column:
    """The first line without its line end and without a leading byte-order mark."""
    first = F.substring_index(member_text(content), "\n", 1)
    return F.regexp_replace(F.regexp_replace(first, "\r$", ""), "^" + BYTE_ORDER_MARK, "")


def data_lines(members: DataFrame, content: str = "content") -> DataFrame:
    """One row per data line: the member's other columns plus ``row_no`` (from 1) and ``line``.

    Rows are whole members or line-aligned chunks of them carrying ``first_line`` (the 1-based
    number of the chunk's first line); a chunk ending in a line feed has no line after it.
    """
    text = member_text(F.col(content))
    # A one-character separator takes Java's split without the regex engine; the CR of a CRLF
    # line end is then cut from each line.
    lines = F.split(text, "\n", -1)
    closed = (text == "") | text.endswith("\n")
    n_lines = F.size(lines) - F.when(closed, 1).otherwise(0)
    first = F.col("first_line") if "first_line" in members.columns else F.lit(1)
    keep = [c for c in members.columns if c not in (content, "chunk_no", "first_line")]
    raw = F.col("_raw")
    return (members.select(*keep, first.alias("_first"), F.posexplode(F.slice(lines, 1, n_lines)).alias("_pos", "_raw"))
            .withColumn("row_no", (F.col("_first") + F.col("_pos") - 1).cast("int"))
            .where(F.col("row_no") >= 1)
            .withColumn("line", F.when(raw.endswith("\r"), F.expr("substr(_raw, 1, length(_raw) - 1)")).otherwise(raw))
            .drop("_pos", "_first", "_raw"))


def parse_fields(lines: DataFrame, delimiters: Sequence[str], max_cols: int, n_cols: Column,
                 delimiter: str = "delimiter", line: str = "line") -> DataFrame:
    """Adds ``fields``: ``line`` parsed with its row's delimiter, exactly ``n_cols`` values.

    ``delimiters`` lists every delimiter the rows may carry (feed config); ``max_cols`` is the widest
    spec.
    """
    schema = ", ".join(f"_c{i} string" for i in range(max(max_cols, 1)))
    width = max(max_cols, 1)
    # Only quotes and stray line ends need the CSV parser, which is set up anew for each line.
    plain = ~F.col(line).contains('"') & ~F.col(line).contains("\r")
    parsed = None
    for d in sorted(set(delimiters)):
        row = F.from_csv(F.col(line), schema, _csv_options(d))
        # Inside ``transform`` the parsed row has a name, so it is parsed once and not once per field.
        quoted = F.transform(F.array(row), lambda r: F.array(*[r.getField(f"_c{i}") for i in range(width)]))[0]
        cut = F.split(F.col(line), d if d.isalnum() or d in ",;" else "\\" + d, -1)
        expr = F.when(plain, F.transform(cut, lambda v: F.nullif(v, F.lit("")))).otherwise(quoted)
        parsed = (F.when(F.col(delimiter) == d, expr) if parsed is None
                  else parsed.when(F.col(delimiter) == d, expr))
    if parsed is None:
        raise ValueError("no delimiters given")
    # Short rows are padded with NULL to the widest spec, then every row is cut to its own.
    padded = F.concat(parsed, F.array_repeat(F.lit(None).cast("string"), width))
    return lines.withColumn("fields", F.slice(padded, 1, n_cols))
