"""Typed read bounds: one configured bound becomes one or two comparisons on a column.

A bound has a value ``v``, an operator, a type, a strftime format (time types) and an increment
``n``. With ``n <= 0`` the bound is ``col <op> shift(v, n)``; with ``n > 0`` the operator is
ignored and the bound is the window ``shift(v, 0) < col <= shift(v, n)``:

* string: ``col <op> v`` whatever ``n``;
* date, datetime: shift by ``n`` calendar days;
* month: shift to the last day of the month ``n - 1`` months after v's month (``n <= 0``), or the
  window from the end of the month before v's month to the end of the month ``n`` months after it,
  keeping v's time of day;
* numeric: integer ``v + n``;
* any other type is rejected.

Time values are written back with the bound's format and keep the input's width (a ``%f`` field
written with fewer digits than Python's six keeps its width). Bounds are configuration, so the
literal values are computed in Python (on executors, through ``mapInPandas``) and applied with
``lit`` comparisons that Catalyst can push into scans and partition pruning.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_TYPES = {"date", "datetime"}
KNOWN_TYPES = {"string", "date", "datetime", "month", "numeric"}
OPERATORS = {">", ">=", "<", "<=", "=", "!=", "<>", "=="}
DEFAULT_FORMAT = "%Y%m%d%H%M%S%f"

COMPILED_SCHEMA = ("bound_id bigint, request_id bigint, column_name string, bound_type string, "
                   "first_op string, first_value string, second_op string, second_value string, valid boolean")


def _render(value: dt.datetime, fmt: str, like: str) -> str:
    out = value.strftime(fmt)
    if "%f" in fmt and len(out) != len(like):
        width = len(like) - len(value.strftime(fmt.replace("%f", "")))
        if 0 <= width < 6:
            full = value.strftime("%f")
            out = value.strftime(fmt.replace("%f", full[:width]))
    return out


def _month_end(value: dt.datetime, months: int) -> dt.datetime:
    y, m = divmod(value.month - 1 + months, 12)
    year, month = value.year + y, m + 1
    return value.replace(year=year, month=month, day=calendar.monthrange(year, month)[1])


def compile_bound(value: str, operator: str, bound_type: str, fmt: str | None, increment: int | None
                  ) -> tuple[str | None, str | None, str | None, str | None, bool]:
    """``(first_op, first_value, second_op, second_value, valid)`` for one bound."""
    n = int(increment or 0)
    t = (bound_type or "").strip().lower()
    if t not in KNOWN_TYPES or operator not in OPERATORS:
        return None, None, None, None, False
    if t == "string":
        return operator, value, None, None, True
    try:
        if t == "numeric":
            v = int(value.strip())
            return (operator, str(v + n), None, None, True) if n <= 0 else (">", str(v), "<=", str(v + n), True)
        fmt = fmt or DEFAULT_FORMAT
        v = dt.datetime.strptime(value, fmt)
        if t in TIME_TYPES:
            shifted = _render(v + dt.timedelta(days=n), fmt, value)
            if n <= 0:
                return operator, shifted, None, None, True
            return ">", _render(v, fmt, value), "<=", shifted, True
        if n <= 0:
            return operator, _render(_month_end(v, n - 1), fmt, value), None, None, True
        return ">", _render(_month_end(v, -1), fmt, value), "<=", _render(_month_end(v, n), fmt, value), True
    except (ValueError, OverflowError):
        return None, None, None, None, False


def _compile_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = [compile_bound(r.bound_value, r.operator, r.bound_type,
                             None if pd.isna(r.bound_format) else r.bound_format,
                             None if pd.isna(r.increment) else int(r.increment))
               for r in pdf.itertuples(index=False)]
        res = pd.DataFrame(out, columns=["first_op", "first_value", "second_op", "second_value", "valid"])
        res.insert(0, "bound_type", pdf["bound_type"].values)
        res.insert(0, "column_name", pdf["column_name"].values)
        res.insert(0, "request_id", pdf["request_id"].values)
        res.insert(0, "bound_id", pdf["bound_id"].values)
        yield res


def compile_bounds(bounds: DataFrame) -> DataFrame:
    """Every bound row with its comparisons (``COMPILED_SCHEMA``); ``valid`` is false when rejected."""
    cols = ["bound_id", "request_id", "column_name", "bound_value", "operator", "bound_type", "bound_format",
            "increment"]
    return bounds.select(*cols).mapInPandas(_compile_batches, COMPILED_SCHEMA)


def _compare(col: Column, op: str, value) -> Column:
    if op in ("=", "=="):
        return col == value
    if op in ("!=", "<>"):
        return col != value
    return {">": col > value, ">=": col >= value, "<": col < value, "<=": col <= value}[op]


def comparison(column: str, data_type: T.DataType, op: str, text: str) -> Column:
    """``column <op> text``, numeric for numeric columns when ``text`` is a number, else as text."""
    col = F.col(column)
    if isinstance(data_type, (T.IntegralType, T.DecimalType, T.FloatType, T.DoubleType)):
        try:
            number = int(text) if isinstance(data_type, T.IntegralType) else float(text)
            return _compare(col, op, F.lit(number))
        except ValueError:
            return _compare(col.cast("string"), op, F.lit(text))
    if isinstance(data_type, T.StringType):
        return _compare(col, op, F.lit(text))
    return _compare(col.cast("string"), op, F.lit(text))


def bound_predicate(schema: T.StructType, compiled_rows) -> Column | None:
    """The AND of compiled bounds (rows of :func:`compile_bounds`), or None when any is invalid."""
    preds = []
    for r in compiled_rows:
        if not r["valid"] or r["column_name"] not in schema.names:
            return None
        dtype = schema[r["column_name"]].dataType
        preds.append(comparison(r["column_name"], dtype, r["first_op"], r["first_value"]))
        if r["second_op"] is not None:
            preds.append(comparison(r["column_name"], dtype, r["second_op"], r["second_value"]))
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out
