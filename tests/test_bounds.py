"""Typed read bounds: worked examples, and the bounds applied to rows built here."""

import datetime as dt

import pytest

from lakeload.functions.bounds import bound_predicate, compile_bound, compile_bounds


@pytest.mark.parametrize("value,op,kind,fmt,n,want", [
    ("abc ", ">=", "string", None, 5, (">=", "abc ", None, None, True)),
    ("20240228", ">", "date", "%Y%m%d", 2, (">", "20240228", "<=", "20240301", True)),
    ("20240228", ">=", "date", "%Y%m%d", -3, (">=", "20240225", None, None, True)),
    ("2024-02-28 10:00:00", "<", "datetime", "%Y-%m-%d %H:%M:%S", 0, ("<", "2024-02-28 10:00:00", None, None, True)),
    ("20240315", ">", "month", "%Y%m%d", 0, (">", "20240229", None, None, True)),
    ("20240315", ">", "month", "%Y%m%d", -1, (">", "20240131", None, None, True)),
    ("20240315", "=", "month", "%Y%m%d", 1, (">", "20240229", "<=", "20240430", True)),
    ("20240315103000", ">", "month", "%Y%m%d%H%M%S", 0, (">", "20240229103000", None, None, True)),
    ("100", ">", "numeric", None, -10, (">", "90", None, None, True)),
    ("100", "<", "numeric", None, 5, (">", "100", "<=", "105", True)),
    ("100", ">", "decimal", None, 0, (None, None, None, None, False)),
    ("20240101120000123", ">", "datetime", None, 1, (">", "20240101120000123", "<=", "20240102120000123", True)),
])
def test_worked_examples(value, op, kind, fmt, n, want):
    assert compile_bound(value, op, kind, fmt, n) == want


def test_compiled_bounds_filter_rows(spark):
    bounds = spark.createDataFrame(
        [(1, 10, "d", "20240105", ">", "date", "%Y%m%d", 2), (2, 10, "k", "5", ">=", "numeric", None, 0),
         (3, 11, "s", "b", "<", "string", None, 9)],
        "bound_id bigint, request_id bigint, column_name string, bound_value string, operator string, "
        "bound_type string, bound_format string, increment int")
    rows = [("20240104", 5, "a"), ("20240106", 4, "c"), ("20240107", 9, "b"), ("20240108", 7, "a")]
    table = spark.createDataFrame(rows, "d string, k bigint, s string")
    compiled = compile_bounds(bounds).collect()
    for request, check in [(10, lambda d, k, s: "20240105" < d <= "20240107" and k >= 5),
                           (11, lambda d, k, s: s < "b")]:
        pred = bound_predicate(table.schema, [r for r in compiled if r["request_id"] == request])
        got = sorted(tuple(r) for r in table.where(pred).collect())
        assert got == sorted(r for r in rows if check(*r))


def test_default_format_keeps_width():
    start = dt.datetime(2024, 1, 1, 12, 0, 0, 123000)
    out = compile_bound(start.strftime("%Y%m%d%H%M%S") + "123", "=", "datetime", None, -1)
    assert out[1] == "20231231120000123"
