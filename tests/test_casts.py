"""Lenient casts from raw text to declared types."""

import datetime as dt
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeload.functions.casts import conform

UTC = dt.timezone.utc


def cast_all(spark, values, ddl):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r[0] for r in df.select(conform(F.col("raw"), ddl)).collect()]


def test_integer_rules(spark):
    values = ["1.000", "-1", "+7", " 42 ", ".5", "-0.9", "1e2", "N/A", "", None, "9223372036854775808", "12.",
              "3.99"]
    assert cast_all(spark, values, "bigint") == [1, -1, 7, 42, 0, 0, None, None, None, None, None, 12, 3]
    assert cast_all(spark, ["2147483648", "2147483647"], "int") == [None, 2147483647]


def test_integer_rules_at_the_edges(spark):
    values = ["\x011", "1\x01", "\t1", "1\n", "1_000", "１２", "--1", "1,000", "0x10", "1d", "-9223372036854775808",
              "-2147483649", "0001.9000"]
    want = [None, None, 1, 1, None, None, None, None, None, None, -9223372036854775808, -2147483649, 1]
    assert cast_all(spark, values, "bigint") == want
    assert cast_all(spark, ["-2147483649", "-2147483648"], "int") == [None, -2147483648]


def test_boolean_rules(spark):
    values = ["True", " false ", "T", "n", "YES", "1", "0", "-1", "maybe", None]
    assert cast_all(spark, values, "boolean") == [True, False, True, False, True, True, False, None, None, None]


def test_decimal_rules(spark):
    got = cast_all(spark, [".0900", "1.23456", "-2", "N/A", "123456789.1", "12345678.5"], "decimal(12,4)")
    assert got == [decimal.Decimal("0.0900"), decimal.Decimal("1.2346"), decimal.Decimal("-2.0000"), None, None,
                   decimal.Decimal("12345678.5000")]


def test_timestamp_rules(spark):
    got = cast_all(spark, ["2024-02-23 08:30:51", "2024-02-23", "1900-01-01 00:00:00", "6/1/2023 0:00", "junk"],
                   "timestamp")
    want = [dt.datetime(2024, 2, 23, 8, 30, 51), dt.datetime(2024, 2, 23), dt.datetime(1900, 1, 1), None, None]
    as_utc = [None if v is None else v.astimezone(UTC).replace(tzinfo=None) if v.tzinfo else v for v in got]
    assert as_utc == want


def test_string_is_unchanged(spark):
    values = ["  padded ", "N/A", "ü€", None]
    assert cast_all(spark, values, "string") == values


@settings(max_examples=40, deadline=None)
@given(st.lists(st.decimals(min_value=-10**12, max_value=10**12, allow_nan=False, places=3), min_size=1,
                max_size=20))
def test_integer_truncates_toward_zero(spark, numbers):
    text = [format(n, "f") for n in numbers]
    assert cast_all(spark, text, "bigint") == [int(n) for n in numbers]
