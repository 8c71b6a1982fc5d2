"""Casting raw CSV text to declared column types without failing a run.

Spark's ANSI casts raise on bad text and ``try_cast`` disagrees with the lenient casts the exports
were written for (``'1.000'`` is an integer 1 there, and exponents are not numbers). The rules here
are explicit column expressions:

* integer types: decimal text (optional sign, optional fraction) gives its integer part, truncated
  toward zero; exponents, other text and overflow give NULL.
* boolean: true/t/yes/y/1 and false/f/no/n/0, any case, surrounding spaces ignored.
* decimal(p,s): decimal text, a leading '.' allowed, rounded half up; too many digits give NULL.
* timestamp: ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd``, read as UTC whatever the session zone.
* string: unchanged. Any other type falls back to ``try_cast``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^\s*([+-]?)([0-9]*)(\.[0-9]*)?\s*$"
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]
INTEGER_TYPES = {"bigint": "bigint", "long": "bigint", "int": "int", "integer": "int",
                 "smallint": "smallint", "short": "smallint", "tinyint": "tinyint", "byte": "tinyint"}


def normalize_type(ddl: str) -> str:
    return re.sub(r"\s+", "", ddl.strip().lower())


def _is_decimal_text(raw: Column) -> Column:
    # At least one digit somewhere, so '.', '+' and '' are not numbers.
    return raw.rlike(DECIMAL_TEXT) & raw.rlike("[0-9]")


def to_integer(raw: Column, ddl: str = "bigint") -> Column:
    # Fast path without regular expressions: a plain integer that try_cast reads is the answer.
    # try_cast also trims control characters, which the rule does not, so both ends must be
    # printable for the fast path to apply; everything else takes the decimal-text rule.
    plain = raw.try_cast(INTEGER_TYPES[ddl])
    clean_ends = (F.substring(raw, 1, 1) > F.lit(" ")) & (F.substring(raw, -1, 1) > F.lit(" "))
    sign = F.regexp_extract(raw, DECIMAL_TEXT, 1)
    digits = F.regexp_extract(raw, DECIMAL_TEXT, 2)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(plain.isNotNull() & clean_ends, plain).when(_is_decimal_text(raw), whole.try_cast(INTEGER_TYPES[ddl]))


def to_boolean(raw: Column) -> Column:
    word = F.lower(F.trim(raw))
    return (F.when(word.isin(TRUE_WORDS), F.lit(True))
            .when(word.isin(FALSE_WORDS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def to_decimal(raw: Column, ddl: str) -> Column:
    return F.when(_is_decimal_text(raw), F.trim(raw).try_cast(ddl))


def to_timestamp_utc(raw: Column) -> Column:
    zoned = F.concat(raw, F.lit(" +0000"))
    return F.coalesce(F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd HH:mm:ss Z")),
                      F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd Z")))


def conform(raw: Column, ddl: str) -> Column:
    """``raw`` text cast to the DDL type ``ddl`` under the rules above."""
    t = normalize_type(ddl)
    if t == "string":
        return raw
    if t in INTEGER_TYPES:
        return to_integer(raw, INTEGER_TYPES[t])
    if t == "boolean":
        return to_boolean(raw)
    if t.startswith("decimal") or t.startswith("numeric"):
        return to_decimal(raw, t.replace("numeric", "decimal"))
    if t == "timestamp":
        return to_timestamp_utc(raw)
    if t == "date":
        return F.try_to_date(raw, "yyyy-MM-dd")
    return raw.try_cast(t)
