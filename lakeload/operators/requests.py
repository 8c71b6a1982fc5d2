"""Many read requests against one table at once, as a range join.

A request is an AND of typed bounds on columns of the table. The bounds' own values cut each column
into buckets, and a request covers a run of them. Requests and rows meet on the buckets of one
column, the one that the request narrows down most, and are then compared in full. So a row meets
only requests that are close to it, however many there are, and the plan does not grow with them.

Defined results: a request with an invalid bound, or a bound on a column that the table lacks, is
rejected; a bound without a value, and a null in a bounded column, match nothing.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.bounds import compile_bounds

# Values at which a column is cut into buckets, at most. More requests than that share buckets.
CUTS = 1024

_PARSE = {"bigint": int, "double": float, "string": str}


@dataclass(frozen=True)
class Axis:
    """A bounded column, the type it is compared as, and its cuts in ascending order."""

    column: str
    kind: str
    cuts: tuple[str, ...]

    @property
    def value(self) -> Column:
        return F.col(f"`{self.column}`").cast(self.kind)

    def bucket(self, value: Column) -> Column:
        """How many cuts are not above ``value``, by binary search."""
        cuts = F.from_json(F.lit(json.dumps(self.cuts)), "array<string>").cast(f"array<{self.kind}>")
        steps = [1 << k for k in reversed(range(len(self.cuts).bit_length()))]
        return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
            F.get(cuts, at + step - 1) <= value, at + step).otherwise(at))


def _comparisons(compiled: DataFrame, schema: T.StructType) -> DataFrame:
    """request_id, column_name, op, value and kind of every comparison.

    A number column compares as numbers where the bound is one, and anything else as text.
    """
    kind = F.lit("string")
    for name, types in (("bigint", T.IntegralType), ("double", (T.DecimalType, T.FloatType, T.DoubleType))):
        columns = [f.name for f in schema if isinstance(f.dataType, types)]
        kind = F.when(F.col("column_name").isin(columns) & F.col("value").try_cast(name).isNotNull(),
                      name).otherwise(kind)
    both = F.array(*[F.struct(F.col(f"{at}_op").alias("op"), F.col(f"{at}_value").alias("value"))
                     for at in ("first", "second")])
    return (compiled.select("request_id", "column_name", F.inline(both)).where("op is not null")
            .withColumn("kind", kind))


def _axes(comparisons: DataFrame) -> list[Axis]:
    """The bounded columns, each cut at a sample of its bounds' values that is spread by hash."""
    slot = F.pmod(F.xxhash64("value"), F.lit(CUTS))
    sample = (comparisons.where("value is not null").groupBy("column_name", "kind", slot.alias("slot"))
              .agg(F.min_by("value", F.xxhash64("value")).alias("value")).collect())
    found: dict[tuple[str, str], set[str]] = {}
    for row in sample:
        found.setdefault((row["column_name"], row["kind"]), set()).add(row["value"])
    return [Axis(column, kind, tuple(sorted(values, key=_PARSE[kind])))
            for (column, kind), values in sorted(found.items())]


def _limits(comparisons: DataFrame, axes: Sequence[Axis]) -> DataFrame:
    """Per request the tightest limits on each axis, and the run of buckets that it covers on one of them."""
    op = F.col("op")
    limits = []
    for k, axis in enumerate(axes):
        here = (F.col("column_name") == axis.column) & (F.col("kind") == axis.kind)
        value = F.col("value").try_cast(axis.kind).alias("value")
        limits.append(F.struct(
            F.max(here).alias("used"),
            F.max(F.when(here & op.isin(">", ">=", "=", "=="), F.struct(value, (op == ">").alias("beyond")))).alias("low"),
            F.min(F.when(here & op.isin("<", "<=", "=", "=="), F.struct(value, (op != "<").alias("upto")))).alias("high"),
            F.collect_set(F.when(here & op.isin("!=", "<>"), value)).alias("without")).alias(f"limits{k}"))
    runs = []
    for k, axis in enumerate(axes):
        own = F.col(f"limits{k}")
        first = F.when(own["low"].isNull(), 0).otherwise(axis.bucket(own["low"]["value"]))
        last = F.when(own["high"].isNull(), len(axis.cuts)).otherwise(axis.bucket(own["high"]["value"]))
        runs.append(F.when(own["used"], F.struct((last - first).alias("width"), F.lit(k).alias("axis"),
                                                 first.alias("first"), last.alias("last"))))
    return (comparisons.groupBy("request_id").agg(F.bool_or(F.col("value").isNull()).alias("never"), *limits)
            .where("not never").withColumn("run", F.array_min(F.array(*runs))).where("run.width >= 0"))


def _within(limits: Column, value: Column) -> Column:
    """Whether ``value`` keeps a request's limits on its axis."""
    low, high = limits["low"], limits["high"]
    return ~limits["used"] | (
        value.isNotNull()
        & (low.isNull() | (value > low["value"]) | ((value == low["value"]) & ~low["beyond"]))
        & (high.isNull() | (value < high["value"]) | ((value == high["value"]) & high["upto"]))
        & ~F.array_contains(limits["without"], value))


def _touched(table: DataFrame, requests: DataFrame, axes: Sequence[Axis]) -> tuple[DataFrame, list[int]]:
    """The table without what lies outside all requests' limits, and the axes on which requests meet rows."""
    ends = [F.struct(F.count(f"limits{k}.low").alias("lows"), F.min(f"limits{k}.low.value").alias("low"),
                     F.count(f"limits{k}.high").alias("highs"), F.max(f"limits{k}.high.value").alias("high"))
            for k in range(len(axes))]
    found = requests.agg(F.count("*"), F.collect_set("run.axis"), *ends).first()
    for axis, end in zip(axes, found[2:]):
        if found[0] and end["lows"] == found[0]:
            table = table.where(axis.value >= F.lit(end["low"]))
        if found[0] and end["highs"] == found[0]:
            table = table.where(axis.value <= F.lit(end["high"]))
    return table, sorted(found[1])


def requests_with_matches(table: DataFrame, bounds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """request_id, ``group_cols`` as text, and n_rows: the rows that each read request matches, per group.

    Rows that agree in all bounded columns and the groups are counted together before they meet the
    requests. A rejected request gives one row with null groups and count.
    """
    compiled = compile_bounds(bounds).withColumn(
        "valid", F.col("valid") & F.coalesce(F.col("column_name").isin(table.columns), F.lit(False)))
    state = compiled.groupBy("request_id").agg(F.bool_and("valid").alias("valid"))
    rejected = state.where("not valid").select(
        "request_id", *[F.lit(None).cast("string").alias(c) for c in group_cols],
        F.lit(None).cast("bigint").alias("n_rows"))
    comparisons = _comparisons(compiled.join(state.where("valid").select("request_id"), "request_id", "left_semi"),
                               table.schema)
    axes = _axes(comparisons)
    requests = _limits(comparisons, axes) if axes else None
    table, meeting = _touched(table, requests, axes) if axes else (table, [])
    if not meeting:
        return rejected
    groups = [f"group{k}" for k in range(len(group_cols))]
    values = [f"value{k}" for k in range(len(axes))]
    rows = (table.select(*[F.col(f"`{c}`").cast("string").alias(g) for c, g in zip(group_cols, groups)],
                         *[a.value.alias(v) for a, v in zip(axes, values)])
            .groupBy(*groups, *values).agg(F.count("*").alias("n")))
    places = [F.when(F.col(values[k]).isNotNull(), F.struct(
        F.lit(k).alias("axis"), axes[k].bucket(F.col(values[k])).alias("bucket"))) for k in meeting]
    asked = requests.select("*", F.col("run.axis").alias("axis"),
                            F.explode(F.sequence("run.first", "run.last")).alias("bucket"))
    met = rows.select("*", F.inline(F.array_compact(F.array(*places)))).join(asked, ["axis", "bucket"])
    for k, value in enumerate(values):
        met = met.where(_within(F.col(f"limits{k}"), F.col(value)))
    return (met.groupBy("request_id", *groups).agg(F.sum("n").alias("n_rows"))
            .toDF("request_id", *group_cols, "n_rows").unionByName(rejected))
