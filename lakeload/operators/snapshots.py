"""From routed members to target rows: audit columns, partition values, the surviving member per
partition and typed projections.

Each target receives full snapshots: a file replaces the partitions it has rows for. When several
members of a run hold rows of one partition, only the last to arrive survives (``latest_snapshot``),
or, ranked by business date, the newest snapshot (``latest_snapshot_by_business_date``). The choice
is an aggregate over ``(target, partition, member)`` counts followed by ``max_by`` per partition, so
a partition with a third of all rows costs a partial aggregate, never a sort of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.casts import conform, normalize_type
from lakeload.functions.names import dashed_date, date_text
from lakeload.params import RunParams
from lakeload.sources.delimited import data_lines, parse_fields
from lakeload.specs import AUDIT_COLUMNS, TableSpec

HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def audit_values(member_name: Column, source: Column, run: RunParams) -> dict[str, Column]:
    """The seven audit columns, in order. ``datahub_ds``/``business_date`` come from the member name;
    ``datahub_ts`` is the run's wall clock, not the landing folder."""
    return {
        "input_file_name": member_name,
        "job_id": F.lit(run.run_id),
        "creation_datetime": F.lit(run.now).cast("timestamp"),
        "datahub_ds": date_text(member_name),
        "datahub_ts": F.lit(run.wall_clock),
        "business_date": dashed_date(date_text(member_name)),
        "source": source,
    }


def _by_target(specs: Sequence[TableSpec], value) -> Column:
    """A CASE on ``target_table`` choosing a per-spec expression (specs are configuration)."""
    expr = None
    for spec in specs:
        v = value(spec)
        expr = F.when(F.col("target_table") == spec.target_table, v) if expr is None else \
            expr.when(F.col("target_table") == spec.target_table, v)
    return expr


def partition_text(spec: TableSpec, typed: bool = True) -> Column:
    """'col=value' per partition column, joined by '/'."""
    parts = []
    for c in spec.partition_cols:
        if c in AUDIT_COLUMNS:
            v = F.col(c).cast("string")
        else:
            raw = F.get(F.col("fields"), spec.column_names.index(c))
            v = conform(raw, spec.type_of(c)).cast("string") if typed else raw
        parts.append(F.concat(F.lit(c + "="), F.coalesce(v, F.lit(HIVE_DEFAULT_PARTITION))))
    return F.concat_ws("/", *parts) if parts else F.lit("")


def member_rows(routed: DataFrame, specs: Sequence[TableSpec], delimiters: Sequence[str], run: RunParams,
                typed_partitions: bool = True) -> DataFrame:
    """Data rows of routed members.

    ``routed`` needs ``target_table, archive_path, entry_no, member_name, content, delimiter,
    source_system``; ``delimiters`` lists the delimiters feeds use. Output keeps the member columns (without ``content``) and adds ``row_no``,
    ``fields`` (exactly the spec's column count), the audit columns and ``partition_value``
    ('col=value' per partition column joined by '/'; source columns typed by the spec when
    ``typed_partitions``).
    """
    specs = list(specs)
    max_cols = max((len(s.column_names) for s in specs), default=1)
    n_cols = _by_target(specs, lambda s: F.lit(len(s.column_names)))
    lines = data_lines(routed)
    rows = parse_fields(lines, delimiters or [","], max_cols, n_cols).drop("line")
    audit = audit_values(F.col("member_name"), F.col("source_system"), run)
    rows = rows.withColumns(audit)
    return rows.withColumn("partition_value", _by_target(specs, lambda s: partition_text(s, typed_partitions)))


def member_partition_counts(rows: DataFrame) -> DataFrame:
    """``target_table, partition_value, archive_path, entry_no, member_name, feed_id, n_rows``."""
    keys = ["target_table", "partition_value", "archive_path", "entry_no", "member_name"]
    extra = [c for c in ["feed_id"] if c in rows.columns]
    return rows.groupBy(*keys, *extra).agg(F.count(F.lit(1)).alias("n_rows"))


def latest_snapshot(counts: DataFrame, by_business_date: bool = False) -> DataFrame:
    """The surviving member of every ``(target_table, partition_value)``.

    Arrival order is ``(archive_path, entry_no)``; with ``by_business_date`` the member's business
    date (first 8 characters of its name) ranks first and arrival breaks ties. Members without rows
    never appear in ``counts``, so they never replace anything.
    """
    order = [F.col("archive_path"), F.col("entry_no")]
    if by_business_date:
        order = [date_text(F.col("member_name"))] + order
    winner_cols = [c for c in counts.columns if c not in ("target_table", "partition_value")]
    best = F.max_by(F.struct(*winner_cols), F.struct(*order))
    return (counts.groupBy("target_table", "partition_value").agg(best.alias("w"))
            .select("target_table", "partition_value", *[F.col(f"w.{c}").alias(c) for c in winner_cols]))


def typed_projection(spec: TableSpec) -> list[Column]:
    """Spec columns cast from ``fields`` by the conform rules, then the audit columns."""
    typed = [conform(F.get(F.col("fields"), i), t).alias(name)
             for i, (name, t) in enumerate(zip(spec.column_names, spec.column_types))]
    return typed + [F.col(c) for c in AUDIT_COLUMNS]


def raw_projection(spec: TableSpec) -> list[Column]:
    """Spec columns as text, named by the spec."""
    return [F.get(F.col("fields"), i).alias(name) for i, name in enumerate(spec.column_names)]


def cast_failures(rows: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Per target column: present raw values and how many of them the declared type turns to NULL.

    One pass: fields are exploded with their position, the declared type is looked up in a small
    table and the matching cast rule is chosen by a CASE over the configured types.
    """
    spark = rows.sparkSession
    cols = [(s.target_table, i, name, t) for s in specs
            for i, (name, t) in enumerate(zip(s.column_names, s.column_types))]
    columns = spark.createDataFrame(cols, "target_table string, pos int, column_name string, column_type string")
    types = sorted({normalize_type(t) for _, _, _, t in cols})
    fails = None
    for t in types:
        f = conform(F.col("raw"), t).isNull()
        cond = F.col("_type") == t
        fails = F.when(cond, f) if fails is None else fails.when(cond, f)
    exploded = (rows.select("target_table", F.posexplode("fields").alias("pos", "raw"))
                .where(F.col("raw").isNotNull()))
    lookup = F.broadcast(columns.select("target_table", "pos", F.lower(F.regexp_replace("column_type", r"\s+", ""))
                                        .alias("_type")))
    agg = (exploded.join(lookup, ["target_table", "pos"])
           .groupBy("target_table", "pos")
           .agg(F.count(F.lit(1)).alias("n_values"),
                F.count(F.when(fails if fails is not None else F.lit(False), F.lit(1))).alias("n_failed")))
    return (columns.join(agg, ["target_table", "pos"], "left")
            .select("target_table", "column_name", "column_type",
                    F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
                    F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed")))


def max_audit_stamps(rows: DataFrame) -> DataFrame:
    """Per feed with rows: greatest ``datahub_ds`` and greatest ``datahub_ts``, each on its own."""
    return rows.groupBy("feed_id").agg(F.max("datahub_ds").alias("max_ds"), F.max("datahub_ts").alias("max_ts"))
