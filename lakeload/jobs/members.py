"""Member jobs: expanding landed archives, routing their CSV members and reading them as rows.

All jobs here look at every landed archive (not only a run's selection), which is what an operator
wants when auditing a landing zone: which archives are usable, which members would route where,
how their text parses and types, and which member would survive in each target partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.names import extract_business_date as embedded_date
from lakeload.functions.names import file_name_parts
from lakeload.jobs.context import JobContext
from lakeload.operators import routing
from lakeload.operators import snapshots as snap
from lakeload.operators.content import duplicate_content
from lakeload.sources import archives as arc

PUBLISHED_TABLE = "vendor_costs_hq"


def feed_members(ctx: JobContext) -> DataFrame:
    """Line-aligned member chunks of the archives under active feeds, with the owning feed's
    attributes (one row per chunk; ``chunk_no = 0`` rows list each member once)."""
    under = arc.spread(routing.with_active_feed(ctx.archives, ctx.feeds, "path").select("path", "content"))
    chunks = arc.members_of(arc.expand_with_health(under, chunk_bytes=arc.CHUNK_BYTES))
    return routing.with_active_feed(chunks, ctx.feeds, "archive_path")


def routed_members(ctx: JobContext) -> DataFrame:
    return routing.route_members(feed_members(ctx), ctx.spec_table)


def routed_rows(ctx: JobContext) -> DataFrame:
    return snap.member_rows(routed_members(ctx), ctx.specs, ctx.delimiters, ctx.run)


def _spec(ctx: JobContext, target: str):
    for spec in ctx.specs:
        if spec.target_table == target:
            return spec
    raise KeyError(f"no table spec for {target}")


def zip_expand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every file entry of every readable landed ZIP archive, with its bytes."""
    return arc.zip_expand(arc.spread(JobContext(spark, base_dir).archives))


def archive_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed object classified as a usable ('ok'), 'empty' or 'corrupt' archive."""
    return arc.archive_health(arc.spread(JobContext(spark, base_dir).archives))


def parse_file_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business date and table name read from each member's file name."""
    members = arc.zip_expand(arc.spread(JobContext(spark, base_dir).archives), with_content=False)
    parts = file_name_parts("member_name")
    return members.select("archive_path", "entry_no", "member_name",
                          *[parts[k].alias(k) for k in ["date_text", "table_name", "target_name",
                                                        "business_date", "valid"]])


def extract_business_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The business date embedded in each member name, as yyyy-MM-dd text without a calendar check."""
    members = arc.zip_expand(arc.spread(JobContext(spark, base_dir).archives), with_content=False)
    return members.select("archive_path", "entry_no", "member_name",
                          embedded_date("member_name").alias("business_date"))


def route_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members of active feeds' archives that route to a target table."""
    ctx = JobContext(spark, base_dir)
    under = arc.spread(routing.with_active_feed(ctx.archives, ctx.feeds, "path").select("path", "content"))
    members = routing.with_active_feed(arc.zip_expand(under, with_content=False), ctx.feeds, "archive_path")
    return routing.route_members(members, ctx.spec_table).select(
        "archive_path", "entry_no", "feed_id", "member_name", "target_table", "business_date")


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each routed member read on its own: one row per data line with its fields by position."""
    rows = routed_rows(JobContext(spark, base_dir))
    return rows.select("archive_path", "entry_no", "row_no", "fields")


def csv_scan_many(spark: SparkSession, base_dir: str) -> DataFrame:
    """All routed members of the published cost table read as one all-string table."""
    ctx = JobContext(spark, base_dir)
    spec = _spec(ctx, PUBLISHED_TABLE)
    rows = routed_rows(ctx).where(F.col("target_table") == PUBLISHED_TABLE)
    return rows.select(*snap.raw_projection(spec), F.col("member_name").alias("input_file_name"))


def header_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed members whose header line differs from the declared columns."""
    ctx = JobContext(spark, base_dir)
    first_chunks = routed_members(ctx).where(F.col("chunk_no") == 0)
    return routing.header_drift(first_chunks, ctx.spec_table)


def audit_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven audit columns of every data row of every routed member."""
    rows = routed_rows(JobContext(spark, base_dir))
    return rows.select("archive_path", "entry_no", "row_no", *snap.AUDIT_COLUMNS)


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the published cost table's members cast to its declared types."""
    ctx = JobContext(spark, base_dir)
    spec = _spec(ctx, PUBLISHED_TABLE)
    rows = routed_rows(ctx).where(F.col("target_table") == PUBLISHED_TABLE)
    typed = snap.typed_projection(spec)[: len(spec.column_names)]
    return rows.select("archive_path", "entry_no", "row_no", *typed)


def cast_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target column: present raw values and how many the declared type turns into NULL."""
    ctx = JobContext(spark, base_dir)
    return snap.cast_failures(routed_rows(ctx), ctx.specs)


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The member whose rows survive in each target partition when files overwrite in arrival order."""
    counts = snap.member_partition_counts(routed_rows(JobContext(spark, base_dir)))
    return snap.latest_snapshot(counts).select("target_table", "partition_value", "archive_path", "entry_no",
                                               "n_rows")


def latest_snapshot_by_business_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The surviving member per partition when snapshots rank by business date, then arrival."""
    counts = snap.member_partition_counts(routed_rows(JobContext(spark, base_dir)))
    return snap.latest_snapshot(counts, by_business_date=True).select(
        "target_table", "partition_value", "archive_path", "entry_no", "n_rows")


def max_audit_stamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greatest audit day and time stamps among each feed's rows, each taken on its own."""
    return snap.max_audit_stamps(routed_rows(JobContext(spark, base_dir)))


def duplicate_archive_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed objects whose bytes equal another object's."""
    return duplicate_content(JobContext(spark, base_dir).archives)


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active feed and reject reason: rejected members and archives, and the archives they
    come from, over every landed archive of the feed."""
    ctx = JobContext(spark, base_dir)
    under = arc.spread(routing.with_active_feed(ctx.archives, ctx.feeds, "path").select("path", "content"))
    expanded = routing.with_active_feed(arc.expand_with_health(under, with_content=False), ctx.feeds, "archive_path")
    rejected = routing.isolate_bad_files(expanded, ctx.spec_table).where(F.col("reject_reason").isNotNull())
    return (rejected.groupBy("feed_id", "reject_reason")
            .agg(F.count(F.lit(1)).alias("n_rejected"), F.count_distinct("archive_path").alias("n_archives"))
            .select("feed_id", "reject_reason", "n_rejected", F.col("n_archives").cast("bigint")))
