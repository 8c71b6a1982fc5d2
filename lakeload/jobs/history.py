"""Snapshot history of the vendor-cost table: kept per date, as periods, and checked against the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import tables as tb
from lakeload.jobs.context import JobContext
from lakeload.jobs.members import PUBLISHED_TABLE, feed_members
from lakeload.operators import history, routing
from lakeload.operators import snapshots as snap
from lakeload.session import new_run_folder
from lakeload.sinks.parquet import ROWS_PER_TASK, write_partitioned

PARTITIONS = ("source", "business_date")
SOURCE_COLUMNS = ["VendCost_Key", "VendCost_VendItem_Key", "VendCost_Type", "VendCost_EffDate", "VendCost_Is_Promo",
                  "VendCost_Promo_End_Date", "VendCost_Pack_Cost", "VendCost_VendCostZone_Key", "VendCost_Site_Key",
                  "VendCost_Discontinue", "ts"]


def snapshot_history(spark: SparkSession, base_dir: str, archives: str = tb.ARCHIVE_FILES) -> DataFrame:
    """Every landed vendor-cost snapshot, kept in a partition per source and business date.

    The last member to arrive with rows for a partition fills it; other dates are never touched.
    """
    ctx = JobContext(spark, base_dir, archive_table=archives)
    spec = next(s for s in ctx.specs if s.target_table == PUBLISHED_TABLE)
    members = feed_members(ctx).join(ctx.feeds.select("feed_id", "pattern"), "feed_id")
    members = members.where(F.col("pattern").isNull() | F.expr("archive_path rlike pattern"))
    routed = routing.route_members(members, ctx.spec_table.where(F.col("target_table") == PUBLISHED_TABLE))
    folder = new_run_folder(spark, "history")
    snap.member_rows(routed, [spec], ctx.delimiters, ctx.run).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    # Spark finds the greatest member by sorting. The distinct members are stored first, else it would sort all rows.
    rows.select(*PARTITIONS, "archive_path", "entry_no").distinct().write.parquet(f"{folder}/members")
    last = (spark.read.parquet(f"{folder}/members").groupBy(*PARTITIONS)
            .agg(F.max(F.struct("archive_path", "entry_no")).alias("last"))
            .select(*PARTITIONS, "last.*"))
    typed = rows.join(F.broadcast(last), [*PARTITIONS, "archive_path", "entry_no"], "left_semi").select(*snap.typed_projection(spec))
    write_partitioned(typed, f"{folder}/table", PARTITIONS, rows_per_file=ROWS_PER_TASK)
    return spark.read.schema(typed.schema).parquet(f"{folder}/table").select(*typed.columns)


def cost_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each version of a published cost row appeared, and when it changed or vanished."""
    periods = history.validity_periods(tb.read_table(spark, base_dir, tb.COST_SNAPSHOTS), SOURCE_COLUMNS)
    return periods.select("source", *SOURCE_COLUMNS, "valid_from", "valid_to", "n_snapshots")


def reconcile_published(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed against published cost snapshots, per source and date."""
    return history.reconcile(snapshot_history(spark, base_dir), tb.read_table(spark, base_dir, tb.COST_SNAPSHOTS),
                             "VendCost_Key")


def repair_partitions(landed: DataFrame, published: DataFrame, path: str) -> None:
    """Replace those partitions of the published table at ``path`` that lack landed rows; all others keep their files."""
    broken = history.unloaded_partitions(history.reconcile(landed, published, "VendCost_Key"))
    write_partitioned(landed.join(F.broadcast(broken), list(PARTITIONS), "left_semi"), path, PARTITIONS, rows_per_file=ROWS_PER_TASK)


def late_partition_repair(spark: SparkSession, base_dir: str, archives: str = tb.BULK_ARCHIVES,
                          published: str = tb.BULK_PUBLISHED) -> DataFrame:
    """The published cost table after lost and partly loaded snapshots were rebuilt from the landed archives.

    Works on a copy in a folder of its own, so the deployment's table is not modified.
    """
    landed = snapshot_history(spark, base_dir, archives)
    path = f"{new_run_folder(spark, 'repair')}/table"
    before = tb.read_table(spark, base_dir, published).select(*landed.columns)
    write_partitioned(before, path, PARTITIONS, skip_empty=False, rows_per_file=ROWS_PER_TASK)
    repair_partitions(landed, spark.read.schema(landed.schema).parquet(path), path)
    return spark.read.schema(landed.schema).parquet(path).select(*landed.columns)
