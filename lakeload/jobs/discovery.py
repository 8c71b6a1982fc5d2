"""Discovery jobs: what the next scheduled run of every active feed would look at and select."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import tables as tb
from lakeload.functions.keys import landing_key_parts
from lakeload.jobs.context import JobContext
from lakeload.operators import discovery as disc
from lakeload.plans.ingest import DISCOVERED
from lakeload.session import new_run_folder
from lakeload.sinks import manifest

BATCH_SIZE = 100


def parse_landing_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landing key split into database, table, arrival day and time, delivery and base name."""
    listing = JobContext(spark, base_dir).listing
    parts = landing_key_parts("object_key")
    return listing.select("object_key", *[v.alias(k) for k, v in parts.items()])


def active_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed objects attached to the active feed whose prefix they sit under."""
    ctx = JobContext(spark, base_dir)
    return disc.attach_active_feeds(ctx.feeds, ctx.listing)


def day_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing days each active feed's next run may look at, clamped at the run date."""
    ctx = JobContext(spark, base_dir)
    return disc.day_window(ctx.feeds, ctx.marks(), ctx.run.today)


def day_window_unclamped(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mark day plus ``max_days`` following days, with no limit at the run date."""
    ctx = JobContext(spark, base_dir)
    return disc.day_window(ctx.feeds, ctx.marks(), ctx.run.today, clamp=False)


def landing_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key, size and arrival folder of every object in the active feeds' day folders."""
    ctx = JobContext(spark, base_dir)
    return disc.landing_inventory(ctx.feeds, ctx.listing, ctx.marks(), ctx.run.today)


def after_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory objects that landed strictly after their feed's mark."""
    ctx = JobContext(spark, base_dir)
    return disc.after_watermark(ctx.feeds, ctx.listing, ctx.marks(), ctx.run.today)


def valid_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory objects that are non-empty and match their feed's pattern."""
    ctx = JobContext(spark, base_dir)
    return disc.valid_objects(ctx.feeds, ctx.listing, ctx.marks(), ctx.run.today)


def sorted_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed's candidates numbered in ascending key order."""
    ctx = JobContext(spark, base_dir)
    return disc.sorted_distinct_keys(ctx.feeds, ctx.listing, ctx.marks(), ctx.run.today)


def limit_whole_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates kept by the per-feed cap, never splitting a delivery."""
    ctx = JobContext(spark, base_dir)
    return disc.select_new_files(ctx.feeds, ctx.listing, ctx.marks(), ctx.run.today).select(
        "feed_id", "object_key", "position")


def discover_new_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files the next run of each active feed must load, persisted as the run's discovery manifest
    and returned as read back from it."""
    ctx = JobContext(spark, base_dir)
    sel = disc.select_new_files(ctx.feeds, ctx.listing, ctx.marks(), ctx.run.today)
    folder = f"{new_run_folder(spark, 'discovery')}/manifests"
    manifest.write_manifest(sel.withColumnRenamed("object_key", "entry_key"), folder, ctx.run.run_id, DISCOVERED)
    return manifest.read_manifest(spark, folder, ctx.run.run_id, DISCOVERED).select(
        "feed_id", F.col("entry_key").alias("object_key"), "size_bytes", "arrival_ds", "arrival_ts", "position")


def exclude_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discovery with the exclusion list applied before numbering and capping."""
    ctx = JobContext(spark, base_dir)
    excluded = ctx.table(tb.EXCLUDED_KEYS)
    return disc.select_new_files(ctx.feeds, ctx.listing, ctx.marks(), ctx.run.today, excluded).select(
        "feed_id", "object_key", "position")


def fixed_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed's selection split into consecutive batches of 100 files."""
    ctx = JobContext(spark, base_dir)
    sel = disc.select_new_files(ctx.feeds, ctx.listing, ctx.marks(), ctx.run.today)
    return disc.fixed_batches(sel, BATCH_SIZE)


def manifest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, first key and last key of each active feed's selection."""
    ctx = JobContext(spark, base_dir)
    sel = disc.select_new_files(ctx.feeds, ctx.listing, ctx.marks(), ctx.run.today)
    return disc.manifest_summary(ctx.feeds, sel)


def next_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mark each feed moves to after the run: the arrival folder of its last selected file."""
    ctx = JobContext(spark, base_dir)
    sel = disc.select_new_files(ctx.feeds, ctx.listing, ctx.marks(), ctx.run.today)
    return disc.next_watermark(sel)


def files_beyond_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: valid new files past the day window, and whether the feed is stalled."""
    ctx = JobContext(spark, base_dir)
    return disc.files_beyond_window(ctx.feeds, ctx.listing, ctx.marks(), ctx.run.today)


def redelivered_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive names a feed received in more than one delivery."""
    ctx = JobContext(spark, base_dir)
    return disc.redelivered_archives(ctx.feeds, ctx.listing)


def feed_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active feed: pending valid objects after its mark and how many days its mark trails them."""
    ctx = JobContext(spark, base_dir)
    return disc.feed_lag(ctx.feeds, ctx.listing, ctx.marks())


def discover_skipping_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discovery where a stalled feed's day window starts at its first pending day instead of its
    mark's day, so a gap in deliveries longer than the window does not stop the feed."""
    ctx = JobContext(spark, base_dir)
    return disc.select_new_files(ctx.feeds, ctx.listing, ctx.marks(), ctx.run.today, skip_gaps=True).drop("rank")
