"""Ingest jobs: a full scheduled run over the given tables, and views of what it wrote.

Each job starts a fresh run folder inside ``spark.checkpoint.dir`` with its own watermark store,
seeded from the deployment's stored commits, so the deployment's tables are never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.jobs.context import JobContext
from lakeload.operators import routing
from lakeload.operators import snapshots as snap
from lakeload.operators.watermarks import COMMIT_COLUMNS, WatermarkStore
from lakeload.params import DEFAULT_RUN, UTC, RunParams
from lakeload.plans.catch_up import capped_catch_up as drain_backlog
from lakeload.plans.ingest import DISCOVERED, IngestRun, Layout
from lakeload.session import new_run_folder
from lakeload.sinks import manifest
from lakeload.sources.archives import landing_listing


def new_ingest_run(spark: SparkSession, base_dir: str, label: str = "ingest", run: RunParams = DEFAULT_RUN,
                   layout: Layout | None = None, seed_state: bool = True) -> IngestRun:
    """An ingest run over the tables in ``base_dir`` with its own run folder and state store."""
    ctx = JobContext(spark, base_dir, run)
    layout = layout or Layout(new_run_folder(spark, label))
    store = WatermarkStore(spark, layout.state_path)
    if seed_state:
        store.seed(ctx.commits)
    database = "lakeload_" + layout.root.rstrip("/").rsplit("-", 1)[-1]
    return IngestRun(spark, ctx.feeds, ctx.spec_table, ctx.specs, ctx.delimiters, ctx.listed_days, ctx.archives,
                     store, layout, run, database=database)


def incremental_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One scheduled run for all active feeds; per feed what it selected, loaded, rejected and wrote."""
    return new_ingest_run(spark, base_dir).execute().summary()


def load_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a run wrote into each target partition: the surviving member and its row count."""
    r = new_ingest_run(spark, base_dir)
    r.execute()
    return r.load_report().select("target_table", "partition_value", "input_file_name", "n_rows")


def stage_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged member files of a run: one row per staged path with its winning entry."""
    r = new_ingest_run(spark, base_dir)
    r.discover()
    r.expand()
    return r.stage().select("staged_path", "feed_id", "archive_path", "entry_no", "member_size", "n_candidates")


def isolate_bad_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every member and archive of the active feeds, loadable or rejected with a reason.

    Rejected ones are written to the quarantine table, and all others are loaded.
    """
    r = new_ingest_run(spark, base_dir, "isolate")
    under = routing.with_active_feed(r.archives.select("path", "length"), r.feeds)
    manifest.write_manifest(under.select("feed_id", F.col("path").alias("entry_key"), F.col("length").alias("size_bytes")),
                            r.layout.manifests, r.run.run_id, DISCOVERED)
    r.expand(staging=False)
    r.isolate()
    r.parse()
    r.load()
    return routing.isolate_bad_files(r.listed(), r.spec_table).select(
        "archive_path", "entry_no", "member_name", "reject_reason")


def load_staged_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The load as a job of its own, from the CSV files that an expansion job staged; per partition the file it holds."""
    r = new_ingest_run(spark, base_dir, "staged-load")
    r.discover()
    r.expand()
    r.stage()
    files = r.staged().select("archive_path", "entry_no", "staged_path")
    return (r.load_staged().join(files, ["archive_path", "entry_no"])
            .select("target_table", "partition_value", "staged_path", "n_rows"))


def load_untyped(spark: SparkSession, base_dir: str) -> DataFrame:
    """A run's snapshots loaded without schema enforcement, read back from all targets."""
    r = new_ingest_run(spark, base_dir, "untyped")
    r.typed = False
    r.execute()
    written = {row[0] for row in r.load_report().select("target_table").distinct().collect()}
    found = spark.createDataFrame([], "target_table string, partition_value string, input_file_name string, "
                                      "business_date string, fields array<string>")
    for spec in (s for s in r.specs if s.target_table in written):
        schema = ", ".join(f"`{c}` {'timestamp' if c == 'creation_datetime' else 'string'}" for c in spec.output_columns)
        rows = spark.read.schema(schema).parquet(r.layout.target(spec.target_table)).withColumn(
            "fields", F.array(*[F.col(f"`{c}`") for c in spec.column_names]))
        found = found.union(rows.select(F.lit(spec.target_table), snap.partition_text(spec), "input_file_name",
                                        "business_date", "fields"))
    return found


def scheduled_run(spark: SparkSession, base_dir: str, root: str, now: dt.datetime, landing: str | None = None) -> IngestRun:
    """The run that a scheduler starts at ``now``; ``execute()`` it.

    Marks and targets last under ``root``, so each run starts where the one before it ended; the first
    starts from the deployment's stored commits. Only the day folders inside the feeds' windows are listed:
    those of the folder ``landing``, where the archives lie, or else of the deployment's tables.
    """
    run = RunParams(f"run-{now:%Y%m%d}", now, f"{now:%H%M%S}", now.date())
    ctx = JobContext(spark, base_dir, run)
    store = WatermarkStore(spark, f"{root}/state")
    if not store.exists():
        store.seed(ctx.commits)

    def listing(folders: list[str]) -> DataFrame:
        listed = landing_listing(spark, landing, folders) if landing else ctx.listed_days(folders)
        return listed.where(F.col("last_modified") <= F.lit(now))

    layout = Layout(f"{root}/{run.run_id}", state=store.path, targets=f"{root}/targets")
    return IngestRun(spark, ctx.feeds, ctx.spec_table, ctx.specs, ctx.delimiters, listing, None if landing else ctx.archives,
                     store, layout, run, archive_root=landing)


def scheduled_runs(spark: SparkSession, base_dir: str, first: dt.datetime = dt.datetime(2024, 2, 22, 11, 30, tzinfo=UTC),
                   days: int = 5) -> DataFrame:
    """Daily runs from ``first`` on against one lasting mark store and one set of targets.

    Each run has its own clock and id, and sees what had landed by then. One row per run and active
    feed: what it selected, loaded and wrote, and the mark it left.
    """
    root = new_run_folder(spark, "schedule")
    for now in (first + dt.timedelta(days=k) for k in range(days)):
        result = scheduled_run(spark, base_dir, root, now).execute()
        (result.summary().select(F.lit(now.date()).alias("run_date"), "feed_id", "n_selected", "n_members_loaded",
                                 "n_rows_written", "mark_ds", "mark_ts")
         .write.mode("append").parquet(f"{root}/summaries"))
    return spark.read.parquet(f"{root}/summaries")


def commit_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The commits a run appends once all of its target writes succeeded."""
    return new_ingest_run(spark, base_dir).execute().committed.select(*COMMIT_COLUMNS)


def manifest_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """A run's discovery and expansion manifests, read back filtered to the run."""
    r = new_ingest_run(spark, base_dir)
    r.discover()
    r.expand()
    r.stage()
    return manifest.read_manifest(spark, r.layout.manifests, r.run.run_id).select(
        "run_id", "stage", "feed_id", "entry_key")


def capped_catch_up(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated capped runs until nothing new is found: which run picks up each object."""
    ctx = JobContext(spark, base_dir)
    return drain_backlog(spark, ctx.feeds, ctx.listing, ctx.marks(), ctx.run.today,
                         new_run_folder(spark, "catch-up"))
