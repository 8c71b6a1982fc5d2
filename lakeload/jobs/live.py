"""Runs that share live tables: previewed, taken back, or started for every database at the same time.

The live tables are rebuilt first, as the runs up to the stored marks left them, in a fresh folder inside
``spark.checkpoint.dir``, so the deployment's own tables are never modified.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.jobs.ingest import new_ingest_run
from lakeload.operators import discovery as disc
from lakeload.operators.history import compare_partitions
from lakeload.operators.watermarks import WatermarkStore, resolve_watermark
from lakeload.params import DEFAULT_RUN, RunParams
from lakeload.plans.ingest import DISCOVERED, IngestRun, Layout
from lakeload.session import new_run_folder
from lakeload.sinks import manifest
from lakeload.sinks.versions import PARTITION, VersionedTables, stored_partition
from lakeload.specs import TableSpec

REBUILD = replace(DEFAULT_RUN, run_id="rebuild", now=DEFAULT_RUN.now - dt.timedelta(days=1))


def live_tables(spark: SparkSession, base_dir: str, run: RunParams = REBUILD) -> VersionedTables:
    """All targets, loaded from every archive that landed up to its feed's stored mark."""
    r = new_ingest_run(spark, base_dir, "live", run)
    r.versions = VersionedTables(spark, r.layout.target_root)
    landed = r.archives.select(F.col("path").alias("object_key"), F.col("length").alias("size_bytes"))
    loaded = disc.landed_up_to_mark(r.feeds, landed, resolve_watermark(r.feeds, r.store.read()))
    manifest.write_manifest(loaded.withColumnRenamed("object_key", "entry_key"), r.layout.manifests, run.run_id, DISCOVERED)
    r.expand(staging=False)
    r.parse()
    r.load()
    return r.versions


def _keys(tables: VersionedTables, specs: list[TableSpec], written: DataFrame) -> DataFrame:
    """``target_table, partition_value, key`` of each row in the partitions ``written``."""
    entries = tables.current().join(written, PARTITION, "left_semi")
    found = tables.spark.createDataFrame([], "target_table string, partition_value string, key string")
    for spec in specs:
        key = F.col(f"`{spec.column_names[0]}`").cast("string")
        found = found.union(tables.rows(spec, entries).select(F.lit(spec.target_table), stored_partition(spec), key))
    return found


def preview_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the next run would change: per partition it writes, rows now and then, and keys that vanish or appear.

    The run writes to tables of its own and moves no mark, so a truncated export shows before it
    replaces anything.
    """
    live = live_tables(spark, base_dir)
    trial = new_ingest_run(spark, base_dir, "preview")
    trial.redirected = True
    trial.versions = VersionedTables(spark, trial.layout.target_root)
    trial.execute()
    written = trial.versions.current().select(*PARTITION)
    return compare_partitions(_keys(live, trial.specs, written), _keys(trial.versions, trial.specs, written), PARTITION, "key")


def _record_files(tables: VersionedTables, specs: list[TableSpec], state: str, path: str) -> None:
    """Append the file that each partition holds now, and its rows, to the table at ``path``.

    Spark takes two reads of one folder in a query for the same, so each state is written while it lasts.
    """
    found = tables.spark.createDataFrame([], "state string, target_table string, partition_value string, file string, n long")
    entries = tables.current()
    for spec in specs:
        held = tables.rows(spec, entries).groupBy(stored_partition(spec)).agg(F.max("input_file_name"), F.count(F.lit(1)))
        found = found.union(held.select(F.lit(state), F.lit(spec.target_table), "*"))
    found.write.mode("append").parquet(path)


def undo_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """A run that loads and commits, and is then taken back: the file each partition held before, between and after."""
    r = new_ingest_run(spark, base_dir, "undo")
    r.versions = live_tables(spark, base_dir)
    path = f"{r.layout.root}/states"
    _record_files(r.versions, r.specs, "before", path)
    r.execute()
    _record_files(r.versions, r.specs, "run", path)
    r.undo()
    _record_files(r.versions, r.specs, "after", path)
    files = [F.max(F.when(F.col("state") == s, F.col("file"))).alias(f"file_{s}") for s in ("before", "run", "after")]
    return (spark.read.parquet(path).groupBy(*PARTITION)
            .agg(*files, F.sum(F.when(F.col("state") == "after", F.col("n")).otherwise(0)).alias("n_after")))


def run_per_database(spark: SparkSession, base_dir: str) -> list[IngestRun]:
    """A run for each database with active feeds, all at the same time, over shared tables and marks."""
    shared = Layout(new_run_folder(spark, "parallel"))
    first = new_ingest_run(spark, base_dir, layout=shared)
    tables = VersionedTables(spark, shared.target_root)
    # Databases are configuration.
    databases = sorted(r[0] for r in disc.active_feeds(first.feeds).select("database").distinct().collect())

    def start(database: str) -> IngestRun:
        run = replace(first.run, run_id=f"run-{database}")
        layout = Layout(f"{shared.root}/{run.run_id}", state=shared.state_path)
        r = replace(first, feeds=first.feeds.where(F.col("database") == database), run=run, layout=layout,
                    store=WatermarkStore(spark, shared.state_path), versions=tables, _schemas={})
        r.execute()
        return r

    with ThreadPoolExecutor(max_workers=max(1, len(databases))) as pool:
        return list(pool.map(start, databases))


def parallel_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each database ingested by a run of its own at the same time: per feed what it selected, what the shared
    tables hold of it after all runs, and its commit."""
    found = spark.createDataFrame([], "database string, feed_id long, run_id string, n_selected long, n_rows_written long, "
                                      "mark_ds string, mark_ts string, commit_seq long")
    for r in run_per_database(spark, base_dir):
        feeds = disc.active_feeds(r.feeds).select("database", "feed_id")
        selected = r.selection().groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_selected"))
        held = r.versions.current().groupBy("feed_id").agg(F.sum("n_rows").alias("n_rows_written"))
        commits = r.store.read()
        own = commits.where(F.col("run_id") == r.run.run_id).groupBy("feed_id").agg(F.max("commit_seq").alias("own_seq"))
        marks = resolve_watermark(r.feeds, commits).select("feed_id", "mark_ds", "mark_ts")
        rows = feeds.join(selected, "feed_id", "left").join(held, "feed_id", "left").join(marks, "feed_id").join(own, "feed_id", "left")
        found = found.union(rows.select("database", "feed_id", F.lit(r.run.run_id), F.coalesce("n_selected", F.lit(0)),
                                        F.coalesce("n_rows_written", F.lit(0)), "mark_ds", "mark_ts", "own_seq"))
    return found
