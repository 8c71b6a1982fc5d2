"""One scheduled ingest run: discover, expand, stage, isolate, load, register, commit.

Every step writes its result under the run's folder and the next step reads that result, so each
step's lineage is cut at a table on shared storage and a lost executor only recomputes its own
step. The marks move last, after every target write succeeded; until then a stopped run can simply
be started again with the same parameters:

* discovery reads the committed marks, which have not moved, and writes the same manifest;
* expansion, staging and row tables are rewritten whole;
* targets are written by dynamic partition overwrite, so a partition holds the rows of exactly one
  surviving member, never two copies;
* the commit appends one row per feed with new files.

Plan notes: the members to stage are chosen from the archives' central directories, before any content
is read. The task that decompresses a member also writes its staged file, so uncompressed bytes are never
joined or shuffled. Member rows are parsed once and stored partitioned by target, so each target's write
reads only its own partition, and the surviving-member choice reads only key columns.

The load can also be a job of its own (:meth:`IngestRun.load_staged`) that reads the staged files instead
of the archives.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.keys import base_name
from lakeload.operators import discovery as disc
from lakeload.operators import routing
from lakeload.operators import snapshots as snap
from lakeload.operators.watermarks import WatermarkStore, resolve_watermark
from lakeload.params import RunParams
from lakeload.sinks import catalog, manifest
from lakeload.sinks.parquet import write_partitioned
from lakeload.sinks.staging import unstage_files
from lakeload.sinks.versions import VersionedTables
from lakeload.sources import archives as arc
from lakeload.sources import files
from lakeload.specs import TableSpec

log = logging.getLogger(__name__)

# Row groups of the stored expansion: about a chunk each, so file splits give parse parallelism.
EXPANSION_ROW_GROUP_BYTES = arc.CHUNK_BYTES // 2
WRITE_THREADS = 8
DISCOVERED = "discovered"
EXPANDED = "expanded"


@dataclass(frozen=True)
class Layout:
    """Where a run keeps its tables. ``root`` is on shared storage."""

    root: str
    state: str | None = None
    targets: str | None = None

    @property
    def state_path(self) -> str:
        return self.state or f"{self.root}/state/watermark_commits"

    @property
    def target_root(self) -> str:
        return self.targets or f"{self.root}/targets"

    def target(self, table: str) -> str:
        return f"{self.target_root}/{table}"

    manifests = property(lambda self: f"{self.root}/manifests")
    entries = property(lambda self: f"{self.root}/work/entries")
    expansion = property(lambda self: f"{self.root}/work/expansion")
    damaged = property(lambda self: f"{self.root}/work/damaged")
    staging = property(lambda self: f"{self.root}/staging")
    stage_report = property(lambda self: f"{self.root}/work/staged")
    staged_files = property(lambda self: f"{self.root}/work/staged-files")
    quarantine = property(lambda self: f"{self.root}/quarantine")
    rows = property(lambda self: f"{self.root}/work/rows")
    load_report = property(lambda self: f"{self.root}/reports/load")
    catalog_location = property(lambda self: f"{self.root}/catalog")


def _staged_entries(members: DataFrame) -> DataFrame:
    """The member staged at each path: that of the last archive, in it the last of that name."""
    path = F.concat_ws("/", "database", "table_prefix",
                       F.concat(F.lit("business_date="), F.substring(base_name(F.col("archive_path")), 1, 8)), "member_name")
    last = F.max(F.struct("archive_path", "entry_no", "feed_id", "member_size"))
    return (members.groupBy(path.alias("staged_path")).agg(last.alias("last"), F.count(F.lit(1)).cast("int").alias("n_candidates"))
            .select("staged_path", "last.feed_id", "last.archive_path", "last.entry_no", "last.member_size", "n_candidates"))


@dataclass
class IngestRun:
    """A run over the given tables.

    ``listing`` holds the landed objects, or is a function that lists given day folders
    (``<database>/<table>/datahub_ds=<day>``), so that a run's listing does not grow with the landing
    zone's age. ``archives`` holds their bytes, unless they are read from ``archive_root``. ``redirected``
    marks a trial run whose marks must not move; without ``typed``, targets keep their source columns as the
    text that landed. With ``versions``, targets are written there, so that runs may share them at the same
    time and a run can be taken back (:meth:`undo`).
    """

    spark: SparkSession
    feeds: DataFrame
    spec_table: DataFrame
    specs: list[TableSpec]
    delimiters: list[str]
    listing: DataFrame | Callable[[list[str]], DataFrame]
    archives: DataFrame | None
    store: WatermarkStore
    layout: Layout
    run: RunParams
    database: str | None = None
    redirected: bool = False
    excluded: DataFrame | None = None
    archive_root: str | None = None
    typed: bool = True
    versions: VersionedTables | None = None
    _schemas: dict = field(default_factory=dict)
    _idle: bool = False

    def _written(self, df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False,
                 row_group_bytes: int | None = None) -> None:
        """Persist a step's table; it is read back with this schema even when it has no rows."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        if row_group_bytes:
            # Without the second setting, sizes are looked at only after a hundred rows of several MB each.
            writer = writer.option("parquet.block.size", str(row_group_bytes)).option("parquet.page.size.row.check.min", "1")
        writer.parquet(path)
        self._schemas[path] = df.schema

    def _read(self, path: str) -> DataFrame:
        schema = self._schemas.get(path)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    # ----- steps -----
    def discover(self) -> DataFrame:
        """The run's selection, persisted as its discovery manifest.

        A restart reuses the manifest until the run has committed its marks. After that a run with
        the same id looks for new files again, and leaves everything as it is when it finds none.
        """
        committed = self.store.has_run(self.run.run_id)
        if committed or not manifest.manifest_exists(self.spark, self.layout.manifests, self.run.run_id, DISCOVERED):
            marks = resolve_watermark(self.feeds, self.store.read())
            listing = self.listing
            if callable(listing):
                listing = listing(disc.day_folders(self.feeds, marks, self.run.today))
            sel = disc.select_new_files(self.feeds, listing, marks, self.run.today, self.excluded)
            self._idle = committed and sel.isEmpty()
            if not self._idle:
                manifest.write_manifest(sel.withColumnRenamed("object_key", "entry_key"), self.layout.manifests,
                                        self.run.run_id, DISCOVERED)
        return self.selection()

    def selection(self) -> DataFrame:
        m = manifest.read_manifest(self.spark, self.layout.manifests, self.run.run_id, DISCOVERED)
        chosen = m.select("feed_id", F.col("entry_key").alias("object_key"), "size_bytes", "arrival_ds",
                          "arrival_ts", "position")
        return chosen.where(F.lit(False)) if self._idle else chosen

    def expand(self, staging: bool = True) -> DataFrame:
        """Read the selected archives once: members are stored in chunks, and with ``staging`` also staged.

        Chunks are stored in small Parquet row groups, so the later parse reads one large member with
        many tasks without a shuffle.
        """
        feed = self.feeds.select("feed_id", "database", "table_prefix", "delimiter", "source_system")
        chosen = self.selection().select(F.col("object_key").alias("path"), "feed_id").join(feed, "feed_id")
        archives = chosen if self.archive_root else self.archives.select("path", "content").join(chosen, "path")
        self._written(arc.list_entries(archives, self.archive_root, routing.FEED_ATTRS), self.layout.entries)
        members = arc.member_list(self._read(self.layout.entries))
        staged = F.lit(None).cast("string").alias("staged_path")
        if staging:
            members = members.join(_staged_entries(members).select("archive_path", "entry_no", "staged_path"),
                                   ["archive_path", "entry_no"], "left")
            staged = F.col("staged_path")
        self._written(self._read_entries(members.withColumn("staged_path", staged)), self.layout.expansion,
                      row_group_bytes=EXPANSION_ROW_GROUP_BYTES)
        self._written(arc.damaged_archives(self._read(self.layout.expansion)), self.layout.damaged)
        return self.expanded()

    def _read_entries(self, members: DataFrame, with_content: bool = True) -> DataFrame:
        """The chunks of ``members``, each also written to its ``staged_path`` unless that is NULL."""
        # Bytes held in a table stay together; archives in storage are opened by many tasks.
        unit = ["unit"] if self.archive_root else []
        wanted = (members.groupBy(F.col("archive_path").alias("path"), *unit, *routing.FEED_ATTRS)
                  .agg(F.sort_array(F.collect_list(F.struct("entry_no", "staged_path"))).alias("entries")))
        if not self.archive_root:
            wanted = self.archives.select("path", "content").join(wanted, "path")
        return arc.read_entries(arc.spread(wanted, *unit), root=self.archive_root, staging=self.layout.staging,
                                carry=routing.FEED_ATTRS, with_content=with_content)

    def listed(self) -> DataFrame:
        """The archives' health (``entry_no`` 0) and members, without content."""
        return arc.undamaged(self._read(self.layout.entries), self._read(self.layout.damaged))

    def expanded(self) -> DataFrame:
        """The members' chunks."""
        return arc.undamaged(self._read(self.layout.expansion), self._read(self.layout.damaged)).drop("damaged")

    def stage(self) -> DataFrame:
        """The staged files, one per ``<db>/<prefix>/business_date=<archive date>/<member>``, and their manifest.

        Expansion wrote them. Where an archive turned out to be damaged only then, the next member in line
        takes its place.
        """
        chosen = _staged_entries(arc.member_list(self.listed()))
        if not self._read(self.layout.damaged).isEmpty():
            first = _staged_entries(arc.member_list(self._read(self.layout.entries))).select("staged_path", "archive_path", "entry_no")
            unstage_files(first.join(self._read(self.layout.damaged), "archive_path", "left_semi"), self.layout.staging)
            late = chosen.join(first, first.columns, "left_anti").select("archive_path", "entry_no", "staged_path")
            members = arc.member_list(self._read(self.layout.entries)).join(late, ["archive_path", "entry_no"])
            self._read_entries(members, with_content=False).count()
        self._written(chosen, self.layout.stage_report)
        report = self.staged()
        manifest.write_manifest(report.select("feed_id", F.col("staged_path").alias("entry_key")),
                                self.layout.manifests, self.run.run_id, EXPANDED)
        return report

    def staged(self) -> DataFrame:
        return self._read(self.layout.stage_report)

    def isolate(self) -> DataFrame:
        """Rejected members and archives of the run, written to the quarantine table."""
        listed = self.listed()
        found = listed.where(F.col("entry_no") == 0).select(F.col("archive_path").alias("object_key"))
        missing = self.selection().join(found, "object_key", "left_anti").select(
            "feed_id", F.col("object_key").alias("archive_path"), F.lit(0).alias("entry_no"),
            F.lit(None).cast("string").alias("member_name"), F.lit("missing_archive").alias("reject_reason"))
        rejected = (routing.isolate_bad_files(listed, self.spec_table)
                    .where(F.col("reject_reason").isNotNull()).unionByName(missing)
                    .withColumn("run_id", F.lit(self.run.run_id)))
        self._written(rejected, self.layout.quarantine, ["run_id"], dynamic=True)
        return self.quarantined()

    def quarantined(self) -> DataFrame:
        return self._read(self.layout.quarantine).where(F.col("run_id") == self.run.run_id)

    def parse(self) -> DataFrame:
        """Data rows of every routed member, stored partitioned by target table.

        Audit columns are constant per member and follow from its name, its feed's source and
        the run parameters, so only ``source`` is stored and the others are derived at load.
        """
        return self._parse(routing.route_members(self.expanded(), self.spec_table))

    def _parse(self, routed: DataFrame) -> DataFrame:
        rows = snap.member_rows(routed, self.specs, self.delimiters, self.run)
        self._written(rows.select("feed_id", "target_table", "archive_path", "entry_no", "member_name", "row_no",
                                  "fields", "partition_value", "source"),
                      self.layout.rows, ["target_table"])
        return self.rows()

    def rows(self) -> DataFrame:
        return self._read(self.layout.rows)

    def load(self, targets: list[str] | None = None) -> DataFrame:
        """Write each target's surviving rows; returns the load report of the run."""
        rows = self.rows()
        winners = snap.latest_snapshot(snap.member_partition_counts(rows))
        self._written(winners, f"{self.layout.root}/work/winners")
        winners = self._read(f"{self.layout.root}/work/winners")
        present = {r[0] for r in winners.select("target_table").distinct().collect()}
        chosen_specs = [s for s in self.specs if s.target_table in present
                        and (targets is None or s.target_table in targets)]
        write_no = self.versions.begin() if self.versions else None

        def write_target(spec: TableSpec) -> None:
            keys = (winners.where(F.col("target_table") == spec.target_table)
                    .select("partition_value", "archive_path", "entry_no"))
            chosen = (rows.where(F.col("target_table") == spec.target_table)
                      .join(keys, ["partition_value", "archive_path", "entry_no"], "left_semi"))
            # Every surviving member has rows, so the target is never written empty.
            audited = chosen.withColumns(snap.audit_values(F.col("member_name"), F.col("source"), self.run))
            columns = snap.typed_projection(spec) if self.typed else [*snap.raw_projection(spec), *snap.AUDIT_COLUMNS]
            path, partition_by = self.layout.target(spec.target_table), list(spec.partition_cols)
            if self.versions:
                path, partition_by = self.versions.table_path(spec.target_table), ["write_no", *partition_by]
                columns.append(F.lit(write_no).alias("write_no"))
            write_partitioned(audited.select(*columns), path, partition_by, "overwrite", spec.files_per_partition, skip_empty=False)

        # Targets are independent; their writes run as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=max(1, min(len(chosen_specs), WRITE_THREADS))) as pool:
            for future in [pool.submit(write_target, s) for s in chosen_specs]:
                future.result()
        done = winners if targets is None else winners.where(F.col("target_table").isin(targets))
        self._written(done.select("target_table", "partition_value", F.col("member_name").alias("input_file_name"),
                                  "n_rows", "feed_id", "archive_path", "entry_no")
                      .withColumn("run_id", F.lit(self.run.run_id)),
                      self.layout.load_report, ["run_id"], dynamic=True)
        if self.versions:
            self.versions.publish(write_no, self.run, self.load_report())
        return self.load_report()

    def load_report(self) -> DataFrame:
        return self._read(self.layout.load_report).where(F.col("run_id") == self.run.run_id)

    def load_staged(self) -> DataFrame:
        """Load from the staged files that the run's expansion manifest lists; no archive is opened.

        Only files that route to a target are read. Listed files that are missing are recorded
        (:meth:`missing_files`) and the others load. Returns the load report.
        """
        listed = manifest.read_manifest(self.spark, self.layout.manifests, self.run.run_id, EXPANDED)
        feed = self.feeds.select("feed_id", "database", "table_prefix", "delimiter", "source_system")
        staged = (listed.select("feed_id", F.col("entry_key").alias("path")).join(feed, "feed_id")
                  .join(self.staged().select(F.col("staged_path").alias("path"), "archive_path", "entry_no"), "path")
                  .withColumn("member_name", base_name(F.col("path"))))
        self._written(files.file_sizes(routing.route_members(staged, self.spec_table), self.layout.staging), self.layout.staged_files)
        self._parse(files.read_lines(self._read(self.layout.staged_files), self.layout.staging))
        return self.load()

    def missing_files(self) -> DataFrame:
        """Routable staged files that the manifest lists but storage no longer has."""
        return self._read(self.layout.staged_files).where("file_bytes is null").select("feed_id", F.col("path").alias("staged_path"))

    def register(self) -> dict[str, list[str]]:
        """Register every target written so far, with its partitions; versioned tables are read through ``versions``."""
        if not self.database or self.versions:
            return {}
        catalog.ensure_database(self.spark, self.database, self.layout.catalog_location)
        # Partitions this run wrote, per target (bounded by the partitions of one run).
        written: dict[str, list[str]] = {}
        for r in self.load_report().select("target_table", "partition_value").distinct().collect():
            written.setdefault(r[0], []).append(r[1])
        from pyspark.sql.types import StructType

        def register_one(spec: TableSpec) -> tuple[str, list[str]]:
            # Data columns as stored; partition columns typed by the spec, never inferred from
            # folder names (a business_date folder would otherwise read as a date).
            stored = self.spark.read.parquet(self.layout.target(spec.target_table)).schema
            parts = StructType.fromDDL(", ".join(f"`{c}` {spec.type_of(c)}" for c in spec.partition_cols)) \
                if spec.partition_cols else StructType([])
            schema = StructType([f for f in stored if f.name not in spec.partition_cols] + list(parts))
            return spec.target_table, catalog.register_table(
                self.spark, f"{self.database}.{spec.target_table}", self.layout.target(spec.target_table),
                schema, list(spec.partition_cols), written.get(spec.target_table, []))

        chosen_specs = [s for s in self.specs if s.target_table in written]
        with ThreadPoolExecutor(max_workers=max(1, min(len(chosen_specs), WRITE_THREADS))) as pool:
            return dict(pool.map(register_one, chosen_specs))

    def commit(self) -> DataFrame:
        """Append the new marks (skipped for a redirected run)."""
        nxt = disc.next_watermark(self.selection())
        if self.redirected:
            return self.store.read().limit(0)
        return self.store.commit(nxt, self.feeds, self.run)

    def undo(self) -> DataFrame:
        """Take the committed run back: its versioned tables first, then its marks. Returns the appended commits.

        An undo that was stopped half-way can be started again.
        """
        if not self.versions:
            raise ValueError("only runs over versioned tables can be taken back")
        self.versions.undo(self.run.run_id)
        return self.store.return_marks(self.feeds, self.run)

    # ----- the whole run -----
    def execute(self) -> "IngestResult":
        selection = self.discover()
        if selection.isEmpty():
            return IngestResult(self, committed=self.store.read().limit(0), loaded=False)
        self.expand()
        self.stage()
        self.isolate()
        self.parse()
        self.load()
        self.register()
        committed = self.commit()
        return IngestResult(self, committed=committed)


@dataclass
class IngestResult:
    run: IngestRun
    committed: DataFrame
    loaded: bool = True

    def summary(self) -> DataFrame:
        """One row per active feed: what the run selected, loaded, rejected and wrote, and the mark after."""
        r = self.run
        feeds = disc.active_feeds(r.feeds).select("feed_id")
        sel = r.selection().groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_selected"))
        marks = resolve_watermark(r.feeds, r.store.read()).select("feed_id", "mark_ds", "mark_ts")
        parts = [sel]
        if self.loaded:
            ok = (r.listed().where((F.col("entry_no") == 0) & (F.col("status") == "ok"))
                  .groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_archives_ok")))
            loaded = (r.rows().select("feed_id", "archive_path", "entry_no").distinct()
                      .groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_members_loaded")))
            rejected = r.quarantined().groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_members_rejected"))
            written = r.load_report().groupBy("feed_id").agg(F.sum("n_rows").alias("n_rows_written"))
            parts += [ok, loaded, rejected, written]
        out = feeds
        for p in parts:
            out = out.join(p, "feed_id", "left")
        counts = ["n_selected", "n_archives_ok", "n_members_loaded", "n_members_rejected", "n_rows_written"]
        return out.join(marks, "feed_id", "left").select(
            "feed_id", *[F.coalesce(F.col(c) if c in out.columns else F.lit(0), F.lit(0)).cast("bigint").alias(c)
                         for c in counts], "mark_ds", "mark_ts")
