"""High-water marks: a file-arrival cursor per feed, stored as an append-only commit table.

A mark is the landing folder pair ``(datahub_ds, datahub_ts)`` of the last loaded archive. Commits
are never rewritten; the current mark of a feed is its commit with the largest ``commit_seq``, or
the feed's configured start when it has none.

Runs may commit at the same time. Each commit number is claimed first, by creating a file that must not
exist yet, so no two commits share one. A claimed number that is never used leaves a gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.params import RunParams
from lakeload.sinks.claims import claim_numbers

COMMIT_COLUMNS = ["commit_seq", "hwm_id", "feed_id", "datahub_ds", "datahub_ts", "run_id",
                  "committed_at", "hwm_type"]


def resolve_watermark(feeds: DataFrame, commits: DataFrame) -> DataFrame:
    """One row per feed: ``feed_id, hwm_id, mark_ds, mark_ts, from_commit, commit_seq``.

    The latest commit wins even when it lies before an earlier one; repeated identical commits
    (retried writes) count once because they share their ``commit_seq``.
    """
    latest = (commits.groupBy("feed_id")
              .agg(F.max_by(F.struct("commit_seq", "datahub_ds", "datahub_ts"), "commit_seq").alias("c")))
    return (feeds.join(latest, "feed_id", "left")
            .select("feed_id", "hwm_id",
                    F.coalesce(F.col("c.datahub_ds"), F.col("start_ds")).alias("mark_ds"),
                    F.when(F.col("c").isNotNull(), F.col("c.datahub_ts")).otherwise(F.col("start_ts"))
                    .alias("mark_ts"),
                    F.col("c").isNotNull().alias("from_commit"),
                    F.col("c.commit_seq").alias("commit_seq")))


def watermark_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose ``(datahub_ds, datahub_ts)`` is smaller than the feed's preceding commit."""
    w = Window.partitionBy("feed_id").orderBy("commit_seq")
    prev = (commits.dropDuplicates(["commit_seq"])
            .select("feed_id", "commit_seq", "datahub_ds", "datahub_ts",
                    F.lag("commit_seq").over(w).alias("prev_commit_seq"),
                    F.lag("datahub_ds").over(w).alias("prev_ds"),
                    F.lag("datahub_ts").over(w).alias("prev_ts")))
    moved_back = ((F.col("datahub_ds") < F.col("prev_ds"))
                  | ((F.col("datahub_ds") == F.col("prev_ds")) & (F.col("datahub_ts") < F.col("prev_ts"))))
    return prev.where(F.col("prev_commit_seq").isNotNull() & moved_back)


class WatermarkStore:
    """The commit table at ``path`` (Parquet), appended to and never rewritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_SUCCESS")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def seed(self, commits: DataFrame) -> "WatermarkStore":
        """Start the store from existing commits (an import from another store)."""
        commits.select(*COMMIT_COLUMNS).write.mode("errorifexists").parquet(self.path)
        return self

    def read(self) -> DataFrame:
        return self.spark.read.option("recursiveFileLookup", "true").parquet(self.path)

    def has_run(self, run_id: str) -> bool:
        """Whether a run has committed its marks."""
        return not self.read().where(F.col("run_id") == run_id).isEmpty()

    def commit(self, next_marks: DataFrame, feeds: DataFrame, run: RunParams) -> DataFrame:
        """Append one commit per row of ``next_marks`` (``feed_id, new_ds, new_ts``) that moves its
        feed's mark forward, so a repeated commit appends nothing.

        Call only after every target write of the run succeeded. Returns the appended rows, read
        back from the store.
        """
        mark = F.struct("mark_ds", F.coalesce("mark_ts", F.lit("")))
        current = resolve_watermark(feeds, self.read()).select("feed_id", "hwm_id", mark.alias("mark"))
        new = (next_marks.join(current, "feed_id")
               .where(F.coalesce(F.struct("new_ds", F.coalesce("new_ts", F.lit(""))) > F.col("mark"), F.lit(True))))
        return self._append(new, run)

    def return_marks(self, feeds: DataFrame, run: RunParams) -> DataFrame:
        """Append commits that return the marks ``run`` moved to where they were before it.

        A mark that another run has moved since stays. Returns the appended rows; a second call appends none.
        """
        commits = self.read()
        last = commits.groupBy("feed_id").agg(F.max_by("run_id", "commit_seq").alias("last_run"))
        moved = feeds.join(last.where(F.col("last_run") == run.run_id), "feed_id", "left_semi")
        now = resolve_watermark(moved, commits).select("feed_id", F.struct("mark_ds", "mark_ts").alias("now"))
        before = resolve_watermark(moved, commits.where(F.col("run_id").isNull() | (F.col("run_id") != run.run_id)))
        changed = before.join(now, "feed_id").where(~F.struct("mark_ds", "mark_ts").eqNullSafe(F.col("now")))
        return self._append(changed.select("feed_id", "hwm_id", F.col("mark_ds").alias("new_ds"), F.col("mark_ts").alias("new_ts")), run)

    def _append(self, marks: DataFrame, run: RunParams) -> DataFrame:
        """Append a commit per row of ``feed_id, hwm_id, new_ds, new_ts``; returns them, read back."""
        new = marks.select(F.lit(0).cast("bigint").alias("commit_seq"), "hwm_id", "feed_id",
                           F.col("new_ds").alias("datahub_ds"), F.col("new_ts").alias("datahub_ts"),
                           F.lit(run.run_id).alias("run_id"), F.lit(run.now).alias("committed_at"),
                           F.lit(run.hwm_type).alias("hwm_type"))
        # One commit per feed at most: bounded by the feed configuration.
        rows = sorted(new.collect(), key=lambda r: r["feed_id"])
        last = self.read().agg(F.max("commit_seq")).first()[0] or 0
        numbers = claim_numbers(self.spark, f"{self.path.rstrip('/')}/_claims", last, len(rows))
        if rows:
            numbered = [(number, *row[1:]) for number, row in zip(numbers, rows)]
            # A folder of its own, as writers that share one remove each other's unfinished files.
            (self.spark.createDataFrame(numbered, new.schema).coalesce(1)
             .write.parquet(f"{self.path.rstrip('/')}/commit-{numbers[0]:012d}"))
        return self.read().where(F.col("commit_seq").isin(numbers))
