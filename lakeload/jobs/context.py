"""Shared loading for jobs: config tables, marks and the archives under active feeds."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import tables as tb
from lakeload.operators.watermarks import resolve_watermark
from lakeload.params import DEFAULT_RUN, RunParams
from lakeload.specs import TableSpec, load_table_specs


@dataclass
class JobContext:
    spark: SparkSession
    base_dir: str
    run: RunParams = DEFAULT_RUN
    archive_table: str = tb.ARCHIVE_FILES
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return tb.read_table(self.spark, self.base_dir, name)

    @property
    def feeds(self) -> DataFrame:
        return self.table(tb.FEED_SPECS)

    @property
    def listing(self) -> DataFrame:
        return self.table(tb.LANDING_OBJECTS)

    def listed_days(self, folders: list[str]) -> DataFrame:
        """Objects in the given day folders (``<database>/<table>/datahub_ds=<day>``)."""
        return self.listing.where(F.substring_index("object_key", "/", 3).isin(folders))

    @property
    def commits(self) -> DataFrame:
        return self.table(tb.WATERMARK_COMMITS)

    @property
    def archives(self) -> DataFrame:
        return self.table(self.archive_table)

    @property
    def spec_table(self) -> DataFrame:
        return self.table(tb.TABLE_SPECS)

    def marks(self, commits: DataFrame | None = None) -> DataFrame:
        return resolve_watermark(self.feeds, self.commits if commits is None else commits)

    @property
    def specs(self) -> list[TableSpec]:
        if "specs" not in self._cache:
            self._cache["specs"] = load_table_specs(self.spec_table)
        return self._cache["specs"]

    @property
    def delimiters(self) -> list[str]:
        """Delimiters the feeds use (configuration)."""
        if "delimiters" not in self._cache:
            rows = self.feeds.select("delimiter").distinct().collect()
            self._cache["delimiters"] = sorted(r[0] for r in rows if r[0] is not None)
        return self._cache["delimiters"]
