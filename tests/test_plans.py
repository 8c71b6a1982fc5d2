"""Plan checks: listings never read bytes, bounds prune partitions, discovery has no global window."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.functions.bounds import bound_predicate, compile_bounds
from lakeload.jobs.context import JobContext
from lakeload.operators import discovery as disc
from lakeload.operators.discovery import day_folders
from lakeload.sinks.parquet import write_partitioned
from lakeload.sources.archives import landing_listing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_folders_inside_the_windows_are_listed(spark, tmp_path):
    feeds = spark.createDataFrame([(1, "db", "items", True, 2), (2, "db", "old", False, 9)],
                                  "feed_id long, database string, table_prefix string, active boolean, max_days int")
    marks = spark.createDataFrame([(1, "20240103", ""), (2, "20240103", "")], "feed_id long, mark_ds string, mark_ts string")
    for table in ("items", "old"):
        for day in range(1, 9):
            folder = tmp_path / "db" / table / f"datahub_ds=2024010{day}" / "datahub_ts=010000"
            folder.mkdir(parents=True)
            (folder / "a.zip").write_bytes(b"x")
    windows = day_folders(feeds, marks, dt.date(2024, 6, 30))
    listed = landing_listing(spark, str(tmp_path), windows)
    found = {r["object_key"] for r in listed.collect()}
    assert found == {f"{w}/datahub_ts=010000/a.zip" for w in windows} and 2 <= len(found) <= 3
    assert all("/old/" not in key and "2024010" in key for key in found)
    assert len(listed.inputFiles()) == len(found)
    assert landing_listing(spark, str(tmp_path), ["db/items/datahub_ds=20250101"]).count() == 0


def test_landing_listing_reads_no_content(spark, tmp_path):
    folder = tmp_path / "db" / "feed" / "datahub_ds=20240105" / "datahub_ts=010203"
    folder.mkdir(parents=True)
    (folder / "20240105X_FULL.zip").write_bytes(b"made-up bytes for the test")
    listing = landing_listing(spark, str(tmp_path))
    assert [r.object_key for r in listing.collect()] == ["db/feed/datahub_ds=20240105/datahub_ts=010203/20240105X_FULL.zip"]
    scan = [line for line in _plan(listing).splitlines() if "binaryFile" in line or "ReadSchema" in line]
    assert scan and not any("content" in line for line in scan)


def test_bounds_on_a_partition_column_prune_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = [(i, f"202401{d:02d}") for i, d in enumerate(range(1, 11))]
    write_partitioned(spark.createDataFrame(rows, "k bigint, day string"), path, ["day"], "overwrite", 1)
    schema = StructType.fromDDL("k bigint, day string")
    table = spark.read.schema(schema).parquet(path)
    bounds = spark.createDataFrame([(1, 1, "day", "20240105", ">", "date", "%Y%m%d", 2)],
                                   "bound_id bigint, request_id bigint, column_name string, bound_value string, "
                                   "operator string, bound_type string, bound_format string, increment int")
    pred = bound_predicate(table.schema, compile_bounds(bounds).collect())
    selected = table.where(pred)
    assert sorted(r.day for r in selected.collect()) == ["20240106", "20240107"]
    scan = next(line for line in _plan(selected).splitlines() if "PartitionFilters" in line)
    assert "day" in scan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_discovery_needs_no_single_partition_exchange(spark, data_root):
    ctx = JobContext(spark, f"{data_root}/sf0.01")
    selection = disc.select_new_files(ctx.feeds, ctx.listing, ctx.marks(), ctx.run.today)
    plan = _plan(selection.where(F.col("rank").isNotNull()))
    assert "Window" in plan
    assert "SinglePartition" not in plan
