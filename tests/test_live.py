"""Previewed, undone and simultaneous runs over two databases made up for the test, with results worked out by hand."""

import datetime as dt

import pytest

from lakeload.jobs import history, live
from lakeload.jobs.ingest import new_ingest_run
from lakeload.operators.watermarks import COMMIT_COLUMNS, resolve_watermark
from lakeload.session import new_run_folder
from lakeload.sinks.parquet import write_partitioned
from tests.test_bad_input import FEEDS, SPECS
from tests.test_staging import COMMITS
from tests.zips import make_zip

# Both databases export rows of the source "hq". The first delivery of database "a" was loaded earlier.
ARCHIVES = {
    "a/x/datahub_ds=20240101/datahub_ts=010000/20240101A_FULL.zip": [("20240101items_HQ.csv", b"k\n1\n2\n\n2\n")],
    "a/x/datahub_ds=20240103/datahub_ts=010000/20240103A_FULL.zip": [("20240103items_HQ.csv", b"k\n2\n3\n4\n")],
    "b/x/datahub_ds=20240102/datahub_ts=010000/20240102B_FULL.zip": [("20240102items_HQ.csv", b"k\n2\n9\n"), ("20240102sizes_HQ.csv", b"k\n5\n")],
}


@pytest.fixture(scope="module")
def deployment(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("deployment"))
    zips = {path: make_zip(members) for path, members in ARCHIVES.items()}
    tables = {
        "feed_specs": ([(n, f"t#{db}", db, "x", "FULL", ",", True, 30, None, "20240101", "", "hq", "de") for n, db in ((1, "a"), (2, "b"))], FEEDS),
        "table_specs": ([(f"{t}_HQ", f"{t}_hq", ["k"], ["int"], ["source"], 1) for t in ("items", "sizes")], SPECS),
        "landing_objects": ([(k, len(v), dt.datetime(2024, 1, 4)) for k, v in zips.items()], "object_key string, size_bytes long, last_modified timestamp"),
        "archive_files": ([(k, len(v), bytearray(v)) for k, v in zips.items()], "path string, length long, content binary"),
        "watermark_commits": ([(7, "t#a", 1, "20240101", "010000", "earlier", dt.datetime(2024, 1, 1), "datahub")], COMMITS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    assert spark.read.parquet(f"{folder}/watermark_commits.parquet").columns == COMMIT_COLUMNS
    return folder


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_preview_counts_rows_and_keys_that_vanish_or_appear(spark, deployment):
    assert _rows(live.preview_run(spark, deployment)) == [("items_hq", "source=hq", 4, 2, 1, 1), ("sizes_hq", "source=hq", 0, 1, 0, 1)]


def test_an_undone_run_restores_replaced_partitions_and_removes_created_ones(spark, deployment):
    first, second = "20240101items_HQ.csv", "20240102items_HQ.csv"
    assert _rows(live.undo_run(spark, deployment)) == [("items_hq", "source=hq", first, second, first, 4),
                                                       ("sizes_hq", "source=hq", None, "20240102sizes_HQ.csv", None, 0)]


def test_after_an_undo_rows_and_marks_are_the_earlier_ones_and_the_run_can_be_repeated(spark, deployment):
    run = new_ingest_run(spark, deployment)
    run.versions = live.live_tables(spark, deployment)

    def state() -> list:
        marks = resolve_watermark(run.feeds, run.store.read()).select("feed_id", "mark_ds", "mark_ts")
        return [*[_rows(run.versions.rows(s)) for s in run.specs], _rows(marks)]

    before, stored = state(), _rows(run.store.read())
    run.execute()
    loaded = state()
    assert loaded != before
    assert run.undo().count() == 2
    assert state() == before
    assert set(stored) < set(_rows(run.store.read()))
    assert run.undo().count() == 0
    run.execute()
    assert state() == loaded


def test_runs_at_the_same_time_leave_the_last_arrived_rows(spark, deployment):
    found = _rows(live.parallel_runs(spark, deployment))
    assert [r[:7] for r in found] == [("a", 1, "run-a", 1, 0, "20240103", "010000"), ("b", 2, "run-b", 1, 3, "20240102", "010000")]
    assert {r[7] for r in found} == {8, 9}


def test_a_repair_replaces_only_lost_and_partly_loaded_partitions(spark):
    schema = "VendCost_Key int, v string, source string, business_date string"
    landed = spark.createDataFrame([(1, "new", "a", "1"), (2, "new", "a", "1"), (1, "new", "a", "2"), (None, "new", "b", "1"),
                                    (None, "new", "b", "1"), (3, "new", "b", "2")], schema)
    published = spark.createDataFrame([(1, "old", "a", "1"), (8, "old", "a", "1"), (1, "old", "a", "2"), (1, "old", "a", "2"),
                                       (None, "old", "b", "1"), (5, "old", "c", "1")], schema)
    path = new_run_folder(spark, "repair")
    write_partitioned(published, path, history.PARTITIONS)
    wanted = sorted([*[tuple(r) for r in landed.where("business_date = '1' or source = 'b'").collect()],
                     (1, "old", "a", "2"), (1, "old", "a", "2"), (5, "old", "c", "1")], key=str)
    for _ in range(2):
        history.repair_partitions(landed, spark.read.schema(schema).parquet(path), path)
        assert _rows(spark.read.schema(schema).parquet(path)) == wanted


def test_a_second_repair_finds_nothing_to_do(spark, tables_dir):
    landed = history.snapshot_history(spark, tables_dir, "bulk_archives")
    repaired = history.late_partition_repair(spark, tables_dir)
    assert history.history.unloaded_partitions(history.history.reconcile(landed, repaired, "VendCost_Key")).isEmpty()
