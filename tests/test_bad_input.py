"""Runs over small landing zones made up for the tests: bad bytes, bad archives, and nothing new."""

import dataclasses
import datetime as dt

import pytest

from lakeload.operators.watermarks import COMMIT_COLUMNS, WatermarkStore
from lakeload.params import DEFAULT_RUN
from lakeload.plans.catch_up import capped_catch_up
from lakeload.plans.ingest import IngestRun, Layout
from lakeload.session import new_run_folder
from lakeload.sources import archives as arc
from lakeload.specs import load_table_specs
from tests.zips import make_zip

FEEDS = ("feed_id long, hwm_id string, database string, table_prefix string, pattern string, delimiter string, active boolean, "
         "max_days int, max_objects int, start_ds string, start_ts string, source_system string, country_code string")
FEED = (1, "t#p#db#items", "db", "items", None, ",", True, 400, None, "20240101", "", "hq", "de")
SPECS = ("member_name string, target_table string, column_names array<string>, column_types array<string>, "
         "partition_cols array<string>, files_per_partition int")
SPEC = ("items_HQ", "items_hq", ["k", "name"], ["int", "string"], ["source", "business_date"], 1)


def _key(day: str, name: str = "") -> str:
    return f"db/items/datahub_ds={day}/datahub_ts=010000/{name or day + 'X_FULL.zip'}"


def _run(spark, objects: dict, run_id="run-a", layout=None, without=()):
    """A run over a landing zone of key to bytes; ``without`` are listed keys whose bytes are gone."""
    feeds, specs = spark.createDataFrame([FEED], FEEDS), spark.createDataFrame([SPEC], SPECS)
    listing = spark.createDataFrame([(k, 9, dt.datetime(2024, 2, 1)) for k in [*objects, *without]],
                                    "object_key string, size_bytes long, last_modified timestamp")
    archives = spark.createDataFrame([(k, bytearray(v)) for k, v in objects.items()], "path string, content binary")
    fresh = layout is None
    layout = layout or Layout(new_run_folder(spark, "bad-input"))
    store = WatermarkStore(spark, layout.state_path)
    if fresh:
        store.seed(spark.createDataFrame([], "commit_seq long, hwm_id string, feed_id long, datahub_ds string, datahub_ts string, "
                                             "run_id string, committed_at timestamp, hwm_type string").select(*COMMIT_COLUMNS))
    return IngestRun(spark, feeds, specs, load_table_specs(specs), [","], listing, archives, store, layout,
                     dataclasses.replace(DEFAULT_RUN, run_id=run_id))


def _member(day: str, *rows: bytes) -> bytes:
    return make_zip([(f"{day}items_HQ.csv", b"\n".join([b"k,name", *rows, b""]))])


def test_bytes_that_are_not_utf8_load_as_replacement_characters(spark):
    run = _run(spark, {_key("20240102"): _member("20240102", b"1,caf\xe9", b'2,"a ""b"", c"', b"3", b",")})
    run.execute()
    rows = spark.read.parquet(run.layout.target("items_hq")).select("k", "name").collect()
    assert {tuple(r) for r in rows} == {(1, "caf�"), (2, 'a "b", c'), (3, None), (None, None)}


def test_rejected_archives_are_counted_when_nothing_loads(spark):
    run = _run(spark, {_key("20240102"): b"not a zip"}, without=[_key("20240103")])
    (row,) = run.execute().summary().collect()
    assert (row["n_selected"], row["n_archives_ok"], row["n_members_rejected"]) == (2, 0, 2)
    assert {r["reject_reason"] for r in run.quarantined().collect()} == {"bad_archive", "missing_archive"}


@pytest.mark.parametrize("run_id", ["run-a", "run-b"])
def test_a_second_run_loads_only_what_is_new(spark, run_id):
    objects = {_key("20240102"): _member("20240102", b"1,a")}
    first = _run(spark, objects)
    first.execute()
    marks = first.store.read().count()
    again = _run(spark, objects, run_id, first.layout).execute()
    assert again.committed.count() == 0 and first.store.read().count() == marks == 1
    assert again.summary().first()["n_selected"] == 0
    objects[_key("20240105")] = _member("20240105", b"2,b")
    last = _run(spark, objects, run_id, first.layout).execute()
    assert (last.summary().first()["n_selected"], last.committed.first()["datahub_ds"]) == (1, "20240105")
    assert spark.read.parquet(first.layout.target("items_hq")).count() == 2


def test_catching_up_with_nothing_new_selects_nothing(spark):
    run = _run(spark, {_key("20240102"): b""})
    marks = spark.createDataFrame([(1, "20240301", "")], "feed_id long, mark_ds string, mark_ts string")
    found = capped_catch_up(spark, run.feeds, run.listing, marks, run.run.today, new_run_folder(spark, "catch-up"))
    assert found.collect() == []


def test_a_storage_error_is_not_a_corrupt_archive():
    class Broken:
        def size(self):
            return 100

        def tell(self):
            return 0

        def seek(self, offset):
            return offset

        def read(self, n=-1):
            raise OSError("connection reset")

    with pytest.raises(arc.StorageError):
        arc._open(arc._SeekableFile(Broken()))
    assert arc._open(b"not a zip") == (None, [])
