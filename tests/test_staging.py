"""Staged members, the load that reads them, and runs over a landing folder, on archives made up for the test."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor


from lakeload.jobs import ingest
from lakeload.operators.watermarks import COMMIT_COLUMNS, WatermarkStore
from lakeload.params import UTC, RunParams
from lakeload.plans.ingest import IngestRun
from lakeload.session import local_path, new_run_folder
from lakeload.sources import archives as arc
from tests.model import Model
from tests.test_bad_input import FEED, FEEDS, SPEC, SPECS, _run
from tests.zips import corrupt_crc, make_zip

COMMITS = ("commit_seq long, hwm_id string, feed_id long, datahub_ds string, datahub_ts string, run_id string, "
           "committed_at timestamp, hwm_type string")
OLD = b"k,name\n1,old\n2,old\n"
NEW = b'k,name\n7,"a, ""b"""\n'


def _key(day: str, archive: str) -> str:
    return f"db/items/datahub_ds={day}/datahub_ts=010000/{archive}"


def _landed(spark, folder, objects: dict[str, bytes]) -> IngestRun:
    """A run that reads ``objects`` from a landing folder."""
    for key, content in objects.items():
        path = folder / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    run = _run(spark, {key: b"" for key in objects})
    run.archives, run.archive_root = None, str(folder)
    return run


def _files(root: str) -> dict[str, bytes]:
    found, root = {}, local_path(root)
    for folder, _, names in os.walk(root):
        found |= {os.path.relpath(os.path.join(folder, n), root): open(os.path.join(folder, n), "rb").read()
                  for n in names if not n.endswith(".crc")}
    return found


def test_staged_bytes_are_those_of_the_last_archive(spark, tmp_path):
    run = _landed(spark, tmp_path, {
        _key("20240106", "20240105X_FULL.zip"): make_zip([("20240105items_HQ.csv", OLD), ("a/note.txt", b"")]),
        _key("20240107", "20240105X_FULL.zip"): make_zip([("x/20240105items_HQ.csv", OLD), ("y/20240105items_HQ.csv", NEW)])})
    run.discover()
    run.expand()
    staged = {r["staged_path"]: (r["archive_path"][20:28], r["entry_no"], r["n_candidates"]) for r in run.stage().collect()}
    folder = "db/items/business_date=20240105"
    assert staged == {f"{folder}/20240105items_HQ.csv": ("20240107", 2, 3), f"{folder}/note.txt": ("20240106", 2, 1)}
    assert _files(run.layout.staging) == {f"{folder}/20240105items_HQ.csv": NEW, f"{folder}/note.txt": b""}


def test_an_archive_found_damaged_while_it_is_read_stages_and_loads_nothing(spark, tmp_path, monkeypatch):
    bad = corrupt_crc(make_zip([("20240105items_HQ.csv", NEW), ("only.txt", b"1"), ("last.txt", b"flip-me")], 0))
    run = _landed(spark, tmp_path, {_key("20240106", "20240105X_FULL.zip"): make_zip([("20240105items_HQ.csv", OLD)]),
                                    _key("20240107", "20240105X_FULL.zip"): bad})
    row = run.execute().summary().first()
    assert (row["n_archives_ok"], row["n_members_loaded"], row["n_members_rejected"]) == (1, 1, 1)
    assert _files(run.layout.staging) == {"db/items/business_date=20240105/20240105items_HQ.csv": OLD}
    assert {r["name"] for r in spark.read.parquet(run.layout.target("items_hq")).collect()} == {"old"}


def test_one_archive_is_read_by_many_tasks_and_no_exchange_carries_content(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(arc, "UNIT_BYTES", 1)
    members = [(f"{20240101 + k}items_HQ.csv", b"k,name\n%d,x\n" % k) for k in range(20)]
    run = _landed(spark, tmp_path, {_key("20240107", "20240105X_FULL.zip"): make_zip(members)})
    run.discover()
    run.expand()
    units = run._read(run.layout.entries).where("entry_no > 0").select("unit").distinct().count()
    assert units == 20
    chunks = run._read_entries(arc.member_list(run._read(run.layout.entries)).selectExpr("*", "cast(null as string) as staged_path"))
    plan = chunks._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and not any("content" in line for line in plan.splitlines() if "Exchange" in line)
    assert chunks.selectExpr("spark_partition_id() as task").distinct().count() > 2
    assert chunks.count() == 20


def test_the_load_from_staged_files_holds_each_partitions_last_staged_member(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    run = ingest.new_ingest_run(spark, folder, "staged")
    run.discover()
    chosen = {r["object_key"] for r in run.selection().collect()}
    model, staged = Model(folder), {}
    for path, feed, _, entries in model.feed_archives:
        for entry_no, _, member, _, _ in entries if path in chosen else []:
            key = f"{feed['database']}/{feed['table_prefix']}/business_date={path.rsplit('/', 1)[-1][:8]}/{member}"
            staged[key] = max(staged.get(key, ("", 0)), (path, entry_no))
    names = {place: key for key, place in staged.items()}
    model.routed[:] = [m for m in model.routed if (m["archive_path"], m["entry_no"]) in names]
    wanted = {(*k, names[path, entry], n) for k, (path, entry, n) in model.latest().items()}
    assert {tuple(r) for r in ingest.load_staged_files(spark, folder).collect()} == wanted and wanted


def test_runs_on_a_schedule_take_what_landed_and_list_only_days_in_their_window(spark, tmp_path, monkeypatch):
    tables, landing, root = tmp_path / "tables", tmp_path / "landing", new_run_folder(spark, "scheduled")
    spark.createDataFrame([(*FEED[:7], 3, *FEED[8:])], FEEDS).write.parquet(f"{tables}/feed_specs.parquet")
    spark.createDataFrame([SPEC], SPECS).write.parquet(f"{tables}/table_specs.parquet")
    spark.createDataFrame([], COMMITS).select(*COMMIT_COLUMNS).write.parquet(f"{tables}/watermark_commits.parquet")
    listed = []
    monkeypatch.setattr(ingest, "landing_listing", lambda spark, root, folders: listed.append(folders) or arc.landing_listing(spark, root, folders))
    for day, n_rows in ((2, 1), (3, 2), (4, 2)):
        if day < 4:
            path = landing / _key(f"2024010{day}", f"2024010{day}X_FULL.zip")
            path.parent.mkdir(parents=True)
            path.write_bytes(make_zip([(f"2024010{day}items_HQ.csv", b"k,name\n1,a\n")]))
            os.utime(path, (dt.datetime(2024, 1, day, 8, tzinfo=UTC).timestamp(),) * 2)
        run = ingest.scheduled_run(spark, str(tables), root, dt.datetime(2024, 1, day, 11, 30, tzinfo=UTC), str(landing))
        assert run.execute().summary().first()["n_selected"] == (1 if day < 4 else 0)
        assert spark.read.parquet(run.layout.target("items_hq")).count() == n_rows
    assert [sorted(f[-1] for f in folders) for folders in listed] == [["1", "2"], ["2", "3"], ["3", "4"]]


def test_commits_made_at_the_same_time_are_all_kept(spark, tmp_path):
    store = WatermarkStore(spark, str(tmp_path / "state")).seed(
        spark.createDataFrame([(7, "x", 9, "20240101", "", "old", dt.datetime(2024, 1, 1), "datahub")], COMMITS))
    feeds = spark.createDataFrame([(k, *FEED[1:]) for k in range(8)], FEEDS)

    def commit(k: int) -> list:
        marks = spark.createDataFrame([(2 * k, "20240105", "010000"), (2 * k + 1, "20240106", "")], "feed_id long, new_ds string, new_ts string")
        return store.commit(marks, feeds, RunParams(f"run-{k}")).collect()

    with ThreadPoolExecutor(4) as pool:
        returned = list(pool.map(commit, range(4)))
    assert [sorted(r["feed_id"] for r in rows) for rows in returned] == [[2 * k, 2 * k + 1] for k in range(4)]
    numbers = [r["commit_seq"] for r in store.read().collect()]
    assert len(numbers) == 9 == len(set(numbers)) and min(numbers) == 7
