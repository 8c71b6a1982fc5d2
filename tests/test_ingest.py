"""Laws of the scheduled ingest and of the file stream, on the sf0.01 tables."""

import dataclasses
import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from lakeload.jobs.ingest import new_ingest_run
from lakeload.params import DEFAULT_RUN


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _snapshot(spark, run):
    """Every target's rows (as sorted tuples), the staged files and the stored marks."""
    tables = {}
    for spec in run.specs:
        path = run.layout.target(spec.target_table)
        if os.path.exists(path):
            df = spark.read.parquet(path)
            tables[spec.target_table] = sorted(tuple(str(v) for v in r) for r in df.select(*sorted(df.columns)).collect())
    staged = sorted(os.path.relpath(os.path.join(d, f), run.layout.staging)
                    for d, _, fs in os.walk(run.layout.staging) for f in fs if not f.startswith("."))
    marks = sorted(tuple(r) for r in run.store.read().select("feed_id", "datahub_ds", "datahub_ts", "commit_seq").collect())
    return tables, staged, marks


def _report(run):
    return sorted(tuple(r) for r in run.load_report().select("target_table", "partition_value", "input_file_name",
                                                               "n_rows").collect())


@pytest.fixture(scope="module")
def uninterrupted(spark, sf):
    run = new_ingest_run(spark, sf, "law-once")
    result = run.execute()
    return run, result


def test_commit_moves_marks_forward_to_the_last_selected_folder(spark, uninterrupted):
    run, result = uninterrupted
    sel = run.selection().groupBy("feed_id").agg(F.max_by(F.struct("arrival_ds", "arrival_ts"), "object_key").alias("m"))
    want = sorted((r.feed_id, r.m.arrival_ds, r.m.arrival_ts) for r in sel.collect())
    got = sorted((r.feed_id, r.datahub_ds, r.datahub_ts) for r in result.committed.collect())
    assert got == want and got
    seqs = [r.commit_seq for r in result.committed.collect()]
    earlier = run.store.read().where(F.col("run_id") != "run-0001").agg(F.max("commit_seq")).first()[0]
    assert earlier is None or min(seqs) > earlier


def test_rerun_with_nothing_new_changes_nothing(spark, sf, uninterrupted):
    run, _ = uninterrupted
    before = _snapshot(spark, run)
    again = new_ingest_run(spark, sf, layout=run.layout, seed_state=False,
                           run=dataclasses.replace(DEFAULT_RUN, run_id="run-0002"))
    result = again.execute()
    assert again.selection().count() == 0
    assert result.committed.count() == 0
    assert _snapshot(spark, run) == before


def test_restart_after_stop_equals_one_run(spark, sf, uninterrupted):
    once, _ = uninterrupted
    first = new_ingest_run(spark, sf, "law-restart")
    marks_before = sorted(tuple(r) for r in first.store.read().collect())
    first.discover()
    first.expand()
    first.stage()
    first.isolate()
    first.parse()
    targets = sorted(s.target_table for s in first.specs)
    first.load(targets=targets[: len(targets) // 2])
    assert sorted(tuple(r) for r in first.store.read().collect()) == marks_before
    again = new_ingest_run(spark, sf, layout=first.layout, seed_state=False)
    again.execute()
    assert _report(again) == _report(once)
    restarted, unbroken = _snapshot(spark, again), _snapshot(spark, once)
    assert restarted[1] == unbroken[1]
    assert [m[:3] for m in restarted[2]] == [m[:3] for m in unbroken[2]]
    # Audit values come from the run parameters, so restarted rows equal the unbroken run's rows whole.
    assert restarted[0] == unbroken[0]


def _loadable_archives(sf) -> set[str]:
    """Objects of active feeds after their mark at start, non-empty and matching the pattern."""
    import pyarrow.parquet as pq
    feeds = {f["feed_id"]: f for f in pq.read_table(f"{sf}/feed_specs.parquet").to_pylist() if f["active"]}
    latest = {}
    for c in pq.read_table(f"{sf}/watermark_commits.parquet").to_pylist():
        if c["feed_id"] not in latest or c["commit_seq"] > latest[c["feed_id"]]["commit_seq"]:
            latest[c["feed_id"]] = c
    out = set()
    for o in pq.read_table(f"{sf}/landing_objects.parquet").to_pylist():
        segs = o["object_key"].split("/")
        for fid, f in feeds.items():
            if len(segs) < 4 or segs[0] != f["database"] or segs[1] != f["table_prefix"]:
                continue
            if not (segs[2].startswith("datahub_ds=") and segs[3].startswith("datahub_ts=")):
                continue
            ds, ts = segs[2][11:], segs[3][11:]
            mark = latest.get(fid)
            mds, mts = (mark["datahub_ds"], mark["datahub_ts"]) if mark else (f["start_ds"], f["start_ts"])
            after = ds > mds or (ds == mds and (mts == "" or ts > mts))
            valid = o["size_bytes"] > 0 and (f["pattern"] is None or re.search(f["pattern"], o["object_key"]))
            if after and valid:
                out.add(o["object_key"])
    return out


def test_targets_carry_audit_values_of_their_winning_member(spark, uninterrupted):
    run, _ = uninterrupted
    winners = {(r.target_table, r.input_file_name) for r in run.load_report().collect()}
    for spec in run.specs:
        path = run.layout.target(spec.target_table)
        if not os.path.exists(path):
            continue
        rows = spark.read.parquet(path).select("input_file_name", "job_id", "creation_datetime", "datahub_ds",
                                               "datahub_ts", "business_date", "source").distinct().collect()
        for r in rows:
            name = r.input_file_name
            assert (spec.target_table, name) in winners
            assert (r.job_id, r.datahub_ts, r.datahub_ds) == ("run-0001", "120000", name[:8])
            # Read back without a schema, Spark infers a date type for the business_date folder.
            assert str(r.business_date) == f"{name[:4]}-{name[4:6]}-{name[6:8]}"
            assert r.creation_datetime.timestamp() == dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc).timestamp()
            assert r.source


def test_registered_targets_read_like_their_files(spark, uninterrupted):
    run, _ = uninterrupted
    for spec in run.specs:
        path = run.layout.target(spec.target_table)
        if not os.path.exists(path):
            continue
        table = spark.table(f"{run.database}.{spec.target_table}")
        assert table.count() == spark.read.parquet(path).count()
        for c in spec.partition_cols:
            assert dict(table.dtypes)[c] == "string"
