"""Member jobs over the deployment tables against the brute-force model, regular and odd tables."""

import pytest

from lakeload.jobs import ingest
from lakeload.jobs import members as jm
from tests.model import Model, real_date


@pytest.fixture(scope="module")
def model(tables_dir):
    return Model(tables_dir)


def test_parse_file_name(spark, tables_dir, model):
    got = {(r.archive_path, r.entry_no): (r.date_text, r.table_name, r.target_name, r.business_date, r.valid)
           for r in jm.parse_file_name(spark, tables_dir).collect()}
    want = {}
    for path, content in model.archives:
        from tests.zips import brute_expand
        for entry_no, _, member, _, _ in brute_expand(content)[1]:
            rest = member[8:]
            table = rest.split(".", 1)[0]
            bdate = real_date(member[:8])
            want[(path, entry_no)] = (member[:8], table, table.lower(), bdate, bdate is not None)
    assert got == want


def test_route_files(spark, tables_dir, model):
    got = {(r.archive_path, r.entry_no): (r.feed_id, r.member_name, r.target_table)
           for r in jm.route_files(spark, tables_dir).collect()}
    want = {(m["archive_path"], m["entry_no"]): (m["feed"]["feed_id"], m["member_name"], m["spec"]["target_table"])
            for m in model.routed}
    assert got == want


def test_isolate_bad_files(spark, tables_dir, model):
    got = sorted((r.archive_path, r.entry_no, r.member_name, r.reject_reason)
                 for r in ingest.isolate_bad_files(spark, tables_dir).collect())
    want = []
    for path, _, status, entries in model.feed_archives:
        if status != "ok":
            want.append((path, 0, None, "bad_archive"))
        for entry_no, _, member, _, _ in entries:
            reason = ("bad_date" if real_date(member[:8]) is None
                      else "unknown_table" if model.route(member) is None else None)
            want.append((path, entry_no, member, reason))
    assert got == sorted(want, key=lambda t: (t[0], t[1], t[2] or "", t[3] or ""))


def test_csv_scan(spark, tables_dir, model):
    got = sorted((r.archive_path, r.entry_no, r.row_no, tuple(r.fields))
                 for r in jm.csv_scan(spark, tables_dir).collect())
    want = sorted((m["archive_path"], m["entry_no"], n, tuple(f)) for m in model.routed for n, f in m["rows"])
    assert got == want


def test_latest_snapshot(spark, tables_dir, model):
    got = {(r.target_table, r.partition_value): (r.archive_path, r.entry_no, r.n_rows)
           for r in jm.latest_snapshot(spark, tables_dir).collect()}
    assert got == model.latest()


def test_latest_snapshot_by_business_date(spark, tables_dir, model):
    got = {(r.target_table, r.partition_value): (r.archive_path, r.entry_no, r.n_rows)
           for r in jm.latest_snapshot_by_business_date(spark, tables_dir).collect()}
    assert got == model.latest(by_business_date=True)


def test_audit_columns(spark, tables_dir, model):
    rows = jm.audit_columns(spark, tables_dir).collect()
    assert len(rows) == sum(len(m["rows"]) for m in model.routed)
    by_member = {(m["archive_path"], m["entry_no"]): m for m in model.routed}
    for r in rows:
        m = by_member[(r.archive_path, r.entry_no)]
        name = m["member_name"]
        assert (r.input_file_name, r.job_id, r.datahub_ds, r.datahub_ts, r.business_date, r.source) == (
            name, "run-0001", name[:8], "120000", f"{name[:4]}-{name[4:6]}-{name[6:8]}", m["feed"]["source_system"])


def test_header_drift(spark, tables_dir, model):
    got = {(r.archive_path, r.entry_no): (r.header, r.first_diff) for r in jm.header_drift(spark, tables_dir).collect()}
    from tests.zips import brute_expand
    want = {}
    content = dict(model.archives)
    for m in model.routed:
        data = dict((e[0], e[4]) for e in brute_expand(content[m["archive_path"]])[1])[m["entry_no"]]
        first = data.decode("utf-8", errors="replace").split("\n", 1)[0]
        first = first[:-1] if first.endswith("\r") else first
        first = first[1:] if first.startswith("﻿") else first
        parts, names = first.split(m["feed"]["delimiter"]), list(m["spec"]["column_names"])
        if parts != names:
            diff = next((i + 1 for i, (a, b) in enumerate(zip(parts, names)) if a != b), min(len(parts), len(names)) + 1)
            want[(m["archive_path"], m["entry_no"])] = (first, diff)
    assert got == want


def test_quarantine_summary(spark, tables_dir, model):
    got = {(r.feed_id, r.reject_reason): (r.n_rejected, r.n_archives)
           for r in jm.quarantine_summary(spark, tables_dir).collect()}
    rows = {}
    for path, feed, status, entries in model.feed_archives:
        reasons = ["bad_archive"] if status != "ok" else []
        for _, _, member, _, _ in entries:
            if real_date(member[:8]) is None:
                reasons.append("bad_date")
            elif model.route(member) is None:
                reasons.append("unknown_table")
        for reason in reasons:
            rows.setdefault((feed["feed_id"], reason), []).append(path)
    assert got == {k: (len(v), len(set(v))) for k, v in rows.items()}
