"""Validity periods, reconciliation and the load history, against worked rows and plain Python."""

import os
from collections import defaultdict

from lakeload.jobs import history as jobs
from lakeload.jobs.members import csv_scan, route_files
from lakeload.operators import history


def test_validity_periods_follow_each_sources_own_snapshots(spark):
    rows = [("a", 1, "x", "01"), ("a", 1, "x", "01"), ("a", 1, "x", "03"), ("a", 1, "y", "04"), ("a", 1, "x", "05"),
            ("a", None, None, "03"), ("a", None, None, "04"), ("a", None, None, "05"), ("b", 1, "x", "04")]
    found = history.validity_periods(spark.createDataFrame(rows, "source string, k int, v string, business_date string"), ["k", "v"])
    assert {tuple(r) for r in found.collect()} == {
        ("a", 1, "x", "01", "04", 2), ("a", 1, "y", "04", "05", 1), ("a", 1, "x", "05", None, 1),
        ("a", None, None, "03", None, 3), ("b", 1, "x", "04", None, 1)}


def test_every_snapshot_can_be_rebuilt_from_its_periods(spark, tables_dir):
    costs = spark.read.parquet(os.path.join(tables_dir, "cost_snapshots.parquet"))
    version = ["source", *jobs.SOURCE_COLUMNS]
    wanted = costs.select(*version, "business_date").distinct()
    periods = jobs.cost_validity(spark, tables_dir)
    dates = costs.selectExpr("source as s", "business_date").distinct()
    rebuilt = periods.join(dates, (periods["source"] == dates["s"]) & (dates["business_date"] >= periods["valid_from"])
                           & (periods["valid_to"].isNull() | (dates["business_date"] < periods["valid_to"])))
    rebuilt = rebuilt.select(*version, "business_date")
    assert rebuilt.exceptAll(wanted).count() == wanted.exceptAll(rebuilt).count() == 0


def test_reconcile_counts_each_side(spark):
    schema = "source string, business_date string, k int, v string"
    landed = spark.createDataFrame([("a", "1", 1, "x"), ("a", "1", 2, "x"), ("a", "1", None, "x"), ("a", "2", 1, "x")], schema)
    published = spark.createDataFrame([("a", "1", 1, "x"), ("a", "1", 1, "x"), ("a", "1", 3, None), ("a", "1", 3, None), ("b", "1", 1, "x")], schema)
    assert {tuple(r) for r in history.reconcile(landed, published, "k").collect()} == {
        ("a", "1", 3, 4, 2, 1, 1), ("a", "2", 1, 0, 0, 1, 0), ("b", "1", 0, 1, 0, 0, 1)}


def test_history_keeps_the_last_arrived_member_of_every_date(spark, tables_dir):
    rows = defaultdict(int)
    for r in csv_scan(spark, tables_dir).groupBy("archive_path", "entry_no").count().collect():
        rows[r["archive_path"], r["entry_no"]] = r["count"]
    feeds = {f["feed_id"]: f for f in spark.read.parquet(os.path.join(tables_dir, "feed_specs.parquet")).collect()}
    import re
    last = {}
    for m in route_files(spark, tables_dir).where("target_table = 'vendor_costs_hq'").collect():
        feed, key = feeds[m["feed_id"]], (m["archive_path"], m["entry_no"])
        if rows[key] and (feed["pattern"] is None or re.search(feed["pattern"], m["archive_path"])):
            pair = (feed["source_system"], str(m["business_date"]))
            last[pair] = max(last.get(pair, ("", 0)), key)
    found = jobs.snapshot_history(spark, tables_dir).groupBy("source", "business_date").count().collect()
    assert {(r["source"], r["business_date"]): r["count"] for r in found} == {pair: rows[key] for pair, key in last.items()}
