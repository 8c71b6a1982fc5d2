"""Jobs over a small deployment made up for the test, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from lakeload.jobs import ingest, members
from lakeload.operators.watermarks import COMMIT_COLUMNS
from lakeload.params import UTC
from tests.test_bad_input import FEEDS, SPECS
from tests.test_staging import COMMITS
from tests.zips import make_zip

FIRST = "db/costs/datahub_ds=20240222/datahub_ts=080000/20240221C_FULL.zip"
LATER = "db/costs/datahub_ds=20240224/datahub_ts=090000/20240223C_FULL.zip"
COPY = "db/costs/datahub_ds=20240224/datahub_ts=090000/20240223C_COPY.zip"
COSTS = b'key,cost,promo\r\n1.000,.5,yes\r\n"7","1,5",N/A\r\n\r\n'


@pytest.fixture(scope="module")
def deployment(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("deployment"))
    archives = {FIRST: make_zip([("20240221Vendor_Costs_HQ.csv", COSTS), ("2024O221Vendor_Costs_HQ.csv", COSTS), ("x/20241341Sizes.csv", b"k\n5\n")]),
                LATER: make_zip([("20240223Vendor_Costs_HQ.csv", b"key,cost,promo\n-1,2,0,extra\n")])}
    archives[COPY] = archives[LATER]
    landed = {FIRST: dt.datetime(2024, 2, 22, 8, tzinfo=UTC), LATER: dt.datetime(2024, 2, 24, 9, tzinfo=UTC)}
    tables = {
        "feed_specs": ([(1, "t#p#db#costs", "db", "costs", "FULL", ",", True, 3, None, "20240222", "", "hq", "de")], FEEDS),
        "table_specs": ([("Vendor_Costs_HQ", "vendor_costs_hq", ["key", "cost", "promo"], ["bigint", "decimal(6,2)", "boolean"],
                          ["source", "business_date"], 1), ("Unused", "unused", ["a"], ["int"], ["source"], 1)], SPECS),
        "landing_objects": ([(k, len(archives[k]), t) for k, t in landed.items()], "object_key string, size_bytes long, last_modified timestamp"),
        "archive_files": ([(k, len(v), bytearray(v)) for k, v in archives.items()], "path string, length long, content binary"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([], COMMITS).select(*COMMIT_COLUMNS).write.parquet(f"{folder}/watermark_commits.parquet")
    return folder


def _rows(df, *columns: str) -> set[tuple]:
    found = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_members_of_one_target_read_as_one_table(spark, deployment):
    found = sorted((tuple(r) for r in members.csv_scan_many(spark, deployment).collect()), key=str)
    first, later = "20240221Vendor_Costs_HQ.csv", "20240223Vendor_Costs_HQ.csv"
    assert found == sorted([("1.000", ".5", "yes", first), ("7", "1,5", "N/A", first), (None, None, None, first),
                            ("-1", "2", "0", later), ("-1", "2", "0", later)], key=str)


def test_text_is_cast_to_the_declared_types(spark, deployment):
    found = _rows(members.conform_schema(spark, deployment).where("archive_path not like '%COPY%'"), "row_no", "key", "cost", "promo")
    assert found == {(1, 1, Decimal("0.50"), True), (2, 7, None, None), (3, None, None, None), (1, -1, Decimal("2.00"), False)}


def test_values_that_a_type_cannot_hold_are_counted(spark, deployment):
    assert _rows(members.cast_failures(spark, deployment)) == {
        ("vendor_costs_hq", "key", "bigint", 4, 0), ("vendor_costs_hq", "cost", "decimal(6,2)", 4, 1),
        ("vendor_costs_hq", "promo", "boolean", 4, 1), ("unused", "a", "int", 0, 0)}


def test_the_greatest_audit_stamps_of_a_feed(spark, deployment):
    assert _rows(members.max_audit_stamps(spark, deployment)) == {(1, "20240223", "120000")}


def test_business_dates_are_found_without_a_calendar(spark, deployment):
    found = _rows(members.extract_business_date(spark, deployment).where("archive_path like '%20240221C%'"), "member_name", "business_date")
    assert found == {("20240221Vendor_Costs_HQ.csv", "2024-02-21"), ("2024O221Vendor_Costs_HQ.csv", None), ("20241341Sizes.csv", "2024-13-41")}


def test_objects_with_the_same_bytes_are_grouped(spark, deployment):
    found = members.duplicate_archive_content(spark, deployment)
    assert _rows(found, "first_path", "last_path", "n_copies") == {(COPY, LATER, 2)}


def test_an_untyped_load_keeps_the_text(spark, deployment):
    found = [(r["partition_value"], r["business_date"], tuple(r["fields"])) for r in ingest.load_untyped(spark, deployment).collect()]
    first, later = (f"source=hq/business_date=2024-02-2{d}" for d in (1, 3))
    assert sorted(found, key=str) == sorted([
        (first, "2024-02-21", ("1.000", ".5", "yes")), (first, "2024-02-21", ("7", "1,5", "N/A")), (first, "2024-02-21", (None, None, None)),
        (later, "2024-02-23", ("-1", "2", "0"))], key=str)


def test_scheduled_runs_load_each_archive_once(spark, deployment):
    found = _rows(ingest.scheduled_runs(spark, deployment, dt.datetime(2024, 2, 22, 11, 30, tzinfo=UTC), 3))
    assert found == {(dt.date(2024, 2, 22), 1, 1, 1, 3, "20240222", "080000"), (dt.date(2024, 2, 23), 1, 0, 0, 0, "20240222", "080000"),
                     (dt.date(2024, 2, 24), 1, 1, 1, 1, "20240224", "090000")}
