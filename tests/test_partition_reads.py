"""Partition sub-paths and globs as predicates, against the folders they match."""

import glob
import os

import pytest
from pyspark.sql.types import IntegerType, StringType, StructType

from lakeload.sources.parquet import read_partitions

SCHEMA = StructType().add("k", IntegerType()).add("source", StringType()).add("day", StringType())


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("dataset") / "t")
    rows = [(k, s, d) for k, (s, d) in enumerate((s, d) for s in ("hq", "a.b", "x+y", None) for d in ("2024-01-01", "2024-01-02", "2024-02-01", "083051"))]
    spark.createDataFrame(rows, SCHEMA).write.partitionBy("source", "day").parquet(path)
    return path


@pytest.mark.parametrize("entries", [
    ["source=hq/day=2024-01-01"], ["source=hq"], [""], ["*/day=083051"], ["source=a?b/day=2024-0[12]-01", "source=a.b/day=*"],
    ["source={hq,x+y}/day=2024-01-*", "source=hq/day=2024-01-01"], ["source=__HIVE_DEFAULT_PARTITION__/day=2024-02-01"],
    ["source=h.", "source=none", "source=hq/day=20??"], ["source=[^h]*/day=2024-02-01"], []])
def test_entries_select_the_folders_they_match(spark, dataset, entries):
    folders = {f for e in entries for f in glob.glob(f"{dataset}/{e}")}
    if entries == ["source={hq,x+y}/day=2024-01-*", "source=hq/day=2024-01-01"]:
        folders = {f for s in ("hq", "x+y") for f in glob.glob(f"{dataset}/source={s}/day=2024-01-*")}
    if "[^h]" in "".join(entries):
        folders = set(glob.glob(f"{dataset}/source=[!h]*/day=2024-02-01"))
    wanted = {r["k"] for f in folders for r in spark.read.schema("k int").option("recursiveFileLookup", "true").parquet(f).collect()}
    found = [r["k"] for r in read_partitions(spark, dataset, entries, SCHEMA).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted


def test_partitions_are_pruned_before_files_are_read(spark, dataset):
    plan = read_partitions(spark, dataset, ["source=hq/day=2024-01-01", "source=x*"], SCHEMA)._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [", 1)[1].split("DataFilters", 1)[0]
    assert "source" in filters and "concat_ws" in filters


def test_a_missing_dataset_and_an_entry_that_is_no_partition(spark, dataset):
    assert read_partitions(spark, os.path.join(dataset, "none"), ["source=hq"], SCHEMA).count() == 0
    with pytest.raises(ValueError):
        read_partitions(spark, dataset, ["part-0*"], SCHEMA)
