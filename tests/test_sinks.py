"""Partitioned writes, manifests, catalog registration and partial Parquet reads on rows built here."""

import glob
import os

from pyspark.sql import functions as F

from lakeload.sinks.catalog import ensure_database, register_table
from lakeload.sinks.parquet import write_partitioned
from lakeload.sources.parquet import read_partition, read_partitions

SCHEMA = "k bigint, v string, day string"
ROWS = [(1, "a", "2024-01-01"), (2, "b", "2024-01-01"), (3, "c", "2024-01-02"), (3, "c", "2024-01-02"),
        (4, None, "2024-01-03"), (5, "e", None)]


def _files(path):
    return [f for f in glob.glob(f"{path}/**/*.parquet", recursive=True)]


def test_overwrite_replaces_only_partitions_present(spark, tmp_path):
    path = str(tmp_path / "t")
    write_partitioned(spark.createDataFrame(ROWS, SCHEMA), path, ["day"], "overwrite", 1)
    write_partitioned(spark.createDataFrame([(9, "z", "2024-01-02")], SCHEMA), path, ["day"], "overwrite")
    got = sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(path).select("k", "v", "day").collect())
    want = sorted([r for r in ROWS if r[2] != "2024-01-02"] + [(9, "z", "2024-01-02")], key=str)
    assert sorted(got, key=str) == want


def test_append_keeps_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_partitioned(df, path, ["day"], "overwrite", 1)
    write_partitioned(df, path, ["day"], "append")
    assert spark.read.parquet(path).count() == 2 * len(ROWS)


def test_files_per_partition_bound(spark, tmp_path):
    many = spark.range(5000).select(F.col("id").alias("k"), F.lit("x").alias("v"),
                                    F.concat(F.lit("2024-01-0"), (F.col("id") % 3 + 1).cast("string")).alias("day"))
    for n in (1, 3):
        path = str(tmp_path / f"t{n}")
        write_partitioned(many.repartition(16), path, ["day"], "overwrite", n)
        for day in ("2024-01-01", "2024-01-02", "2024-01-03"):
            count = len(_files(f"{path}/day={day}"))
            assert 1 <= count <= n
        assert spark.read.parquet(path).count() == 5000


def test_empty_input_leaves_target_untouched(spark, tmp_path):
    for partition_by in (["day"], []):
        path = str(tmp_path / f"t{len(partition_by)}")
        df = spark.createDataFrame(ROWS, SCHEMA)
        assert write_partitioned(df, path, partition_by, "overwrite", 1)
        assert not write_partitioned(df.where("k > 100"), path, partition_by, "overwrite")
        assert spark.read.parquet(path).count() == len(ROWS)


def test_register_discovers_partitions_and_keeps_schema(spark, tmp_path):
    path = str(tmp_path / "t")
    db = f"sinks_{os.getpid()}"
    ensure_database(spark, db, str(tmp_path / "catalog"))
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_partitioned(df.where("day <= '2024-01-01'"), path, ["day"], "overwrite", 1)
    schema = spark.read.parquet(path).schema
    register_table(spark, f"{db}.t", path, schema, ["day"])
    assert spark.table(f"{db}.t").count() == 2
    write_partitioned(df.where("day > '2024-01-01' OR day IS NULL"), path, ["day"], "overwrite", 1)
    changes = register_table(spark, f"{db}.t", path, schema.add("extra", "string"), ["day"])
    assert changes == ["added extra string"]
    assert spark.table(f"{db}.t").count() == len(ROWS)
    assert "extra" not in spark.table(f"{db}.t").columns


def test_partition_reads_skip_missing_and_keep_text(spark, tmp_path):
    path = str(tmp_path / "t")
    write_partitioned(spark.createDataFrame(ROWS, SCHEMA), path, ["day"], "overwrite", 1)
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL(SCHEMA)
    one = read_partition(spark, path, "day=2024-01-02", schema)
    assert sorted(tuple(r) for r in one.collect()) == [(3, "c", "2024-01-02"), (3, "c", "2024-01-02")]
    assert read_partition(spark, path, "day=1999-01-01", schema).count() == 0
    some = read_partitions(spark, path, ["day=2024-01-0*", "day=2024-01-01", "day=2030-01-01"], schema)
    assert some.count() == 5
    assert dict(some.dtypes)["day"] == "string"


def test_register_adds_only_written_partitions_to_an_existing_table(spark, tmp_path):
    path = str(tmp_path / "t")
    db = f"sinks_written_{os.getpid()}"
    ensure_database(spark, db, str(tmp_path / "catalog"))
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_partitioned(df.where("day = '2024-01-01'"), path, ["day"], "overwrite", 1)
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL("k bigint, v string, day string")
    register_table(spark, f"{db}.t", path, schema, ["day"], written=["day=2024-01-01"])
    write_partitioned(df.where("day IN ('2024-01-02', '2024-01-03')"), path, ["day"], "overwrite", 1)
    register_table(spark, f"{db}.t", path, schema, ["day"], written=["day=2024-01-02", "day=2024-01-03"])
    got = sorted((r.day, r.n) for r in spark.table(f"{db}.t").groupBy("day").agg(F.count("*").alias("n")).collect())
    assert got == [("2024-01-01", 2), ("2024-01-02", 2), ("2024-01-03", 1)]
    assert dict(spark.table(f"{db}.t").dtypes)["day"] == "string"


def test_a_large_partition_is_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(20_000).select("id", F.when(F.col("id") < 19_000, "large").when(F.col("id") < 19_900, "small").alias("part"))
    write_partitioned(rows, str(tmp_path / "t"), ["part"], rows_per_file=2_000)
    back = spark.read.parquet(str(tmp_path / "t"))
    files = back.groupBy("part", F.input_file_name().alias("file")).count().collect()
    assert {p: sum(r["count"] for r in files if r["part"] == p) for p in ("large", "small", None)} == {"large": 19_000, "small": 900, None: 100}
    assert back.select("id").distinct().count() == 20_000
    # Two of a partition's files may meet in one task, which then writes them as one.
    assert len([r for r in files if r["part"] == "large"]) > 2 and max(r["count"] for r in files) < 19_000 / 2
    assert len([r for r in files if r["part"] != "large"]) == 2
