"""Publishing the cost table with a bounded file count per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import tables as tb
from lakeload.jobs.context import JobContext
from lakeload.session import new_run_folder
from lakeload.sinks.parquet import write_partitioned

FILES_PER_PARTITION = 1


def partition_files(spark: SparkSession, path: str, partition_col: str, schema) -> DataFrame:
    """``<partition_col>, n_files, n_rows`` of a written dataset, from each row's source file."""
    df = spark.read.schema(schema).parquet(path)
    return (df.groupBy(partition_col)
            .agg(F.count_distinct(F.col("_metadata.file_path")).cast("int").alias("n_files"),
                 F.count(F.lit(1)).alias("n_rows")))


def sized_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cost table written by business date with at most one file per partition, as written."""
    costs = JobContext(spark, base_dir).table(tb.COST_SNAPSHOTS)
    path = f"{new_run_folder(spark, 'sized')}/cost_snapshots"
    write_partitioned(costs, path, ["business_date"], "overwrite", FILES_PER_PARTITION)
    return partition_files(spark, path, "business_date", costs.schema)


FILES_PER_DATE_SQL = """
SELECT business_date, CAST(1 AS INTEGER) AS n_files, CAST(count(*) AS BIGINT) AS n_rows
FROM cost_snapshots GROUP BY business_date"""
