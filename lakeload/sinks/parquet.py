"""Partitioned Parquet writes.

* ``overwrite`` replaces only the partitions present in the input (dynamic partition overwrite,
  set per write, never on the session), so a replayed run rewrites the same partitions.
* ``append`` adds rows and keeps existing ones; it is not replay-safe.
* ``files_per_partition = n > 0`` bounds the files in each output partition: rows are hashed on
  the partition columns plus a salt in ``[0, n)``, so each partition is written by at most n tasks
  while different partitions are written in parallel. ``0`` leaves the layout to the plan.
* ``rows_per_file`` cuts each partition into files of about so many rows. A task sorts its rows by
  partition, so its memory follows their number, which bytes of well compressed tables do not show.
* An empty input never touches the target and reports that nothing was written: an empty
  overwrite would otherwise wipe an unpartitioned target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000


def bounded_files(df: DataFrame, partition_cols: Sequence[str], files_per_partition: int) -> DataFrame:
    """``df`` laid out so each output partition gets at most ``files_per_partition`` files."""
    if files_per_partition <= 0:
        return df
    keys = [F.col(c) for c in partition_cols]
    if not keys and files_per_partition == 1:
        return df.repartition(1)
    # Hashing on the keys (and a salt) sends each (partition, salt) to exactly one task. Adaptive
    # execution may merge small reducer partitions into one task but never splits one, so the
    # bound holds while the task count follows the data size.
    if files_per_partition == 1:
        return df.repartition(*keys)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
    return df.withColumn("_salt", salt).repartition(*keys, F.col("_salt")).drop("_salt")


def spread_rows(df: DataFrame, n_rows: int, *cols: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` of ``n_rows`` rows hashed on ``cols`` over so many tasks that each gets about ``rows_per_task``."""
    n_tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // rows_per_task))
    # An explicit number keeps adaptive execution from merging tasks by their compressed size.
    return df.repartition(n_tasks, *cols)


def sized_files(df: DataFrame, partition_cols: Sequence[str], rows_per_file: int) -> DataFrame:
    """``df`` laid out so each output partition gets a file per ``rows_per_file`` rows or so."""
    sizes = df.groupBy(*[F.col(c).alias(f"_{c}") for c in partition_cols]).agg(F.count(F.lit(1)).alias("_n"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in partition_cols]
    # One row per output partition.
    sized = df.join(F.broadcast(sizes), same).withColumn("_file", F.floor(F.rand(1) * F.ceil(F.col("_n") / rows_per_file)))
    n_rows = sizes.agg(F.sum("_n")).first()[0] or 0
    return spread_rows(sized, n_rows, *partition_cols, "_file", rows_per_task=rows_per_file).select(*df.columns)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str] = (), mode: str = "overwrite",
                      files_per_partition: int = 0, skip_empty: bool = True, rows_per_file: int = 0) -> bool:
    """Write ``df`` as Parquet under ``path``; returns whether anything was written."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported mode {mode}")
    if skip_empty and df.isEmpty():
        return False
    out = sized_files(df, partition_cols, rows_per_file) if rows_per_file else bounded_files(df, partition_cols, files_per_partition)
    writer = out.write.mode(mode)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return True
