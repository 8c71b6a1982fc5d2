"""Intermediate tables of the corpus operators, in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.session import new_run_folder

# Keys alone are sent to all tasks up to this many (8 MB); beyond that Spark joins by shuffling.
BROADCAST_KEYS = 1_000_000


def keys(df: DataFrame) -> DataFrame:
    """A frame of one long key column for a join, broadcast if a count proves it small."""
    return F.broadcast(df) if df.count() <= BROADCAST_KEYS else df


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Cuts the lineage without relying on any single executor's disk, so a lost executor costs only
    the tasks it was running.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
