"""Reading published tables by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


class NoNewData(Exception):
    """A catalog read selected no rows."""


def table_name(table: str, database: str | None = None, prefix: str = "") -> str:
    """``[<prefix><database>.]<table>``: some deployments prefix database names per environment."""
    return f"{prefix}{database}.{table}" if database else table


def catalog_scan(spark: SparkSession, table: str, columns: Sequence[str], predicate: Column | None = None,
                 database: str | None = None, prefix: str = "", require_rows: bool = True) -> DataFrame:
    """Chosen columns of a registered table, optionally filtered; raises :class:`NoNewData` when
    ``require_rows`` and nothing is selected (one cheap ``isEmpty`` probe)."""
    df = spark.table(table_name(table, database, prefix))
    if predicate is not None:
        df = df.where(predicate)
    df = df.select(*columns)
    if require_rows and df.isEmpty():
        raise NoNewData(f"no new data in {table_name(table, database, prefix)}")
    return df
