"""Registering written tables in the session catalog.

A partitioned table over an existing location reads as empty until its partitions are discovered,
so registration always creates the table if absent and then recovers partitions. A schema change
found at registration is logged and never applied, so readers keep the registered schema.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def _literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def add_partitions(spark: SparkSession, name: str, partition_values: Sequence[str], batch: int = 500) -> None:
    """Add partitions given as ``col=value/col2=value2`` texts, in batched ``ADD IF NOT EXISTS``."""
    specs = []
    for text in sorted(set(partition_values)):
        pairs = [part.split("=", 1) for part in text.split("/")]
        specs.append("PARTITION (" + ", ".join(f"`{c}` = {_literal(v)}" for c, v in pairs) + ")")
    for i in range(0, len(specs), batch):
        spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS " + " ".join(specs[i:i + batch]))


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   partition_cols: Sequence[str] = (), written: Sequence[str] | None = None) -> list[str]:
    """Create ``name`` over the Parquet files at ``path`` if absent and add its partitions.

    ``schema`` lists every column, partition columns included (they are typed as declared, e.g.
    string). A new table discovers all partition folders. An existing one adds only ``written``
    (``col=value/...`` texts of the partitions just written) when given, so a run costs the
    partitions it wrote rather than a listing of the whole table; without ``written``, or when a
    NULL partition was written, every folder is discovered again. Returns the schema differences
    found against an existing table (logged, not applied).
    """
    changes: list[str] = []
    created = False
    if spark.catalog.tableExists(name):
        current = {f.name: f.dataType.simpleString() for f in spark.table(name).schema}
        wanted = {f.name: f.dataType.simpleString() for f in schema}
        changes = ([f"added {c} {t}" for c, t in wanted.items() if c not in current]
                   + [f"dropped {c}" for c in current if c not in wanted]
                   + [f"retyped {c} {current[c]} -> {t}" for c, t in wanted.items()
                      if c in current and current[c] != t])
        for change in changes:
            log.warning("schema change on %s not applied: %s", name, change)
    else:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)})" if partition_cols else ""
        spark.sql(f"CREATE TABLE {_quote(name)} ({cols}) USING parquet{parts} LOCATION '{path}'")
        created = True
    if partition_cols:
        if created or written is None or any(HIVE_DEFAULT_PARTITION in w for w in written):
            spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
        elif written:
            add_partitions(spark, name, written)
    spark.catalog.refreshTable(name)
    return changes
