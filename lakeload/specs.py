"""Routing specs of target tables.

A spec names the CSV member (``yyyyMMdd<member_name>.csv``), the lower-case target table, the CSV
columns in order (binding is by position), their declared Spark types, the partition columns and
the number of files allowed per partition. Specs are configuration: a deployment has tens or
hundreds, so they are collected to the driver to build per-table projections.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

AUDIT_COLUMNS = ["input_file_name", "job_id", "creation_datetime", "datahub_ds", "datahub_ts",
                 "business_date", "source"]


@dataclass(frozen=True)
class TableSpec:
    member_name: str
    target_table: str
    column_names: tuple[str, ...]
    column_types: tuple[str, ...]
    partition_cols: tuple[str, ...] = ("source",)
    files_per_partition: int = 1

    def __post_init__(self):
        if len(self.column_names) != len(self.column_types):
            raise ValueError(f"{self.target_table}: {len(self.column_names)} names, {len(self.column_types)} types")
        if len(set(self.column_names)) != len(self.column_names):
            raise ValueError(f"{self.target_table}: repeated column names")
        known = set(self.column_names) | set(AUDIT_COLUMNS)
        unknown = [c for c in self.partition_cols if c not in known]
        if unknown:
            raise ValueError(f"{self.target_table}: unknown partition columns {unknown}")

    @property
    def output_columns(self) -> list[str]:
        return list(self.column_names) + AUDIT_COLUMNS

    def type_of(self, column: str) -> str:
        if column in self.column_names:
            return self.column_types[self.column_names.index(column)]
        return "timestamp" if column == "creation_datetime" else "string"


def load_table_specs(specs: DataFrame) -> list[TableSpec]:
    """Collect a spec table (configuration) into :class:`TableSpec` objects."""
    rows = specs.collect()
    return [TableSpec(r["member_name"], r["target_table"], tuple(r["column_names"]), tuple(r["column_types"]),
                      tuple(r["partition_cols"] or ()), int(r["files_per_partition"] or 0)) for r in rows]
