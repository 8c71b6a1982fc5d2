"""Reads driven by key sets held in another table.

Keys match through typed semi joins, so NULL keys never match, an empty key set selects no rows,
and repeated keys add nothing. The planner picks the join: a small key set is sent to the table's
tasks, a large one is joined by shuffling, with hot keys split by adaptive execution. Counting per request pre-aggregates the table by key first (a partial
aggregate, so a hot key costs one combined row per task) and joins the much smaller key counts
to the requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_by_keys(table: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``table`` whose ``columns`` tuple equals a tuple of ``keys`` with no NULL value."""
    cols = list(columns)
    present = keys.select(*cols).where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols))).distinct()
    return table.join(present, cols, "left_semi")


def rows_per_request(table: DataFrame, requests: DataFrame, columns: Sequence[str],
                     request_col: str = "request_id") -> DataFrame:
    """``request_id, n_rows``: table rows matching each request's key tuples (duplicates counted)."""
    cols = list(columns)
    per_key = table.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    wanted = (requests.select(request_col, *cols)
              .where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols))).distinct())
    return wanted.join(per_key, cols).groupBy(request_col).agg(F.sum("_n").alias("n_rows"))


def key_scan_requests(table: DataFrame, requests: DataFrame, item_col: str, site_col: str,
                      request_col: str = "request_id") -> DataFrame:
    """Per request: rows its item keys select and rows its (item, site) tuples select."""
    ids = requests.select(request_col).distinct()
    items = rows_per_request(table, requests, [item_col], request_col).withColumnRenamed("n_rows", "n_item_rows")
    tuples = rows_per_request(table, requests, [item_col, site_col], request_col).withColumnRenamed(
        "n_rows", "n_tuple_rows")
    return (ids.join(items, request_col, "left").join(tuples, request_col, "left")
            .select(request_col, F.coalesce("n_item_rows", F.lit(0)).cast("bigint").alias("n_item_rows"),
                    F.coalesce("n_tuple_rows", F.lit(0)).cast("bigint").alias("n_tuple_rows")))
