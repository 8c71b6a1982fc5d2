"""Read jobs over the published cost table: typed bounds, key sets and catalog scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import tables as tb
from lakeload.functions.bounds import compile_bounds
from lakeload.jobs.context import JobContext
from lakeload.operators import keyscan
from lakeload.operators.requests import requests_with_matches
from lakeload.sinks.catalog import ensure_database
from lakeload.session import new_run_folder
from lakeload.sources import catalog as cat

ITEM, SITE = "VendCost_VendItem_Key", "VendCost_Site_Key"
KEY_SCAN_COLUMNS = ["VendCost_Key", ITEM, SITE, "business_date", "source"]
BOUND_COLUMNS = ["bound_id", "request_id", "column_name", "first_op", "first_value", "second_op", "second_value"]


def _bounds_of(spark: SparkSession, base_dir: str, types: list[str]) -> DataFrame:
    bounds = JobContext(spark, base_dir).table(tb.READ_BOUNDS)
    return compile_bounds(bounds).where(F.col("bound_type").isin(types)).select(*BOUND_COLUMNS)


def bound_string(spark: SparkSession, base_dir: str) -> DataFrame:
    """String bounds as comparisons: the value compared as text, the increment ignored."""
    return _bounds_of(spark, base_dir, ["string"])


def bound_datetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date and datetime bounds as day windows around the value."""
    return _bounds_of(spark, base_dir, ["date", "datetime"])


def bound_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month bounds as comparisons aligned to month ends."""
    return _bounds_of(spark, base_dir, ["month"])


def bound_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric bounds as integer windows."""
    return _bounds_of(spark, base_dir, ["numeric"])


def catalog_scan_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the published cost table matching each configured read request, per partition."""
    ctx = JobContext(spark, base_dir)
    return requests_with_matches(ctx.table(tb.COST_SNAPSHOTS), ctx.table(tb.READ_BOUNDS),
                                 ["business_date", "source"])


def scan_by_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost rows whose item key is among the keys any request holds."""
    ctx = JobContext(spark, base_dir)
    return keyscan.scan_by_keys(ctx.table(tb.COST_SNAPSHOTS), ctx.table(tb.KEY_REQUESTS), [ITEM]).select(
        *KEY_SCAN_COLUMNS)


def scan_by_key_tuples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost rows whose (item, site) pair equals a pair any request holds."""
    ctx = JobContext(spark, base_dir)
    return keyscan.scan_by_keys(ctx.table(tb.COST_SNAPSHOTS), ctx.table(tb.KEY_REQUESTS), [ITEM, SITE]).select(
        *KEY_SCAN_COLUMNS)


def key_scan_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key request: cost rows selected by its item keys and by its (item, site) tuples."""
    ctx = JobContext(spark, base_dir)
    return keyscan.key_scan_requests(ctx.table(tb.COST_SNAPSHOTS), ctx.table(tb.KEY_REQUESTS), ITEM, SITE)


def catalog_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chosen columns of the published cost table, read by name from a prefixed database."""
    folder = new_run_folder(spark, "catalog")
    database = "published_" + folder.rsplit("-", 1)[-1]
    ensure_database(spark, "dev_" + database, folder)
    path = f"{base_dir.rstrip('/')}/{tb.COST_SNAPSHOTS}.parquet"
    spark.sql(f"CREATE TABLE IF NOT EXISTS `dev_{database}`.`{tb.COST_SNAPSHOTS}` USING parquet LOCATION '{path}'")
    return cat.catalog_scan(spark, tb.COST_SNAPSHOTS, ["VendCost_Key", SITE, "business_date", "source"],
                            database=database, prefix="dev_")
