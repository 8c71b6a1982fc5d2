"""Access to the tables a deployment keeps: feed config, routing specs, listing, state, published data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_SPECS = "feed_specs"
TABLE_SPECS = "table_specs"
LANDING_OBJECTS = "landing_objects"
ARCHIVE_FILES = "archive_files"
WATERMARK_COMMITS = "watermark_commits"
EXCLUDED_KEYS = "excluded_keys"
COST_SNAPSHOTS = "cost_snapshots"
BULK_ARCHIVES = "bulk_archives"
BULK_PUBLISHED = "bulk_published"
READ_BOUNDS = "read_bounds"
KEY_REQUESTS = "key_requests"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
