"""Watermark state jobs: current marks and an audit of stored commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.jobs.context import JobContext
from lakeload.operators import watermarks as wm


def resolve_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current mark of every feed: its latest stored commit, else its configured start."""
    return JobContext(spark, base_dir).marks()


def watermark_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored commits whose mark moved back relative to the feed's previous commit."""
    return wm.watermark_regressions(JobContext(spark, base_dir).commits)
