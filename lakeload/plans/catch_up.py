"""Draining a backlog: capped discovery runs, each from the marks the previous run would commit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeload.operators import discovery as disc


def capped_catch_up(spark: SparkSession, feeds: DataFrame, listing: DataFrame, marks: DataFrame, today: dt.date, folder: str) -> DataFrame:
    """``feed_id, object_key, run_no`` for every object a sequence of capped runs selects.

    Run 1 starts from ``marks``; run k+1 starts from run k's next marks for the feeds that selected
    something. The sequence ends after the first run that selects nothing. A small cap makes as many runs
    as there are deliveries, so all runs are worked out in one pass over the backlog, which is written
    under ``folder``, and not with a look at the listing each.
    """
    path = f"{folder}/backlog"
    disc.backlog(feeds, listing, marks, today).write.parquet(path)
    pending = spark.read.parquet(path)
    return (pending.join(disc.successive_runs(pending), ["feed_id", "delivery"])
            .select("feed_id", "object_key", "run_no"))
