"""Landed objects with identical bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_content(archives: DataFrame) -> DataFrame:
    """Groups of two or more objects whose bytes are equal: ``first_path, last_path, n_copies, length``.

    A SHA-256 digest and the length are computed in the scan and grouped first, so only objects
    that share a digest ship their bytes through a shuffle; the final grouping on the bytes
    themselves makes the result exact. Paths compare in binary order.
    """
    digests = archives.select("path", "length", F.sha2("content", 256).alias("_digest"))
    shared = (digests.groupBy("length", "_digest").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= 2).drop("_n"))
    suspects = (archives.select("path", "length", "content", F.sha2("content", 256).alias("_digest"))
                .join(shared, ["length", "_digest"], "left_semi"))
    return (suspects.groupBy("content")
            .agg(F.min("path").alias("first_path"), F.max("path").alias("last_path"),
                 F.count(F.lit(1)).alias("n_copies"), F.first("length").alias("length"))
            .where(F.col("n_copies") >= 2)
            .select("first_path", "last_path", F.col("n_copies").cast("bigint"), F.col("length").cast("bigint")))
