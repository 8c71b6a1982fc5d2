"""Published snapshots over time: validity periods of rows, and comparison with what landed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeload.sinks.parquet import spread_rows


def validity_periods(snapshots: DataFrame, version_cols: Sequence[str], source_col: str = "source",
                     date_col: str = "business_date") -> DataFrame:
    """Each version's unbroken runs of snapshots: ``valid_from``, ``valid_to`` and ``n_snapshots``.

    A version is a distinct combination of the source and ``version_cols``; NULL equals NULL. A run
    ends where one of the source's snapshots lacks the version, not where a day has no snapshot.
    ``valid_to`` is the first snapshot without it, NULL while the newest snapshot has it. Windows
    run over one version's dates or one source's distinct dates, never over a source's rows.
    """
    in_order = Window.partitionBy(source_col).orderBy(date_col)
    dates = (snapshots.select(source_col, date_col).distinct()
             .withColumn("_nth", F.row_number().over(in_order))
             .withColumn("_next", F.lead(date_col).over(in_order)))
    version = [source_col, *version_cols]
    seen = snapshots.select(*version, date_col).distinct().join(dates, [source_col, date_col])
    of_version = Window.partitionBy(*version).orderBy("_nth")
    return (seen.withColumn("_run", F.col("_nth") - F.row_number().over(of_version))
            .groupBy(*version, "_run")
            .agg(F.min(date_col).alias("valid_from"), F.max_by("_next", "_nth").alias("valid_to"),
                 F.count(F.lit(1)).alias("n_snapshots"))
            .drop("_run"))


def reconcile(landed: DataFrame, published: DataFrame, key_col: str,
              pair: Sequence[str] = ("source", "business_date")) -> DataFrame:
    """Per pair on either side: row counts, repeated published rows, and keys only one side has.

    Rows and keys are mostly distinct, so they are spread over tasks by number before they are grouped.
    """
    pair = list(pair)
    n_landed, n_published = landed.count(), published.count()
    whole_rows = spread_rows(published, n_published, *published.columns)
    rows = (landed.groupBy(*pair).agg(F.count(F.lit(1)).alias("n_landed"), F.lit(0).alias("n_published"), F.lit(0).alias("n_distinct"))
            .unionByName(whole_rows.groupBy(*published.columns).agg(F.count(F.lit(1)).alias("_n")).groupBy(*pair)
                         .agg(F.lit(0).alias("n_landed"), F.sum("_n").alias("n_published"), F.count(F.lit(1)).alias("n_distinct")))
            .groupBy(*pair).agg(*[F.sum(c).alias(c) for c in ("n_landed", "n_published", "n_distinct")]))
    keys = (landed.select(*pair, key_col, F.lit(1).alias("_side"))
            .unionByName(published.select(*pair, key_col, F.lit(2).alias("_side")))
            .where(F.col(key_col).isNotNull()))
    sides = (spread_rows(keys, n_landed + n_published, *pair, key_col)
             .groupBy(*pair, key_col).agg(F.min("_side").alias("_first"), F.max("_side").alias("_last"))
             .groupBy(*pair).agg(F.count_if(F.col("_last") == 1).alias("n_missing_keys"),
                                 F.count_if(F.col("_first") == 2).alias("n_extra_keys")))
    return (rows.join(sides, pair, "left")
            .select(*pair, "n_landed", "n_published", (F.col("n_published") - F.col("n_distinct")).alias("n_repeated"),
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_missing_keys", "n_extra_keys")]))


def compare_partitions(live: DataFrame, new: DataFrame, partition: Sequence[str], key_col: str) -> DataFrame:
    """Per partition of ``new``: rows on each side, and distinct keys that only one side has (NULL is no key)."""
    by_key = (live.select(*partition, key_col, F.lit(1).alias("_live"), F.lit(0).alias("_new"))
              .unionByName(new.select(*partition, key_col, F.lit(0).alias("_live"), F.lit(1).alias("_new")))
              .groupBy(*partition, key_col).agg(F.sum("_live").alias("_live"), F.sum("_new").alias("_new")))
    known = F.col(key_col).isNotNull()
    return (by_key.groupBy(*partition)
            .agg(F.sum("_live").alias("n_live"), F.sum("_new").alias("n_next"),
                 F.count_if(known & (F.col("_new") == 0)).alias("n_vanished"),
                 F.count_if(known & (F.col("_live") == 0)).alias("n_appeared"))
            .where(F.col("n_next") > 0))


def unloaded_partitions(reconciled: DataFrame, pair: Sequence[str] = ("source", "business_date")) -> DataFrame:
    """The pairs of a :func:`reconcile` result whose landed rows were lost or only partly published."""
    return reconciled.where((F.col("n_landed") > 0) & ((F.col("n_missing_keys") > 0) | (F.col("n_published") < F.col("n_landed")))
                            ).select(*pair)
