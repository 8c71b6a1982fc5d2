"""Routing archive members to target tables, and isolating files that cannot load.

A member ``yyyyMMdd<Name>.csv`` routes to the spec whose ``member_name`` is exactly ``<Name>``
(case-sensitive) when ``yyyyMMdd`` is a real date. Matching is an equi-join on the name after the
date, so look-alike names (``vendor_items_HQ`` and ``items_HQ``) route once or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.keys import segment, segments
from lakeload.functions.names import business_date
from lakeload.operators.discovery import active_feeds
from lakeload.sources.archives import member_list
from lakeload.sources.delimited import header_of

FEED_ATTRS = ["feed_id", "database", "table_prefix", "delimiter", "source_system"]


def with_active_feed(df: DataFrame, feeds: DataFrame, path_col: str = "path") -> DataFrame:
    """Rows whose ``path_col`` lies under an active feed's ``<database>/<table_prefix>/``, with the
    feed's attributes attached."""
    segs = segments(path_col)
    ctx = active_feeds(feeds).select(*FEED_ATTRS)
    d = (df.withColumn("_db", segment(segs, 1)).withColumn("_prefix", segment(segs, 2))
         .where(F.size(segs) >= 3))
    return (d.join(ctx, (d["_db"] == ctx["database"]) & (d["_prefix"] == ctx["table_prefix"]))
            .drop("_db", "_prefix"))


def _route_keys(specs: DataFrame) -> DataFrame:
    return specs.select(F.concat("member_name", F.lit(".csv")).alias("_route_key"),
                        F.col("member_name").alias("spec_member"), "target_table")


def classify_members(members: DataFrame, specs: DataFrame) -> DataFrame:
    """Members with ``business_date`` (NULL when the name's date is not real) and ``target_table``
    (NULL when the member routes nowhere)."""
    m = (members.withColumn("business_date", business_date(F.col("member_name")))
         .withColumn("_route_key", F.when(F.col("business_date").isNotNull(),
                                          F.substr(F.col("member_name"), F.lit(9)))))
    # Specs are configuration of bounded size; a shuffled join would bring a member's chunks to one task.
    return m.join(F.broadcast(_route_keys(specs)), "_route_key", "left").drop("_route_key", "spec_member")


def route_members(members: DataFrame, specs: DataFrame) -> DataFrame:
    """Members that route, with ``target_table`` and ``business_date``."""
    return classify_members(members, specs).where(F.col("target_table").isNotNull())


def isolate_bad_files(expanded: DataFrame, specs: DataFrame) -> DataFrame:
    """Every member and every unusable archive, with a ``reject_reason`` or NULL when loadable.

    ``expanded`` is :func:`lakeload.sources.archives.expand_with_health` output (optionally with
    ``feed_id`` attached). Members get 'bad_date' or 'unknown_table'; corrupt and empty archives get
    one 'bad_archive' row with ``entry_no = 0``. Rejections never stop other members from loading.
    """
    cols = [c for c in ["feed_id"] if c in expanded.columns]
    members = member_list(expanded)
    entries = (classify_members(members, specs)
               .select(*cols, "archive_path", "entry_no", "member_name",
                       F.when(F.col("business_date").isNull(), F.lit("bad_date"))
                       .when(F.col("target_table").isNull(), F.lit("unknown_table")).alias("reject_reason")))
    bad = (expanded.where((F.col("entry_no") == 0) & (F.col("status") != "ok"))
           .select(*cols, "archive_path", F.lit(0).alias("entry_no"),
                   F.lit(None).cast("string").alias("member_name"), F.lit("bad_archive").alias("reject_reason")))
    return entries.unionByName(bad)


def header_drift(routed: DataFrame, specs: DataFrame) -> DataFrame:
    """Routed members whose header differs from the spec's column names, with the first
    differing position (or the shorter list's length + 1 when one list is a prefix of the other)."""
    names = specs.select("target_table", F.col("column_names").alias("_names"))
    header = header_of(F.col("content"))
    quoted = F.concat(F.lit("\\Q"), F.col("delimiter"), F.lit("\\E"))
    h = routed.select("archive_path", "entry_no", "target_table", header.alias("header"),
                      F.split(header, quoted, -1).alias("_parts"))
    same = F.zip_with("_parts", "_names", lambda a, b: a.eqNullSafe(b))
    return (h.join(names, "target_table")
            .withColumn("first_diff", F.array_position(same, False).cast("int"))
            .where(F.col("first_diff") > 0)
            .select("archive_path", "entry_no", "target_table", "header", "first_diff"))
