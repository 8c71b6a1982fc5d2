"""Discovery: which landed objects the next run of each feed must load.

A feed owns the objects under ``<database>/<table_prefix>/``. A run looks at the landing days from
the feed's mark day for ``max_days`` days (never past the run date), keeps objects that landed
strictly after the mark, that are non-empty and match the feed's pattern, numbers them in key order
(which is arrival order) and caps them at ``max_objects`` without splitting a delivery.

Plan shape: the listing is joined once against a small per-feed context (feeds, marks and window
bounds), which Spark broadcasts when it is small, so the listing is not shuffled for the filters.
Numbering works on delivery units: each unit is numbered on its own and offset by a running sum over
unit counts, so no window ever runs over all files of a feed, and a feed with a third of all
deliveries costs one window over its unit summaries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.keys import (DAY_FOLDER, TIME_FOLDER, base_name, delivery_of, relative_key,
                                     segment, segments, text_after)

DAY_FORMAT = "yyyyMMdd"


def active_feeds(feeds: DataFrame) -> DataFrame:
    """Feeds switched on; an inactive feed contributes no files and no rows."""
    return feeds.where(F.col("active"))


def _window_days(max_days: F.Column) -> F.Column:
    return F.when(max_days.isNull() | (max_days == 0), F.lit(1)).otherwise(max_days)


def _strict_day(text: F.Column) -> F.Column:
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, DAY_FORMAT))


def feed_windows(feeds: DataFrame, marks: DataFrame, today: dt.date, clamp: bool = True) -> DataFrame:
    """Active feeds with their mark and day window ``[win_start, win_end]`` (dates).

    Clamped: ``d = max_days`` (0 or NULL act as 1) days from the mark day, never past ``today``.
    Unclamped: the mark day plus ``d`` following days. ``win_end < win_start`` means empty.
    """
    from_col = "window_from" if "window_from" in marks.columns else "mark_ds"
    start = _strict_day(F.col(from_col))
    d = _window_days(F.col("max_days"))
    end = F.least(F.date_add(start, d - 1), F.lit(today)) if clamp else F.date_add(start, d)
    extra = ["window_from"] if from_col == "window_from" else []
    return (active_feeds(feeds)
            .join(marks.select("feed_id", "mark_ds", "mark_ts", *extra), "feed_id")
            .withColumn("win_start", start)
            .withColumn("win_end", end)
            .drop(*extra))


def day_window(feeds: DataFrame, marks: DataFrame, today: dt.date, clamp: bool = True) -> DataFrame:
    """``feed_id, day_ds, day_no``: the landing days a feed's next run may look at."""
    w = feed_windows(feeds, marks, today, clamp)
    days = F.when(F.col("win_start") <= F.col("win_end"), F.sequence("win_start", "win_end"))
    return (w.select("feed_id", F.posexplode(days).alias("pos", "day"))
            .select("feed_id", F.date_format("day", DAY_FORMAT).alias("day_ds"),
                    (F.col("pos") + 1).alias("day_no")))


def day_folders(feeds: DataFrame, marks: DataFrame, today: dt.date) -> list[str]:
    """The landing folders the next run may look at, for listing only those.

    One folder per active feed and day of its window, which the feeds' configuration bounds.
    """
    folder = F.concat_ws("/", "database", "table_prefix", F.concat(F.lit(DAY_FOLDER), "day_ds"))
    return [r[0] for r in day_window(feeds, marks, today).join(feeds, "feed_id").select(folder).distinct().collect()]


def listing_parts(listing: DataFrame) -> DataFrame:
    """The listing with the key segments discovery needs."""
    segs = segments("object_key")
    return listing.select(
        "object_key", "size_bytes",
        segment(segs, 1).alias("_db"), segment(segs, 2).alias("_prefix"), F.size(segs).alias("_nseg"),
        text_after(segment(segs, 3), DAY_FOLDER).alias("arrival_ds"),
        text_after(segment(segs, 4), TIME_FOLDER).alias("arrival_ts"))


def _under_feed(parts: DataFrame, ctx: DataFrame, min_segments: int) -> DataFrame:
    """Objects whose key starts with a feed prefix of ``ctx``, matched on whole segments."""
    return (parts.where(F.col("_nseg") >= min_segments)
            .join(ctx, (parts["_db"] == ctx["database"]) & (parts["_prefix"] == ctx["table_prefix"])))


def attach_active_feeds(feeds: DataFrame, listing: DataFrame) -> DataFrame:
    """``feed_id, object_key``: listed objects under an active feed's prefix."""
    ctx = active_feeds(feeds).select("feed_id", "database", "table_prefix")
    return _under_feed(listing_parts(listing), ctx, 3).select("feed_id", "object_key")


def _in_window() -> F.Column:
    day = _strict_day(F.col("arrival_ds"))
    return day.isNotNull() & (day >= F.col("win_start")) & (day <= F.col("win_end"))


def _after_mark() -> F.Column:
    later_day = F.col("arrival_ds") > F.col("mark_ds")
    later_time = (F.col("arrival_ds") == F.col("mark_ds")) & (
        (F.col("mark_ts") == "") | (F.col("arrival_ts") > F.col("mark_ts")))
    return F.coalesce(later_day | later_time, F.lit(False))


def _valid() -> F.Column:
    matches = F.col("pattern").isNull() | F.regexp_like(F.col("object_key"), F.col("pattern"))
    return (F.col("size_bytes") > 0) & F.coalesce(matches, F.lit(False))


_CTX_COLS = ["feed_id", "database", "table_prefix", "pattern", "max_objects", "mark_ds", "mark_ts",
             "win_start", "win_end"]


def _windowed(feeds: DataFrame, listing: DataFrame, marks: DataFrame, today: dt.date) -> DataFrame:
    ctx = feed_windows(feeds, marks, today).select(*_CTX_COLS)
    return (_under_feed(listing_parts(listing), ctx, 4)
            .where(F.col("arrival_ds").isNotNull() & _in_window()))


def landing_inventory(feeds: DataFrame, listing: DataFrame, marks: DataFrame, today: dt.date) -> DataFrame:
    """``feed_id, object_key, size_bytes, arrival_ds, arrival_ts``: objects in the feeds' day folders."""
    return _windowed(feeds, listing, marks, today).select(
        "feed_id", "object_key", "size_bytes", "arrival_ds", "arrival_ts")


def after_watermark(feeds: DataFrame, listing: DataFrame, marks: DataFrame, today: dt.date) -> DataFrame:
    """Inventory objects that landed strictly after their feed's mark."""
    return (_windowed(feeds, listing, marks, today).where(_after_mark())
            .select("feed_id", "object_key", "arrival_ds", "arrival_ts"))


def valid_objects(feeds: DataFrame, listing: DataFrame, marks: DataFrame, today: dt.date) -> DataFrame:
    """Inventory objects that are non-empty and whose key contains a match of the feed pattern."""
    return (_windowed(feeds, listing, marks, today).where(_valid())
            .select("feed_id", "object_key", "size_bytes"))


def landed_up_to_mark(feeds: DataFrame, listing: DataFrame, marks: DataFrame) -> DataFrame:
    """``feed_id, object_key, size_bytes``: valid objects of any day that did not land after their feed's mark."""
    ctx = active_feeds(feeds).join(marks.select("feed_id", "mark_ds", "mark_ts"), "feed_id").select(
        "feed_id", "database", "table_prefix", "pattern", "mark_ds", "mark_ts")
    return (_under_feed(listing_parts(listing), ctx, 3).where(_valid() & ~_after_mark())
            .select("feed_id", "object_key", "size_bytes"))


def candidates(feeds: DataFrame, listing: DataFrame, marks: DataFrame, today: dt.date,
               excluded: DataFrame | None = None) -> DataFrame:
    """Objects a run may load before the cap: in the window, after the mark, valid, not excluded.

    ``excluded`` holds ``feed_id, relative_key``; a candidate is dropped when its key without the
    feed prefix equals a listed key exactly.
    """
    c = _windowed(feeds, listing, marks, today).where(_after_mark() & _valid())
    if excluded is not None:
        c = (c.withColumn("relative_key", relative_key(F.col("object_key"), F.col("database"),
                                                        F.col("table_prefix")))
             .join(excluded.select("feed_id", "relative_key"), ["feed_id", "relative_key"], "left_anti"))
    return c.select("feed_id", "object_key", "size_bytes", "arrival_ds", "arrival_ts", "max_objects")


def number_candidates(cands: DataFrame) -> DataFrame:
    """Candidates with ``position`` (1-based, ascending key per feed), ``kept`` by the cap, and
    ``rank`` (1-based place among the kept files of the feed).

    The cap keeps positions 1..n and every later candidate of the delivery holding position n.
    A unit is the set of keys sharing ``<first four segments>/``; its keys are contiguous in key
    order, so a unit is numbered on its own and offset by the counts of the units before it.
    """
    key = F.col("object_key")
    unit = F.when(F.size(segments(key)) >= 5, F.concat(delivery_of(key), F.lit("/"))).otherwise(key)
    in_unit = Window.partitionBy("feed_id", "_unit").orderBy("object_key")
    whole_unit = in_unit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    files = (cands.withColumn("_unit", unit)
             .withColumn("_rn", F.row_number().over(in_unit))
             .withColumn("_cnt", F.count(F.lit(1)).over(whole_unit)))

    before = Window.partitionBy("feed_id").orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    feed = Window.partitionBy("feed_id")
    n = F.col("max_objects")
    units = (files.where(F.col("_rn") == 1)
             .select("feed_id", "_unit", "_cnt", "max_objects", F.col("object_key").alias("_first"),
                     delivery_of(key).alias("_delivery"))
             .withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
             .withColumn("_total", F.sum("_cnt").over(feed)))
    holds_n = (F.col("_offset") < n) & (n <= F.col("_offset") + F.col("_cnt"))
    units = (units.withColumn("_delivery_n", F.max(F.when(holds_n, F.col("_delivery"))).over(feed))
             .withColumn("kept", n.isNull() | (F.col("_total") <= n) | (F.col("_offset") < n)
                         | F.coalesce(F.col("_delivery") == F.col("_delivery_n"), F.lit(False)))
             .withColumn("_kept_cnt", F.when(F.col("kept"), F.col("_cnt")).otherwise(F.lit(0)))
             .withColumn("_sel_offset", F.coalesce(F.sum("_kept_cnt").over(before), F.lit(0)))
             .select("feed_id", "_unit", "_offset", "_sel_offset", "kept"))
    return (files.join(units, ["feed_id", "_unit"])
            .withColumn("position", (F.col("_offset") + F.col("_rn")).cast("int"))
            .withColumn("rank", F.when(F.col("kept"), (F.col("_sel_offset") + F.col("_rn")).cast("int")))
            .drop("_unit", "_rn", "_cnt", "_offset", "_sel_offset"))


def sorted_distinct_keys(feeds: DataFrame, listing: DataFrame, marks: DataFrame, today: dt.date) -> DataFrame:
    """``feed_id, object_key, position`` for every candidate, uncapped."""
    return number_candidates(candidates(feeds, listing, marks, today)).select(
        "feed_id", "object_key", "position")


def gap_skipping_marks(feeds: DataFrame, listing: DataFrame, marks: DataFrame, today: dt.date) -> DataFrame:
    """``marks`` plus ``window_from``: the first day holding valid new files for a stalled feed
    (its window holds no candidate but files wait beyond it), else the mark's day.

    The mark itself is unchanged, so the after-mark rule still applies; only the day window moves
    to where the files are, and a stalled feed drains instead of waiting for a manual mark.
    """
    gaps = files_beyond_window(feeds, listing, marks, today).select("feed_id", "stalled", "first_ds")
    return (marks.join(gaps, "feed_id", "left")
            .withColumn("window_from", F.when(F.coalesce("stalled", F.lit(False)), F.col("first_ds"))
                        .otherwise(F.col("mark_ds")))
            .drop("stalled", "first_ds"))


def select_new_files(feeds: DataFrame, listing: DataFrame, marks: DataFrame, today: dt.date,
                     excluded: DataFrame | None = None, skip_gaps: bool = False) -> DataFrame:
    """The capped selection: ``feed_id, object_key, size_bytes, arrival_ds, arrival_ts, position, rank``.

    With ``skip_gaps``, a stalled feed's window starts at its first pending day (:func:`gap_skipping_marks`).
    """
    if skip_gaps:
        marks = gap_skipping_marks(feeds, listing, marks, today)
    numbered = number_candidates(candidates(feeds, listing, marks, today, excluded))
    return numbered.where("kept").select("feed_id", "object_key", "size_bytes", "arrival_ds", "arrival_ts",
                                         "position", "rank")


def fixed_batches(selection: DataFrame, batch_size: int) -> DataFrame:
    """Consecutive batches ``batch_1 .. batch_k`` of ``batch_size`` files per feed, by rank."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    batch_no = (F.floor((F.col("rank") - 1) / batch_size) + 1).cast("int")
    return selection.select("feed_id", "object_key", batch_no.alias("batch_no"),
                            F.concat(F.lit("batch_"), batch_no.cast("string")).alias("batch_name"))


def manifest_summary(feeds: DataFrame, selection: DataFrame) -> DataFrame:
    """Per active feed: ``num_keys``, ``first_key``, ``last_key`` of its selection."""
    agg = selection.groupBy("feed_id").agg(F.count(F.lit(1)).alias("num_keys"),
                                           F.min("object_key").alias("first_key"),
                                           F.max("object_key").alias("last_key"))
    return (active_feeds(feeds).select("feed_id").join(agg, "feed_id", "left")
            .select("feed_id", F.coalesce("num_keys", F.lit(0)).cast("bigint").alias("num_keys"),
                    "first_key", "last_key"))


def next_watermark(selection: DataFrame) -> DataFrame:
    """``feed_id, new_ds, new_ts``: the arrival folder of each feed's greatest selected key."""
    last = F.max_by(F.struct("arrival_ds", "arrival_ts"), "object_key")
    return (selection.groupBy("feed_id").agg(last.alias("m"))
            .select("feed_id", F.col("m.arrival_ds").alias("new_ds"), F.col("m.arrival_ts").alias("new_ts")))


def backlog(feeds: DataFrame, listing: DataFrame, marks: DataFrame, today: dt.date) -> DataFrame:
    """All valid objects after the marks and up to ``today``, with what decides in which run they load.

    ``day`` and ``mark_day`` count days; a run looks at ``n_days`` days and stops at ``max_objects``.
    """
    ctx = (feed_windows(feeds, marks, today).withColumn("n_days", _window_days(F.col("max_days")))
           .select(*_CTX_COLS, "n_days"))
    day = _strict_day(F.col("arrival_ds"))
    return (_under_feed(listing_parts(listing), ctx, 4)
            .where((day >= F.col("win_start")) & (day <= F.lit(today)) & _after_mark() & _valid())
            .select("feed_id", "object_key", delivery_of(F.col("object_key")).alias("delivery"), F.unix_date(day).alias("day"),
                    "arrival_ts", F.unix_date("win_start").alias("mark_day"), "mark_ts", "n_days", "max_objects"))


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The run that selects each delivery; they come feed by feed in key order. Keeps one feed's current run only."""
    feed = None
    for batch in batches:
        runs = []
        for d in batch.to_pylist():
            if d["feed_id"] != feed:
                feed, run_no, taken, mark_day, mark_ts = d["feed_id"], 1, 0, d["mark_day"], d["mark_ts"]
            day, ts, most = d["day"], d["arrival_ts"], d["max_objects"]
            if taken and (day >= mark_day + d["n_days"] or (most is not None and taken >= most)):
                run_no, taken, (mark_day, mark_ts) = run_no + 1, 0, last
            after = day > mark_day or mark_ts == "" or (ts is not None and mark_ts is not None and ts > mark_ts)
            chosen = after and day < mark_day + d["n_days"] and (most is None or taken < most)
            if chosen:
                taken, last = taken + d["n_files"], (day, ts)
            runs.append(run_no if chosen else None)
        yield pa.RecordBatch.from_arrays([batch.column("feed_id"), batch.column("delivery"), pa.array(runs, pa.int32())],
                                         ["feed_id", "delivery", "run_no"])


def successive_runs(pending: DataFrame) -> DataFrame:
    """``feed_id, delivery, run_no``: the deliveries of a :func:`backlog` that each of a row of runs selects.

    Each run selects as :func:`select_new_files` does from the marks that :func:`next_watermark` gives for the
    run before it. Where a run ends depends on the one before, so a feed's deliveries, not its files, are
    passed through in key order, once for all runs.
    """
    deliveries = (pending.groupBy(*[c for c in pending.columns if c != "object_key"])
                  .agg(F.min("object_key").alias("first_key"), F.count(F.lit(1)).alias("n_files")))
    schema = f"feed_id {dict(pending.dtypes)['feed_id']}, delivery string, run_no int"
    return (deliveries.repartition("feed_id").sortWithinPartitions("feed_id", "first_key")
            .mapInArrow(_number_runs, schema).where(F.col("run_no").isNotNull()))


def files_beyond_window(feeds: DataFrame, listing: DataFrame, marks: DataFrame, today: dt.date) -> DataFrame:
    """Per active feed: valid new files past its day window, and whether the feed is stalled.

    One pass over the feeds' objects counts both the candidates inside the window and the files
    beyond it; a feed is stalled when it has none of the first and some of the second.
    """
    ctx = feed_windows(feeds, marks, today).select(*_CTX_COLS)
    objs = (_under_feed(listing_parts(listing), ctx, 4)
            .where(F.col("arrival_ds").isNotNull() & _after_mark() & _valid()))
    last_day = F.date_format("win_end", DAY_FORMAT)
    empty = F.col("win_end") < F.col("win_start")
    beyond = F.coalesce(empty | (F.col("arrival_ds") > last_day), F.lit(True))
    agg = objs.groupBy("feed_id").agg(
        F.count(F.when(beyond, F.lit(1))).alias("n_beyond"),
        F.min(F.when(beyond, F.col("arrival_ds"))).alias("first_ds"),
        F.count(F.when(_in_window(), F.lit(1))).alias("n_candidates"))
    return (ctx.select("feed_id").join(agg, "feed_id", "left")
            .select("feed_id", F.coalesce("n_beyond", F.lit(0)).cast("bigint").alias("n_beyond"), "first_ds",
                    ((F.coalesce("n_candidates", F.lit(0)) == 0)
                     & (F.coalesce("n_beyond", F.lit(0)) > 0)).alias("stalled")))


def redelivered_archives(feeds: DataFrame, listing: DataFrame) -> DataFrame:
    """Base names a feed received in two or more deliveries, on any landing day."""
    ctx = active_feeds(feeds).select("feed_id", "database", "table_prefix", "pattern")
    objs = _under_feed(listing_parts(listing), ctx, 3).where(_valid())
    key = F.col("object_key")
    return (objs.groupBy("feed_id", base_name(key).alias("base_name"))
            .agg(F.count_distinct(delivery_of(key)).alias("n_deliveries"),
                 F.min(key).alias("first_key"), F.max(key).alias("last_key"))
            .where(F.col("n_deliveries") >= 2)
            .select("feed_id", "base_name", F.col("n_deliveries").cast("bigint"), "first_key", "last_key"))


def feed_lag(feeds: DataFrame, listing: DataFrame, marks: DataFrame) -> DataFrame:
    """Per active feed: how far its mark trails the valid objects that landed after it.

    ``n_pending`` counts objects on any landing day that pass the mark and validity rules (no day
    window or cap); ``first_pending_ds`` and ``newest_ds`` are their least and greatest arrival
    days; ``days_behind`` is the number of days from the mark's day to ``newest_ds`` (0 when nothing
    is pending). One grouped pass over the feeds' objects.
    """
    ctx = (active_feeds(feeds).join(marks.select("feed_id", "mark_ds", "mark_ts"), "feed_id")
           .select("feed_id", "database", "table_prefix", "pattern", "mark_ds", "mark_ts"))
    pending = (_under_feed(listing_parts(listing), ctx, 4)
               .where(F.col("arrival_ds").isNotNull() & _after_mark() & _valid())
               .groupBy("feed_id")
               .agg(F.count(F.lit(1)).alias("n_pending"), F.min("arrival_ds").alias("first_pending_ds"),
                    F.max("arrival_ds").alias("newest_ds")))
    behind = F.date_diff(_strict_day(F.col("newest_ds")), _strict_day(F.col("mark_ds")))
    return (ctx.select("feed_id", "mark_ds", "mark_ts").join(pending, "feed_id", "left")
            .select("feed_id", "mark_ds", "mark_ts", F.coalesce("n_pending", F.lit(0)).cast("bigint").alias("n_pending"),
                    "first_pending_ds", "newest_ds",
                    F.when(F.col("newest_ds").isNull(), F.lit(0)).otherwise(behind).cast("int").alias("days_behind")))
