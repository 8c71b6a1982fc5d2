"""Discovery and watermark jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from lakeload.jobs import discovery as jd
from lakeload.jobs import discovery_sql as q
from lakeload.jobs import state as js
from tests.compare import assert_same_rows

CASES = [
    (jd.parse_landing_key, q.LANDING_KEY_PARTS_SQL),
    (jd.active_feeds, q.ACTIVE_FEED_OBJECTS_SQL),
    (jd.day_window, q.DAY_WINDOW_SQL),
    (jd.day_window_unclamped, q.DAY_WINDOW_UNCLAMPED_SQL),
    (jd.landing_inventory, q.LANDING_INVENTORY_SQL),
    (jd.after_watermark, q.AFTER_WATERMARK_SQL),
    (jd.valid_objects, q.VALID_OBJECTS_SQL),
    (jd.sorted_distinct_keys, q.SORTED_CANDIDATES_SQL),
    (jd.limit_whole_deliveries, q.CAPPED_SELECTION_SQL),
    (jd.discover_new_files, q.NEW_FILES_SQL),
    (jd.exclude_keys, q.NEW_FILES_EXCLUDING_SQL),
    (jd.fixed_batches, q.FIXED_BATCHES_SQL),
    (jd.manifest_summary, q.SELECTION_SUMMARY_SQL),
    (jd.next_watermark, q.NEXT_MARKS_SQL),
    (jd.files_beyond_window, q.FILES_BEYOND_WINDOW_SQL),
    (jd.redelivered_archives, q.REDELIVERED_ARCHIVES_SQL),
    (jd.feed_lag, q.FEED_LAG_SQL),
    (js.resolve_watermark, q.RESOLVED_MARKS_SQL),
    (js.watermark_regressions, q.WATERMARK_REGRESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)


def test_capped_catch_up_laws(spark, tables_dir):
    from lakeload.jobs.context import JobContext
    from lakeload.operators import discovery as disc
    from lakeload.plans.catch_up import capped_catch_up
    from lakeload.session import new_run_folder

    ctx = JobContext(spark, tables_dir)
    runs = capped_catch_up(spark, ctx.feeds, ctx.listing, ctx.marks(), ctx.run.today, new_run_folder(spark, "laws"))
    rows = [(r.feed_id, r.object_key, r.run_no) for r in runs.collect()]
    keys = [k for _, k, _ in rows]
    assert len(keys) == len(set(keys))
    by_delivery = {}
    for feed, key, run_no in rows:
        by_delivery.setdefault("/".join(key.split("/")[:4]), set()).add(run_no)
    assert all(len(v) == 1 for v in by_delivery.values())
    per_feed = {}
    for feed, key, run_no in rows:
        per_feed.setdefault(feed, {}).setdefault(run_no, []).append(key)
    for feed_runs in per_feed.values():
        ordered = [feed_runs[n] for n in sorted(feed_runs)]
        assert all(max(a) < min(b) for a, b in zip(ordered, ordered[1:]))
    first = disc.select_new_files(ctx.feeds, ctx.listing, ctx.marks(), ctx.run.today)
    assert sorted(r.object_key for r in first.collect()) == sorted(k for _, k, n in rows if n == 1)


def test_all_runs_of_a_backlog_equal_runs_made_one_by_one(spark):
    import datetime as dt
    import random

    from lakeload.operators import discovery as disc
    from lakeload.plans.catch_up import capped_catch_up
    from lakeload.session import new_run_folder

    rng, today = random.Random(3), dt.date(2024, 1, 20)
    # Made-up feeds and landing keys; some lie beside the time folders or in none of a valid name.
    limits = [(7, 3), (2, 1), (None, None), (0, 4), (3, 0), (30, 100)]
    feeds = [(k, "db", f"t{k}", None, True, *limit) for k, limit in enumerate(limits)]
    marks = [(0, "20240102", "010000"), (1, "20240101", ""), (2, "20240103", None), (3, "20240101", ""), (4, "20240101", ""), (5, "20240101", "")]
    keys = set()
    for k in range(len(limits)):
        for _ in range(40):
            folder = f"db/t{k}/datahub_ds=202401{rng.choice([1, 2, 3, 4, 5, 8, 9, 19, 21, 45]):02d}"
            time = rng.choice(["datahub_ts=010000/", "datahub_ts=020000/", "datahub_ts=030000/", "", "other/"])
            keys |= {f"{folder}/{time}{n}.zip" for n in range(rng.randint(1, 3))}
    feeds = spark.createDataFrame(feeds, "feed_id long, database string, table_prefix string, pattern string, active boolean, "
                                         "max_days int, max_objects int")
    listing = spark.createDataFrame([(key, rng.choice([0, 1, 1, 1])) for key in sorted(keys)], "object_key string, size_bytes long")
    schema = "feed_id long, mark_ds string, mark_ts string"
    found = capped_catch_up(spark, feeds, listing, spark.createDataFrame(marks, schema), today, new_run_folder(spark, "runs"))

    wanted, run_no, now = set(), 1, {m[0]: m for m in marks}
    while chosen := disc.select_new_files(feeds, listing, spark.createDataFrame(list(now.values()), schema), today).collect():
        wanted |= {(r["feed_id"], r["object_key"], run_no) for r in chosen}
        for r in sorted(chosen, key=lambda r: r["object_key"]):
            now[r["feed_id"]] = (r["feed_id"], r["arrival_ds"], r["arrival_ts"])
        run_no += 1
    assert run_no > 5
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(wanted) and set(rows) == wanted


def test_the_work_of_a_catch_up_does_not_grow_with_its_runs(spark):
    import datetime as dt

    from lakeload.plans.catch_up import capped_catch_up
    from lakeload.session import new_run_folder

    feeds = spark.createDataFrame([(1, "db", "t", None, True, 7, 1)], "feed_id long, database string, table_prefix string, "
                                                                      "pattern string, active boolean, max_days int, max_objects int")
    marks = spark.createDataFrame([(1, "20240101", "")], "feed_id long, mark_ds string, mark_ts string")
    listing = spark.createDataFrame([(f"db/t/datahub_ds=20240101/datahub_ts={k:06d}/a.zip", 1) for k in range(30)],
                                    "object_key string, size_bytes long")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("catch-up", "thirty runs")
    try:
        runs = capped_catch_up(spark, feeds, listing, marks, dt.date(2024, 6, 30), new_run_folder(spark, "runs")).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(r["run_no"] for r in runs) == list(range(1, 31))
    assert len(tracker.getJobIdsForGroup("catch-up")) < 30


def test_skipping_gaps_changes_only_stalled_feeds(spark, tables_dir):
    from lakeload.jobs.context import JobContext
    from lakeload.operators import discovery as disc

    ctx = JobContext(spark, tables_dir)
    marks = ctx.marks()
    plain = {(r.feed_id, r.object_key, r.position)
             for r in disc.select_new_files(ctx.feeds, ctx.listing, marks, ctx.run.today).collect()}
    skipping = {(r.feed_id, r.object_key, r.position)
                for r in disc.select_new_files(ctx.feeds, ctx.listing, marks, ctx.run.today, skip_gaps=True).collect()}
    gaps = {r.feed_id: r for r in disc.files_beyond_window(ctx.feeds, ctx.listing, marks, ctx.run.today).collect()}
    stalled = {f for f, r in gaps.items() if r.stalled}
    assert {t for t in plain if t[0] not in stalled} == {t for t in skipping if t[0] not in stalled}
    assert not any(t[0] in stalled for t in plain)
    for feed in stalled:
        picked = [t for t in skipping if t[0] == feed]
        if gaps[feed].first_ds <= ctx.run.today.strftime("%Y%m%d"):
            assert picked
        assert all(k.split("/")[2][len("datahub_ds="):] >= gaps[feed].first_ds for _, k, _ in picked)
