"""Reference SQL (DuckDB dialect) stating what the discovery and watermark jobs return.

Each constant reads the deployment tables as views named after them. The SQL takes the direct route
(one window over all of a feed's files) and serves as an independent statement of the result.
The run date is 2024-06-30, as in :data:`lakeload.params.DEFAULT_RUN`.
"""

_MARKS = """
latest AS (
  SELECT feed_id, max(commit_seq) AS seq,
         arg_max(datahub_ds, commit_seq) AS ds, arg_max(datahub_ts, commit_seq) AS ts
  FROM watermark_commits GROUP BY feed_id),
marks AS (
  SELECT f.feed_id, f.hwm_id,
         CASE WHEN l.feed_id IS NULL THEN f.start_ds ELSE l.ds END AS mark_ds,
         CASE WHEN l.feed_id IS NULL THEN f.start_ts ELSE l.ts END AS mark_ts,
         l.feed_id IS NOT NULL AS from_commit, l.seq AS commit_seq
  FROM feed_specs f LEFT JOIN latest l USING (feed_id))"""

_WINDOWS = _MARKS + """,
win AS (
  SELECT f.feed_id, f.database, f.table_prefix, f.pattern, f.max_objects, m.mark_ds, m.mark_ts,
         CASE WHEN regexp_full_match(m.mark_ds, '[0-9]{8}') THEN try_strptime(m.mark_ds, '%Y%m%d')::DATE END
           AS win_start,
         CASE WHEN f.max_days IS NULL OR f.max_days = 0 THEN 1 ELSE f.max_days END AS d,
         least(win_start + (d - 1), DATE '2024-06-30') AS win_end,
         win_start + d AS win_end_unclamped
  FROM feed_specs f JOIN marks m USING (feed_id) WHERE f.active)"""

_PARTS = """,
parts AS (
  SELECT object_key, size_bytes, string_split(object_key, '/') AS segs FROM landing_objects),
p AS (
  SELECT object_key, size_bytes, segs[1] AS db, segs[2] AS prefix, len(segs) AS nseg,
         CASE WHEN starts_with(segs[3], 'datahub_ds=') THEN substr(segs[3], 12) END AS arrival_ds,
         CASE WHEN starts_with(segs[4], 'datahub_ts=') THEN substr(segs[4], 12) END AS arrival_ts,
         array_to_string(segs[1:4], '/') AS delivery
  FROM parts)"""

_INVENTORY = _WINDOWS + _PARTS + """,
inv AS (
  SELECT w.feed_id, p.object_key, p.size_bytes, p.arrival_ds, p.arrival_ts, p.delivery,
         w.pattern, w.max_objects, w.mark_ds, w.mark_ts, w.database, w.table_prefix
  FROM p JOIN win w ON p.db = w.database AND p.prefix = w.table_prefix
  WHERE p.nseg >= 4 AND regexp_full_match(p.arrival_ds, '[0-9]{8}')
    AND try_strptime(p.arrival_ds, '%Y%m%d')::DATE BETWEEN w.win_start AND w.win_end),
flags AS (
  SELECT *,
         coalesce(arrival_ds > mark_ds OR (arrival_ds = mark_ds AND (mark_ts = '' OR arrival_ts > mark_ts)), false)
           AS after_mark,
         size_bytes > 0 AND coalesce(pattern IS NULL OR regexp_matches(object_key, pattern), false) AS valid
  FROM inv)"""


def _selection(excluded: bool) -> str:
    exclusion = """
    AND NOT EXISTS (SELECT 1 FROM excluded_keys e
                    WHERE e.feed_id = flags.feed_id
                      AND e.relative_key = substr(flags.object_key,
                                                  length(flags.database || '/' || flags.table_prefix || '/') + 1))"""
    return _INVENTORY + """,
cands AS (SELECT * FROM flags WHERE after_mark AND valid""" + (exclusion if excluded else "") + """),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY feed_id ORDER BY object_key) AS INTEGER) AS position,
         count(*) OVER (PARTITION BY feed_id) AS total
  FROM cands),
cut AS (SELECT feed_id, delivery AS delivery_n FROM numbered WHERE position = max_objects),
sel AS (
  SELECT n.* FROM numbered n LEFT JOIN cut USING (feed_id)
  WHERE n.max_objects IS NULL OR n.total <= n.max_objects OR n.position <= n.max_objects
     OR n.delivery = cut.delivery_n)"""


_SELECTION = _selection(False)

RESOLVED_MARKS_SQL = "WITH" + _MARKS + """
SELECT feed_id, hwm_id, mark_ds, mark_ts, from_commit, commit_seq FROM marks"""

WATERMARK_REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT feed_id, commit_seq, datahub_ds, datahub_ts FROM watermark_commits),
l AS (
  SELECT *, lag(commit_seq) OVER w AS prev_commit_seq, lag(datahub_ds) OVER w AS prev_ds,
         lag(datahub_ts) OVER w AS prev_ts
  FROM c WINDOW w AS (PARTITION BY feed_id ORDER BY commit_seq))
SELECT feed_id, commit_seq, datahub_ds, datahub_ts, prev_commit_seq, prev_ds, prev_ts FROM l
WHERE prev_commit_seq IS NOT NULL
  AND (datahub_ds < prev_ds OR (datahub_ds = prev_ds AND datahub_ts < prev_ts))"""

LANDING_KEY_PARTS_SQL = """
WITH parts AS (SELECT object_key, string_split(object_key, '/') AS segs FROM landing_objects)
SELECT object_key, segs[1] AS database, segs[2] AS table_name,
       CASE WHEN starts_with(segs[3], 'datahub_ds=') THEN substr(segs[3], 12) END AS arrival_ds,
       CASE WHEN starts_with(segs[4], 'datahub_ts=') THEN substr(segs[4], 12) END AS arrival_ts,
       CASE WHEN len(segs) >= 5 THEN array_to_string(segs[1:4], '/') END AS delivery_prefix,
       segs[len(segs)] AS base_name
FROM parts"""

ACTIVE_FEED_OBJECTS_SQL = """
WITH parts AS (SELECT object_key, string_split(object_key, '/') AS segs FROM landing_objects)
SELECT f.feed_id, p.object_key FROM parts p
JOIN feed_specs f ON f.active AND p.segs[1] = f.database AND p.segs[2] = f.table_prefix AND len(p.segs) >= 3"""

DAY_WINDOW_SQL = "WITH" + _WINDOWS + """
SELECT feed_id, strftime(day, '%Y%m%d') AS day_ds, CAST(date_diff('day', win_start, day) + 1 AS INTEGER) AS day_no
FROM win, LATERAL (SELECT unnest(generate_series(win_start, win_end, INTERVAL 1 DAY))::DATE AS day)
WHERE win_start <= win_end"""

DAY_WINDOW_UNCLAMPED_SQL = "WITH" + _WINDOWS + """
SELECT feed_id, strftime(day, '%Y%m%d') AS day_ds, CAST(date_diff('day', win_start, day) + 1 AS INTEGER) AS day_no
FROM win, LATERAL (SELECT unnest(generate_series(win_start, win_end_unclamped, INTERVAL 1 DAY))::DATE AS day)
WHERE win_start <= win_end_unclamped"""

LANDING_INVENTORY_SQL = "WITH" + _INVENTORY + """
SELECT feed_id, object_key, size_bytes, arrival_ds, arrival_ts FROM inv"""

AFTER_WATERMARK_SQL = "WITH" + _INVENTORY + """
SELECT feed_id, object_key, arrival_ds, arrival_ts FROM flags WHERE after_mark"""

VALID_OBJECTS_SQL = "WITH" + _INVENTORY + """
SELECT feed_id, object_key, size_bytes FROM flags WHERE valid"""

SORTED_CANDIDATES_SQL = "WITH" + _SELECTION + """
SELECT feed_id, object_key, position FROM numbered"""

CAPPED_SELECTION_SQL = "WITH" + _SELECTION + """
SELECT feed_id, object_key, position FROM sel"""

NEW_FILES_SQL = "WITH" + _SELECTION + """
SELECT feed_id, object_key, size_bytes, arrival_ds, arrival_ts, position FROM sel"""

NEW_FILES_EXCLUDING_SQL = "WITH" + _selection(True) + """
SELECT feed_id, object_key, position FROM sel"""

FIXED_BATCHES_SQL = "WITH" + _SELECTION + """
, ranked AS (SELECT feed_id, object_key, row_number() OVER (PARTITION BY feed_id ORDER BY object_key) AS r FROM sel)
SELECT feed_id, object_key, CAST((r - 1) // 100 + 1 AS INTEGER) AS batch_no,
       'batch_' || CAST((r - 1) // 100 + 1 AS VARCHAR) AS batch_name
FROM ranked"""

SELECTION_SUMMARY_SQL = "WITH" + _SELECTION + """
SELECT f.feed_id, CAST(count(s.object_key) AS BIGINT) AS num_keys, min(s.object_key) AS first_key,
       max(s.object_key) AS last_key
FROM feed_specs f LEFT JOIN sel s USING (feed_id) WHERE f.active GROUP BY f.feed_id"""

NEXT_MARKS_SQL = "WITH" + _SELECTION + """
SELECT feed_id, arg_max(arrival_ds, object_key) AS new_ds, arg_max(arrival_ts, object_key) AS new_ts
FROM sel GROUP BY feed_id"""

FILES_BEYOND_WINDOW_SQL = "WITH" + _WINDOWS + _PARTS + """,
objs AS (
  SELECT w.feed_id, p.arrival_ds,
         w.win_end < w.win_start OR w.win_start IS NULL OR p.arrival_ds > strftime(w.win_end, '%Y%m%d') AS beyond,
         regexp_full_match(p.arrival_ds, '[0-9]{8}')
           AND try_strptime(p.arrival_ds, '%Y%m%d')::DATE BETWEEN w.win_start AND w.win_end AS in_window
  FROM p JOIN win w ON p.db = w.database AND p.prefix = w.table_prefix
  WHERE p.nseg >= 4 AND p.arrival_ds IS NOT NULL
    AND coalesce(p.arrival_ds > w.mark_ds OR (p.arrival_ds = w.mark_ds AND (w.mark_ts = '' OR p.arrival_ts > w.mark_ts)), false)
    AND p.size_bytes > 0 AND coalesce(w.pattern IS NULL OR regexp_matches(p.object_key, w.pattern), false))
SELECT w.feed_id, CAST(count(*) FILTER (WHERE o.beyond) AS BIGINT) AS n_beyond,
       min(o.arrival_ds) FILTER (WHERE o.beyond) AS first_ds,
       count(*) FILTER (WHERE o.in_window) = 0 AND count(*) FILTER (WHERE o.beyond) > 0 AS stalled
FROM win w LEFT JOIN objs o USING (feed_id) GROUP BY w.feed_id"""

REDELIVERED_ARCHIVES_SQL = """
WITH parts AS (SELECT object_key, size_bytes, string_split(object_key, '/') AS segs FROM landing_objects),
o AS (
  SELECT f.feed_id, p.object_key, p.segs[len(p.segs)] AS base_name, array_to_string(p.segs[1:4], '/') AS delivery
  FROM parts p JOIN feed_specs f
    ON f.active AND p.segs[1] = f.database AND p.segs[2] = f.table_prefix AND len(p.segs) >= 3
  WHERE p.size_bytes > 0 AND coalesce(f.pattern IS NULL OR regexp_matches(p.object_key, f.pattern), false))
SELECT feed_id, base_name, CAST(count(DISTINCT delivery) AS BIGINT) AS n_deliveries,
       min(object_key) AS first_key, max(object_key) AS last_key
FROM o GROUP BY feed_id, base_name HAVING count(DISTINCT delivery) >= 2"""

FEED_LAG_SQL = "WITH" + _MARKS + _PARTS + """,
ctx AS (SELECT f.feed_id, f.database, f.table_prefix, f.pattern, m.mark_ds, m.mark_ts
        FROM feed_specs f JOIN marks m USING (feed_id) WHERE f.active),
pending AS (
  SELECT c.feed_id, count(*) AS n, min(p.arrival_ds) AS first_ds, max(p.arrival_ds) AS newest_ds
  FROM p JOIN ctx c ON p.db = c.database AND p.prefix = c.table_prefix
  WHERE p.nseg >= 4 AND p.arrival_ds IS NOT NULL
    AND coalesce(p.arrival_ds > c.mark_ds OR (p.arrival_ds = c.mark_ds AND (c.mark_ts = '' OR p.arrival_ts > c.mark_ts)), false)
    AND p.size_bytes > 0 AND coalesce(c.pattern IS NULL OR regexp_matches(p.object_key, c.pattern), false)
  GROUP BY c.feed_id)
SELECT c.feed_id, c.mark_ds, c.mark_ts, CAST(coalesce(pending.n, 0) AS BIGINT) AS n_pending,
       pending.first_ds AS first_pending_ds, pending.newest_ds,
       CAST(CASE WHEN pending.newest_ds IS NULL THEN 0
                 ELSE date_diff('day',
                        CASE WHEN regexp_full_match(c.mark_ds, '[0-9]{8}') THEN try_strptime(c.mark_ds, '%Y%m%d')::DATE END,
                        CASE WHEN regexp_full_match(pending.newest_ds, '[0-9]{8}')
                             THEN try_strptime(pending.newest_ds, '%Y%m%d')::DATE END) END AS INTEGER) AS days_behind
FROM ctx c LEFT JOIN pending USING (feed_id)"""
