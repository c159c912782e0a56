"""Expected results of the maintenance jobs, as DuckDB queries."""

from viewledger.plans.shared_sql import CONTROL_TOTALS, DURATION_TEXT, READINGS

CSV_EXPORT = f"""
SELECT * REPLACE (nullif(video_id, '') AS video_id, nullif(channel_id, '') AS channel_id,
                  nullif(title, '') AS title, nullif(thumbnail_url, '') AS thumbnail_url),
       published_at::DATE AS published_date, {DURATION_TEXT} AS duration_text
FROM videos_current
"""

CSV_BACKUP = f"""
WITH {READINGS}
SELECT strftime(collected_at, 'snapshot_%Y%m%d') AS backup, channel_id, collected_at,
       count(*) AS video_count, {CONTROL_TOTALS},
       sum(coalesce(length(title), 0))::BIGINT AS title_chars
FROM readings GROUP BY 1, 2, 3
"""

COMPACT_HISTORY = """
SELECT strftime(collected_at, '%Y-%m') AS month, sum(copies)::BIGINT AS rows_before,
       count(*) AS rows_after, count(DISTINCT video_id) AS video_count,
       count(DISTINCT channel_id) AS channel_count, sum(views)::BIGINT AS total_views
FROM (SELECT *, count(*) AS copies FROM videos_history GROUP BY ALL) GROUP BY 1
"""

STORE_AUDIT = f"""
WITH {READINGS},
latest AS (
    SELECT * FROM readings QUALIFY collected_at = max(collected_at) OVER (PARTITION BY channel_id)),
differences AS (
    SELECT channel_id, count(DISTINCT video_id) AS n
    FROM ((FROM latest EXCEPT FROM videos_current) UNION (FROM videos_current EXCEPT FROM latest))
    GROUP BY 1),
s AS (SELECT channel_id, max(collected_at) AS t, count(*) AS n FROM videos_current GROUP BY 1),
h AS (SELECT channel_id, max(collected_at) AS t, count(*) AS n FROM latest GROUP BY 1)
SELECT channel_id, s.t AS snapshot_at, h.t AS history_at, coalesce(s.n, 0) AS snapshot_rows,
       coalesce(h.n, 0) AS history_rows, coalesce(d.n, 0) AS differing_videos,
       CASE WHEN s.t IS NULL THEN 'no_snapshot' WHEN h.t IS NULL THEN 'no_history'
            WHEN s.t < h.t THEN 'snapshot_behind' WHEN h.t < s.t THEN 'history_behind'
            WHEN d.n > 0 THEN 'rows_differ' ELSE 'ok' END AS status
FROM s FULL JOIN h USING (channel_id) LEFT JOIN differences d USING (channel_id)
"""

STORE_REPAIR = f"""
WITH missing AS (FROM videos_current ANTI JOIN videos_history USING (video_id, collected_at)),
repaired AS (
    SELECT * FROM (FROM videos_history UNION FROM missing)
    QUALIFY collected_at = max(collected_at) OVER (PARTITION BY channel_id)),
changes AS (
    SELECT channel_id, count(*) - count(a.views) AS videos_added,
           count(*) - count(b.views) AS videos_removed,
           count(*) FILTER (a.views IS NOT NULL AND b.views IS NOT NULL AND a IS DISTINCT FROM b)
               AS videos_updated,
           count(b.views) AS snapshot_rows, coalesce(sum(b.views), 0)::BIGINT AS total_views
    FROM videos_current a FULL JOIN repaired b USING (channel_id, video_id) GROUP BY 1)
SELECT channel_id, status AS status_before,
       (SELECT count(*) FROM missing m WHERE m.channel_id = changes.channel_id) AS history_added,
       changes.* EXCLUDE (channel_id)
FROM changes JOIN ({STORE_AUDIT}) USING (channel_id)
"""

SNAPSHOT_QUALITY = """
SELECT channel_id, count(*) AS video_count,
       count(*) FILTER (title IS NULL OR replace(title, ' ', '') = '' OR title = 'Sem título')
           AS untitled,
       count(*) FILTER (published_at IS NULL) AS undated,
       count(*) FILTER (views <= 0) AS no_views,
       count(*) FILTER (likes IS NULL OR comments IS NULL) AS hidden_counters,
       count(*) FILTER (likes > views) AS likes_over_views,
       count(*) FILTER (duration_s IS NULL OR duration_s <= 0) AS no_duration,
       count(*) FILTER (thumbnail_url IS NULL OR thumbnail_url = '') AS no_thumbnail
FROM videos_current GROUP BY channel_id
"""
