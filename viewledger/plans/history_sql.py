"""DuckDB reference queries for the history jobs."""

from viewledger.plans.shared_sql import READINGS, days, half_year, seconds_between

_READING_DELTAS = f"""{READINGS},
steps AS (
    SELECT *, lag(collected_at) OVER video AS prev_collected_at,
           views - lag(views) OVER video AS views_gained,
           likes - lag(likes) OVER video AS likes_gained,
           comments - lag(comments) OVER video AS comments_gained,
           views_gained / {days("prev_collected_at", "collected_at")} AS views_per_day
    FROM readings WINDOW video AS (PARTITION BY video_id ORDER BY collected_at))"""

_COMPARED_COLLECTIONS = f"""{READINGS},
collections AS (
    SELECT channel_id, collected_at,
           lag(collected_at) OVER (PARTITION BY channel_id ORDER BY collected_at)
               AS prev_collected_at
    FROM readings GROUP BY 1, 2),
carried AS (
    SELECT c.channel_id, c.collected_at, video_id, views AS prev_views
    FROM collections c
    JOIN readings r ON r.channel_id = c.channel_id AND r.collected_at = c.prev_collected_at),
compared AS (
    SELECT channel_id, collected_at, prev_collected_at, video_id, prev_views, views
    FROM readings FULL JOIN carried USING (channel_id, collected_at, video_id)
    JOIN collections USING (channel_id, collected_at))"""

VIEW_GAINS = f"""
WITH {_READING_DELTAS}
SELECT video_id, collected_at, channel_id, views, prev_collected_at, views_gained, likes_gained,
       comments_gained, views_per_day
FROM steps
"""

HALF_YEAR_GAINS = f"""
WITH {_READING_DELTAS},
spans AS (
    SELECT *, unnest(generate_series(date_trunc('year', prev_collected_at)::TIMESTAMP, collected_at,
                                     INTERVAL 6 MONTH)) AS start
    FROM steps),
shares AS (
    SELECT *, greatest(start, prev_collected_at) AS since,
           least(start + INTERVAL 6 MONTH, collected_at) AS until
    FROM spans),
halves AS (
    SELECT channel_id, start, count(DISTINCT video_id) AS video_count,
           sum(views_per_day * {days("since", "until")}) AS views_gained
    FROM shares WHERE until > since GROUP BY 1, 2)
SELECT c.channel_id, {half_year("c.start")} AS half_year, c.video_count, c.views_gained,
       p.views_gained AS prev_views_gained
FROM halves c
LEFT JOIN halves p ON p.channel_id = c.channel_id AND p.start + INTERVAL 6 MONTH = c.start
"""

TRENDING_VIDEOS = f"""
WITH {_READING_DELTAS},
month_ends AS (
    SELECT *, strftime(collected_at, '%Y-%m') AS month FROM steps
    QUALIFY collected_at = max(collected_at) OVER (PARTITION BY video_id, month))
SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY views_per_day DESC, video_id)::INTEGER
           AS position,
       video_id, channel_id, title, views_gained, views_per_day
FROM month_ends WHERE prev_collected_at IS NOT NULL QUALIFY position <= 50
"""

VIEWS_BY_AGE = f"""
WITH {READINGS},
targets AS (
    SELECT video_id, channel_id, age_days, published_at + to_days(age_days) AS target
    FROM (SELECT *, unnest([30, 90, 365]) AS age_days
          FROM (FROM readings
                QUALIFY collected_at = max(collected_at) OVER (PARTITION BY video_id)))
    WHERE published_at IS NOT NULL)
SELECT t.video_id, age_days, t.channel_id,
       a.views + coalesce((b.views - a.views) * {seconds_between("a.collected_at", "target")}
                          / nullif({seconds_between("a.collected_at", "b.collected_at")}, 0), 0)
           AS views_at_age
FROM targets t
ASOF JOIN readings a ON a.video_id = t.video_id AND t.target >= a.collected_at
ASOF JOIN readings b ON b.video_id = t.video_id AND t.target <= b.collected_at
"""

VIDEO_VERSIONS = f"""
WITH {READINGS},
starts AS (
    SELECT video_id, title, thumbnail_url, collected_at, row_number() OVER video AS n,
           count(*) OVER (PARTITION BY video_id) AS size
    FROM readings WINDOW video AS (PARTITION BY video_id ORDER BY collected_at)
    QUALIFY n = 1 OR title IS DISTINCT FROM lag(title) OVER video
            OR thumbnail_url IS DISTINCT FROM lag(thumbnail_url) OVER video)
SELECT video_id, row_number() OVER versions::INTEGER AS version, title, thumbnail_url,
       collected_at AS valid_from, lead(collected_at) OVER versions AS valid_to,
       coalesce(lead(n) OVER versions, size + 1) - n AS observations
FROM starts WINDOW versions AS (PARTITION BY video_id ORDER BY collected_at)
"""

CHANNEL_GROWTH = f"""
WITH {_COMPARED_COLLECTIONS},
sums AS (
    SELECT channel_id, collected_at, prev_collected_at, count(views) AS video_count,
           sum(views)::BIGINT AS total_views,
           sum(coalesce(views - prev_views, 0))::BIGINT AS kept,
           sum(if(prev_views IS NULL, views, 0))::BIGINT AS added,
           sum(if(views IS NULL, prev_views, 0))::BIGINT AS removed
    FROM compared GROUP BY 1, 2, 3)
SELECT channel_id, collected_at, video_count, total_views, prev_collected_at,
       if(prev_collected_at IS NULL, NULL, kept) AS kept_views_gained,
       if(prev_collected_at IS NULL, NULL, added) AS added_views,
       if(prev_collected_at IS NULL, NULL, removed) AS removed_views,
       kept_views_gained + added_views - removed_views AS views_change
FROM sums
"""

SNAPSHOT_CHANGES = f"""
WITH {_COMPARED_COLLECTIONS}
SELECT channel_id, collected_at, video_id,
       CASE WHEN views IS NULL THEN 'removed' WHEN views < prev_views THEN 'views_fell'
            WHEN collected_at = first_seen THEN 'added'
            WHEN prev_views IS NULL THEN 'returned' END AS change,
       prev_views, views
FROM compared
JOIN (SELECT channel_id, video_id, min(collected_at) AS first_seen FROM readings GROUP BY 1, 2)
USING (channel_id, video_id)
WHERE prev_collected_at IS NOT NULL AND change IS NOT NULL
"""

SNAPSHOT_AS_OF = f"""
WITH {READINGS}
SELECT * FROM readings WHERE collected_at <= TIMESTAMP '2025-07-01'
QUALIFY collected_at = max(collected_at) OVER (PARTITION BY channel_id)
"""

RANK_MOVEMENT = f"""
WITH {READINGS},
ranked AS (
    SELECT channel_id, video_id,
           dense_rank() OVER (PARTITION BY channel_id ORDER BY collected_at DESC) AS age,
           row_number() OVER (PARTITION BY channel_id, collected_at ORDER BY views DESC, video_id)
               AS n
    FROM readings),
latest AS (FROM ranked WHERE age = 1),
earlier AS (FROM ranked WHERE age = 2)
SELECT channel_id, video_id, l.n AS position, e.n AS prev_position,
       CASE WHEN l.n <= 50 AND e.n <= 50
            THEN CASE sign(l.n - e.n) WHEN -1 THEN 'up' WHEN 1 THEN 'down' ELSE 'same' END
            WHEN l.n <= 50 THEN 'entered' ELSE 'left' END AS movement
FROM latest l FULL JOIN earlier e USING (channel_id, video_id)
WHERE (l.n <= 50 OR e.n <= 50) AND channel_id IN (SELECT channel_id FROM earlier)
"""
