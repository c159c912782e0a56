"""DuckDB reference queries for the dashboard jobs."""

from viewledger.plans.shared_sql import (
    DURATION_BAND,
    ENGAGEMENT,
    TOTALS,
    days,
    half_year,
)

_WITH_MULTIPLE = """(
    SELECT *, views / nullif(avg(views) OVER (PARTITION BY channel_id), 0) AS multiple
    FROM videos_current)"""

CURATED_VIDEOS = f"""
SELECT video_id, channel_id, views, {DURATION_BAND} AS band, {ENGAGEMENT} AS engagement_rate,
       CASE WHEN published_at IS NOT NULL
            THEN views / greatest({days("published_at", "collected_at")}, 1) END AS views_per_day,
       100 * views::DOUBLE / nullif(sum(views) OVER (PARTITION BY channel_id), 0)
           AS channel_share_pct,
       rank() OVER (PARTITION BY channel_id ORDER BY views DESC) AS channel_rank,
       rank() OVER (ORDER BY views DESC) AS overall_rank
FROM videos_current
"""

DASHBOARD_CUBE = f"""
SELECT channel_id, year, band, count(*) AS video_count, count(DISTINCT channel_id) AS channel_count,
       {TOTALS}, avg({ENGAGEMENT}) AS avg_engagement_rate
FROM (SELECT *, coalesce(strftime(published_at, '%Y'), 'unknown') AS year,
             coalesce({DURATION_BAND}, 'unknown') AS band
      FROM videos_current)
GROUP BY CUBE (channel_id, year, band) HAVING video_count > 0
"""

PERIOD_COMPARISON = f"""
WITH memberships AS (
    SELECT *, 'year' AS kind, year(published_at) AS n, strftime(published_at, '%Y') AS period
    FROM videos_current
    UNION ALL
    SELECT *, 'half', year(published_at) * 2 + month(published_at) // 7, {half_year("published_at")}
    FROM videos_current),
periods AS (
    SELECT channel_id, kind, n, period, count(*) AS video_count, sum(views)::BIGINT AS total_views,
           avg({ENGAGEMENT}) AS rate
    FROM memberships WHERE published_at IS NOT NULL GROUP BY ALL)
SELECT c.channel_id, c.period, c.video_count, c.total_views, c.rate AS avg_engagement_rate,
       p.video_count AS prev_video_count, p.total_views AS prev_total_views,
       p.rate AS prev_engagement_rate,
       100 * (c.total_views::DOUBLE - p.total_views) / nullif(p.total_views, 0) AS views_change_pct
FROM periods c
LEFT JOIN periods p ON p.channel_id = c.channel_id AND p.kind = c.kind AND p.n = c.n - 1
"""

METRIC_CORRELATION = """
SELECT channel_id, count(*) AS video_count,
       nullif(corr(views, likes), 'NaN'::DOUBLE) AS views_likes,
       nullif(corr(views, comments), 'NaN'::DOUBLE) AS views_comments,
       nullif(corr(likes, comments), 'NaN'::DOUBLE) AS likes_comments
FROM videos_current WHERE views > 1000 GROUP BY ROLLUP (channel_id)
"""

UPLOAD_CADENCE = f"""
WITH dated AS (
    SELECT channel_id, published_at, date_trunc('week', published_at) AS monday,
           lag(published_at) OVER (PARTITION BY channel_id ORDER BY published_at) AS earlier
    FROM videos_current WHERE published_at IS NOT NULL),
gaps AS (
    SELECT *, {days("earlier", "published_at")} AS gap,
           monday - to_weeks(dense_rank() OVER (PARTITION BY channel_id ORDER BY monday)::INTEGER)
               AS streak
    FROM dated)
SELECT channel_id, count(*) AS video_count, median(gap) AS median_gap_days,
       max(gap) AS longest_gap_days, max(weeks) AS longest_week_streak
FROM (SELECT *, count(DISTINCT monday) OVER (PARTITION BY channel_id, streak) AS weeks FROM gaps)
GROUP BY channel_id
"""

PUBLISH_SLOT_PERFORMANCE = f"""
SELECT isodow(published_at)::INTEGER AS weekday, hour(published_at)::INTEGER AS hour,
       count(*) AS video_count, median(views) AS median_views, avg(multiple) AS avg_views_multiple,
       avg({ENGAGEMENT}) AS avg_engagement_rate
FROM {_WITH_MULTIPLE} WHERE published_at IS NOT NULL GROUP BY 1, 2
"""

# DuckDB lowercases one character at a time, so apply Unicode's two special casing rules first.
TITLE_TERM_PERFORMANCE = rf"""
WITH lowered AS (
    SELECT *, lower(regexp_replace(replace(title, 'İ', 'i' || chr(775)),
                                   '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS words
    FROM {_WITH_MULTIPLE})
SELECT term, count(*) AS video_count, count(DISTINCT channel_id) AS channel_count,
       sum(views)::BIGINT AS total_views, avg(multiple) AS avg_views_multiple
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(words, '[\pL\pM\p{{Nd}}]+'))) AS term
      FROM lowered)
GROUP BY term
"""

VIRAL_TIERS = """
WITH RECURSIVE levels AS (
    SELECT video_id, channel_id, views, 0 AS tier FROM videos_current
    UNION ALL
    SELECT video_id, channel_id, views, tier + 1 FROM levels
    WINDOW level AS (PARTITION BY channel_id)
    QUALIFY views > 0 AND views::HUGEINT * count(*) OVER level > 2 * sum(views) OVER level)
SELECT *, avg(views) OVER (PARTITION BY channel_id, tier) AS tier_mean_views
FROM levels QUALIFY tier = max(tier) OVER (PARTITION BY video_id)
"""
