"""DuckDB SQL equivalents of the standard reports."""

from viewledger.plans.shared_sql import (
    DURATION_BAND,
    DURATION_TEXT,
    ENGAGEMENT,
    TOTALS,
    days,
    rounded_ratio,
)

_LIKE_RATE = f"{rounded_ratio('100::HUGEINT * likes', 'views', 2)} AS like_rate"
_COMMENT_RATE = (
    f"{rounded_ratio('100::HUGEINT * comments', 'views', 2)} AS comment_rate"
)
_ENGAGEMENT_RATE = rounded_ratio("100 * (likes::HUGEINT + comments)", "views", 2)
_AVG_VIEWS = f"{rounded_ratio('sum(views)', 'count(views)', 0)} AS avg_views"
_MEANS = f"""{_AVG_VIEWS}, {rounded_ratio("sum(likes)", "count(likes)", 0)} AS avg_likes,
       {rounded_ratio("sum(comments)", "count(comments)", 0)} AS avg_comments"""
_AVG_ENGAGEMENT = (
    f"round(avg({ENGAGEMENT})::DECIMAL(38, 10), 2)::DOUBLE AS avg_engagement_rate"
)
_AVG_MINUTES = f"{rounded_ratio('sum(duration_s)', '60 * count(duration_s)', 1)} AS avg_duration_min"
_PUBLISHED_RANGE = (
    "min(published_at) AS first_published_at, max(published_at) AS last_published_at"
)
_KPIS = f"""count(*) AS video_count, {TOTALS}, {_MEANS}, {_AVG_ENGAGEMENT}, {_AVG_MINUTES}, {_PUBLISHED_RANGE},
       round({days("min(published_at)", "TIMESTAMP '2026-01-22'")}) AS days_since_first"""
_PEER_BASELINES = """sum(views) OVER peers AS views_sum, count(views) OVER peers AS views_count,
       sum(likes) OVER peers AS likes_sum, count(likes) OVER peers AS likes_count"""
_IS_VIRAL = """(views::HUGEINT * views_count > 2 * views_sum
       OR likes::HUGEINT * likes_count > 2 * likes_sum)"""
_MULTIPLES = f"""{rounded_ratio("views::HUGEINT * views_count", "views_sum", 2)} AS views_multiple,
       {rounded_ratio("likes::HUGEINT * likes_count", "likes_sum", 2)} AS likes_multiple"""

TOP_VIEWED = f"""
SELECT video_id, title, published_at, views, likes, comments, {DURATION_TEXT} AS duration_text,
       thumbnail_url, {_LIKE_RATE}, {_COMMENT_RATE}, {_ENGAGEMENT_RATE} AS engagement_rate
FROM videos_current ORDER BY views DESC, video_id LIMIT 50
"""

TOP_LIKED = f"""
SELECT video_id, title, published_at, likes, views, comments, thumbnail_url, {_LIKE_RATE}
FROM videos_current ORDER BY likes DESC NULLS LAST, video_id LIMIT 50
"""

TOP_COMMENTED = f"""
SELECT video_id, title, published_at, comments, views, likes, thumbnail_url, {_COMMENT_RATE}
FROM videos_current ORDER BY comments DESC NULLS LAST, video_id LIMIT 50
"""

TOP_OVERLAP = """
SELECT video_id, title, views, likes, comments, thumbnail_url,
       row_number() OVER (ORDER BY views DESC NULLS LAST, video_id) <= 100 AS in_top_views,
       row_number() OVER (ORDER BY likes DESC NULLS LAST, video_id) <= 100 AS in_top_likes,
       row_number() OVER (ORDER BY comments DESC NULLS LAST, video_id) <= 100 AS in_top_comments
FROM videos_current QUALIFY in_top_views OR in_top_likes OR in_top_comments
"""

TOP_ENGAGEMENT = f"""
SELECT video_id, title, published_at, views, likes, comments, thumbnail_url,
       {_ENGAGEMENT_RATE} AS engagement_rate, {_LIKE_RATE}, {_COMMENT_RATE}
FROM videos_current WHERE views > 10000
ORDER BY engagement_rate DESC NULLS LAST, video_id LIMIT 50
"""

VIRAL_OUTLIERS = f"""
SELECT video_id, title, published_at, views, likes, comments, thumbnail_url, {_MULTIPLES}
FROM (SELECT *, {_PEER_BASELINES} FROM videos_current WINDOW peers AS ())
WHERE {_IS_VIRAL} ORDER BY views DESC, video_id LIMIT 50
"""

METRIC_SCATTER = f"""
SELECT video_id, title, views, likes, comments, {_LIKE_RATE}, {_COMMENT_RATE}, thumbnail_url
FROM videos_current WHERE views > 1000
"""

YEARLY_TREND = f"""
SELECT strftime(published_at, '%Y') AS year, count(*) AS video_count, {TOTALS}, {_MEANS},
       {_AVG_ENGAGEMENT}
FROM videos_current GROUP BY 1
"""

MONTHLY_TREND = f"""
SELECT strftime(published_at, '%Y-%m') AS month, count(*) AS video_count, {TOTALS}, {_AVG_VIEWS},
       {_AVG_MINUTES}
FROM videos_current WHERE published_at >= TIMESTAMP '2024-01-22' GROUP BY 1
"""

DURATION_BANDS = f"""
SELECT band, count(video_id) AS video_count, {_MEANS}, {_AVG_ENGAGEMENT}
FROM (VALUES ('long'), ('medium'), ('short')) bands(band) LEFT JOIN videos_current ON band = {DURATION_BAND}
GROUP BY band
"""

FIRST_VS_LAST = f"""
SELECT 'first' AS cohort, {_MEANS}, {_PUBLISHED_RANGE}
FROM (SELECT * FROM videos_current ORDER BY published_at NULLS FIRST, video_id LIMIT 10)
UNION ALL
SELECT 'last' AS cohort, {_MEANS}, {_PUBLISHED_RANGE}
FROM (SELECT * FROM videos_current ORDER BY published_at DESC NULLS LAST, video_id LIMIT 10)
"""

CHANNEL_KPIS = f"SELECT {_KPIS} FROM videos_current"

PUBLISHING_GROWTH = """
WITH months AS (
    SELECT date_trunc('month', published_at) AS start, count(*) AS n FROM videos_current GROUP BY 1)
SELECT strftime(m.start, '%Y-%m') AS month, m.n AS video_count, p.n AS prev_video_count,
       m.n - coalesce(p.n, 0) AS count_change
FROM months m LEFT JOIN months p ON p.start + INTERVAL 1 MONTH = m.start
ORDER BY m.start DESC NULLS LAST LIMIT 24
"""

RANKINGS_BY_CHANNEL = f"""
WITH entries AS (
    SELECT *, 'views' AS metric, views::DOUBLE AS metric_value FROM videos_current
    UNION ALL SELECT *, 'likes', likes FROM videos_current
    UNION ALL SELECT *, 'comments', comments FROM videos_current
    UNION ALL SELECT *, 'engagement', {_ENGAGEMENT_RATE} FROM videos_current WHERE views > 10000)
SELECT channel_id, metric, row_number() OVER list::INTEGER AS position, video_id, title,
       metric_value
FROM entries
WINDOW list AS (PARTITION BY channel_id, metric ORDER BY metric_value DESC NULLS LAST, video_id)
QUALIFY position <= 50
"""

VIRAL_OUTLIERS_BY_CHANNEL = f"""
SELECT channel_id,
       row_number() OVER (PARTITION BY channel_id ORDER BY views DESC, video_id)::INT AS position,
       video_id, views, likes, {_MULTIPLES}
FROM (SELECT *, {_PEER_BASELINES} FROM videos_current WINDOW peers AS (PARTITION BY channel_id))
WHERE {_IS_VIRAL} QUALIFY position <= 50
"""

KPIS_BY_CHANNEL = f"SELECT channel_id, {_KPIS} FROM videos_current GROUP BY channel_id"

FIRST_VS_LAST_BY_CHANNEL = f"""
WITH members AS (
    SELECT *, 'first' AS cohort FROM videos_current
    QUALIFY row_number() OVER (
        PARTITION BY channel_id ORDER BY published_at NULLS FIRST, video_id) <= 10
    UNION ALL
    SELECT *, 'last' FROM videos_current
    QUALIFY row_number() OVER (
        PARTITION BY channel_id ORDER BY published_at DESC NULLS LAST, video_id) <= 10)
SELECT channel_id, cohort, {_MEANS}, {_PUBLISHED_RANGE} FROM members GROUP BY channel_id, cohort
"""

PUBLISHING_GROWTH_BY_CHANNEL = """
WITH months AS (
    SELECT channel_id, date_trunc('month', published_at) AS start, count(*) AS n
    FROM videos_current GROUP BY 1, 2)
SELECT m.channel_id, strftime(m.start, '%Y-%m') AS month, m.n AS video_count,
       p.n AS prev_video_count, m.n - coalesce(p.n, 0) AS count_change
FROM months m
LEFT JOIN months p ON p.channel_id = m.channel_id AND p.start + INTERVAL 1 MONTH = m.start
QUALIFY row_number() OVER (PARTITION BY m.channel_id ORDER BY m.start DESC NULLS LAST) <= 24
"""

PUBLISH_REPORTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, count(*) AS row_count, sum({views_expr})::BIGINT AS views_sum
        FROM ({query})"""
    for name, query, views_expr in [
        ("top_viewed", TOP_VIEWED, "views"),
        ("top_liked", TOP_LIKED, "views"),
        ("top_commented", TOP_COMMENTED, "views"),
        ("top_overlap", TOP_OVERLAP, "views"),
        ("top_engagement", TOP_ENGAGEMENT, "views"),
        ("yearly_trend", YEARLY_TREND, "total_views"),
        ("monthly_trend", MONTHLY_TREND, "total_views"),
        ("duration_bands", DURATION_BANDS, "NULL::BIGINT"),
        ("first_vs_last", FIRST_VS_LAST, "NULL::BIGINT"),
        ("viral_outliers", VIRAL_OUTLIERS, "views"),
        ("channel_kpis", CHANNEL_KPIS, "total_views"),
        ("metric_scatter", METRIC_SCATTER, "views"),
        ("publishing_growth", PUBLISHING_GROWTH, "NULL::BIGINT"),
    ]
)
