"""DuckDB queries for the final state of each live table after all input has been processed."""

from viewledger.plans.history_sql import VIEW_GAINS
from viewledger.plans.shared_sql import (
    ALERT_LEVEL,
    COSTED_CALLS,
    ENGAGEMENT,
    PARSED_RESPONSES,
    READINGS,
    TOTALS,
    VIDEO_COLUMNS,
)

STREAM_INGEST_VIDEOS = f"""
WITH {PARSED_RESPONSES}
SELECT run_id, {VIDEO_COLUMNS} FROM first_records LEFT JOIN collection_runs USING (run_id)
"""

STREAM_CURRENT_VIDEOS = """
SELECT * REPLACE (coalesce(views, 0) AS views) FROM staged_videos WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY collected_at DESC, row_id) = 1
"""

STREAM_VIEW_GAINS = f"""
SELECT video_id, collected_at, views, prev_collected_at, views_gained, views_per_day
FROM ({VIEW_GAINS}) QUALIFY collected_at = max(collected_at) OVER (PARTITION BY video_id)
"""

STREAM_CHANNEL_TOTALS = f"""
WITH {READINGS}
SELECT channel_id, collected_at, count(*) AS video_count, {TOTALS},
       avg({ENGAGEMENT}) AS avg_engagement_rate
FROM readings GROUP BY 1, 2
QUALIFY collected_at = max(collected_at) OVER (PARTITION BY channel_id)
"""

STREAM_QUOTA_ALERTS = f"""
WITH {COSTED_CALLS}
SELECT key_id, called_at::DATE AS call_date, count(*) AS api_calls, sum(cost)::BIGINT AS quota_used,
       100 * quota_used / 10000 AS quota_pct, {ALERT_LEVEL} AS alert
FROM costed GROUP BY 1, 2
"""

STREAM_RUN_PROGRESS = f"""
WITH {PARSED_RESPONSES},
l AS (SELECT DISTINCT run_id, video_id, 1 AS asked FROM listed),
r AS (SELECT DISTINCT run_id, video_id, 1 AS answered FROM returned WHERE video_id IS NOT NULL)
SELECT run_id, count(asked) AS listed, count(asked + answered) AS fetched,
       count(*) FILTER (answered IS NULL) AS pending, count(*) FILTER (asked IS NULL) AS unlisted,
       100 * fetched / nullif(count(asked), 0) AS progress_pct
FROM l FULL JOIN r USING (run_id, video_id) GROUP BY run_id
"""

STREAM_ERROR_WINDOWS = """
SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(back) AS window_start, endpoint,
       count(*) AS responses, count(*) FILTER (http_status <> 200) AS failures,
       count(*) FILTER (http_status = 403) AS quota_refusals,
       100 * failures / responses AS failure_pct
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back
      FROM (SELECT DISTINCT response_id, endpoint, http_status, received_at FROM raw_responses))
GROUP BY 1, 2
"""
