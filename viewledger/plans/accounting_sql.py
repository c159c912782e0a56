"""DuckDB reference queries for the accounting jobs."""

from viewledger.plans.shared_sql import (
    ALERT_LEVEL,
    CONTROL_TOTALS,
    COSTED_CALLS,
    PARSED_RESPONSES,
    READINGS,
    seconds_between,
)

CALL_COSTS = f"""
WITH {COSTED_CALLS}
SELECT call_id, run_id, key_id, endpoint, quantity, called_at, called_at::DATE AS call_date, cost
FROM costed
"""

QUOTA_USAGE = f"""
WITH {COSTED_CALLS}
SELECT run_id, count(*) AS api_calls, sum(cost)::BIGINT AS quota_used,
       100 * quota_used / 10000 AS quota_pct, 10000 - quota_used AS quota_left, {ALERT_LEVEL} AS alert
FROM costed GROUP BY run_id
"""

RUN_LOG = f"""
WITH {READINGS},
collections AS (
    SELECT channel_id, collected_at, count(*) AS videos_collected, {CONTROL_TOTALS}
    FROM readings GROUP BY 1, 2)
SELECT run_id, channel_id, collected_at, videos_collected, coalesce(api_calls, 0) AS api_calls,
       coalesce(quota_used, 0) AS quota_used, coalesce(quota_pct, 0) AS quota_pct,
       {seconds_between("collected_at", "finished_at")} AS elapsed_s,
       total_views, total_likes, total_comments
FROM collection_runs JOIN collections USING (channel_id, collected_at)
LEFT JOIN ({QUOTA_USAGE}) USING (run_id)
WHERE finished_at IS NOT NULL
"""

RUN_THROUGHPUT = f"""
WITH {PARSED_RESPONSES}
SELECT run_id, channel_id, collected_at, {seconds_between("collected_at", "finished_at")} AS elapsed_s,
       coalesce(n, 0) AS ids_listed, elapsed_s / greatest(ids_listed, 1) AS seconds_per_video
FROM collection_runs LEFT JOIN (SELECT run_id, count(*) AS n FROM listed GROUP BY 1) USING (run_id)
WHERE finished_at IS NOT NULL AND run_id IN (SELECT run_id FROM raw_responses)
"""

RETRY_REPORT = """
WITH calls AS (
    SELECT *, max(response_id) FILTER (http_status <> 200) OVER (PARTITION BY run_id, endpoint)
              AS last_failure
    FROM (SELECT DISTINCT run_id, endpoint, response_id, http_status FROM raw_responses))
SELECT run_id, endpoint, count(*) FILTER (http_status <> 200) AS failures,
       arg_max(http_status, response_id) FILTER (http_status <> 200) AS last_status,
       count(*) FILTER (http_status = 200 AND response_id < last_failure) AS wasted_calls,
       CASE WHEN bool_or(http_status = 403) THEN 'quota_exceeded' WHEN failures >= 3 THEN 'gave_up'
            WHEN max(response_id) > max(last_failure) THEN 'recovered' ELSE 'unresolved' END
           AS outcome
FROM calls WHERE last_failure IS NOT NULL GROUP BY run_id, endpoint
"""

DAILY_QUOTA_BY_KEY = f"""
WITH {COSTED_CALLS},
spending AS (
    SELECT *, sum(cost) OVER (PARTITION BY key_id, called_at::DATE ORDER BY called_at, call_id)
              AS spent
    FROM costed)
SELECT key_id, called_at::DATE AS call_date, count(DISTINCT run_id) AS run_count,
       count(*) AS api_calls, sum(cost)::BIGINT AS quota_used, 10000 - quota_used AS quota_left,
       min(called_at) FILTER (spent >= 7000) AS warning_at,
       min(called_at) FILTER (spent >= 9000) AS critical_at,
       min(called_at) FILTER (spent >= 10000) AS exhausted_at
FROM spending GROUP BY 1, 2
"""

REFRESH_PLAN = """
WITH facts AS (
    SELECT channel_id, key_id,
           (SELECT max(collected_at) FROM collection_runs r
            WHERE r.channel_id = t.channel_id AND finished_at IS NOT NULL) AS last_collected_at,
           (SELECT count(*) FROM videos_current v WHERE v.channel_id = t.channel_id) AS video_count
    FROM tracked_channels t),
needs AS (
    SELECT channel_id, key_id, last_collected_at,
           coalesce(last_collected_at < TIMESTAMP '2025-07-22', true) AS due, video_count,
           1 + greatest((video_count + 49) // 50, 1) + (video_count + 49) // 50 AS expected_units
    FROM facts)
SELECT *, CASE WHEN key_id IS NOT NULL
               THEN sum(if(due, expected_units, 0)) OVER (PARTITION BY key_id) END::BIGINT
          AS key_due_units
FROM needs
"""
