"""DuckDB queries that reproduce the output of the load jobs."""

from viewledger.plans.accounting_sql import QUOTA_USAGE
from viewledger.plans.shared_sql import (
    CONTROL_TOTALS,
    DURATION_TEXT,
    PARSED_RESPONSES,
    VIDEO_COLUMNS,
    seconds_between,
)

_LOADED = f"""{PARSED_RESPONSES},
incoming AS (
    SELECT run_id, {VIDEO_COLUMNS}, duration_iso
    FROM first_records SEMI JOIN listed USING (run_id, video_id)
    JOIN collection_runs USING (run_id) JOIN lookups USING (run_id)
    WHERE finished_at IS NOT NULL AND found)"""

_REPLACED_BY_INCOMING = """
winning AS (
    SELECT * FROM incoming i
    WHERE NOT EXISTS (SELECT 1 FROM videos_current v
                      WHERE v.channel_id = i.channel_id AND v.collected_at > i.collected_at)
    QUALIFY collected_at = max(collected_at) OVER (PARTITION BY channel_id)),
snapshot AS (
    SELECT * FROM winning
    UNION ALL BY NAME
    SELECT * FROM videos_current ANTI JOIN winning USING (channel_id))"""

LOADED_VIDEOS = f"WITH {_LOADED} SELECT run_id, {VIDEO_COLUMNS} FROM incoming"

REFRESH_VIDEO_STORE = f"""
WITH {_LOADED}, {_REPLACED_BY_INCOMING}
SELECT {VIDEO_COLUMNS} FROM snapshot
"""

FULL_VIDEO_RECORDS = f"""
WITH {_LOADED}, {_REPLACED_BY_INCOMING}
SELECT video_id, channel_id, title, published_at, views, likes, comments,
       coalesce(duration_iso, CASE WHEN duration_s = 0 THEN 'PT0S' WHEN duration_s > 0 THEN concat(
           'P', nullif(duration_s // 86400, 0) || 'D', if(duration_s % 86400 > 0, 'T', ''),
           nullif(duration_s // 3600 % 24, 0) || 'H', nullif(duration_s // 60 % 60, 0) || 'M',
           nullif(duration_s % 60, 0) || 'S') END) AS duration_iso,
       duration_s, {DURATION_TEXT} AS duration_text, thumbnail_url, collected_at,
       published_at::DATE AS published_date
FROM snapshot
"""

REFRESH_REPORT = f"""
WITH {_LOADED}
SELECT run_id, channel_id, collected_at,
       CASE WHEN channel_id IS NULL THEN 'unknown_run'
            WHEN found IS NOT TRUE THEN 'channel_not_found'
            WHEN finished_at IS NULL THEN 'unfinished'
            WHEN run_id IN (SELECT run_id FROM incoming) THEN 'loaded'
            ELSE 'no_videos' END AS outcome,
       (SELECT count(*) FROM incoming i WHERE i.run_id = r.run_id) AS videos_loaded,
       (SELECT count(reason) FROM returned i WHERE i.run_id = r.run_id) AS items_rejected,
       (SELECT count(*) - count(doc) FROM bodies i WHERE i.run_id = r.run_id) AS corrupt_responses,
       (SELECT count(*) FROM listed i WHERE i.run_id = r.run_id) AS ids_listed,
       {seconds_between("collected_at", "finished_at")} AS elapsed_s,
       elapsed_s / (SELECT greatest(count(*), 1) FROM listed i WHERE i.run_id = r.run_id)
           AS seconds_per_video,
       coalesce(api_calls, 0) AS api_calls, coalesce(quota_used, 0) AS quota_used,
       coalesce(quota_pct, 0) AS quota_pct, coalesce(quota_left, 10000) AS quota_left,
       coalesce(alert, 'normal') AS alert
FROM (SELECT DISTINCT run_id FROM raw_responses) r
LEFT JOIN collection_runs USING (run_id) LEFT JOIN lookups USING (run_id)
LEFT JOIN ({QUOTA_USAGE}) USING (run_id)
"""

REFRESH_RESTART = f"""
WITH {_LOADED}
SELECT run_id, channel_id, collected_at, count(*) AS history_rows, count(*) AS backup_rows,
       if(collected_at = max(collected_at) OVER (PARTITION BY channel_id), count(*), 0)
           AS snapshot_rows,
       1::BIGINT AS log_rows, {CONTROL_TOTALS}
FROM incoming GROUP BY 1, 2, 3
"""

VALIDATE_VIDEOS = """
SELECT * REPLACE (coalesce(s.views, 0) AS views), s.views IS NULL AS views_filled,
       count(*) OVER reading AS copies
FROM staged_videos s WHERE video_id IS NOT NULL
WINDOW reading AS (PARTITION BY video_id, collected_at)
QUALIFY row_id = min(row_id) OVER reading
"""

SNAPSHOT_REPLACE = f"""
WITH incoming AS ({VALIDATE_VIDEOS}), {_REPLACED_BY_INCOMING}
SELECT {VIDEO_COLUMNS} FROM snapshot
"""

SNAPSHOT_UPSERT = f"""
WITH candidates AS (
    SELECT {VIDEO_COLUMNS}, false AS staged FROM videos_current
    UNION ALL
    SELECT {VIDEO_COLUMNS}, true FROM ({VALIDATE_VIDEOS}))
SELECT {VIDEO_COLUMNS},
       CASE WHEN NOT staged THEN 'kept'
            WHEN bool_and(staged) OVER (PARTITION BY video_id) THEN 'inserted'
            ELSE 'updated' END AS action
FROM candidates
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY collected_at DESC, staged) = 1
"""

HISTORY_APPEND = f"""
WITH appended AS (
    SELECT * FROM videos_history
    UNION ALL
    SELECT {VIDEO_COLUMNS}
    FROM ({VALIDATE_VIDEOS}) ANTI JOIN videos_history USING (video_id, collected_at))
SELECT channel_id, collected_at, count(*) AS row_count, count(DISTINCT video_id) AS video_count,
       {CONTROL_TOTALS}
FROM appended GROUP BY 1, 2
"""
