"""DuckDB SQL equivalents of the raw response ingestion jobs."""

from viewledger.plans.shared_sql import DURATION_TEXT, PARSED_RESPONSES

READ_LANDED_FILES = """
WITH delivered AS (
    SELECT *, count(*) AS copies FROM raw_responses GROUP BY ALL),
sized AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN
                  CASE WHEN json_type(body) = 'OBJECT'
                       THEN coalesce(json_array_length(body, '$.items'), 0) END END AS size
    FROM delivered)
SELECT response_id, run_id, endpoint, received_at, copies,
       CASE WHEN http_status <> 200 THEN 'http_error' WHEN size IS NULL THEN 'corrupt'
            WHEN size = 0 THEN 'empty' ELSE 'ok' END AS state,
       coalesce(size, 0)::INTEGER AS item_count, length(body) AS body_chars
FROM sized
"""

CHANNEL_INFO = f"""
WITH {PARSED_RESPONSES}
SELECT run_id, channel_id, found, channel_name, uploads_id, subscribers
FROM lookups LEFT JOIN collection_runs USING (run_id)
"""

SUBSCRIBER_GROWTH = f"""
WITH {PARSED_RESPONSES}
SELECT channel_id, collected_at, subscribers,
       lag(subscribers) OVER (PARTITION BY channel_id ORDER BY collected_at) AS prev_subscribers,
       subscribers - prev_subscribers AS subscribers_gained,
       100 * subscribers_gained::DOUBLE / nullif(prev_subscribers, 0) AS growth_pct
FROM lookups JOIN collection_runs USING (run_id) WHERE subscribers IS NOT NULL
"""

PLAYLIST_IDS = f"""
WITH {PARSED_RESPONSES}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY response_id, item_pos) AS list_pos,
       response_id, item_pos, video_id
FROM listed
"""

ID_BATCHES = f"""
SELECT run_id, (list_pos - 1) // 50 AS batch_no, count(*)::INTEGER AS id_count,
       string_agg(video_id, ',' ORDER BY list_pos) AS video_ids
FROM ({PLAYLIST_IDS}) GROUP BY 1, 2
"""

PAGE_CHAIN_WALK = f"""
WITH RECURSIVE {PARSED_RESPONSES},
listing_pages AS MATERIALIZED (
    SELECT run_id, response_id, page_token, doc IS NOT NULL AS readable,
           nullif(doc ->> '$.nextPageToken', '') AS next_token,
           count(*) OVER (PARTITION BY run_id) AS page_count
    FROM bodies WHERE endpoint = 'playlistItems.list'),
walk AS (
    SELECT run_id, response_id, next_token, 1::BIGINT AS page_no
    FROM listing_pages WHERE page_token IS NULL
    UNION
    SELECT p.run_id, p.response_id, p.next_token, page_no + 1
    FROM walk w JOIN listing_pages p ON p.run_id = w.run_id AND p.page_token = w.next_token
    WHERE page_no < page_count)
SELECT run_id, response_id,
       (SELECT min(page_no) FROM walk w WHERE w.response_id = p.response_id) AS page_no,
       CASE WHEN NOT readable THEN 'unreadable' WHEN next_token IS NULL THEN 'end'
            WHEN next_token IN (SELECT page_token FROM listing_pages q WHERE q.run_id = p.run_id)
            THEN 'next' ELSE 'broken' END AS link
FROM listing_pages p
"""

NORMALIZE_VIDEOS = f"""
WITH {PARSED_RESPONSES}
SELECT run_id, response_id, item_pos, video_id, title, published_at,
       published_at::DATE AS published_date, views, likes, comments, duration_iso, duration_s,
       {DURATION_TEXT} AS duration_text, thumbnail_url
FROM records
"""

REJECTED_ITEMS = f"""
WITH {PARSED_RESPONSES}
SELECT run_id, response_id, item_pos, video_id, reason FROM returned WHERE reason IS NOT NULL
"""

LISTED_ITEMS = f"""
WITH {PARSED_RESPONSES}
SELECT * FROM first_records SEMI JOIN listed USING (run_id, video_id)
"""

LISTING_MISMATCHES = f"""
WITH {PARSED_RESPONSES}
SELECT run_id, video_id, 'missing' AS mismatch, count(*) AS occurrences
FROM listed ANTI JOIN returned USING (run_id, video_id) GROUP BY ALL
UNION ALL
SELECT run_id, video_id, 'unlisted', count(*)
FROM returned ANTI JOIN listed USING (run_id, video_id) WHERE video_id IS NOT NULL GROUP BY ALL
"""

INGEST_FUNNEL = f"""
WITH {PARSED_RESPONSES},
matched AS (SELECT * FROM records SEMI JOIN listed USING (run_id, video_id)),
unmatched AS (SELECT * FROM records ANTI JOIN listed USING (run_id, video_id))
SELECT run_id,
       (SELECT count(*) FROM listed i WHERE i.run_id = r.run_id) AS listed,
       (SELECT count(*) FROM returned i WHERE i.run_id = r.run_id) AS returned,
       (SELECT count(reason) FROM returned i WHERE i.run_id = r.run_id) AS rejected,
       (SELECT count(*) FROM unmatched i WHERE i.run_id = r.run_id) AS unlisted,
       (SELECT count(*) - count(DISTINCT video_id) FROM matched i WHERE i.run_id = r.run_id)
           AS duplicates,
       (SELECT count(DISTINCT video_id) FROM matched i WHERE i.run_id = r.run_id) AS kept
FROM (SELECT DISTINCT run_id FROM raw_responses) r
"""
