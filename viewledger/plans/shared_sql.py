"""SQL fragments shared by the DuckDB queries of several jobs."""

ENGAGEMENT = "100 * (likes::DOUBLE + comments) / nullif(views, 0)"
DURATION_BAND = """CASE WHEN duration_s > 3600 THEN 'long' WHEN duration_s >= 1800 THEN 'medium'
               WHEN duration_s < 1800 THEN 'short' END"""
VIDEO_COLUMNS = """video_id, channel_id, title, published_at, views, likes, comments, duration_s,
       thumbnail_url, collected_at"""
TOTALS = """sum(views)::BIGINT AS total_views, sum(likes)::BIGINT AS total_likes,
       sum(comments)::BIGINT AS total_comments"""
CONTROL_TOTALS = """sum(coalesce(views, 0))::BIGINT AS total_views,
       sum(coalesce(likes, 0))::BIGINT AS total_likes,
       sum(coalesce(comments, 0))::BIGINT AS total_comments"""
ALERT_LEVEL = """CASE WHEN sum(cost) >= 9000 THEN 'critical' WHEN sum(cost) >= 7000 THEN 'warning'
                ELSE 'normal' END"""


def rounded_ratio(dividend: str, divisor: str, places: int) -> str:
    """Build SQL for a ratio of integers, rounded half away from zero using integer arithmetic."""
    num = f"({dividend})::HUGEINT"
    denom = f"nullif({divisor}, 0)::HUGEINT"
    scale = 10**places
    magnitude = f"(2 * abs({num}) * {scale} + abs({denom})) // (2 * abs({denom}))"
    return f"(sign({num}) * sign({denom}) * ({magnitude}))::DOUBLE / {scale}"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def days(start: str, end: str) -> str:
    return f"({seconds_between(start, end)} / 86400)"


def half_year(ts: str) -> str:
    return (
        f"strftime({ts}, '%Y') || CASE WHEN month({ts}) <= 6 THEN '-H1' ELSE '-H2' END"
    )


def try_cast_bigint(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


DURATION_TEXT = """
    CASE WHEN duration_s >= 0 THEN
        CASE duration_s // 86400 WHEN 0 THEN '' WHEN 1 THEN '1 day, '
             ELSE duration_s // 86400 || ' days, ' END
        || printf('%d:%02d:%02d', duration_s // 3600 % 24, duration_s // 60 % 60, duration_s % 60)
    END"""

READINGS = "readings AS (SELECT DISTINCT * FROM videos_history)"

COSTED_CALLS = """costed AS (
    SELECT c.*, coalesce(unit_cost, 1) * coalesce(quantity, 1) AS cost
    FROM (SELECT DISTINCT * FROM api_calls) c LEFT JOIN endpoint_costs USING (endpoint))"""

_ISO_DURATION = (
    r"^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?$"
)
_RFC_3339 = (
    r"^(\d{4}-\d\d-\d\d[Tt](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)"
    r"(?:[Zz]|([+-])([01]\d|2[0-3]):([0-5]\d))$"
)

# CTEs that parse successful responses and deduplicate to the first record per run and video.
PARSED_RESPONSES = f"""
bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN
                  CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM (SELECT DISTINCT * FROM raw_responses WHERE http_status = 200)),
items AS (
    SELECT run_id, response_id, endpoint, unnest(entries) AS item,
           (generate_subscripts(entries, 1) - 1)::INTEGER AS item_pos
    FROM (SELECT *, CASE WHEN json_type(doc, '$.items') = 'ARRAY'
                         THEN json_extract(doc, '$.items[*]') END AS entries FROM bodies)),
listed AS (
    SELECT run_id, response_id, item_pos, item ->> '$.contentDetails.videoId' AS video_id
    FROM items WHERE endpoint = 'playlistItems.list' AND video_id <> ''),
lookups AS (
    SELECT run_id, coalesce(json_array_length(doc, '$.items') > 0, false) AS found,
           doc ->> '$.items[0].snippet.title' AS channel_name,
           doc ->> '$.items[0].contentDetails.relatedPlaylists.uploads' AS uploads_id,
           {try_cast_bigint("(doc ->> '$.items[0].statistics.subscriberCount')")} AS subscribers
    FROM bodies WHERE endpoint = 'channels.list'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY response_id) = 1),
item_fields AS (
    SELECT run_id, response_id, item_pos, item, nullif(item ->> '$.id', '') AS video_id,
           {try_cast_bigint("coalesce(item ->> '$.statistics.viewCount', '0')")} AS views,
           {try_cast_bigint("coalesce(item ->> '$.statistics.likeCount', '0')")} AS likes,
           {try_cast_bigint("coalesce(item ->> '$.statistics.commentCount', '0')")} AS comments,
           regexp_extract(item ->> '$.snippet.publishedAt', '{_RFC_3339}',
                          ['clock', 'side', 'h', 'm']) AS t,
           coalesce(item ->> '$.contentDetails.duration', 'PT0S') AS duration_iso,
           regexp_extract(duration_iso, '{_ISO_DURATION}', ['w', 'd', 'h', 'm', 's']) AS p
    FROM items WHERE endpoint = 'videos.list'),
returned AS (
    SELECT *, t.clock[18:19] = '60' AS leap,
           try_cast(upper(if(leap, t.clock[:17] || '59' || t.clock[20:], t.clock)) AS TIMESTAMP)
               + to_seconds(leap::INT) - to_minutes(coalesce(
                   try_cast(t.side || t.h AS INT) * 60 + try_cast(t.side || t.m AS INT), 0)) AS utc,
           if(NOT leap OR date_trunc('second', utc) = date_trunc('month', utc), utc, NULL)
               AS published_at,
           CASE WHEN video_id IS NULL THEN 'missing_id'
                WHEN views IS NULL OR likes IS NULL OR comments IS NULL THEN 'bad_counter'
                WHEN (item ->> '$.snippet.publishedAt') IS NOT NULL AND published_at IS NULL
                THEN 'bad_published_at' END AS reason
    FROM item_fields),
records AS (
    SELECT run_id, response_id, item_pos, video_id,
           coalesce(item ->> '$.snippet.title', 'Sem título') AS title,
           published_at, views, likes, comments, duration_iso,
           coalesce(try((concat('0', p.w)::HUGEINT * 604800 + concat('0', p.d)::HUGEINT * 86400
                         + concat('0', p.h)::HUGEINT * 3600 + concat('0', p.m)::HUGEINT * 60
                         + concat('0', p.s)::HUGEINT)::BIGINT), 0) AS duration_s,
           coalesce(nullif(item ->> '$.snippet.thumbnails.maxres.url', ''),
                    nullif(item ->> '$.snippet.thumbnails.high.url', ''),
                    nullif(item ->> '$.snippet.thumbnails.medium.url', ''),
                    nullif(item ->> '$.snippet.thumbnails.default.url', ''),
                    'https://img.youtube.com/vi/' || video_id || '/hqdefault.jpg') AS thumbnail_url
    FROM returned WHERE reason IS NULL),
first_records AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY run_id, video_id ORDER BY response_id, item_pos) = 1)
"""
