"""Explicit schemas for every table and API response body. Schema inference is never used.

All timestamps are UTC, stored without a time zone.
"""

VIDEO = (
    "video_id string, channel_id string, title string, published_at timestamp_ntz, "
    "views bigint, likes bigint, comments bigint, duration_s bigint, thumbnail_url string, "
    "collected_at timestamp_ntz"
)
# For videos loaded by a refresh, the store also keeps the raw ISO duration and the run ID.
STORED_VIDEO = f"{VIDEO}, duration_iso string, run_id bigint"

INPUT_TABLES = {
    "tracked_channels": "channel_id string, key_id bigint, added_at timestamp_ntz",
    "collection_runs": (
        "run_id bigint, channel_id string, collected_at timestamp_ntz, finished_at timestamp_ntz"
    ),
    "raw_responses": (
        "response_id bigint, run_id bigint, endpoint string, page_token string, "
        "http_status int, received_at timestamp_ntz, body string"
    ),
    "api_calls": (
        "call_id bigint, run_id bigint, key_id bigint, endpoint string, quantity bigint, "
        "called_at timestamp_ntz"
    ),
    "endpoint_costs": "endpoint string, unit_cost bigint",
    "videos_current": VIDEO,
    "videos_history": VIDEO,
    "staged_videos": f"row_id bigint, {VIDEO}",
    "backup_files": "file_id bigint, channel_id string, file_name string, content string",
}

RUN_LOG = (
    "run_id bigint, channel_id string, collected_at timestamp_ntz, videos_collected bigint, "
    "api_calls bigint, quota_used bigint, quota_pct double, elapsed_s double, "
    "total_views bigint, total_likes bigint, total_comments bigint"
)
RUN_REPORT = (
    "run_id bigint, channel_id string, collected_at timestamp_ntz, outcome string, "
    "videos_loaded bigint, items_rejected bigint, corrupt_responses bigint, ids_listed bigint, "
    "elapsed_s double, seconds_per_video double, api_calls bigint, quota_used bigint, "
    "quota_pct double, quota_left bigint, alert string"
)
# The input state behind a run's report. The run is reclassified when any of it changes.
RUN_INPUT_STATE = "finished_at timestamp_ntz, response_rows bigint, call_rows bigint"
REJECTED_ITEM = "run_id bigint, response_id bigint, item_pos int, video_id string, reason string, item string"
CORRUPT_RESPONSE = "response_id bigint, run_id bigint, endpoint string, received_at timestamp_ntz, body string"
REJECTED_RUN = (
    "run_id bigint, channel_id string, collected_at timestamp_ntz, reason string"
)
REJECTED_BACKUP = "file_id bigint, record_no int, reason string, text string"

PARSED_RESPONSE = f"""
    {CORRUPT_RESPONSE}, corrupt boolean, found boolean, listed array<string>,
    items array<struct<
        video_id string, title string, published_at timestamp_ntz, views bigint, likes bigint,
        comments bigint, duration_iso string, duration_s bigint, thumbnail_url string,
        reason string>>,
    rejected_json array<string>
"""

# Counters are declared as strings: the API sends them that way, and some are not numeric.
CHANNEL_ITEM = """
    snippet struct<title: string>,
    statistics struct<subscriberCount: string>,
    contentDetails struct<relatedPlaylists: struct<uploads: string>>
"""
PLAYLIST_ITEM = "contentDetails struct<videoId: string>"
VIDEO_ITEM = """
    id string,
    snippet struct<
        title: string,
        publishedAt: string,
        thumbnails: struct<
            maxres: struct<url: string>,
            high: struct<url: string>,
            medium: struct<url: string>,
            default: struct<url: string>>>,
    statistics struct<viewCount: string, likeCount: string, commentCount: string>,
    contentDetails struct<duration: string>
"""


def column_types(schema: str) -> dict[str, str]:
    """Map column names to types, in order, for one of the flat table schemas above."""
    return dict(column.split() for column in schema.split(","))


VIDEO_COLUMNS = tuple(column_types(VIDEO))
STORED_COLUMNS = tuple(column_types(STORED_VIDEO))
COUNTERS = ("views", "likes", "comments")
# A reading is one video at one time; a collection is all of a channel's readings at one time.
READING_KEY = ("video_id", "collected_at")
COLLECTION_KEY = ("channel_id", "collected_at")
