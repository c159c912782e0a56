"""Small synthetic input tables covering the edge cases their key constraints allow.

Values are sampled from short lists, so ties, boundary values, nulls and duplicates are common.
The malformed response bodies and strings are also synthetic.
"""

import json
from datetime import timedelta
from random import Random

from tests.support import at, make_response

CHANNELS = ["big", "big", "big", "Big", "small", "été"]
TITLES = [
    None,
    "",
    "   ",
    "null",
    "Sem título",
    ' a,"b" \\ c ',
    "line\nbreak\r\nand\rreturn",
    "#Guest guest GUEST 42",
    "cafe\u0301 café 😀 ΟΔΟΣ İz",
]
COUNTS = [0, 0, 1, 201, 1000, 1001, 10000, 10001, 20000, 20000, 5_000_000_000, -3]
LENGTHS = [None, -1, 0, 45, 1799, 1800, 3600, 3601, 86400, 172803]
PUBLISHED = [
    "1969-12-31 23:59:59.500000",
    "2023-12-25 00:00:00",
    "2023-12-31 23:59:59.999999",
    "2024-01-01 00:00:00",
    "2024-01-21 23:59:59",
    "2024-01-22 00:00:00",
    "2024-03-10 02:30:00",
    "2024-06-01 00:00:00",
    "2024-07-01 00:00:00",
    "2027-01-01 12:00:00",
]
COLLECTED = [
    "2023-05-05 05:05:05",
    "2024-01-01 00:00:00",
    "2024-03-10 02:30:00",
    "2024-07-01 00:00:00",
    "2024-07-01 00:00:00.000001",
    "2024-07-31 23:59:59",
    "2025-07-01 00:00:00",
    "2025-10-01 00:00:00",
    "2025-11-02 01:30:00",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "{}",
    "<html>busy</html>",
    '{"items": []}',
    '{"items": null}',
    '{"items": {"id": "v1"}, "nextPageToken": "t1"}',
    '{"items": [{"id": "v1"}',
    '{"items": [{"id": "v1"}]} trailing',
    '{"items": [{"id": "v1"}]}{"items": []}',
    '{"items": [{"id": "v1"}]}}',
    "{'items': [{'id': 'v1'}]}",
    '[{"items": [{"id": "v1"}]}]',
]
NON_OBJECT_ITEMS = [
    None,
    5,
    "x",
    [{"id": "v1"}],
    '{"id": "v1", "contentDetails": {"videoId": "v1"}}',
]
COUNTER_TEXTS = ["12", "007", "-1", "+5", 34, None, "3000000000"] * 4
COUNTER_TEXTS += [
    "",
    "1.5",
    1.0,
    " 5",
    "5\n",
    "n/a",
    "9223372036854775808",
    True,
    {"n": 1},
    "٣",
]
TIME_TEXTS = [
    None,
    "2024-03-10T02:30:00Z",
    "2024-01-01T00:15:00.123456789+05:30",
    "2023-12-31t23:45:00-00:30",
    "2024-02-29T10:00:00+23:59",
] * 4
TIME_TEXTS += ["2023-02-29T10:00:00Z", "2024-01-01T24:00:00Z"]
TIME_TEXTS += ["2024-01-01", "2024-01-01T10:00:00", ""]
DURATION_TEXTS = [
    None,
    "PT1H2M3S",
    "P1W2DT3,5S",
    "PT1.5H",
    "P1M",
    "pt5m",
    "P",
    "",
    5,
    "PT5S\n",
]
DURATION_TEXTS += ["P99999999999999999W", "PT9223372036854775807S"]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    run_keys = [
        (channel, time) for channel in sorted(set(CHANNELS)) for time in COLLECTED
    ]
    rng.shuffle(run_keys)
    runs = [
        {
            "run_id": run_id,
            "channel_id": channel,
            "collected_at": time,
            "finished_at": (
                at(time) + timedelta(seconds=90.25) if rng.random() < 0.85 else None
            ),
        }
        for run_id, (channel, time) in enumerate(run_keys, start=1)
    ]
    history = [
        _make_video(rng, video_index, time)
        for video_index in range(170)
        for time in rng.sample(COLLECTED, rng.choice([1, 2, 7, 8, 9, 9]))
    ]
    overrides = [{}, {}, {}, {"video_id": None}, {"views": None}, {"channel_id": "new"}]
    staged_videos = [
        {
            **_make_video(rng, rng.randrange(270, 330), rng.choice(COLLECTED[-3:])),
            **rng.choice(overrides),
            "row_id": row_id,
        }
        for row_id in rng.sample(range(-500, 500), 200)
    ]
    tracked_channels = [
        {"channel_id": channel, "key_id": key_id, "added_at": COLLECTED[0]}
        for channel, key_id in [
            ("big", 1),
            ("Big", None),
            ("small", 2),
            ("idle", 1),
            ("x", None),
        ]
    ]
    return {
        "tracked_channels": tracked_channels,
        "collection_runs": runs,
        "raw_responses": _with_duplicates(rng, _make_responses(rng)),
        "api_calls": _with_duplicates(
            rng, [_make_api_call(rng, call_id) for call_id in range(200)]
        ),
        "endpoint_costs": [("videos.list", 1), ("search.list", 100), ("free.list", 0)],
        "videos_current": [
            _make_video(rng, n, rng.choice(COLLECTED[-2:])) for n in range(300)
        ],
        "videos_history": _with_duplicates(rng, history),
        "staged_videos": staged_videos,
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.sample(rows, len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    return rng.sample(all_rows, len(all_rows))


def _make_video(rng: Random, video_index: int, collected_at: str) -> dict:
    def sample_count():
        return rng.choice([rng.choice(COUNTS), int(rng.paretovariate(0.6) * 300)])

    random_time = at("2022-01-01") + timedelta(hours=rng.randrange(35000))
    is_reassigned = rng.random() < 0.05
    return {
        "video_id": f"{'vV'[video_index % 2]}{video_index // 2}",
        "channel_id": (
            rng.choice(CHANNELS)
            if is_reassigned
            else CHANNELS[video_index % len(CHANNELS)]
        ),
        "title": rng.choice([TITLES[video_index % len(TITLES)]] * 20 + TITLES),
        "published_at": rng.choice([None, *PUBLISHED] + [random_time] * 10),
        "views": sample_count(),
        "likes": rng.choice([None, sample_count(), sample_count(), sample_count()]),
        "comments": rng.choice([None, sample_count(), sample_count(), sample_count()]),
        "duration_s": rng.choice(LENGTHS),
        "thumbnail_url": rng.choice([None, ""] + ["a.jpg"] * 8),
        "collected_at": collected_at,
    }


def _make_api_call(rng: Random, call_id: int) -> dict:
    return {
        "call_id": call_id,
        "run_id": rng.choice([1, rng.randrange(40)]),
        "key_id": rng.choice([1, 1, 2, 3]),
        "endpoint": rng.choice(
            ["videos.list", "search.list", "Search.List", "free.list"]
        ),
        "quantity": rng.choice([None, 1, 10, 10, 20, 70, -30]),
        "called_at": at("2024-03-10") + timedelta(hours=rng.randrange(-3, 30)),
    }


def _make_responses(rng: Random) -> list[dict]:
    def sample_video_id():
        return rng.choice(
            [None, ""] + [f"{prefix}{n}" for prefix in "vV" for n in range(6)]
        )

    def make_section(**fields):
        return rng.choice([None, "text", [fields]] + [fields] * 20)

    def make_channel_item():
        return {
            "snippet": make_section(title=rng.choice(TITLES)),
            "statistics": make_section(
                subscriberCount=rng.choice(COUNTER_TEXTS + ["0"] * 5)
            ),
            "contentDetails": make_section(relatedPlaylists={"uploads": "uploads"}),
        }

    def make_playlist_item():
        return {"contentDetails": make_section(videoId=sample_video_id())}

    def make_video_item():
        sizes = rng.sample(["maxres", "standard", "high", "medium", "default"], 2)
        thumbnails = {
            size: make_section(url=rng.choice([None, "", size, size])) for size in sizes
        }
        counters = ("viewCount", "likeCount", "commentCount")
        return {
            "snippet": make_section(
                title=rng.choice(TITLES),
                publishedAt=rng.choice(TIME_TEXTS),
                thumbnails=make_section(**thumbnails),
            ),
            "id": sample_video_id(),
            "statistics": make_section(
                **{name: rng.choice(COUNTER_TEXTS) for name in counters}
            ),
            "contentDetails": make_section(duration=rng.choice(DURATION_TEXTS)),
        }

    item_factories = {
        "channels.list": make_channel_item,
        "playlistItems.list": make_playlist_item,
        "videos.list": make_video_item,
        "Videos.List": make_video_item,
    }
    page_tokens = [None, None, "", "T1", *[f"t{n}" for n in range(5)]]
    rows = []
    for response_id in rng.sample(range(-(10**12), 10**12), 400):
        endpoint = rng.choice(list(item_factories))
        items = [
            (
                item_factories[endpoint]()
                if rng.random() < 0.9
                else rng.choice(NON_OBJECT_ITEMS)
            )
            for _ in range(rng.randrange(1, 9))
        ]
        body = {"items": items, "nextPageToken": rng.choice(page_tokens)}
        body_json = json.dumps(
            body, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        rows.append(
            make_response(
                response_id,
                endpoint,
                body_json if rng.random() < 0.8 else rng.choice(MALFORMED_BODIES),
                run_id=rng.choice([1, rng.randrange(20), rng.randrange(20)]),
                page_token=rng.choice(page_tokens),
                http_status=rng.choice([200] * 15 + [403, 500, 503]),
                received_at=at("2024-03-10")
                + timedelta(minutes=5 * rng.randrange(-20, 60)),
            )
        )
    return rows
