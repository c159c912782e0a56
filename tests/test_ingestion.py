import json

from tests.support import (
    make_channel_response,
    make_df,
    item,
    make_playlist_response,
    make_response,
    values,
    make_videos_response,
    write_tables,
)
from viewledger.operators import items, listings
from viewledger.operators.channels import channel_lookups
from viewledger.operators.reconciliation import ingest_funnel, listed_videos
from viewledger.operators.responses import classify_responses
from viewledger.plans import ingestion
from viewledger.sources.landing import write_landing, read_landing
from viewledger.sources.store import VideoStore


def make_responses_df(spark, *responses):
    return make_df(spark, "raw_responses", responses)


def test_item_with_only_id_uses_default_values(spark):
    parsed_df = items.parse_items(
        make_responses_df(spark, make_videos_response(7, [{"id": "a"}]))
    )
    assert items.normalized_videos(parsed_df).first().asDict() == {
        "run_id": 1,
        "response_id": 7,
        "item_pos": 0,
        "video_id": "a",
        "title": "Sem título",
        "published_at": None,
        "published_date": None,
        "views": 0,
        "likes": 0,
        "comments": 0,
        "duration_iso": "PT0S",
        "duration_s": 0,
        "duration_text": "0:00:00",
        "thumbnail_url": "https://img.youtube.com/vi/a/hqdefault.jpg",
    }


def test_selects_highest_resolution_non_empty_thumbnail(spark):
    urls = {"default": "d", "standard": "s", "high": "h", "maxres": ""}
    snippet = {"thumbnails": {size: {"url": url} for size, url in urls.items()}}
    parsed_df = items.parse_items(
        make_responses_df(
            spark, make_videos_response(1, [{"id": "a", "snippet": snippet}])
        )
    )
    assert values(parsed_df, "thumbnail_url") == ["h"]


def test_invalid_items_are_quarantined_once_and_valid_items_are_kept(spark, tmp_path):
    invalid_date_item = {"id": "c", "snippet": {"publishedAt": "soon"}}
    page = make_videos_response(
        1, [item("a"), item("b", "n/a"), 5, invalid_date_item, item("d", 3000000000)]
    )
    input_dir = write_tables(tmp_path / "in", raw_responses=[page, page])
    store_dir = str(tmp_path / "out")
    records = values(ingestion.normalize_videos(spark, input_dir), "item_pos", "views")
    assert sorted(records) == [(0, 1), (4, 3000000000)]

    for _ in range(2):
        ingestion.rejected_items(spark, input_dir, store_dir)
    rejected = values(
        VideoStore(spark, store_dir).rejected_items.read().sort("item_pos"),
        "reason",
        "item",
    )
    assert [(reason, json.loads(item_json)) for reason, item_json in rejected] == [
        ("bad_counter", item("b", "n/a")),
        ("missing_id", 5),
        ("bad_published_at", invalid_date_item),
    ]


def test_keeps_first_valid_record_per_listed_video(spark):
    responses_df = make_responses_df(
        spark,
        make_playlist_response(1, ["a", "a", None, "gone"]),
        make_videos_response(3, [item("a", "30"), item("A", "40")]),
        make_videos_response(2, [item("a", "bad"), item("a", "20"), item("a", "21")]),
    )
    listed_df = listed_videos(items.parse_items(responses_df), responses_df)
    assert values(listed_df, "video_id", "views") == [("a", 20)]
    assert ingest_funnel(responses_df).first().asDict() == {
        "run_id": 1,
        "listed": 3,
        "returned": 5,
        "rejected": 1,
        "unlisted": 1,
        "duplicates": 2,
        "kept": 1,
    }


def test_id_batches_span_page_boundaries(spark, at_any_size):
    ids = [f"v{index}" for index in range(4380)]
    pages = [
        make_playlist_response(n, ["", *ids[n : n + 47]])
        for n in range(0, len(ids), 47)
    ]
    listed_df = listings.playlist_ids(
        make_responses_df(spark, *reversed(pages), pages[3])
    )
    batches = values(
        listings.id_batches(listed_df).sort("batch_no"), "id_count", "video_ids"
    )
    assert [count for count, _ in batches] == [50] * 87 + [30]
    assert ",".join(batch_ids for _, batch_ids in batches) == ",".join(ids)


def test_channel_lookup_uses_first_successful_response(spark):
    responses_df = make_responses_df(
        spark,
        make_channel_response(1, http_status=503),
        make_response(2, "channels.list", {"items": []}),
        make_channel_response(3),
    )
    assert values(channel_lookups(responses_df), "found", "subscribers") == [
        (False, None)
    ]


def test_responses_round_trip_through_landing_zone(spark, tmp_path):
    bodies = [None, "", "null", 'quote " slash \\ line\r\n\x00\u2028 😀']
    times = [
        "2026-01-05 00:02:51.552146",
        "2026-01-05",
        "1969-12-31 23:59:59.000001",
        "2026-01-06",
    ]
    responses_df = make_responses_df(
        spark,
        *[
            make_response(n, "x", body, received_at=times[n])
            for n, body in enumerate(bodies)
        ],
    )
    write_landing(responses_df, str(tmp_path))
    assert values(read_landing(spark, str(tmp_path)).sort("response_id")) == values(
        responses_df
    )


def test_truncated_line_is_marked_corrupt_not_dropped(spark, tmp_path):
    # The truncated line is synthetic test data.
    truncated = '{"response_id": 2, "run_id": 1, "bo'
    (tmp_path / "responses.json").write_text(
        f"{json.dumps(make_channel_response(1))}\n{truncated}"
    )
    classified_df = classify_responses(read_landing(spark, str(tmp_path))).sort("state")
    assert values(classified_df, "state", "corrupt_body") == [
        ("corrupt", truncated),
        ("ok", None),
    ]


def test_corrupt_responses_are_quarantined_with_raw_body(spark, tmp_path):
    # The truncated body is synthetic test data.
    truncated = make_response(1, "videos.list", '{"items": [{"id"')
    input_dir = write_tables(
        tmp_path / "in", raw_responses=[truncated, truncated, make_channel_response(2)]
    )
    ingestion.read_landed_files(spark, input_dir, str(tmp_path / "out"))
    quarantine_df = VideoStore(spark, str(tmp_path / "out")).corrupt_responses.read()
    assert values(quarantine_df, "response_id", "body") == [(1, truncated["body"])]
