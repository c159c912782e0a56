import csv
from datetime import date
from itertools import product
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, make_df, values, video
from viewledger.schemas import VIDEO, VIDEO_COLUMNS
from viewledger.sources.store import VideoStore

SPECIAL_STRINGS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    " ",
    "\t",
    "#",
    "\x00",
    "\ufeff",
    "😀",
    "null",
]


def assert_round_trip(spark, texts):
    rows = [
        video(
            text,
            title=text,
            thumbnail_url=text,
            published_at="2024-03-10 02:30:00.000001",
        )
        for text in texts
    ]
    store = VideoStore(spark)
    videos = make_df(spark, VIDEO, rows)
    store.export.replace(videos)
    assert_same_rows(store.export.read().select(*VIDEO_COLUMNS), videos)


def test_special_character_combinations_round_trip(spark):
    combinations = [
        parts for size in (1, 2, 3) for parts in product(SPECIAL_STRINGS, repeat=size)
    ]
    assert_round_trip(
        spark, ["".join(parts) for parts in combinations] + ['x,"\n' * 100_000]
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.text(min_size=1), min_size=100, max_size=200))
def test_arbitrary_text_round_trips(spark, texts):
    assert_round_trip(spark, texts)


def test_export_is_readable_by_standard_csv_reader(spark, tmp_path):
    export = VideoStore(spark, str(tmp_path)).export
    export.replace(make_df(spark, VIDEO, [video("earlier")]))
    titles = {"a": ' say "hi",\nthen\\ ', "b": "", "c": None, "d": "lone\rreturn"}
    export.replace(
        make_df(
            spark, VIDEO, [video(id_, title=title) for id_, title in titles.items()]
        )
    )

    parsed_titles = {}
    for part_file in Path(export.folder).rglob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as f:
            parsed_titles |= {
                record["video_id"]: record["title"] for record in csv.DictReader(f)
            }
    assert parsed_titles == titles | {"c": ""}
    assert dict(values(export.read(), "video_id", "title")) == titles | {"b": None}
    assert any(
        "earlier" in part_file.read_text()
        for part_file in tmp_path.glob("superseded/**/*.csv")
    )


def test_rewriting_one_backup_date_does_not_modify_other_dates(spark, tmp_path):
    backups = VideoStore(spark, str(tmp_path)).backups
    first = video("a", collected_at="2025-01-31")
    second = video("a", collected_at="2025-02-01")
    dates = [date(2025, 1, 31), date(2025, 2, 1)]
    backups.write(make_df(spark, VIDEO, [first, first, second]), dates)
    original_files = sorted(tmp_path.rglob("*snapshot_20250131/*.csv"))
    backups.write(
        make_df(spark, VIDEO, [second, second | {"video_id": "b"}]), dates[1:]
    )

    assert (
        original_files
        and sorted(tmp_path.rglob("*snapshot_20250131/*.csv")) == original_files
    )
    assert sorted(values(backups.read(), "backup", "video_id")) == [
        ("snapshot_20250131", "a"),
        ("snapshot_20250201", "a"),
        ("snapshot_20250201", "b"),
    ]
