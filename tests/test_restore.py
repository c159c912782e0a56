"""Test restoring CSV backups. The corrupt files in this module are synthetic."""

import csv
import io
import re
from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    read_rows,
    values,
    video,
    write_tables,
)
from viewledger.operators.backups import parse_backups, restored_videos
from viewledger.plans.upkeep import restore_csv_backups
from viewledger.schemas import VIDEO, VIDEO_COLUMNS, column_types
from viewledger.sources.store import VideoStore

HEADER = "video_id,title,published_at,views,likes,comments,thumbnail_url,collected_at"
TIME = "2023-07-10 10:00:00"


def parse(spark, *contents):
    files = [
        (file_id, "c", "snapshot.csv", content)
        for file_id, content in enumerate(contents)
    ]
    return parse_backups(make_df(spark, "backup_files", files)).sort(
        "file_id", "record_no"
    )


def restore_by_brute_force(files, history):
    def cast_value(text, dtype):
        if not text or dtype == "string":
            return text or None
        if dtype == "timestamp_ntz" and len(text) == 19:
            return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        if (
            dtype == "bigint"
            and re.fullmatch("[+-]?[0-9]+", text)
            and -(2**63) <= int(text) < 2**63
        ):
            return int(text)
        raise ValueError(text)

    seen_keys = {(row["video_id"], row["collected_at"]) for row in history}
    for file in sorted(files, key=lambda file: file["file_id"]):
        try:
            header, *records = csv.reader(
                io.StringIO(file["content"], newline=""), strict=True
            )
        except (csv.Error, ValueError):
            continue
        if set(VIDEO_COLUMNS) - {"channel_id", "duration_s", *header}:
            continue
        for record in records:
            try:
                fields = dict(
                    zip(header, record, strict=True), channel_id=file["channel_id"]
                )
                row = {
                    name: cast_value(fields.get(name), t)
                    for name, t in column_types(VIDEO).items()
                }
            except ValueError:
                continue
            key = (row["video_id"], row["collected_at"])
            if None not in key and key not in seen_keys:
                seen_keys.add(key)
                yield tuple((row | {"views": row["views"] or 0}).values())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sample_backup_restore_matches_reference_implementation(spark, data_dir, scale):
    tables_dir = data_dir / scale
    files = read_rows(tables_dir, "backup_files")
    history = read_rows(tables_dir, "videos_history")
    expected = list(restore_by_brute_force(files, history))
    assert expected
    assert_same_rows(restore_csv_backups(spark, str(tables_dir)), expected)


def test_file_level_errors_reject_entire_file(spark):
    valid_line = f"a,t,,1,2,3,u,{TIME}\n"
    expected_reasons = {
        None: "no_content",
        "": "missing_columns",
        f"{HEADER.replace('views', 'Views')}\n{valid_line}": "missing_columns",
        f'{HEADER}\n{valid_line}b,"cut off': "broken_quoting",
        f'{HEADER}\n{valid_line}b,"t"x,,1,2,3,u,{TIME}': "broken_quoting",
        f'{HEADER}\n{valid_line}b,5" disk,,1,2,3,u,{TIME}': "broken_quoting",
    }
    records = parse(spark, *expected_reasons, HEADER, f"{HEADER}\r\n")
    assert values(records, "record_no", "reason") == [
        (None, reason) for reason in expected_reasons.values()
    ]


def test_invalid_records_are_rejected_individually(spark):
    expected_reasons = {
        f"a,t,,1,2,3,u,{TIME}": None,
        "": "field_count",
        f"a,t,,1,2,3,u,{TIME},": "field_count",
        f'"",t,,1,2,3,u,{TIME}': "missing_key",
        "a,t,,1,2,3,u,": "missing_key",
        f"a,t,,1,2.0,3,u,{TIME}": "bad_number",
        f"a,t,,{2**63},2,3,u,{TIME}": "bad_number",
        f"a,t,2023-02-30 00:00:00,1,2,3,u,{TIME}": "bad_time",
        "a,t,,1,2,3,u,2023-07-10 10:0": "bad_time",
    }
    records = parse(spark, "\r\n".join([HEADER, *expected_reasons]))
    assert values(records, "reason") == list(expected_reasons.values())


def test_columns_match_by_name_and_quoted_text_is_preserved(spark):
    title = ' a,"b"\r\n😀\\' * 50_000
    escaped_title = title.replace('"', '""')
    header = 'collected_at,note,likes,views,"video_id",comments,thumbnail_url,published_at,title'
    restored = restored_videos(
        parse(spark, f'{header}\n{TIME},x,"7",,a,,,,"{escaped_title}"\n')
    )
    columns = ("video_id", "title", "views", "likes", "duration_s")
    assert values(restored, *columns) == [("a", title, 0, 7, None)]


def test_restore_appends_only_first_valid_record_per_new_key(spark, tmp_path):
    def make_backup(file_id, *records):
        lines = [f"{video_id},t,,{views},,,,{TIME}" for video_id, views in records]
        return (file_id, "c", "snapshot.csv", "\n".join([HEADER, *lines]))

    tables_dir = write_tables(
        tmp_path / "in",
        backup_files=[
            make_backup(2, ("a", 3), ("known", 4)),
            make_backup(1, ("a", "x"), ("a", 1), ("a", 2)),
            (3, "c", "snapshot.csv", None),
        ],
        videos_history=[video("known", collected_at=TIME)],
    )
    store = VideoStore(spark, str(tmp_path / "out"), tables_dir)
    assert values(restore_csv_backups(spark, tables_dir, store.folder), "views") == [1]
    assert restore_csv_backups(spark, tables_dir, store.folder).isEmpty()
    assert sorted(values(store.history.read(), "video_id", "views")) == [
        ("a", 1),
        ("known", 0),
    ]
    assert sorted(values(store.refused_backups.read(), "reason")) == [
        "bad_number",
        "no_content",
    ]


def test_year_zero_timestamp_does_not_fail_restore(spark, tmp_path):
    year_zero = "0000-01-01 00:00:00"
    lines = [
        HEADER,
        f"a,t,,1,,,,{TIME}",
        f"b,t,,x,,,,{year_zero}",
        f"c,t,,1,,,,{year_zero}",
    ]
    tables_dir = write_tables(
        tmp_path, backup_files=[(1, "c", "snapshot.csv", "\n".join(lines))]
    )
    restored_ids = values(
        restore_csv_backups(spark, tables_dir).select("video_id"), "video_id"
    )
    assert "a" in restored_ids and "b" not in restored_ids
