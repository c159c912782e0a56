"""Parse CSV backups whose schema varies between files.

Spark's CSV reader applies one header to all files, tolerates malformed quoting and does not
preserve record order. This module splits each file into records using the RFC 4180 grammar, then
repartitions them, with each record carrying the column positions from its own file's header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.columns import ColumnOrName, evaluate_once, null_if_empty
from viewledger.functions.numbers import parse_integer
from viewledger.operators.selection import first_per_key
from viewledger.operators.validation import REQUIRED_VIDEO_COLUMNS
from viewledger.schemas import READING_KEY, VIDEO, VIDEO_COLUMNS, column_types

_FILE_COLUMNS = {
    name: dtype for name, dtype in column_types(VIDEO).items() if name != "channel_id"
}
_REQUIRED_COLUMNS = (*REQUIRED_VIDEO_COLUMNS, "collected_at")

# Possessive quantifiers keep matching linear-time and avoid stack overflow on input of any length.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|(?:[^",\r\n]++|\r(?!\n))*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FILE_PATTERN = rf"\A{_RECORD_PATTERN}(?:\r?\n{_RECORD_PATTERN})*+\z"
_NEXT_RECORD_PATTERN = rf"\G(?!\z)({_RECORD_PATTERN})(?:\r?\n|\z)"
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_backups(files: DataFrame) -> DataFrame:
    """Parse files into one row per record, plus one row with a null `record_no` per rejected file.

    `reason` explains why a file or record was rejected, and `text` holds the raw rejected record.
    """
    records = _split_files(files).repartition("file_id", "record_no")
    split_df = records.select("*", evaluate_once(fields=_split_fields("text")))
    raw_cols = {
        name: _unquote(F.get("fields", F.col(f"at.{name}"))) for name in _FILE_COLUMNS
    }
    raw_df = split_df.withColumn(
        "raw", F.struct(*[col.alias(name) for name, col in raw_cols.items()])
    )
    typed_df = raw_df.withColumns(
        {
            name: _cast_field(F.col(f"raw.{name}"), dtype)
            for name, dtype in _FILE_COLUMNS.items()
        }
    )
    return typed_df.withColumn(
        "reason", F.coalesce("refusal", _reject_reason())
    ).select(
        "file_id",
        "record_no",
        *VIDEO_COLUMNS,
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("text")).alias("text"),
    )


def restored_videos(records: DataFrame) -> DataFrame:
    """Return the first valid record per video and collection time, filling null views with 0."""
    valid_df = records.where(F.col("reason").isNull()).drop("reason", "text")
    deduplicated_df = first_per_key(valid_df, READING_KEY, ["file_id", "record_no"])
    return deduplicated_df.select(*VIDEO_COLUMNS).fillna({"views": 0})


def rejected_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("reason").isNotNull()).select(
        "file_id", "record_no", "reason", "text"
    )


def _split_files(files: DataFrame) -> DataFrame:
    header = F.col("header")
    content = F.col("content")
    col_names = F.transform(
        _split_fields(F.regexp_extract(content, _NEXT_RECORD_PATTERN, 1)), _unquote
    )
    file_reject_reason = (
        F.when(content.isNull(), "no_content")
        .when(~content.rlike(_FILE_PATTERN), "broken_quoting")
        .when(
            F.size(F.array_except(F.lit(list(_REQUIRED_COLUMNS)), header)) > 0,
            "missing_columns",
        )
    )
    col_positions = [
        (F.array_position(header, name) - 1).cast("int").alias(name)
        for name in _FILE_COLUMNS
    ]
    validated_df = files.withColumn("header", col_names).withColumns(
        {
            "refusal": file_reject_reason,
            "at": F.struct(*col_positions),
            "width": F.size(header),
        }
    )
    records = F.when(
        F.col("refusal").isNull(),
        F.regexp_extract_all(content, F.lit(_NEXT_RECORD_PATTERN), 1),
    )
    return validated_df.select(
        "file_id",
        "channel_id",
        "refusal",
        "at",
        "width",
        F.posexplode_outer(records).alias("record_no", "text"),
    ).where(~F.col("record_no").eqNullSafe(0))


def _split_fields(record: ColumnOrName) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return null_if_empty(F.when(field.startswith('"'), unquoted).otherwise(field))


def _cast_field(raw_value: Column, dtype: str) -> Column:
    if dtype == "bigint":
        return parse_integer(raw_value)
    if dtype == "timestamp_ntz":
        return F.when(raw_value.rlike(_TIMESTAMP_PATTERN), raw_value.try_cast(dtype))
    return raw_value


def _reject_reason() -> Column:
    def has_cast_failure(dtype: str) -> Column:
        col_names = [
            name for name, col_type in _FILE_COLUMNS.items() if col_type == dtype
        ]
        return F.greatest(
            *[F.isnotnull(f"raw.{name}") & F.isnull(name) for name in col_names]
        )

    return (
        F.when(F.size("fields") != F.col("width"), "field_count")
        .when(F.isnull("raw.video_id") | F.isnull("raw.collected_at"), "missing_key")
        .when(has_cast_failure("bigint"), "bad_number")
        .when(has_cast_failure("timestamp_ntz"), "bad_time")
    )
