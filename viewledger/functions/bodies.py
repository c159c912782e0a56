"""Parsers for the JSON bodies of API responses."""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewledger.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
# Randomized so that a response body cannot spoof the wrapper.
_SENTINEL_FIELD = f"seal_{token_hex(8)}"


def parse_body(body: ColumnOrName, fields: str) -> Column:
    """Parse the given top-level fields; null unless the body is exactly one valid JSON object.

    `from_json` ignores text after the first value, so the body is wrapped in an array and followed
    by a sentinel element. Extra text around the body prevents the sentinel from parsing at index 1.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        body,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    schema = f"{_SENTINEL_FIELD} array<struct<{fields}, {_SENTINEL_FIELD}: boolean>>, flaw string"
    valid = F.filter(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)),
        lambda parsed: F.get(parsed[_SENTINEL_FIELD], 1)[_SENTINEL_FIELD]
        & parsed["flaw"].isNull(),
    )
    return F.get(F.get(valid, 0)[_SENTINEL_FIELD], 0)


def items_of(body: ColumnOrName) -> Column:
    """Extract the items as strings; null if the body is malformed or has no items array."""
    return parse_body(body, "items: array<string>")["items"]


def parse_typed_items(body: ColumnOrName, fields: str) -> Column:
    """Parse the items as structs of the given fields, treating schema mismatches as null.

    One mismatched item fails the parse of the whole page, which then falls back to parsing each
    item separately.
    """

    def parse_item(text: Column, variant: Column) -> Column:
        # Reject JSON strings, even if their content would parse as an object.
        return F.when(
            ~F.schema_of_variant(variant).eqNullSafe("STRING"),
            F.from_json(text, fields),
        )

    typed_items = parse_body(body, f"items: array<struct<{fields}>>")["items"]
    variants = F.coalesce(parse_body(body, "items: array<variant>")["items"], F.array())
    return F.coalesce(typed_items, F.zip_with(items_of(body), variants, parse_item))


def parse_pagination(body: ColumnOrName) -> Column:
    """Parse `nextPageToken` into a struct, which is null only if the body cannot be parsed."""
    return parse_body(body, "nextPageToken: string")
