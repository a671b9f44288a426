"""Strict JSON parsing and failure classification for raw HTTP responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Schema type for JSON string fields. Spark's string type would silently coerce any JSON value to text.
JSON_TEXT_TYPE = "variant"


def parse_payload(payload: Column, schema: str) -> Column:
    """Parse `payload` with the DDL `schema`, a struct or an array of structs. Pass the result to `document`.

    On its own, `from_json` ignores content after the first value and accepts an object where an array is declared.
    The payload is therefore parsed as an array element between two sentinels containing its checksum. The sentinels
    are at their expected positions only if the payload is exactly one complete value, and a payload cannot forge them.
    """
    sentinel = F.format_string(
        '[{"_seal":"%s"}]' if schema.startswith("array") else '{"_seal":"%s"}',
        _payload_checksum(payload),
    )
    wrapped_json = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        payload,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    element_schema = schema.replace("struct<", "struct<_seal: string, ", 1)
    return F.from_json(
        wrapped_json,
        f"values array<{element_schema}>, corrupt string",
        STRICT_JSON_OPTIONS,
    )


def document(parsed: Column, payload: Column, schema: str) -> Column:
    """Return the parsed document, or null unless the entire `payload` is one JSON value matching `schema`."""
    leading, body, trailing = (F.get(parsed["values"], index) for index in range(3))
    leading_hash, trailing_hash = (
        (F.get(sentinel, 0) if schema.startswith("array") else sentinel)["_seal"]
        for sentinel in (leading, trailing)
    )
    return F.when(
        parsed["corrupt"].isNull()
        & (leading_hash == trailing_hash)
        & (trailing_hash == _payload_checksum(payload)),
        body,
    )


def is_text(field: Column) -> Column:
    """Check whether a field declared as `JSON_TEXT_TYPE` is a JSON string, null or absent."""
    return F.coalesce(F.schema_of_variant(field).isin("STRING", "VOID"), F.lit(True))


def failure_reason(is_valid_json: Column, items: Column) -> Column:
    """Return the reason a response yields no `items`, or null for a valid response."""
    return (
        F.when(~F.col("http_status").eqNullSafe(200), "http_error")
        .when(F.col("payload").isNull() | (F.col("payload") == ""), "empty_payload")
        .when(~is_valid_json.eqNullSafe(True), "bad_json")
        .when(items.isNull() | (F.size(items) == 0), "no_rows")
    )


def _payload_checksum(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")
