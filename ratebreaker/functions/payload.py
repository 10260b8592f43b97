"""Column expressions for parsing raw JSON message payloads."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "device_token STRING, data ARRAY<STRING>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}

# Printable ASCII that needs no JSON escaping, listed individually so Java matches by table lookup.
_UNESCAPED_CHARS = re.sub(
    r'["\\]', "", f"{string.ascii_letters}{string.digits}{string.punctuation} "
)
_PLAIN_STRING_PATTERN = f'"[{re.escape(_UNESCAPED_CHARS)}]*"'
_PLAIN_MESSAGE_PATTERN = (
    rf'\A\{{"device_token":(?!""){_PLAIN_STRING_PATTERN},'
    rf'"data":\[(?:{_PLAIN_STRING_PATTERN}(?:,{_PLAIN_STRING_PATTERN})*+)?\]\}}\z'
)

# Rejects single-quoted strings and unescaped control characters inside strings. Both are invalid
# JSON, but Spark's JSON path functions would accept them.
_STRICT_STRINGS_PATTERN = r"""\A(?:[^"']++|"(?:[^"\\\x00-\x1f]++|\\.)*+")*+\z"""

# Maps variant types to JSON type names. All other variant types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
    "BOOLEAN": "boolean",
}


def is_plain_message(payload: Column) -> Column:
    """Check whether the payload is a valid message in the common "plain" format.

    A plain message has a non-empty token followed by an array of strings, in compact ASCII without
    escapes. Nearly all messages match, so this check provides a fast path that skips per-record
    JSON parser setup, which otherwise dominates the cost of scanning the stream.
    """
    return payload.rlike(_PLAIN_MESSAGE_PATTERN)


def extract_plain_token(payload: Column) -> Column:
    """Extract the token (the second quoted string) from a plain message."""
    return F.substring_index(F.substring_index(payload, '"', 4), '"', -1)


def extract_plain_data(payload: Column) -> Column:
    """Extract the `data` array from a plain message."""
    data_text = F.substring_index(payload, '","data":["', -1)
    items = F.split(F.left(data_text, F.octet_length(data_text) - len('"]}')), '","')
    return F.when(payload.endswith("[]}"), F.array()).otherwise(items)


def parse_token(payload: Column) -> Column:
    """Return `device_token`, or null if it is missing or the payload is not a complete JSON object.

    Avoids `from_json`, which would break whole-stage code generation between the scan and count.
    """
    parsed_token = F.when(
        payload.rlike(_STRICT_STRINGS_PATTERN),
        F.get_json_object(payload, "$.device_token"),
    )
    return F.when(is_plain_message(payload), extract_plain_token(payload)).otherwise(
        parsed_token
    )


def count_items(payload: Column) -> Column:
    """Return the length of the payload's `data` array, or null if it has none.

    Plain messages are counted without materializing the array.
    """
    quote_count = F.octet_length(payload) - F.octet_length(
        F.replace(payload, F.lit('"'))
    )
    # Besides its items, a plain message has three strings: two field names and the token.
    plain_item_count = F.shiftright(quote_count, 1) - 3
    items = F.try_variant_get(F.try_parse_json(payload), "$.data", "array<variant>")
    return F.when(is_plain_message(payload), plain_item_count).otherwise(
        F.array_size(items)
    )


def parse_fields(payload: Column) -> Column:
    """Parse a payload, keeping corrupt input in `unread`. Pass the result to `message_or_null`."""
    return F.from_json(
        payload, f"{MESSAGE_SCHEMA}, unread STRING", _STRICT_JSON_OPTIONS
    )


def message_or_null(fields: Column) -> Column:
    """Return the message struct, or null if the payload was not a complete JSON object.

    The parser skips a field it cannot read and keeps the other. A partial result is correct for a
    type mismatch, but without this check it would also yield a token from malformed JSON.
    """
    corrupt_record = fields["unread"]
    is_object = (
        corrupt_record.rlike(_STRICT_STRINGS_PATTERN)
        & F.json_object_keys(corrupt_record).isNotNull()
    )
    return F.when(corrupt_record.isNull() | is_object, fields.dropFields("unread"))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    top_level_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_name = F.try_element_at(literal_map(_JSON_TYPES), top_level_type)
    return F.when(value.isNotNull(), F.coalesce(type_name, F.lit("number")))


def json_field(value: Column, name: str) -> Column:
    """Return a variant's top-level field, or SQL null if absent or the value is not an object."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def literal_map(entries: dict[str, str]) -> Column:
    """Build a literal map column from a dict."""
    return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))


def payload_bytes() -> Column:
    """Return the payload size in UTF-8 bytes, or 0 for a null payload."""
    return F.coalesce(F.octet_length("payload"), F.lit(0))


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` so that the optimizer cannot inline it into downstream filters.

    Predicate pushdown moves a filter below a projection by inlining the projected expression,
    which would parse every payload twice. Wrapping it in a generator blocks the pushdown.
    """
    return F.explode_outer(F.array(value))
