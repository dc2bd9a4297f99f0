"""The JSON message format: ``{"userId":52,"eventId":"like","timestamp":1711920000000}``.

A message is valid if it is exactly one strict JSON object whose ``userId`` is a 32-bit integer
and whose ``timestamp`` is absent, null or a 64-bit integer. Only top-level fields are read, keys
are case-sensitive, duplicate keys take the last value and ``eventId`` is never validated.

``from_json`` alone is too lenient to enforce this. It ignores trailing content and can't
distinguish ``"7"`` from ``7`` when reading fields as strings. Two rewrites fix both problems
without leaving the JVM: string values are prefixed with a colon (a *tag*), and a *sentinel* field,
``_seal``, is inserted before the final brace. Its value is untagged, so no input can forge it.
The parser would also normalize numbers, so all except plain integers are *wrapped* in an object
as untagged strings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    from_json,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    map_entries,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)

# Message fields in serialization order, and the known event types.
MESSAGE_FIELDS = ("userId", "eventId", "timestamp")
EVENT_TYPES = ("view", "like", "comment")

MESSAGE_SCHEMA = "userId STRING, eventId STRING, timestamp STRING"
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = _UNLIMITED_JSON_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
# The parser rejects field names over 50,000 UTF-16 code units; the limit is not configurable.
_LONG_NAME_CHARS = 25_000

# Matches the publisher's output format, with no escapes and numbers too short to overflow.
_COMPACT_MESSAGE = (
    r'^\{"userId":(?:0|-?[1-9][0-9]{0,8})'
    r',"eventId":"[^"\\\x00-\x1f]*+"'
    r',"timestamp":(?:0|-?[1-9][0-9]{0,17})\}\z'
)
_SPACE = r"[ \t\r\n]*+"
_STRING_REST = r'((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = ":"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_PLAIN_INTEGER = r"(?:0|-?[1-9][0-9]{0,18}+)(?![0-9.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_NAME = rf'"{_CHARACTER}{{{_LONG_NAME_CHARS},}}+"(?={_SPACE}:)'


def decode_payload(payload: Column) -> Column:
    """Decode the payload as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def has_invalid_utf8(payload: Column) -> Column:
    """Return whether the payload contains invalid UTF-8; false for a null payload."""
    return coalesce(~is_valid_utf8(payload.cast("string")), lit(False))


def payload_size(payload: Column) -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return coalesce(octet_length(payload), lit(0))


def to_message(user_id: Column, event_type: Column, event_ms: Column) -> Column:
    """Serialize an event as a compact JSON message, including null fields."""
    values = (user_id, event_type, event_ms)
    fields = [value.alias(name) for value, name in zip(values, MESSAGE_FIELDS)]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def is_compact(message: Column) -> Column:
    """Return whether a message is in the publisher's compact format, which guarantees validity."""
    return message.rlike(_COMPACT_MESSAGE)


def parse_compact(message: Column) -> dict[str, Column]:
    """Extract the event columns from a compact message by splitting on its known delimiters."""
    user_id = substring_index(substring_index(message, ",", 1), ":", -1)
    event_ms = substring_index(substring_index(message, ":", -1), "}", 1)
    return {
        "user_id": user_id.cast("bigint"),
        "event_type": substring_index(substring_index(message, '"', 6), '"', -1),
        "event_ms": event_ms.cast("bigint"),
    }


def parse_event(message: Column) -> Column:
    """Parse any message into a struct of ``user_id``, ``event_type``, ``event_ms`` and ``reason``.

    ``reason`` is null for a valid message. Otherwise it is the first validation failure, in order:
    ``not_object``, ``no_user``, ``bad_user``, ``bad_timestamp``.
    """
    return _let(_parse_fields(message), _validate_fields)


def extract_user_id(message: Column) -> Column:
    """Extract a quoted or unquoted 32-bit integer ``userId`` from a strict JSON object.

    Other fields are not validated. Returns null if there is no such user id.
    """

    def parse_user_id(fields: Column) -> Column:
        unquoted = regexp_replace(
            fields["userId"], rf"^{_STRING_TAG}(-?[0-9]++)\z", "$1"
        )
        return when(_is_object(fields), _as_integer(unquoted, "int").cast("bigint"))

    return _let(_parse_fields(message), parse_user_id)


def field_types(message: Column) -> Column:
    """Return ``(field_name, json_type)`` per top-level field. The message must be a JSON object."""

    def make_entry(name: Column, json_type: Column) -> Column:
        return struct(name.alias("field_name"), json_type.alias("json_type"))

    def infer_field_types(fields: Column) -> Column:
        # Deduplicate keys, keeping the last. Skip this quadratic scan when all keys are distinct.
        names = fields["key"]
        last_occurrences = F.filter(
            fields,
            lambda f, i: ~array_contains(F.slice(names, i + 2, size(names)), f["key"]),
        )
        deduplicated = when(
            size(array_distinct(names)) == size(names), fields
        ).otherwise(last_occurrences)
        return transform(
            deduplicated,
            lambda field: make_entry(field["key"], _json_type(field["value"])),
        )

    compact_types = zip(MESSAGE_FIELDS, ("number", "string", "number"))
    compact_entries = array(
        *(make_entry(lit(name), lit(json_type)) for name, json_type in compact_types)
    )
    fields = map_entries(
        from_json(_tag_strings(message), "MAP<STRING, STRING>", _UNLIMITED_JSON_OPTIONS)
    )
    return when(is_compact(message), compact_entries).otherwise(
        _let(fields, infer_field_types)
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _parse_fields(message: Column) -> Column:
    """Parse any message into a ``MESSAGE_SCHEMA`` struct with tagged string values."""
    rewritten = _wrap_numbers(_tag_strings(_blank_long_field_names(message)))
    non_empty = regexp_replace(rewritten, rf"^{_SPACE}\{{{_SPACE}\}}", '{"":null}')
    with_sentinel = regexp_replace(non_empty, rf"\}}{_SPACE}\z", ',"_seal":"end"}')
    return from_json(
        with_sentinel,
        f"{MESSAGE_SCHEMA}, _seal STRING, _corrupt STRING",
        _STRICT_JSON_OPTIONS,
    )


def _is_object(fields: Column) -> Column:
    return fields["_seal"].eqNullSafe("end") & fields["_corrupt"].isNull()


def _validate_fields(fields: Column) -> Column:
    raw_user_id = fields["userId"]
    raw_timestamp = fields["timestamp"]
    user_id = _as_integer(raw_user_id, "int")
    event_ms = _as_integer(raw_timestamp, "bigint")
    reason = (
        when(~_is_object(fields), "not_object")
        .when(raw_user_id.isNull(), "no_user")
        .when(user_id.isNull(), "bad_user")
        .when(raw_timestamp.isNotNull() & event_ms.isNull(), "bad_timestamp")
    )
    return struct(
        user_id.alias("user_id"),
        _as_text(fields["eventId"]).alias("event_type"),
        event_ms.alias("event_ms"),
        reason.alias("reason"),
    )


def _as_integer(field: Column, sql_type: str) -> Column:
    """Cast a field to ``sql_type``, returning null unless it is a JSON integer within range."""
    number = regexp_extract(field, r'^(?:\{"#":")?(-?[0-9]++)(?:"\})?\z', 1)
    return number.try_cast(sql_type)


def _as_text(field: Column) -> Column:
    """Return a string field's value, or the JSON text of any other type."""
    untagged = regexp_replace(
        _unwrap_numbers(field), rf'(?:(:)"{_STRING_TAG}|"){_STRING_REST}', '$1"$2'
    )
    return when(field.startswith(_STRING_TAG), substr(field, lit(2))).otherwise(
        untagged
    )


def _tag_strings(message: Column) -> Column:
    """Prefix each string field value with a colon, just inside its opening quote."""
    return regexp_replace(
        message, rf'(?:({_STRING_TAG}){_SPACE})?"{_STRING_REST}', '$1"$1$2'
    )


def _wrap_numbers(tagged: Column) -> Column:
    """Wrap numbers in objects and arrays, except plain integers, in the form ``{"#":"1.50"}``."""
    skip_pattern = rf'(?:[^-"0-9]++|{_STRING}|{_PLAIN_INTEGER})*+'
    number_pattern = rf"\G({skip_pattern})({_NUMBER})(?={_SPACE}[,}}\]])"
    return regexp_replace(tagged, number_pattern, '$1{"#":"$2"}')


def _unwrap_numbers(field: Column) -> Column:
    return regexp_replace(field, rf'\{{"#":"({_NUMBER})"\}}', "$1")


def _blank_long_field_names(message: Column) -> Column:
    """Blank well-formed field names that may exceed the parser's limit. None are schema fields."""
    skip_pattern = rf'(?:[^"]++|(?!{_LONG_NAME}){_STRING})*+'
    blanked = regexp_replace(message, rf"\G({skip_pattern}){_LONG_NAME}", '$1""')
    return when(octet_length(message) < _LONG_NAME_CHARS, message).otherwise(blanked)


def _json_type(field: Column) -> Column:
    return (
        when(field.isNull(), "null")
        .when(field.startswith(_STRING_TAG), "string")
        .when(field.startswith("{"), "object")
        .when(field.startswith("["), "array")
        .when(field.isin("true", "false"), "boolean")
        .otherwise("number")
    )
