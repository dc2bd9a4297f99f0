"""Tests for message decoding, strict parsing and serialization. Malformed inputs are synthetic."""

from __future__ import annotations

import json
import random
import time

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from actiontally.functions.messages import has_invalid_utf8
from actiontally.operators import parsing
from actiontally.operators.counting import user_totals
from actiontally.sources.receivers import union_streams
from tests.awkward import MESSAGES, EDGE_CASE_TYPES
from tests.comparing import collect_sorted_rows
from tests.running import timestamp_at, get_physical_plan

EVENT_SCHEMA = "user_id BIGINT, event_type STRING, event_ms BIGINT"


def parse(spark, messages):
    return parsing.parse_messages(
        spark.createDataFrame([(m,) for m in messages], "message STRING")
    )


def parse_with_python_reference(message):
    def reject_constant(constant):
        raise ValueError(constant)

    def fits_signed_int(value, bits):
        return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)

    try:
        fields = json.loads(message, parse_constant=reject_constant)
    except ValueError:
        return "not_object"
    if not isinstance(fields, dict):
        return "not_object"
    user = fields.get("userId")
    timestamp = fields.get("timestamp")
    if user is None:
        return "no_user"
    if not fits_signed_int(user, 32):
        return "bad_user"
    return (
        (user, timestamp)
        if timestamp is None or fits_signed_int(timestamp, 64)
        else "bad_timestamp"
    )


def test_messages_parse_to_expected_event_or_rejection_reason(spark):
    parsed = parse(spark, MESSAGES).collect()
    assert {row.message: row.reason or row[1:4] for row in parsed} == MESSAGES
    assert {row[1:4] for row in parsed if row.reason} == {(None, None, None)}


def test_parser_matches_strict_json_reference_on_fuzzed_messages(spark):
    rng = random.Random(3)
    originals = [message for message in MESSAGES if 0 < len(message) < 200]
    tokens = [*'{}[]":,\\ \t\n\x00\x0c\xa0\ufeff-.0e1u', '":"', "null", "", ""]

    def mutate(message):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(message) + 1)
            message = (
                message[:pos] + rng.choice(tokens) + message[pos + rng.randint(0, 1) :]
            )
        return message

    messages = {
        mutate(rng.choice(originals[: rng.choice([3, 15, 99])])) for _ in range(20_000)
    }
    parsed = parse(spark, messages).collect()
    results = {row.message: row.reason or (row.user_id, row.event_ms) for row in parsed}
    assert [
        message
        for message in messages
        if results[message] != parse_with_python_reference(message)
    ] == []


def test_non_string_event_id_preserves_numeric_literals(spark):
    numbers = [
        "1.50",
        "12345678.5",
        "1E400",
        "-0",
        "0.1234567890123456789012e-7",
        "9" * 1100,
    ]
    values = [*numbers, '[1.50,"2.50",{"#":"3.50","4.50":-0.0}]']
    expected = {
        f'{{"x":2.0,"userId":-0,"eventId": {value} }}': (0, value) for value in values
    }
    assert {
        row.message: row[1:3] for row in parse(spark, expected).collect()
    } == expected


def test_unknown_fields_can_be_any_size_but_must_be_valid_json(spark):
    name = "n😀" * 30_000
    fields = {
        f'"deep":{"[" * 5000}{"]" * 5000}': None,
        f'"long":{"1" * 1100}.{"2" * 1100}': None,
        f'"{name}":{{"{name}\\u00e9" :"{name}"}}': None,
        f'"deep":{"[" * 5000}{"]" * 4999}': "not_object",
        f'"{name}\\q":1': "not_object",
    }
    expected = {f'{{{field},"userId":1}}': reason for field, reason in fields.items()}
    reasons = dict(parse(spark, expected).select("message", "reason").collect())
    assert [reasons[message] for message in expected] == list(expected.values())


def test_events_serialize_to_canonical_form(spark):
    events = spark.createDataFrame(
        [(1, "view", 1490159332314), (None, None, None)], EVENT_SCHEMA
    )
    assert collect_sorted_rows(parsing.serialize_events(events)) == [
        ('{"userId":1,"eventId":"view","timestamp":1490159332314}',),
        ('{"userId":null,"eventId":null,"timestamp":null}',),
    ]


def test_only_quotes_backslashes_and_control_characters_are_escaped(spark):
    events = spark.createDataFrame([(1, '"\\\n\x1f/<é😀', 0)], EVENT_SCHEMA)
    message = parsing.serialize_events(events).first().message
    assert message == r'{"userId":1,"eventId":"\"\\\n\u001F/<é😀","timestamp":0}'


def test_serialization_round_trip_preserves_events(spark):
    rows = [
        (user, event_type, 2**62)
        for user in (0, -1, 2**31 - 1)
        for event_type in ["like", *EDGE_CASE_TYPES]
    ]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    round_tripped = parsing.require_valid(
        parsing.parse_messages(parsing.serialize_events(events))
    )
    assert collect_sorted_rows(round_tripped) == collect_sorted_rows(events)


def test_decoding_replaces_invalid_utf8_and_drops_null_payloads(spark):
    payloads = [
        b"",
        b"a\xffb",
        b"\xe2\x82",
        b"\xf0\x9f\x98x",
        b"\xc0\xaf",
        "\ufffd".encode(),
    ]
    deliveries = spark.createDataFrame(
        [(p,) for p in [None, *payloads]], "payload BINARY"
    )
    flagged = deliveries.withColumn("repaired", has_invalid_utf8(col("payload")))
    messages = [payload.decode(errors="replace") for payload in payloads]
    assert collect_sorted_rows(parsing.decode_deliveries(flagged)) == sorted(
        (message.encode() != payload, message)
        for message, payload in zip(messages, payloads)
    )


def test_strict_parsing_raises_on_invalid_message_even_if_not_counted(spark):
    events = parsing.require_valid(parse(spark, ['{"userId":1}', "{}"]))
    for result in (events, user_totals(events)):
        with pytest.raises(SparkRuntimeException, match="invalid message: no_user: {}"):
            result.collect()


def test_missing_event_time_defaults_to_received_time_or_current_time(spark):
    events = spark.createDataFrame(
        [(None, timestamp_at(0.0019)), (5, timestamp_at(0))],
        "event_ms BIGINT, received_at TIMESTAMP",
    )
    with_defaults = parsing.with_default_time(events, "received_at").drop("received_at")
    assert collect_sorted_rows(with_defaults) == [
        (5, False),
        (timestamp_at(0).timestamp() * 1000 + 1, True),
    ]
    start_ms = int(time.time() * 1000)
    default_ms = parsing.with_default_time(events).filter("defaulted").first().event_ms
    assert start_ms <= default_ms <= time.time() * 1000


def test_from_json_is_planned_once_between_union_and_filter(spark):
    messages = spark.createDataFrame([("{}",)], "message STRING")
    events = parsing.select_valid(parsing.parse_messages(union_streams([messages] * 4)))
    assert get_physical_plan(events.filter("user_id > 0")).count("from_json") == 1
