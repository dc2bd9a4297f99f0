"""Parse queue envelopes into typed events and serialize events, in batch or streaming mode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    explode,
    lit,
    unix_millis,
    when,
)

from actiontally.functions import messages as form


def decode_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop envelopes with a null ``payload`` and decode the rest into ``message``."""
    return with_message(deliveries.filter(col("payload").isNotNull())).drop("payload")


def with_message(deliveries: DataFrame) -> DataFrame:
    """Add the decoded ``payload`` as ``message``; null if the payload is null."""
    return deliveries.withColumn("message", form.decode_payload(col("payload")))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``user_id``, ``event_type``, ``event_ms`` and ``reason`` by parsing ``message``.

    Invalid messages get a ``reason`` and null event fields. Compact messages, the vast majority,
    bypass the JSON parser, which is several times slower.
    """
    message = col("message")
    is_compact = col("_compact")
    json_event = col("_read")
    flagged = _with_column_once(
        messages, "_compact", form.is_compact(message).eqNullSafe(True)
    )
    parsed = _with_column_once(
        flagged, "_read", when(~is_compact, form.parse_event(message))
    )
    reason = json_event["reason"]
    event_columns = [
        when(is_compact, compact_value)
        .when(reason.isNull(), json_event[name])
        .alias(name)
        for name, compact_value in form.parse_compact(message).items()
    ]
    return parsed.select(*messages.columns, *event_columns, reason.alias("reason"))


def _with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is planned and evaluated only once.

    The optimizer inlines a projection into downstream filters and into each branch of a union, but
    pushes neither past a generator, so ``explode`` acts as an optimization barrier.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def parse_deliveries(deliveries: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Decode and parse payloads, keeping ``passthrough_columns``. Valid rows get a null ``message``."""
    parsed = parse_messages(
        decode_deliveries(deliveries.select(*passthrough_columns, "payload"))
    )
    return parsed.withColumn("message", when(col("reason").isNotNull(), col("message")))


def select_valid(parsed: DataFrame) -> DataFrame:
    """Return the valid events from parsed messages."""
    return parsed.filter(col("reason").isNull()).drop("message", "reason")


def select_invalid(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows from parsed messages, with their ``message`` and ``reason``."""
    return parsed.filter(col("reason").isNotNull()).drop(
        "user_id", "event_type", "event_ms"
    )


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Like ``select_invalid(parse_messages(...))``, but skip compact messages, which are valid."""
    return select_invalid(
        parse_messages(messages.filter(~form.is_compact(col("message"))))
    )


def require_valid(parsed: DataFrame) -> DataFrame:
    """Return the events from parsed messages, failing the job on the first invalid message."""
    error_message = concat_ws(": ", lit("invalid message"), "reason", "message")
    is_valid = assert_true(col("reason").isNull(), error_message).isNull()
    return parsed.filter(is_valid).drop("message", "reason")


def with_default_time(
    events: DataFrame, received_at: Column | str | None = None
) -> DataFrame:
    """Fill null ``event_ms`` with ``received_at`` (default: now) and add a ``defaulted`` flag."""
    fallback = unix_millis(current_timestamp() if received_at is None else received_at)
    return events.withColumns(
        {
            "defaulted": col("event_ms").isNull(),
            "event_ms": coalesce("event_ms", fallback),
        }
    )


def serialize_events(events: DataFrame) -> DataFrame:
    """Serialize each row's ``user_id``, ``event_type`` and ``event_ms`` into a ``message``."""
    message = form.to_message(col("user_id"), col("event_type"), col("event_ms"))
    return events.select(message.alias("message"))
