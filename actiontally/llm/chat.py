"""Build chat transcripts from event logs using only built-in DataFrame functions.

A log has one row per event: ``conv_id``; ``turn`` and ``message_id``, which together identify a
message and order it within its conversation; ``seq``, which orders a message's events; ``kind``;
``role`` and ``text``. The event kinds are:

=============  ================================================
``message``    starts the message with a role and initial text
``edit``       replaces its text
``regenerate`` discards its text and restarts from the new text
``delta``      appends streamed text
``delete``     removes the message until it is restarted
=============  ================================================

Conversations are partitioned into *parts*, fixed-size ranges of turn numbers that each produce one
row. Most conversations fit in one part, while a very long one is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    floor,
    instr,
    length,
    lit,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

# Special tokens of the ChatML template.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Events with the same ``seq`` are applied in this order.
EVENT_KINDS = ["message", "edit", "regenerate", "delta", "delete"]


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` followed by a pipe or backslash, so no ``<|`` remains."""
    backslashes_escaped = replace(text, lit("<\\"), lit("<\\\\"))
    return replace(backslashes_escaped, lit("<|"), lit("<\\|"))


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted transcript back into an array of (``role``, ``text``) structs."""

    def parse_turn(turn: Column) -> Column:
        header_end = instr(turn, "\n")
        role = substring(turn, len(TURN_START) + 1, header_end - len(TURN_START) - 1)
        text = unescape(substr(turn, header_end + 1))
        return struct(url_decode(role).alias("role"), text.alias("text"))

    return transform(
        array_remove(split(formatted, f"\\Q{TURN_END}\\E\n"), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each span in the loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )


@dataclass(frozen=True)
class ChatFormat:
    """Replays event logs into messages and renders them with a loss mask for ``trained_roles``.

    With ``train_on_end``, the mask also includes the end-of-turn token for those roles.
    """

    trained_roles: Sequence[str] = ("assistant",)
    train_on_end: bool = False
    turns_per_part: int = 256

    def format(self, events: DataFrame) -> DataFrame:
        """Apply :meth:`fold` and :meth:`render` with a single shuffle."""
        return self.render(self.fold(events))

    def as_events(self, turns: DataFrame) -> DataFrame:
        """Convert each (``conv_id``, ``turn``, ``role``, ``text``) row to a ``message`` event.

        Rows in the same turn, even duplicates, stay separate messages, ordered by role then text.
        """
        turn_window = Window.partitionBy("conv_id", self._part, "turn").orderBy(
            "role", "text"
        )
        rows = turns.select("conv_id", "turn", "role", "text").repartition(
            "conv_id", self._part
        )
        return rows.withColumns(
            {
                "message_id": row_number().over(turn_window),
                "seq": lit(0),
                "kind": lit("message"),
            }
        )

    def fold(self, events: DataFrame) -> DataFrame:
        """Return each message's final (``conv_id``, ``turn``, ``message_id``, ``role``, ``text``).

        Events are applied in ``seq`` order, nulls first, with ties broken by ``EVENT_KINDS`` order,
        then role and text. Duplicate events are applied once, and events with a null or unknown
        kind are dropped. The last non-null role is used. Null text and missing roles become empty
        strings. Deltas with no start event still produce a message. Null keys are grouped like any
        other value, extra columns are ignored, and empty input returns an empty DataFrame.
        """
        event = struct(
            "seq",
            array_position(lit(EVENT_KINDS), col("kind")).alias("precedence"),
            "kind",
            "role",
            coalesce("text", lit("")).alias("text"),
        )
        reset_positions = transform(
            "log", lambda entry, i: when(entry["kind"] != "delta", i + 1)
        )
        current_events = F.slice(
            "log", coalesce(array_max(reset_positions), lit(1)), size("log")
        )
        role = try_element_at(array_compact("log.role"), lit(-1))
        return (
            events.select(
                "conv_id", "turn", "message_id", "seq", "kind", "role", "text"
            )
            .filter(col("kind").isin(EVENT_KINDS))
            .repartition("conv_id", self._part)
            .groupBy("conv_id", self._part.alias("part"), "turn", "message_id")
            .agg(sort_array(collect_set(event)).alias("log"))
            .withColumn("current", current_events)
            .filter(col("current")[0]["kind"] != "delete")
            .select(
                "conv_id",
                "turn",
                "message_id",
                coalesce(role, lit("")).alias("role"),
                array_join("current.text", "").alias("text"),
            )
        )

    def render(self, messages: DataFrame) -> DataFrame:
        """Return ``n_turns``, ``formatted`` and ``loss_spans`` per ``conv_id`` and ``part``.

        Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. The role is URL-encoded
        and the full text is escaped, so neither can inject a special token and :func:`parse_turns`
        can recover both. Spans are (0-based ``start``, ``length``) in code points of ``formatted``.
        Messages with a null turn form the null part, which comes last.
        """
        header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
        footer = f"{TURN_END}\n"
        part_window = Window.partitionBy("conv_id", "part").orderBy(
            "turn", "message_id"
        )
        end_offset = F.sum(length("rendered")).over(
            part_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        length_after_header = length("rendered") - length(header)
        excluded_suffix_length = len("\n" if self.train_on_end else footer)
        span = struct(
            (col("end") - length_after_header).alias("start"),
            (length_after_header - excluded_suffix_length)
            .cast("bigint")
            .alias("length"),
        )
        is_trained = col("role").isin(list(self.trained_roles))
        turns = sort_array(collect_list(struct("end", "rendered")))
        return (
            messages.select("conv_id", "turn", "message_id", "role", "text")
            .withColumn("part", self._part)
            .fillna("", ["role", "text"])
            .withColumn("rendered", concat(header, escape(col("text")), lit(footer)))
            .withColumn("end", end_offset)
            .groupBy("conv_id", "part")
            .agg(
                count("*").alias("n_turns"),
                array_join(turns["rendered"], "").alias("formatted"),
                sort_array(collect_list(when(is_trained, span))).alias("loss_spans"),
            )
        )

    @property
    def _part(self) -> Column:
        return floor(col("turn") / self.turns_per_part)
