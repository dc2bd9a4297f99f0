"""Substring deduplication using sliding windows of sentences."""

from __future__ import annotations

from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    flatten,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from actiontally.llm.chunking import content_defined_chunks
from actiontally.llm.columns import let
from actiontally.llm.repeats import (
    remove_spans,
    find_duplicate_spans,
    explode_passages,
    shortest_runs,
    slice_units,
)
from actiontally.llm.staging import scratch_tables

# ASCII terminators end a sentence only before whitespace; full-width ones always do.
# Either kind may be followed by closing quotes or brackets.
_TERMINATORS = ".!?"
_FULL_WIDTH_TERMINATORS = "。！？"
_CLOSING_PUNCTUATION = "[\"'”’»)\\]]*+"
# Matches text without a terminator. Java checks a character class containing wide characters one
# member at a time, so first try the ranges on either side of U+3002, which cover most scripts.
_NON_TERMINATOR = rf"[\x00-\u3001&&[^{_TERMINATORS}\n]]+|[\u3003-\ud7ff]+|[^{_TERMINATORS}{_FULL_WIDTH_TERMINATORS}\n]"
_SENTENCE = (
    rf"(?!\z)(?:{_NON_TERMINATOR}|[{_TERMINATORS}](?!{_CLOSING_PUNCTUATION}\s))*+"
    rf"(?:[{_TERMINATORS}{_FULL_WIDTH_TERMINATORS}]++{_CLOSING_PUNCTUATION})?\s*+"
)
_WHITE_SPACE = " \t\n\v\f\r"

# Maximum words per sentence, and minimum words per clause when a longer sentence is split.
MAX_SENTENCE_WORDS = 50
MIN_CLAUSE_WORDS = 4

_RUN_ON_SENTENCE = rf"\A\s*+(?:\S++\s++){{{MAX_SENTENCE_WORDS}}}\S"


def split_sentences(text: Column) -> Column:
    """Split text into sentences, keeping trailing whitespace so they concatenate to the original.

    A line break also ends a sentence. Sentences longer than ``MAX_SENTENCE_WORDS``, such as
    unpunctuated transcripts, are split into clauses averaging seven words, each treated as a
    sentence. Clause boundaries are content-defined, so a passage splits the same way anywhere.
    """

    def split_clauses(sentence: Column) -> Column:
        words = regexp_extract_all(sentence, lit(r"\s*+\S++\s*+"), 0)
        clauses = content_defined_chunks(words, "", window=2, least=MIN_CLAUSE_WORDS)[
            "chunk"
        ]
        is_run_on = (octet_length(sentence) > 2 * MAX_SENTENCE_WORDS) & sentence.rlike(
            _RUN_ON_SENTENCE
        )
        return when(is_run_on, clauses).otherwise(array(sentence))

    return flatten(
        transform(regexp_extract_all(text, lit(_SENTENCE), 0), split_clauses)
    )


def _candidate_spans(
    text: Column, sentences: int, min_chars: int, long_chars: int
) -> Column:
    """Return (``start``, ``width``, ``hash``, ``chars``) for spans long enough for their width."""

    def make_span(
        start: Column, width: Column, hashes: list[Column], chars: Column
    ) -> Column:
        return struct(
            start.alias("start"),
            width.alias("width"),
            xxhash64(*hashes).alias("hash"),
            chars.alias("chars"),
        )

    def build_spans(hashes: Column, lengths: Column) -> Column:
        def build_long_spans(width: int) -> Column:
            def get_tail(values: Column, start: Column) -> list[Column]:
                return [get(values, start + offset) for offset in range(1, width)]

            def make_span_if_long(length: Column, start: Column) -> Column:
                # A span past the end of the text has a null length, so it is filtered out too.
                chars = reduce(add, get_tail(lengths, start), length)
                span_hashes = [hashes[start], *get_tail(hashes, start)]
                return when(
                    chars >= long_chars,
                    make_span(start, lit(width), span_hashes, chars),
                )

            return F.filter(
                transform(lengths, make_span_if_long), lambda span: span.isNotNull()
            )

        def hash_run(run: Column) -> Column:
            return make_span(
                run["start"], run["width"], [slice_units(hashes, run)], run["size"]
            )

        full_spans = transform(shortest_runs(lengths, sentences, min_chars), hash_run)
        return concat(*map(build_long_spans, range(1, sentences)), full_spans)

    def sentences_to_spans(trimmed: Column) -> Column:
        hashes = transform(trimmed, lambda sentence: xxhash64(sentence))
        return let(
            hashes, lambda h: let(transform(trimmed, F.length), partial(build_spans, h))
        )

    trimmed = transform(
        split_sentences(text), lambda sentence: btrim(sentence, lit(_WHITE_SPACE))
    )
    return let(trimmed, sentences_to_spans)


def remove_repeated_spans(
    docs: DataFrame, sentences: int = 3, min_chars: int = 50, long_chars: int = 150
) -> DataFrame:
    """Remove sentences belonging to a span that occurs earlier in the corpus.

    A span is any window of ``sentences`` consecutive sentences with at least ``min_chars``
    characters, since shorter ones repeat by chance. A shorter window is extended forwards, and
    likewise backwards, until it reaches that length, so a passage of short sentences is removed in
    full. A window of fewer sentences also qualifies if it has at least ``long_chars`` characters,
    which catches passages with little punctuation. Whitespace between sentences is ignored. Spans
    are matched by 64-bit hash and length. "Earlier" means a smaller ``doc_id`` (nulls last) or an
    earlier start in the same text.

    Returns every row of ``docs`` with the deduplicated ``text``, ``removed_chars`` and
    ``removed_sentences``, overwriting existing columns with those names. Null text stays null, and
    text with every sentence removed becomes empty. Rows with the same id and text are treated as
    one document and get the same result. Long texts are never truncated, and empty input yields
    empty output.
    """
    if sentences < 1:
        raise ValueError("a span needs at least one sentence")
    spans = explode_passages(
        docs, _candidate_spans(col("text"), sentences, min_chars, long_chars)
    )
    with scratch_tables(docs.sparkSession, "sentence-spans") as materialize:
        duplicate_spans = find_duplicate_spans(materialize(spans), "chars", materialize)
    return remove_spans(docs, duplicate_spans, split_sentences, "", "removed_sentences")
