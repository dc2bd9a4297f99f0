"""Deduplication of passages (spans of lines or sentences), keeping the first occurrence.

Duplicates grow in proportion to the corpus, so shuffle joins are the default. Callers that expect
few duplicates can set ``may_broadcast`` to count those tables and broadcast them if they are small.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    length,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from actiontally.llm.columns import nest_row, document_key, let, unnest_row
from actiontally.llm.staging import Materializer, fits_broadcast, materialize_result
from actiontally.operators.joins import hot_keys_from_counts, salted_join

SPAN_COLUMNS = ["doc", "start", "width"]


def explode_passages(docs: DataFrame, passages: Column) -> DataFrame:
    """Explode ``passages``, a struct array derived from ``text``, into rows with a ``doc`` key."""
    # Compute the key first: in the generator's select it would rehash the text for every passage.
    return docs.select(document_key().alias("doc"), "text").select(
        "doc", inline(passages)
    )


def shortest_runs(sizes: Column, min_units: int, min_size: int) -> Column:
    """Return the shortest spans (``start``, ``width``, ``size``) starting or ending at each unit.

    A span has at least ``min_units`` units whose ``sizes`` sum to at least ``min_size``. Any
    passage that large is fully covered by the spans inside it, regardless of the surrounding text.
    All sizes except the first must be positive.
    """

    def make_span(start: Column, width: Column, size: Column) -> Column:
        return struct(start.alias("start"), width.alias("width"), size.alias("size"))

    def build_spans_by_start(sizes: Column) -> Column:
        def init_span(first_size: Column, start: Column) -> Column:
            next_sizes = (get(sizes, start + offset) for offset in range(1, min_units))
            return make_span(start, lit(min_units), reduce(add, next_sizes, first_size))

        def extend_by_one(span: Column, _: Column) -> Column:
            next_size = get(sizes, span["start"] + span["width"])
            extended = make_span(
                span["start"], span["width"] + 1, span["size"] + next_size
            )
            return when(span["size"] < min_size, extended).otherwise(span)

        def extend_to_min_size(span: Column) -> Column:
            steps = array_repeat(lit(0), min_size - span["size"])
            return when(
                span["size"] < min_size, aggregate(steps, span, extend_by_one)
            ).otherwise(span)

        spans = transform(transform(sizes, init_span), extend_to_min_size)
        # Spans that extend past the end of the text have a null size and are filtered out.
        return F.filter(spans, lambda span: span["size"] >= min_size)

    def add_spans_by_end(sizes: Column, spans: Column) -> Column:
        """Add the shortest spans ending between two consecutive spans' ends by extending the first."""

        def get_max_width(span: Column) -> Column:
            return coalesce(
                get(spans, span["start"] + 1)["width"], F.size(sizes) - span["start"]
            )

        def build_extensions(span: Column) -> Column:
            def extend_to_width(width: Column) -> Column:
                unit_sizes = slice_units(sizes, span.withField("width", width))
                return make_span(
                    span["start"], width, aggregate(unit_sizes, lit(0), add)
                )

            return transform(
                sequence(span["width"] + 1, get_max_width(span)), extend_to_width
            )

        extendable_spans = F.filter(
            spans, lambda span: get_max_width(span) > span["width"]
        )
        return concat(spans, flatten(transform(extendable_spans, build_extensions)))

    return let(
        sizes,
        lambda unit_sizes: let(
            build_spans_by_start(unit_sizes), partial(add_spans_by_end, unit_sizes)
        ),
    )


def slice_units(units: Column, span: Column) -> Column:
    """Return the units covered by ``span``. Unlike ``slice``, this doesn't copy the whole array."""
    starts = array_repeat(span["start"], span["width"])
    return transform(starts, lambda start, offset: units[start + offset])


def filter_repeated_hashes(
    passages: DataFrame, materialize: Materializer, may_broadcast: bool = False
) -> DataFrame:
    """Materialize and return the passages whose ``hash`` occurs more than once."""
    duplicate_hashes = materialize(passages.groupBy("hash").count().filter("count > 1"))
    if may_broadcast and fits_broadcast(duplicate_hashes):
        return materialize(
            passages.join(broadcast(duplicate_hashes), "hash", "left_semi")
        )
    hot_hashes = hot_keys_from_counts(duplicate_hashes, ["hash"], "count")
    return materialize(
        salted_join(passages, duplicate_hashes, ["hash"], hot_hashes, "left_semi")
    )


def find_duplicate_spans(
    passages: DataFrame,
    verification_col: str,
    materialize: Materializer,
    may_broadcast: bool = False,
) -> DataFrame:
    """Return the spans (``doc``, ``start``, ``width``) of all but each passage's first occurrence.

    Passages are duplicates if they match on both ``hash`` and ``verification_col``. Hashes are
    counted over all passages; ``verification_col`` is compared only where a hash repeats. Both
    steps aggregate before the shuffle and the join between them is salted, so very frequent
    passages don't cause skew.
    """
    candidates = filter_repeated_hashes(passages, materialize, may_broadcast)
    first_spans = candidates.groupBy("hash", verification_col).agg(
        F.min(struct(*SPAN_COLUMNS)).alias("first")
    )
    duplicates = candidates.select(*SPAN_COLUMNS).join(
        first_spans.select("first.*"), SPAN_COLUMNS, "left_anti"
    )
    return materialize_result(duplicates.distinct(), "repeats")


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    split: Callable[[Column], Column],
    separator: str,
    count_col: str,
    may_broadcast: bool = False,
) -> DataFrame:
    """Split each text into units with ``split``, drop those in ``spans`` and rejoin the rest."""
    covered_indices = sequence("start", col("start") + col("width") - 1)
    removals = spans.groupBy("doc").agg(
        array_distinct(flatten(collect_list(covered_indices))).alias("cut")
    )
    if may_broadcast and fits_broadcast(spans):
        removals = broadcast(removals)

    def join_remaining_units(units: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), F.size(units) - 1), "cut")
        return array_join(transform(remaining_indices, lambda i: units[i]), separator)

    text = col("row.text")
    cleaned_text = when(col("cut").isNull(), text).otherwise(
        let(split(text), join_remaining_units)
    )
    return unnest_row(
        nest_row(docs, doc=document_key())
        .join(removals, "doc", "left")
        .withColumn("rest", cleaned_text),
        text=col("rest"),
        removed_chars=coalesce(length(text) - length("rest"), lit(0)).cast("bigint"),
        **{count_col: coalesce(array_size("cut"), lit(0)).cast("bigint")},
    )
