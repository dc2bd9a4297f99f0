"""Temperature-based source mixing using only built-in DataFrame functions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from actiontally.functions.literals import array_literal
from actiontally.llm.columns import nest_row, unnest_row
from actiontally.llm.staging import (
    join_materialized,
    materialize_result,
    scratch_tables,
)
from actiontally.operators.ordered import BlockedWindow

# Each pass over the sources precomputes every possible midpoint for this many bisection steps.
_BISECTIONS_PER_PASS = 8
_PASSES = 3
# The running sum over a source's blocks is partitioned by the top 12 bits of the random sort key.
_ORDER_BITS_WITHIN_SPLIT = 52


def count_words(text: Column) -> Column:
    """Count whitespace-separated words, plus one for the end-of-document token."""
    return coalesce(regexp_count(text, lit(r"(\S+)")), lit(0)) + 1


def source_weights(
    source_sizes: DataFrame,
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 4,
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to a table of ``source_tokens`` per source.

    Each weight is the source's token share raised to the exponent, then normalised. The exponent
    is the largest value up to 1 whose weights reach ``target_entropy``, given as a fraction of the
    uniform distribution's entropy. It is increased as needed so no source exceeds ``max_epochs``.
    """
    total_tokens, min_tokens, num_sources = source_sizes.agg(
        coalesce(F.sum("source_tokens"), lit(0)), F.min("source_tokens"), count("*")
    ).first()
    budget = total_tokens if budget is None else budget
    if num_sources and not 0 <= budget <= max_epochs * total_tokens:
        raise ValueError(
            f"{max_epochs} epochs of {total_tokens} tokens can't fill a budget of {budget}"
        )
    share = col("source_tokens") / total_tokens

    def evaluate_exponents(exponents: list[float]) -> dict[float, tuple[float, bool]]:
        """Map each exponent to its normalising constant and whether the exponent is too low."""
        exponent = col("exponent")
        norm = F.sum(F.pow(share, "exponent"))
        entropy = (
            log(norm) - exponent * F.sum(F.pow(share, exponent) * log(share)) / norm
        )
        epochs = (
            F.pow(lit(min_tokens / total_tokens), exponent) / norm * budget / min_tokens
        )
        is_too_low = (entropy >= target_entropy * math.log(num_sources)) | (
            epochs > max_epochs
        )
        grid = array_literal(exponents, "DOUBLE")
        rows = (
            source_sizes.withColumn("exponent", explode(grid))
            .groupBy(exponent)
            .agg(norm, is_too_low)
        )
        return {row[0]: row[1:] for row in rows.collect()}

    # Bisection works because entropy and repetition both decrease as the exponent increases.
    low, high, norm = 0.0, 1.0, 1.0
    for _ in range(_PASSES if num_sources else 0):
        steps = 2**_BISECTIONS_PER_PASS
        results = evaluate_exponents(
            [low + (high - low) * step / steps for step in range(1, steps + 1)]
        )
        for _ in range(_BISECTIONS_PER_PASS):
            mid = (low + high) / 2
            low, high = (mid, high) if results[mid][1] else (low, mid)
        norm = results[high][0]
    weight = F.pow(share, high) / norm
    source_budget = F.round(weight * budget).cast("bigint")
    return source_sizes.withColumns(
        {"exponent": lit(high), "weight": weight, "budget": source_budget}
    )


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 4,
    tokens: Column | None = None,
    block_tokens: int = 2**15,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget`` tokens (default: the corpus size) according to :func:`source_weights`.

    Each ``source`` is hash-partitioned into blocks of about ``block_tokens``. Blocks are reshuffled
    every epoch and read until the source's budget is reached, rounded to the nearest document. No
    document repeats until its whole source has been sampled. No step needs a whole source in one
    partition, and the result depends only on the input rows and ``seed``.

    Returns one row of ``docs`` per sample, adding or overwriting these columns: ``tokens``, the
    zero-based ``epoch``, the source's ``weight``, the ``exponent``, and a ``position`` between 0
    and 1. Sorting by position interleaves the sources evenly in proportion to their weights.

    ``tokens`` defaults to :func:`count_words` of the full text; nulls and values below 1 count as
    1. Null is treated as a separate source, and duplicate rows are sampled independently. Empty
    input yields empty output. Raises ``ValueError`` if the budget needs more than ``max_epochs``.
    """
    tokens = count_words(col("text")) if tokens is None else tokens
    keyed_docs = nest_row(
        docs,
        origin=struct("source"),
        tokens=greatest(tokens.cast("bigint"), lit(1)),
        lot=xxhash64(lit(seed), "doc_id", "text"),
    )
    block_id = pmod("lot", ceil(col("source_tokens") / block_tokens))
    with scratch_tables(docs.sparkSession, "mixing") as materialize:
        doc_metadata = materialize(keyed_docs.drop("row"))
        sizes = materialize(
            doc_metadata.groupBy("origin").agg(F.sum("tokens").alias("source_tokens"))
        )
        weights = materialize_result(
            source_weights(sizes, budget, target_entropy, max_epochs), "source-weights"
        )
        blocks = (
            join_materialized(doc_metadata, weights, "origin")
            .groupBy("origin", "source_tokens", "budget", block_id.alias("block"))
            .agg(F.sum("tokens").alias("tokens"))
        )
        schedule = materialize_result(_schedule_blocks(blocks, seed), "block-schedule")

    block_window = Window.partitionBy("origin", "block").orderBy("lot", "tokens")
    cumulative_tokens = F.sum("tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_midpoint = col("tokens_before") + col("so_far") - col("tokens") / 2
    sampled_docs = (
        join_materialized(keyed_docs, weights, "origin")
        .withColumn("block", block_id)
        .withColumn("so_far", cumulative_tokens)
        .join(schedule, ["origin", "block"])
        .filter(doc_midpoint < col("budget"))
    )
    extra_columns = {
        name: col(name) for name in ("tokens", "epoch", "weight", "exponent")
    }
    return unnest_row(
        sampled_docs, **extra_columns, position=doc_midpoint / col("budget")
    )


def _schedule_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Return each (block, epoch) that starts within budget, with its source's ``tokens_before``."""
    last_epoch = floor(greatest(col("budget") - 1, lit(0)) / col("source_tokens"))
    block_epochs = blocks.withColumn(
        "epoch", explode(sequence(lit(0), last_epoch))
    ).withColumn("order", xxhash64(lit(seed), "origin", "epoch", "block"))
    order_bucket = shiftright("order", _ORDER_BITS_WITHIN_SPLIT)
    tokens_before = col("epoch") * col("source_tokens") + col("so_far") - col("tokens")
    return (
        BlockedWindow(
            block_epochs, ["origin", "epoch"], ["order", "block"], order_bucket
        )
        .with_running_sum("so_far", col("tokens"))
        .filter(tokens_before < col("budget"))
        .select("origin", "block", "epoch", tokens_before.alias("tokens_before"))
    )
