"""Line-level deduplication using content-defined chunking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    lit,
    octet_length,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from actiontally.llm.chunking import content_defined_chunks
from actiontally.llm.columns import document_key, let
from actiontally.llm.repeats import (
    SPAN_COLUMNS,
    remove_spans,
    find_duplicate_spans,
    explode_passages,
    shortest_runs,
    slice_units,
    filter_repeated_hashes,
)
from actiontally.llm.staging import (
    Materializer,
    fits_broadcast,
    materialize_result,
    scratch_tables,
)


def split_lines(text: Column) -> Column:
    return split(text, "\n")


def chunks(text: Column, window: int = 2, min_lines: int = 2) -> Column:
    """Split text into an array of (0-based ``start`` line, ``width`` in lines, ``chunk`` text).

    A chunk has at least ``min_lines`` lines, unless the text has fewer. It ends at a local minimum
    of a rolling hash over the last ``window`` lines, so inserting a line does not affect distant
    boundaries.
    """
    return content_defined_chunks(split_lines(text), "\n", window, min_lines)


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, min_lines: int = 2, min_bytes: int = 16
) -> DataFrame:
    """Remove every block of ``min_lines`` or more lines whose bytes occur earlier in the corpus.

    Earlier means a smaller ``doc_id`` (nulls last) or an earlier line of the same text. Hashes only
    select candidates; a block is removed after a byte-for-byte comparison. Single lines and blocks
    under ``min_bytes`` are kept unless they are part of a larger duplicate; blank lines count as
    lines. Duplicate :func:`chunks` are found first. A sliding window over the lines then finds what
    they missed: the edges of a block, or all of a short one. An occurrence that overlaps the first
    one is not a duplicate.

    Returns every row of ``docs`` with the deduplicated ``text``, ``removed_chars`` and
    ``removed_lines``, overwriting columns with the same names. Null text stays null, and a text
    with all its lines removed becomes empty. Rows with the same id and text are one document and
    get the same result. Input texts are never truncated, and empty input returns an empty
    DataFrame.
    """
    if min_lines < 2 or not 1 <= window <= 64:
        raise ValueError("min_lines must be at least 2, and window between 1 and 64")
    passages = (
        explode_passages(docs, chunks(col("text"), window, min_lines))
        .filter((col("width") >= min_lines) & (octet_length("chunk") >= min_bytes))
        .withColumn("hash", chunk_hash(col("chunk")))
    )
    with scratch_tables(docs.sparkSession, "line-chunks") as store:
        duplicate_chunks = find_duplicate_spans(
            passages, "chunk", store, may_broadcast=True
        )
        runs = store(_find_uncovered_runs(docs, duplicate_chunks, min_lines, min_bytes))
        spans = duplicate_chunks.unionByName(_find_duplicate_runs(docs, runs, store))
    return remove_spans(
        docs, spans, split_lines, "\n", "removed_lines", may_broadcast=True
    )


def _block(lines: Column, run: Column) -> Column:
    return array_join(slice_units(lines, run), "\n")


def _find_uncovered_runs(
    docs: DataFrame, duplicate_chunks: DataFrame, min_lines: int, min_bytes: int
) -> DataFrame:
    """Return the span and ``hash`` of the shortest line runs not covered by duplicate chunks."""

    def hash_runs(lines: Column) -> Column:
        # Each line's size includes a newline, but a block has one fewer newline than it has lines.
        sizes = transform(lines, lambda line: octet_length(line) + 1)
        runs = shortest_runs(sizes, min_lines, min_bytes + 1)
        return transform(
            runs, lambda run: run.withField("hash", chunk_hash(_block(lines, run)))
        )

    # A run inside a duplicate chunk is removed with that chunk and cannot be a first occurrence.
    starts = sequence("start", col("start") + col("width") - min_lines)
    covered_runs = duplicate_chunks.select(
        "doc", explode(starts).alias("start"), lit(min_lines).alias("width")
    )
    runs = explode_passages(docs, let(split_lines(col("text")), hash_runs))
    return runs.select(*SPAN_COLUMNS, "hash").join(
        covered_runs, SPAN_COLUMNS, "left_anti"
    )


def _find_duplicate_runs(
    docs: DataFrame, runs: DataFrame, store: Materializer
) -> DataFrame:
    """Return the spans of ``runs`` whose bytes occur earlier, fetching text only for candidates."""

    def add_block_text(lines: Column) -> Column:
        return transform("runs", lambda run: run.withField("block", _block(lines, run)))

    candidates = filter_repeated_hashes(runs, store, may_broadcast=True)
    runs_by_doc = candidates.groupBy("doc").agg(
        collect_list(struct("start", "width")).alias("runs")
    )
    if fits_broadcast(candidates):
        runs_by_doc = broadcast(runs_by_doc)
    texts = docs.select(document_key().alias("doc"), "text").join(runs_by_doc, "doc")
    blocks = store(
        texts.select("doc", inline(let(split_lines(col("text")), add_block_text)))
    )

    block_hash = xxhash64("block").alias("hash")
    first_occurrences = blocks.groupBy("block").agg(
        F.min(struct(*SPAN_COLUMNS)).alias("first")
    )
    overlapping_starts = explode(sequence("start", col("start") + col("width") - 1))
    retained_spans = first_occurrences.select("first.*", block_hash).withColumn(
        "start", overlapping_starts
    )
    duplicates = blocks.select(*SPAN_COLUMNS, block_hash).join(
        retained_spans, [*SPAN_COLUMNS, "hash"], "left_anti"
    )
    return materialize_result(duplicates.select(*SPAN_COLUMNS).distinct(), "repeats")


def chunk_hash(chunk: Column) -> Column:
    return xxhash64(chunk)
