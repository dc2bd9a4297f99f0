"""Sum-of-squares bin packing of documents into training sequences (Csirik et al., 2006)."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from actiontally.llm.tokens import TOKEN_DTYPE, Encoder, shared_encoder
from actiontally.llm.workers import prepare_workers
from actiontally.session import get_shuffle_partitions

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECE_METADATA_COLUMNS = [
    "doc_id",
    "copy",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
]
_SEQUENCES_PER_SHARD = 2**32
_PIECES_PER_BATCH = 1024


class Piece(NamedTuple):
    """A slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    copy: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def choose_fill_level(level_counts: np.ndarray, length: int) -> int:
    """Return the fill level where adding ``length`` tokens minimizes the sum of squared counts.

    ``level_counts[n]`` is the number of open sequences holding ``n`` tokens. Level 0 (a new
    sequence) and the last level (a full one) are not counted. Ties go to the highest level.
    """
    source_counts = level_counts[: len(level_counts) - length]
    target_counts = level_counts[length:]
    cost_delta = np.where(
        source_counts > 0,
        2 * (target_counts - source_counts) + 2,
        np.iinfo(level_counts.dtype).max,
    )
    cost_delta[0] = 2 * target_counts[0] + 1
    cost_delta[-1] -= 1
    return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


def fill_windows(
    docs: Iterable[Piece], size: int, max_padding: float
) -> Iterator[list[Piece]]:
    """Pack a stream of documents into sequences, keeping only open sequences in memory."""
    level_counts = np.zeros(size + 1, np.int32)
    open_by_level: dict[int, list[list[Piece]]] = defaultdict(list)
    total_tokens = 0
    for piece in docs:
        total_tokens += piece.doc_tokens
        while len(piece.ids) > size:
            full_piece, piece = piece.cut(size)
            yield [full_piece]
        level = choose_fill_level(level_counts, len(piece.ids))
        sequence = [*(open_by_level[level].pop() if level else []), piece]
        level_counts[level] -= level > 0
        level += len(piece.ids)
        if level == size:
            yield sequence
        else:
            level_counts[level] += 1
            open_by_level[level].append(sequence)

    padding_budget = max_padding * total_tokens
    pieces_to_repack = []
    for level in sorted(open_by_level, reverse=True):
        for sequence in open_by_level[level]:
            padding_budget -= size - level
            if padding_budget >= 0:
                yield sequence
            else:
                pieces_to_repack += sequence
    yield from _concatenate_pieces(pieces_to_repack, size)


def _concatenate_pieces(pieces: list[Piece], size: int) -> Iterator[list[Piece]]:
    sequence, free_slots = [], size
    for remainder in pieces:
        while len(remainder.ids):
            piece, remainder = remainder.cut(free_slots)
            sequence.append(piece)
            free_slots -= len(piece.ids)
            if not free_slots:
                yield sequence
                sequence, free_slots = [], size
    if sequence:
        yield sequence


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    size: int = 2048,
    eos_id: int = 1,
    max_padding: float = 0.01,
    shard_bytes: int = 2**24,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and pack the ids into sequences of ``size`` tokens.

    Documents are hash-partitioned into shards of about ``shard_bytes``, and each shard is packed
    online in shuffled order. A long document first fills whole sequences; the remainder goes to the
    level picked by :func:`choose_fill_level`. At the end of a shard, the emptiest open sequences
    are concatenated, costing one extra split each, until padding (excluding the last sequence) is
    at most ``max_padding`` of the shard's tokens. The result depends only on the input rows, not on
    their partitioning.

    Returns one row per piece: ``doc_id``; ``start`` and ``length`` within the document's
    ``doc_tokens``; ``sequence_id`` and the ``offset`` within it; and ``ids`` as little-endian
    uint32 values. Every row is packed: rows sharing a ``doc_id``, including null, are distinguished
    by a zero-based ``copy``. Null or empty text yields only ``eos_id``. Other columns are ignored,
    and empty input yields empty output. The tokenizer defaults to ``DEFAULT_TOKENIZER`` in the
    directory set by the ``TOKENIZER_DIR`` environment variable; executors don't need the file.
    """
    if size < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = docs.sparkSession
    prepare_workers(spark)
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = _tokenize(batches, shared_encoder(tokenizer_json), eos_id)
        for shard, shard_docs in groupby(tokenized, itemgetter(0)):
            sequences = fill_windows(map(itemgetter(1), shard_docs), size, max_padding)
            for rows in batched(_piece_rows(sequences, shard), _PIECES_PER_BATCH):
                *metadata, ids = zip(*rows)
                columns = [
                    *(pa.array(values, pa.int64()) for values in metadata),
                    pa.array(ids),
                ]
                yield pa.record_batch(columns, [*_PIECE_METADATA_COLUMNS, "ids"])

    total_bytes = docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0]
    num_shards = (total_bytes or 0) // shard_bytes + 1
    copy_index = (
        row_number().over(Window.partitionBy("shard", "doc_id").orderBy("text")) - 1
    )
    return (
        docs.select(col("doc_id").cast("bigint"), "text")
        .withColumn("shard", pmod(xxhash64("doc_id"), lit(num_shards)).cast("int"))
        .repartitionById(min(num_shards, get_shuffle_partitions(spark)), "shard")
        .withColumn("copy", copy_index)
        .sortWithinPartitions("shard", xxhash64("copy", "doc_id"), "doc_id", "copy")
        .mapInArrow(
            pack_partition,
            ", ".join(
                [*(f"{name} BIGINT" for name in _PIECE_METADATA_COLUMNS), "ids BINARY"]
            ),
        )
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[tuple[int, Piece]]:
    eos = np.array([eos_id], TOKEN_DTYPE)
    for batch in batches:
        keys = (batch[name].to_pylist() for name in ("shard", "doc_id", "copy"))
        for shard, doc_id, copy_index, ids in zip(*keys, encoder.encode(batch["text"])):
            yield shard, Piece(
                doc_id, copy_index, len(ids) + 1, 0, np.concatenate([ids, eos])
            )


def _piece_rows(sequences: Iterator[list[Piece]], shard: int) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, shard * _SEQUENCES_PER_SHARD):
        offset = 0
        for doc_id, copy_index, doc_tokens, start, ids in sequence:
            yield doc_id, copy_index, start, len(
                ids
            ), doc_tokens, sequence_id, offset, ids.tobytes()
            offset += len(ids)


def assemble_sequences(
    pieces: DataFrame, size: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``size`` and ``piece_lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(np.array([pad_id], TOKEN_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            call_function("rpad", ids, lit(size * TOKEN_DTYPE.itemsize), padding).alias(
                "ids"
            ),
            col("pieces.length").alias("piece_lengths"),
        )
    )
