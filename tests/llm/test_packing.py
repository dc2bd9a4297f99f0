"""Tests for sequence packing: token IDs match the tokenizer and placement follows the spec."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from actiontally.llm.packing import (
    DEFAULT_TOKENIZER,
    Piece,
    assemble_sequences,
    choose_fill_level,
    fill_windows,
    pack_documents,
)
from actiontally.llm.plans import packed_pieces
from actiontally.llm.tokens import TOKEN_DTYPE, Encoder
from actiontally.sources.tables import read_table
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    make_edge_case_texts,
    generate_sentences,
    table,
    count_rows_by,
    with_conflicting_columns,
)


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_without_special_tokens(texts, name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_gapless(pieces, sequence_length):
    """Assert that pieces are contiguous and fit their sequence; return tokens per sequence."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id] and piece.length > 0
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values()) <= sequence_length
    return token_counts


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    encoder = Encoder(read_tokenizer_definition(name))
    fragments = [
        *"   ..,\n\t\r\xa0\u2003\u3000\x85\x1fa1'é中😀”",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)),
    ]
    for batch_slice in (slice(0, 2), slice(0, 1500), slice(1000, None)):
        actual = [
            token_ids.tolist()
            for token_ids in encoder.encode(pa.array(texts)[batch_slice])
        ]
        assert actual == encode_without_special_tokens(texts[batch_slice], name)


def test_chooses_highest_fill_level_that_minimises_sum_of_squares():
    rng = np.random.default_rng(1)
    sequence_length = 12
    for piece_length in rng.integers(1, sequence_length + 1, 2000).tolist():
        level_counts = np.pad(rng.integers(0, 3, sequence_length - 1), 1).astype(
            np.int32
        )
        costs = {}
        for level in range(sequence_length - piece_length, -1, -1):
            if level == 0 or level_counts[level]:
                updated_counts = level_counts.copy()
                updated_counts[[level, level + piece_length]] += [-1, 1]
                costs[level] = (updated_counts[1:-1] ** 2).sum()
        assert choose_fill_level(level_counts, piece_length) == min(
            costs, key=costs.get
        )


@pytest.mark.parametrize(
    "max_padding, expected",
    [(1, [[6, 4], [10], [7, 3], [8], [8]]), (0, [[6, 4], [10], [7, 3], [8, 2], [6]])],
)
def test_documents_are_split_only_when_too_long_or_to_limit_padding(
    max_padding, expected
):
    docs = [Piece(0, 0, length, 0, np.zeros(length)) for length in (6, 7, 4, 13, 8, 8)]
    windows = fill_windows(docs, 10, max_padding)
    assert [[len(piece.ids) for piece in window] for window in windows] == expected


def test_packing_edge_case_rows_is_lossless_and_independent_of_partitioning(spark):
    rows = make_edge_case_texts() + list(
        enumerate(generate_sentences(random.Random(1), 300))
    )
    docs_df = with_conflicting_columns(table(spark, rows, TEXTS_SCHEMA))
    packed_df = pack_documents(docs_df, size=128, shard_bytes=100_000)
    pieces = packed_df.collect()
    reassembled = defaultdict(list)
    assert_gapless(pieces, 128)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(reassembled[piece.doc_id, piece.copy])
        reassembled[piece.doc_id, piece.copy] += np.frombuffer(
            piece.ids, TOKEN_DTYPE
        ).tolist()
    expected = zip(rows, encode_without_special_tokens(text for _, text in rows))
    assert Counter(
        (doc_id, *token_ids) for (doc_id, _), token_ids in reassembled.items()
    ) == Counter((doc_id, *token_ids, 1) for (doc_id, _), token_ids in expected)
    repacked_df = pack_documents(docs_df.repartition(5), size=128, shard_bytes=100_000)
    assert count_rows_by(repacked_df, "*") == Counter(map(tuple, pieces))


def test_sequences_are_assembled_and_padded(spark):
    pieces_df = pack_documents(
        table(spark, [(1, "a b"), (2, "a b")], TEXTS_SCHEMA), size=8
    )
    [sequence] = assemble_sequences(pieces_df, size=8, pad_id=9).collect()
    assert np.frombuffer(sequence.ids, TOKEN_DTYPE).tolist() == [
        64,
        275,
        1,
        64,
        275,
        1,
        9,
        9,
    ]
    assert sequence.piece_lengths == [3, 3]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(table(spark, [], TEXTS_SCHEMA)).collect() == []


def test_recorded_documents_are_packed_with_low_padding_and_correct_checksums(
    spark, small_dir
):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    tokens_by_doc = {
        doc_id: np.array([*ids, 1], TOKEN_DTYPE)
        for doc_id, ids in zip(texts, encode_without_special_tokens(texts.values()))
    }
    pieces = packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    token_counts = assert_gapless(pieces, 2048)
    assert token_counts.total() == sum(map(len, tokens_by_doc.values()))
    assert (len(token_counts) - 1) * 2048 <= 1.01 * token_counts.total()
