"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from actiontally.llm.workers import counts_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WordBatch(NamedTuple):
    """Flattened words of a text batch as ``codes`` into a ``vocabulary``, with per-text counts.

    Dictionary encoding lets expensive per-word operations run on the vocabulary alone.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


class HashBatch(NamedTuple):
    """Flattened hashes of a text batch, with per-text counts."""

    values: np.ndarray
    counts: np.ndarray

    def per_text(self) -> list[np.ndarray]:
        return np.split(self.values, counts_to_offsets(self.counts)[1:])[:-1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def combine_hashes(*columns: np.ndarray) -> np.ndarray:
    """Combine several hash columns into one hash per row. Column order matters."""
    combined = columns[0]
    for column in columns[1:]:
        combined = combined * _GOLDEN_GAMMA + column
    return mix64(combined)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def split_words(texts: pa.Array, at_punctuation: bool = False) -> WordBatch:
    """Split texts into lowercase words on whitespace and, optionally, punctuation.

    A null text yields no words.
    """
    # Trim first: Arrow reads one character past a trailing space, which can change the split.
    trimmed = pc.utf8_rtrim_whitespace(texts.fill_null(""))
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(trimmed))
    text_indices = pc.list_parent_indices(tokens).to_numpy()
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices
    if at_punctuation:
        parts = pc.split_pattern_regex(vocabulary, r"[^\pL\pN\pM]+")
        vocabulary = parts.flatten()
        part_codes = pa.ListArray.from_arrays(
            parts.offsets, np.arange(len(vocabulary))
        ).take(codes)
        codes = part_codes.flatten()
        text_indices = text_indices[pc.list_parent_indices(part_codes).to_numpy()]
    codes = codes.to_numpy()
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
    return WordBatch(
        vocabulary,
        codes[is_word],
        np.bincount(text_indices[is_word], minlength=len(texts)),
    )


def hash_shingles(texts: pa.Array, width: int) -> HashBatch:
    """Hash every shingle of ``width`` words. A shorter or empty text yields a single shingle."""
    words = split_words(texts)
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    lengths = np.maximum(words.counts, width)
    padded = np.insert(
        word_hashes,
        counts_to_offsets(words.counts)[1:].repeat(lengths - words.counts),
        0,
    )
    shingles = combine_hashes(*(np.roll(padded, -offset) for offset in range(width)))
    out_of_bounds = counts_to_offsets(lengths)[1:, None] - np.arange(1, width)
    return HashBatch(np.delete(shingles, out_of_bounds.ravel()), lengths - width + 1)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
