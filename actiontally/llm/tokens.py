"""Batch-encode texts to token ids using a ``tokenizers`` JSON definition."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from actiontally.llm.workers import counts_to_offsets

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256

# Leading UTF-8 bytes that can start a whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Encoder:
    """Caching tokenizer wrapper that returns the same ids much faster, without special tokens.

    Byte-level BPE never merges across the space before a word, or between a letter and a following
    period or comma. Texts are split at those boundaries, and each distinct word is encoded once.
    Other tokenizer types receive whole texts. Special token strings are encoded as ordinary text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        byte_level = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
        self._cuts_words = (
            byte_level.items() <= (config["pre_tokenizer"] or {}).items()
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. A null text yields an empty array."""
        texts = texts.fill_null("").cast(pa.large_binary())
        text_starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        content = texts.buffers()[2][text_starts[0] : text_starts[-1]]
        text_starts = text_starts - text_starts[0]
        word_starts = self._word_starts(np.frombuffer(content, np.uint8), text_starts)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_starts) - 1,
            [None, pa.py_buffer(word_starts), content],
        ).dictionary_encode()
        encoded = self._look_up(words.dictionary.to_numpy(zero_copy_only=False)).take(
            words.indices
        )
        _, offsets, ids = encoded.buffers()
        byte_offsets = np.frombuffer(offsets, np.int64)[
            word_starts.searchsorted(text_starts)
        ]
        return np.split(
            np.frombuffer(ids, TOKEN_DTYPE), byte_offsets // TOKEN_DTYPE.itemsize
        )[1:-1]

    def _word_starts(self, content: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(content) + 1, bool)
        if self._cuts_words:
            spaces = np.flatnonzero(content[:-1] == ord(" "))
            is_start[spaces] = ~_MAY_BE_SPACE[content[spaces + 1]]
            punctuation = np.flatnonzero((content == ord(".")) | (content == ord(",")))
            is_start[punctuation] = _IS_LETTER[content[punctuation - 1]]
            # A trailing space in one text must not start the first word of the next text.
            is_start[text_starts - 1] = False
        is_start[text_starts] = True
        return np.flatnonzero(is_start)

    def _look_up(self, words: np.ndarray) -> pa.Array:
        """Return each word's token ids as bytes, tokenizing any cache misses."""
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for batch in batched(cache_misses, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                [words[i].decode(errors="replace") for i in batch],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = np.array(encoding.ids, TOKEN_DTYPE).tobytes()
            counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            byte_offsets = (counts_to_offsets(counts) * TOKEN_DTYPE.itemsize).tolist()
            for i, start, end in zip(batch, byte_offsets, byte_offsets[1:]):
                encoded[i] = ids[start:end]
        if len(self._known) < _MAX_CACHED_WORDS:
            cacheable = (
                i for i in cache_misses if len(words[i]) <= _MAX_CACHED_WORD_LENGTH
            )
            self._known.update((words[i], encoded[i]) for i in cacheable)
        return pa.array(encoded, pa.large_binary())


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return a cached encoder shared by all tasks in a worker process."""
    return Encoder(definition)
