"""MinHash signatures of word shingles."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from actiontally.llm.words import HashBatch, distinct, hash_shingles, mix64
from actiontally.llm.workers import counts_to_offsets

# Only the low 16 bits of each minimum are stored, so unrelated values collide 1 in 65,536 times.
SIGNATURE_DTYPE = np.dtype("<u2")

# Rows per band are reduced until a pair at the threshold reliably matches this fraction of bands.
_SHARED_FRACTION = 1 / 8


class Banding(NamedTuple):
    """LSH parameters: ``bands`` of ``rows`` values, of which ``least_shared`` bands must match."""

    bands: int
    rows: int
    least_shared: int


def binomial_cdf(trials: int, probability: float) -> np.ndarray:
    """Return the binomial CDF for 0 to ``trials - 1`` successes."""
    pmf = np.ones(1)
    for _ in range(trials):
        pmf = np.convolve(pmf, [1 - probability, probability])
    return np.cumsum(pmf)[:-1]


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``permutations`` hashes over shingles of ``shingle_words`` lowercased words."""

    permutations: int = 128
    shingle_words: int = 5

    def shingles(self, texts: pa.Array) -> HashBatch:
        return hash_shingles(texts, self.shingle_words)

    def shingle_sets(self, texts: pa.ChunkedArray) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text in ascending order."""
        return [
            distinct(hashes)
            for hashes in self.shingles(texts.combine_chunks()).per_text()
        ]

    def signatures(self, shingles: HashBatch) -> pa.Array:
        """Compute one binary signature per text.

        Permutation ``i`` is ``a[i] * x + b[i]`` modulo 2**32 with an odd ``a[i]``, from the
        universal multiply-add family. Each permutation is vectorized over the whole batch.
        """
        seeds = mix64(np.arange(1, 2 * self.permutations + 1, dtype=np.uint64))
        factors, addends = seeds.astype(np.uint32).reshape(-1, 2).T
        values = shingles.values.astype(np.uint32)
        offsets = counts_to_offsets(shingles.counts)[:-1]
        permuted = np.empty_like(values)
        min_hashes = np.empty((len(offsets), self.permutations), SIGNATURE_DTYPE)
        for i, (factor, addend) in enumerate(zip(factors | 1, addends)):
            np.multiply(values, factor, out=permuted)
            permuted += addend
            min_hashes[:, i] = np.minimum.reduceat(permuted, offsets)
        return pa.array([row.tobytes() for row in min_hashes], pa.binary())

    def banding(self, threshold: float, miss: float) -> Banding:
        """Choose LSH bands with a false negative rate of at most ``miss`` at ``threshold``."""
        for rows in range(self.permutations, 0, -1):
            bands = self.permutations // rows
            min_matches = int((binomial_cdf(bands, threshold**rows) <= miss).sum())
            if min_matches >= (bands * _SHARED_FRACTION if rows > 1 else 1):
                return Banding(bands, rows, min_matches)
        raise ValueError(
            f"{self.permutations} permutations are too few for threshold {threshold}"
        )


def signatures_to_matrix(signatures: pa.ChunkedArray) -> np.ndarray:
    """Decode binary signatures into a matrix with one row per signature."""
    return np.frombuffer(b"".join(signatures.to_pylist()), SIGNATURE_DTYPE).reshape(
        len(signatures), -1
    )
