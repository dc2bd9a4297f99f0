"""N-gram Jaccard self-join with Bayesian candidate pruning.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from actiontally.llm.banding import (
    BandJoin,
    deduplicate_by_cluster,
    with_duplicate_clusters,
)
from actiontally.llm.minhash import MinHash, binomial_cdf


def threshold_posterior(threshold: float, num_compared: int) -> np.ndarray:
    """Return the posterior probability of meeting ``threshold`` for 0 to ``num_compared`` matches.

    Under a uniform prior, the similarity given ``m`` matching MinHash values is
    Beta(m + 1, num_compared - m + 1). Its upper tail is the probability of at most ``m`` successes
    in ``num_compared + 1`` trials.
    """
    return binomial_cdf(num_compared + 1, threshold)


class BayesianPruner:
    """Compares signatures ``step`` values at a time and prunes pairs unlikely to match."""

    def __init__(
        self, threshold: float, tolerance: float, permutations: int, step: int = 32
    ):
        self._step = step
        self._least_matches = {
            num_compared: np.count_nonzero(
                threshold_posterior(threshold, num_compared) < tolerance
            )
            for num_compared in range(step, permutations + 1, step)
        }

    def __call__(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = np.zeros(len(left), np.int64)
        for num_compared, min_matches in self._least_matches.items():
            values = signatures[:, num_compared - self._step : num_compared]
            matches += np.count_nonzero(values[left] == values[right], axis=1)
            is_candidate = matches >= min(min_matches, num_compared)
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Pairs that share enough MinHash bands are candidates. A candidate is pruned as soon as its
    posterior probability of meeting the threshold falls below ``tolerance``. The remaining texts
    are fetched and verified exactly, with large groups checked against their centre first, so there
    are no false positives. The false-negative probability is about ``tolerance`` for a pair exactly
    at the threshold, and far lower for more similar pairs.

    Text is lowercased and split on whitespace. A text with fewer than ``shingle_words`` words is a
    single n-gram; null and blank texts are duplicates of each other. Texts are never truncated. A
    null ``doc_id`` sorts last, repeated rows count as ordinary duplicates, and empty input returns
    an empty DataFrame.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    permutations: int = 256
    tolerance: float = 3e-6

    def classes(self, docs: DataFrame) -> DataFrame:
        """Add ``links`` and ``class_id`` to every row, overwriting columns with the same names.

        ``links`` counts the other rows whose similarity meets the threshold, and ``class_id`` is
        the smallest ``doc_id`` in the connected component.
        """
        return with_duplicate_clusters(docs, self.band_join().duplicates(docs))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` in each cluster, with its columns unchanged."""
        duplicates = replace(self.band_join(), count_links=False).duplicates(docs)
        return deduplicate_by_cluster(docs, duplicates)

    def band_join(self) -> BandJoin:
        minhash = MinHash(self.permutations, self.shingle_words)
        return BandJoin(
            minhash,
            self.threshold,
            minhash.banding(self.threshold, self.tolerance),
            BayesianPruner(self.threshold, self.tolerance, self.permutations),
        )
