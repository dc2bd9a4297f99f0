"""MinHash document fingerprinting and near-duplicate detection."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    length,
    lit,
    sequence,
    substring,
)

from actiontally.llm.banding import BandJoin, with_duplicate_clusters
from actiontally.llm.columns import let
from actiontally.llm.minhash import SIGNATURE_DTYPE, MinHash
from actiontally.llm.workers import prepare_workers, iter_text_slices


def fingerprint(text: Column, minhash: MinHash = MinHash()) -> Column:
    """Compute the binary MinHash signature of the full text, two bytes per permutation.

    The signature ignores differences in case and whitespace and is deterministic across machines.
    Null text is treated as empty, and a text shorter than a shingle becomes a single shingle.
    """
    prepare_workers(SparkSession.active())

    def compute_signatures(texts: pa.Array) -> pa.Array:
        parts = [
            minhash.signatures(minhash.shingles(texts[part]))
            for part in iter_text_slices(texts)
        ]
        return pa.chunked_array(parts, pa.binary()).combine_chunks()

    return arrow_udf(compute_signatures, "binary")(text)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two fingerprints.

    Returns null if either fingerprint is null.
    """

    def compute_match_ratio(pair: Column) -> Column:
        def matches_at(start: Column) -> Column:
            left_value, right_value = (
                substring(pair[side], start, SIGNATURE_DTYPE.itemsize)
                for side in (0, 1)
            )
            return (left_value == right_value).cast("int")

        starts = sequence(lit(1), length(pair[0]), lit(SIGNATURE_DTYPE.itemsize))
        match_count = aggregate(
            starts, lit(0), lambda acc, start: acc + matches_at(start)
        )
        return match_count * SIGNATURE_DTYPE.itemsize / length(pair[0])

    return let(array(left, right), compute_match_ratio)


def fingerprint_documents(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    threshold: float = 0.8,
    miss: float = 1e-4,
) -> DataFrame:
    """Add a ``fingerprint`` and a near-duplicate cluster to every row of ``docs``.

    Fingerprints are split into LSH bands, which serve as join keys. Exact Jaccard similarity is
    then computed for every pair that shares enough bands. ``links`` counts the other rows whose
    similarity meets ``threshold``, and ``class_id`` is the smallest ``doc_id`` in the connected
    component. ``miss`` bounds the false-negative probability for a pair exactly at the threshold.

    The three columns overwrite existing columns with the same names. Null and blank texts are
    duplicates of each other, a null ``doc_id`` sorts last, repeated rows count as ordinary
    duplicates, and empty input returns an empty DataFrame.
    """
    duplicates = band_join(minhash, threshold, miss).duplicates(docs)
    signature = fingerprint(col("text"), minhash)
    return with_duplicate_clusters(
        docs.withColumn("fingerprint", signature), duplicates
    )


def band_join(
    minhash: MinHash = MinHash(), threshold: float = 0.8, miss: float = 1e-4
) -> BandJoin:
    """Build the join used by :func:`fingerprint_documents`, which verifies every candidate pair."""
    return BandJoin(minhash, threshold, minhash.banding(threshold, miss))
