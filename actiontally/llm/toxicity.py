"""A toxicity classifier: FTRL-proximal logistic regression (McMahan et al., 2013)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode_outer,
    lit,
    log,
    xxhash64,
)

from actiontally.llm.staging import scratch_tables
from actiontally.llm.words import combine_hashes, hash_strings, split_words
from actiontally.llm.workers import (
    counts_to_offsets,
    counts_to_parent_indices,
    prepare_workers,
    iter_text_slices,
)

# Word offsets for each term type: unigrams, bigrams, and skip-grams that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
# Word prefixes of these lengths act as stems, so inflected forms share features.
STEM_LENGTHS = (3, 4, 5, 6)
# Each occurrence of a term up to this cap is a separate feature: one may be chance, three are not.
MAX_TERM_OCCURRENCES = 3

# Number of low bits in a feature that hold the term's occurrence index.
_OCCURRENCE_BITS = (MAX_TERM_OCCURRENCES - 1).bit_length()

# Minimum G statistic for selecting a feature (p = 0.01), and the G at which shrinkage is 50%.
_SIGNIFICANCE_THRESHOLD = 6.63
_SHRINKAGE_MIDPOINT = 20.0


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every n-gram, skip-gram and stem occurrence."""
    words = split_words(texts, at_punctuation=True)
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    text_indices = counts_to_parent_indices(words.counts)
    words_after = (
        counts_to_offsets(words.counts)[1:][text_indices]
        - np.arange(len(text_indices))
        - 1
    )
    term_batches = []
    for pattern_id, pattern in enumerate(NGRAM_OFFSETS):
        shifted = (np.roll(word_hashes, -offset) for offset in pattern)
        mask = words_after >= pattern[-1]
        term_batches.append(
            (text_indices[mask], combine_hashes(*shifted, np.uint64(pattern_id))[mask])
        )
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length).dictionary_encode()
        hashes = hash_strings(stems.dictionary)[stems.indices.to_numpy()]
        mask = (pc.utf8_length(words.vocabulary).to_numpy() > length)[words.codes]
        term_batches.append((text_indices[mask], hashes[words.codes[mask]]))
    text_indices, hashes = map(np.concatenate, zip(*term_batches))
    return text_indices, hashes.view(np.int64)


def _encode_occurrences(terms: np.ndarray) -> np.ndarray:
    """Sort terms, cap their occurrences, and pack each occurrence index into the low bits."""
    terms = np.sort(terms)
    occurrence = np.arange(len(terms)) - terms.searchsorted(terms)
    return (terms << _OCCURRENCE_BITS | occurrence)[occurrence < MAX_TERM_OCCURRENCES]


def _feature_indices(features: np.ndarray, texts: pa.Array) -> pa.Array:
    """Return each text's active features as indices into ``features``."""
    occurrence = features % 2**_OCCURRENCE_BITS
    terms, term_indices = np.unique(features - occurrence, return_inverse=True)
    slot_to_index = np.full(len(terms) << _OCCURRENCE_BITS, -1, np.int32)
    slot_to_index[term_indices << _OCCURRENCE_BITS | occurrence] = np.arange(
        len(features)
    )
    chunks = []
    for batch in iter_text_slices(texts):
        text_indices, hashes = hash_terms(texts[batch])
        term_ids = (
            pc.index_in(hashes << _OCCURRENCE_BITS, pa.array(terms))
            .fill_null(-1)
            .to_numpy()
        )
        encoded = _encode_occurrences(
            (text_indices * len(terms) + term_ids)[term_ids >= 0]
        )
        text_indices, slots = np.divmod(encoded, len(slot_to_index))
        indices = slot_to_index[slots]
        counts = np.bincount(
            text_indices[indices >= 0], minlength=batch.stop - batch.start
        )
        chunks.append(
            pa.ListArray.from_arrays(counts_to_offsets(counts), indices[indices >= 0])
        )
    return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model holding up to ``Ftrl.max_features`` feature hashes with non-zero weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add a ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``, else 0).

        Only ``text`` is read, without truncation. A term counts up to ``MAX_TERM_OCCURRENCES``
        times regardless of text length, so padding can't dilute toxic content. Null and empty texts
        are scored from the bias alone. Existing columns with the same names are overwritten, and
        empty input yields empty output.
        """
        prepare_workers(docs.sparkSession)

        def predict_proba(texts: pa.Array) -> pa.Array:
            indices = _feature_indices(self.features, texts)
            weights = self.weights[indices.flatten().to_numpy()]
            sums = np.bincount(
                pc.list_parent_indices(indices), weights, minlength=len(texts)
            )
            return pa.array(_sigmoid(sums + self.bias))

        scored = docs.withColumn("score", arrow_udf(predict_proba, "double")("text"))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


@dataclass(frozen=True)
class Ftrl:
    """FTRL trainer and its hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.1
    epochs: int = 5
    examples_per_class: int = 5000
    max_features: int = 2**15

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on the ``text`` of ``docs``, joined by ``doc_id`` to 0/1 ``toxic`` labels.

        Up to ``examples_per_class`` ids per class are sampled by hash, and the bias is corrected
        for the downsampling. Spark counts their features and selects the top ``max_features`` by
        statistical significance. An active feature's value is its log-count ratio (Wang and
        Manning, 2012), shrunk when the evidence is weak. Online training then only processes short
        lists of selected features.

        Null ids and labels are ignored, an id with both labels is treated as toxic, and examples
        are deduplicated. With a single class only the bias is learned, and with no examples every
        score is 0.5.
        """
        spark = docs.sparkSession
        prepare_workers(spark)
        with scratch_tables(spark, "toxicity") as materialize:
            labelled = materialize(
                labels.select("doc_id", col("toxic").cast("int"))
                .filter(col("toxic").isin(0, 1))
                .groupBy("doc_id")
                .agg(F.max("toxic").alias("toxic"))
                .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
            )
            clean, toxic = (
                labelled.filter(col("toxic") == label)
                .orderBy(xxhash64("doc_id"))
                .limit(self.examples_per_class)
                for label in (0, 1)
            )
            sampled = docs.select("doc_id", "text").join(
                broadcast(clean.union(toxic)), "doc_id"
            )
            examples = materialize(sampled.select("text", "toxic").distinct())
            selected = self._admit(examples).toArrow()
            features, values = (
                selected["feature"].to_numpy(),
                selected["value"].to_numpy(),
            )

            def featurize(texts: pa.Array) -> pa.Array:
                return _feature_indices(features, texts)

            indices_col = arrow_udf(featurize, "array<int>")("text").alias("places")
            rows = examples.select(
                xxhash64("text").alias("lot"), "toxic", indices_col
            ).toArrow()
            downsample_factors = [
                max(size / self.examples_per_class, 1)
                for size in _class_sizes(labelled)
            ]

        rows = rows.sort_by([("lot", "ascending"), ("toxic", "ascending")])
        # Model the bias as an extra feature that is active in every example.
        inputs = [
            np.append(indices.values.to_numpy(), len(features))
            for indices in rows["places"]
        ]
        values = np.append(values, 1.0)
        weights = self.descend(inputs, rows["toxic"].to_numpy(), values) * values
        nonzero = np.flatnonzero(weights[:-1])
        bias = weights[-1] + math.log(downsample_factors[1] / downsample_factors[0])
        return ToxicityModel(features[nonzero], weights[nonzero], float(bias))

    def descend(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Run online FTRL and return the weights. Each example holds indices into ``values``."""
        z = np.zeros(len(values))
        grad_sq_sum = np.zeros(len(values))

        def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
            soft_thresholded = np.sign(z[indices]) * np.maximum(
                np.abs(z[indices]) - self.l1, 0
            )
            return -soft_thresholded / (
                (self.beta + np.sqrt(grad_sq_sum[indices])) / self.alpha + self.l2
            )

        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                indices = examples[i]
                weights = compute_weights(indices)
                inputs = values[indices]
                old_sum = grad_sq_sum[indices]
                gradient = (_sigmoid(weights @ inputs) - labels[i]) * inputs
                grad_sq_sum[indices] = new_sum = old_sum + gradient**2
                z[indices] += (
                    gradient
                    - (np.sqrt(new_sum) - np.sqrt(old_sum)) / self.alpha * weights
                )
        return compute_weights(slice(None))

    def _admit(self, examples: DataFrame) -> DataFrame:
        """Select the most significant features by G-test, as (``feature``, ``value``) rows."""
        num_clean, num_toxic = _class_sizes(examples)
        toxic_prior = (num_toxic + 0.5) / (num_clean + num_toxic + 1)
        toxic, clean = col("toxic"), col("clean")

        def g_test_term(observed: Column, prior: float) -> Column:
            return coalesce(
                2 * observed * log(observed / (toxic + clean) / prior), lit(0.0)
            )

        g_statistic = col("evidence")
        log_ratio = log((toxic / toxic_prior + 1) / (clean / (1 - toxic_prior) + 1))
        value = F.abs(log_ratio) * g_statistic / (g_statistic + _SHRINKAGE_MIDPOINT)
        features = arrow_udf(_feature_sets, "array<bigint>")("text")
        return (
            examples.select("toxic", features.alias("features"))
            .select("toxic", explode_outer("features").alias("feature"))
            .groupBy("feature")
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - toxic).alias("clean"))
            .withColumn(
                "evidence",
                g_test_term(toxic, toxic_prior) + g_test_term(clean, 1 - toxic_prior),
            )
            .filter(
                col("feature").isNotNull() & (g_statistic >= _SIGNIFICANCE_THRESHOLD)
            )
            .orderBy(desc("evidence"), "feature")
            .limit(self.max_features)
            .select("feature", value.alias("value"))
        )


def _class_sizes(labelled: DataFrame) -> tuple[int, int]:
    return tuple(
        labelled.agg(*(count_if(col("toxic") == label) for label in (0, 1))).first()
    )


def _feature_sets(texts: pa.Array) -> pa.Array:
    feature_sets = []
    for batch in iter_text_slices(texts):
        text_indices, hashes = hash_terms(texts[batch])
        offsets = counts_to_offsets(
            np.bincount(text_indices, minlength=batch.stop - batch.start)
        )[1:-1]
        feature_sets += map(
            _encode_occurrences,
            np.split(hashes[text_indices.argsort(kind="stable")], offsets),
        )
    return pa.array(feature_sets, pa.list_(pa.int64()))
