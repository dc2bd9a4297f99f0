"""Tests for MinHash fingerprints and the Jaccard join against an all-pairs baseline."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from actiontally.llm.banding import with_duplicate_clusters
from actiontally.llm.components import connected_components
from actiontally.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
)
from actiontally.llm.jaccard import BayesianPruner, JaccardJoin, threshold_posterior
from actiontally.llm.minhash import MinHash
from actiontally.llm.plans import JACCARD_CLASSES_SQL, jaccard_classes
from actiontally.llm.staging import scratch_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    brute_force_classes,
    jaccard,
    generate_near_duplicates,
    make_edge_case_texts,
    shingle_set,
    table,
    count_rows_by,
    with_conflicting_columns,
    generate_words,
)

CLASS_COLUMNS = ("doc_id", "class_id", "links")


def test_shingle_hashing_preserves_set_and_intersection_sizes():
    texts = [text for _, text in make_edge_case_texts()] + [
        "a b c d e",
        "A  b\nc d e a b c d e",
        "e d c b a",
    ]
    hash_sets = [
        set(hashes.tolist())
        for hashes in MinHash().shingles(pa.array(texts)).per_text()
    ]
    shingle_sets = list(map(shingle_set, texts))
    assert [[len(a & b) for a in hash_sets] for b in hash_sets] == [
        [len(a & b) for a in shingle_sets] for b in shingle_sets
    ]


def test_jaccard_similarity_estimate_is_unbiased(spark):
    rng = random.Random(1)
    pairs = [(None, " "), ("Ab  c", "aB\nc"), ("a", "b")]
    for prefix_length in range(300):
        words = generate_words(rng, 300)
        pairs.append(
            (
                " ".join(words),
                " ".join(
                    words[:prefix_length] + generate_words(rng, 300 - prefix_length)
                ),
            )
        )
    estimate_col = estimate_similarity(fingerprint(col("a")), fingerprint(col("b")))
    rows = (
        table(spark, pairs, "a STRING, b STRING")
        .select("a", "b", estimate_col)
        .collect()
    )
    errors = np.array(
        [estimate - jaccard(shingle_set(a), shingle_set(b)) for a, b, estimate in rows]
    )
    assert not errors[:3].any()
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.045


def test_posterior_matches_beta_tail_probability():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    for matches in (0, 15, 26, 32):
        density = similarity**matches * (1 - similarity) ** (32 - matches)
        tail_probability = density[similarity >= 0.8].sum() / density.sum()
        assert threshold_posterior(0.8, 32)[matches] == pytest.approx(
            tail_probability, rel=1e-4
        )


@pytest.mark.parametrize(
    "similarity, survivors", [(0.3, 0), (0.5, 0), (0.8, 5000), (1.0, 5000)]
)
def test_pruner_drops_dissimilar_pairs_and_keeps_pairs_at_threshold(
    similarity, survivors
):
    mismatches = np.random.default_rng(1).random((5000, 256)) >= similarity
    signatures = np.vstack([np.zeros(256), mismatches])
    left, _ = BayesianPruner(0.8, 3e-6, 256)(
        signatures, np.zeros(5000, int), np.arange(1, 5001)
    )
    assert len(left) == survivors


def test_pruner_drops_pair_before_comparing_full_signatures():
    signatures = np.zeros((3, 256))
    signatures[1, :32] = signatures[2, -32:] = 1
    _, right = BayesianPruner(0.8, 3e-6, 256)(
        signatures, np.array([0, 0]), np.array([1, 2])
    )
    assert right.tolist() == [2]


def test_join_finds_all_links_with_small_cells_and_shuffle_joins(
    spark, never_broadcast
):
    rows = generate_near_duplicates() + make_edge_case_texts()
    docs_df = with_conflicting_columns(table(spark, rows, TEXTS_SCHEMA))
    clustered_df = with_duplicate_clusters(
        docs_df, replace(JaccardJoin().band_join(), cell_texts=16).duplicates(docs_df)
    )
    assert count_rows_by(clustered_df, *CLASS_COLUMNS) == brute_force_classes(rows)
    assert count_rows_by(clustered_df, "root", "doc", "`a.b`") == {
        ("mine",) * 3: len(rows)
    }


def test_join_respects_threshold_and_shingle_width(spark):
    rows = generate_near_duplicates(seed=2)
    clustered_df = JaccardJoin(threshold=0.6, shingle_words=2).classes(
        table(spark, rows, TEXTS_SCHEMA)
    )
    assert count_rows_by(clustered_df, *CLASS_COLUMNS) == brute_force_classes(
        rows, 0.6, 2
    )


def test_deduplicate_keeps_one_row_per_cluster_even_with_identical_rows(spark):
    text = " ".join(generate_words(random.Random(1), 50))
    rows = [(5, text), (5, text), (7, f"{text} more"), (None, text)]
    rows += [(2, None), (3, ""), (None, "x")]
    docs_df = with_conflicting_columns(table(spark, rows, TEXTS_SCHEMA))
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (None, "x"),
        (2, None),
        (5, text),
    ]


def test_fingerprint_clusters_match_brute_force(spark):
    rows = generate_near_duplicates() + make_edge_case_texts()
    fingerprinted_df = fingerprint_documents(
        with_conflicting_columns(table(spark, rows, TEXTS_SCHEMA))
    )
    assert count_rows_by(fingerprinted_df, *CLASS_COLUMNS) == brute_force_classes(rows)
    minhash = MinHash()
    for text, signature in fingerprinted_df.select("text", "fingerprint").collect():
        expected = minhash.signatures(minhash.shingles(pa.array([text], pa.string())))
        assert signature == expected[0].as_py() and len(signature) == 256


@pytest.mark.parametrize("operator", [JaccardJoin().deduplicate, fingerprint_documents])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(table(spark, [], TEXTS_SCHEMA)).collect() == []


def test_connected_components_handles_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(100_000), 3000)
    chain = nodes[:100]
    star = nodes[100:2800]
    random_graph = nodes[2800:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star[1:])]
    edges += [
        (random_graph[i], rng.choice(random_graph[:i]))
        for i in range(1, 200)
        for _ in range(2)
    ]
    edges_df = table(spark, map(sorted, edges), "parent INT, child INT")
    with scratch_tables(spark, "components") as store:
        roots = dict(
            connected_components(edges_df, store).select("child", "parent").collect()
        )
    components = map(sorted, (chain, star, random_graph))
    assert roots == {node: root for root, *members in components for node in members}


def test_recorded_document_clusters_match_reference_sql(spark, small_dir):
    assert_matches_sql(
        jaccard_classes(spark, small_dir), JACCARD_CLASSES_SQL, small_dir
    )


def test_trailing_whitespace_at_end_of_batch_does_not_affect_shingles():
    minhash = MinHash()
    for length in range(1, 300):
        expected = minhash.shingles(pa.array(["a" * length])).values.tolist()
        for filler in ("é", "中", "😀"):
            # Leave stale bytes from multi-byte characters in the memory that the next call reuses.
            minhash.shingles(pa.array([filler * (length // len(filler.encode()) + 2)]))
            assert (
                minhash.shingles(pa.array(["a" * length + " "])).values.tolist()
                == expected
            )
