"""Tests for exact results on large clusters and shared boilerplate without comparing all pairs."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import combinations, compress

import numpy as np
import pytest

from actiontally.llm import banding
from actiontally.llm.banding import deduplicate_by_cluster, with_duplicate_clusters
from actiontally.llm.crowds import Clique, Star
from actiontally.llm.jaccard import JaccardJoin
from actiontally.llm.minhash import MinHash
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    brute_force_classes,
    jaccard,
    generate_near_duplicates,
    table,
    count_rows_by,
    generate_words,
)


@pytest.fixture
def tile_counts(monkeypatch):
    """Record the number of tiles compared by each join in a test."""
    counts, original_tiles = [], banding._tiles

    def tiles_spy(cells_df):
        counts.append(original_tiles(cells_df).count())
        return original_tiles(cells_df)

    monkeypatch.setattr(banding, "_tiles", tiles_spy)
    return counts


def make_edited_copies(rng, num_words, edit_counts):
    """Return one copy of a random text per entry in ``edit_counts``, replacing that many words."""
    original = generate_words(rng, num_words)
    texts = []
    for count in edit_counts:
        replacements = dict(
            zip(rng.sample(range(num_words), count), generate_words(rng, count))
        )
        texts.append(
            " ".join(replacements.get(i, word) for i, word in enumerate(original))
        )
    return texts


def cluster_with_small_cells(spark, rows, **overrides):
    docs_df = table(spark, rows, TEXTS_SCHEMA)
    duplicates = replace(
        JaccardJoin().band_join(), cell_texts=16, **overrides
    ).duplicates(docs_df)
    return count_rows_by(
        with_duplicate_clusters(docs_df, duplicates), "doc_id", "class_id", "links"
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_clique_is_fully_connected_and_star_has_a_hub(threshold):
    rng = np.random.default_rng(1)
    base_mask = np.arange(120) < 60
    sets = [
        np.flatnonzero(base_mask ^ (rng.random(120) < rng.random() ** 2 / 3))
        for _ in range(300)
    ]
    clique, star = (
        list(map(set, compress(sets, topology.admits(sets, topology.centre(sets)))))
        for topology in (Clique(threshold), Star(threshold))
    )
    assert 30 < len(clique) < len(star) < 300
    assert all(jaccard(*pair) >= threshold for pair in combinations(clique, 2))
    assert any(
        all(jaccard(hub, member) >= threshold for member in star) for hub in star
    )


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.8, 1.0])
def test_banding_bounds_false_negative_rate_at_threshold(threshold):
    num_bands, rows_per_band, min_shared_bands = MinHash().banding(threshold, miss=0.01)
    matches = (
        np.random.default_rng(1).random((50_000, num_bands, rows_per_band)) < threshold
    )
    shared_bands = matches.all(axis=2).sum(axis=1)
    assert (
        np.mean(shared_bands < min_shared_bands)
        <= 0.01
        < np.mean(shared_bands <= min_shared_bands)
    )


def test_dense_cluster_is_fully_linked_without_tile_comparisons(spark, tile_counts):
    rows = list(enumerate(make_edited_copies(random.Random(1), 200, [0, 1, 2] * 500)))
    assert cluster_with_small_cells(spark, rows) == {
        (doc_id, 0, 1499): 1 for doc_id, _ in rows
    }
    assert tile_counts == [0]


def test_shared_boilerplate_adds_no_tiles_or_false_negatives(spark, tile_counts):
    rng = random.Random(1)
    boilerplate = generate_words(rng, 60)
    texts = [" ".join(boilerplate + generate_words(rng, 120)) for _ in range(1500)]
    rows = list(enumerate([*texts, " ".join([texts[0], *generate_words(rng, 40)])]))
    singletons = {(doc_id, doc_id, 0): 1 for doc_id in range(1, 1500)}
    assert cluster_with_small_cells(spark, rows) == singletons | {
        (0, 0, 1): 1,
        (1500, 0, 1): 1,
    }
    assert tile_counts == [1]


def test_core_to_periphery_links_are_counted_once_even_with_empty_cells(spark):
    rng = random.Random(2)
    texts = make_edited_copies(rng, 200, [0, 1, 2, 3, 4, 6] * 20) + make_edited_copies(
        rng, 4000, [9] * 3
    )
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    rows += [*rows[:9], (None, texts[1])]
    assert cluster_with_small_cells(
        spark, rows, cell_bytes=20_000
    ) == brute_force_classes(rows)


def test_clusters_are_unchanged_when_link_counting_is_disabled(spark):
    sparse_cluster = make_edited_copies(random.Random(3), 200, [0, 3, 4, 4, 5, 7] * 20)
    rows = generate_near_duplicates() + list(enumerate(sparse_cluster, 10_000))
    docs_df = table(spark, rows, TEXTS_SCHEMA)
    band_join = replace(JaccardJoin().band_join(), cell_texts=16, count_links=False)
    retained_ids = count_rows_by(
        deduplicate_by_cluster(docs_df, band_join.duplicates(docs_df)), "doc_id"
    )
    assert retained_ids == {
        (class_id,): 1 for _, class_id, _ in brute_force_classes(rows)
    }
