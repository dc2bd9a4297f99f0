"""Tests for temperature mixing: the exponent and how closely sampled rows match the weights."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from actiontally.llm.mixing import mix_sources, source_weights
from actiontally.llm.plans import mixed_documents
from actiontally.sources.tables import read_table
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    make_edge_case_texts,
    table,
    count_rows_by,
    with_conflicting_columns,
)
from tests.running import get_physical_plan

SOURCED_TEXTS_SCHEMA = f"{TEXTS_SCHEMA}, source STRING"


def collect_source_weights(spark, source_sizes, **options):
    sizes_df = table(spark, [(size,) for size in source_sizes], "source_tokens BIGINT")
    return sorted(source_weights(sizes_df, **options).collect())


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = rng.choices(["web", "books", "code", None], [80, 10, 6, 4], k=6000)
    rows = [
        (doc_id, "word " * rng.randint(0, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    return table(spark, rows, SOURCED_TEXTS_SCHEMA)


@pytest.fixture(scope="module")
def mixed(docs):
    return mix_sources(docs, block_tokens=300)


def test_exponent_meets_target_entropy(spark):
    # An exponent of 0.5 turns a 1:9 token ratio into a 1:3 weight ratio.
    entropy = -(0.25 * math.log2(0.25) + 0.75 * math.log2(0.75))
    small, large = collect_source_weights(spark, [100, 900], target_entropy=entropy)
    assert small.exponent == pytest.approx(0.5, abs=1e-6)
    assert (small.budget, large.budget) == (250, 750)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    small, large = collect_source_weights(
        spark, [100, 900], target_entropy=1, max_epochs=2, budget=1200
    )
    assert (small.budget, large.budget) == (200, 1000)
    with pytest.raises(ValueError, match="can't fill a budget"):
        collect_source_weights(spark, [100, 900], max_epochs=2, budget=2001)


def test_balanced_sources_are_not_reweighted(spark):
    assert [
        (row.exponent, row.budget) for row in collect_source_weights(spark, [480, 520])
    ] == [(1, 480), (1, 520)]


def test_source_token_counts_match_weights_throughout_mix(docs, mixed):
    sampled_rows = mixed.collect()
    total_tokens = sum(len(row.text.split()) + 1 for row in docs.collect())
    weights = {row.source: row.weight for row in sampled_rows}
    assert sum(weights.values()) == pytest.approx(1) and weights["web"] < 0.5
    for cutoff in (0.1, 0.5, 1):
        token_counts = Counter()
        for row in sampled_rows:
            token_counts[row.source] += row.tokens * (row.position < cutoff)
        assert all(
            abs(token_counts[source] - cutoff * weights[source] * total_tokens) <= 22
            for source in weights
        )


def test_epochs_complete_sequentially_and_are_reshuffled(docs, mixed):
    book_ids = sorted(row.doc_id for row in docs.filter("source = 'books'").collect())
    sampled_rows = mixed.filter("source = 'books'").orderBy("position").collect()
    assert [row.epoch for row in sampled_rows] == [
        i // len(book_ids) for i in range(len(sampled_rows))
    ]
    first_epoch, second_epoch = (
        [row.doc_id for row in sampled_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert (
        sorted(first_epoch) == sorted(second_epoch) == book_ids
        and first_epoch != second_epoch
    )


def test_mix_depends_on_seed_but_not_partitioning(docs, mixed, never_broadcast):
    same_seed_df, other_seed_df = (
        mix_sources(docs.repartition(5), block_tokens=300, seed=seed) for seed in (0, 1)
    )
    assert count_rows_by(same_seed_df, "doc_id", "position") == count_rows_by(
        mixed, "doc_id", "position"
    )
    assert count_rows_by(other_seed_df, "doc_id") != count_rows_by(mixed, "doc_id")
    assert "Python" not in get_physical_plan(
        same_seed_df
    ) and "Arrow" not in get_physical_plan(same_seed_df)


def test_single_source_edge_case_rows_are_sampled_according_to_budget(spark):
    rows = [(*row, None) for row in make_edge_case_texts()]
    edge_case_df = with_conflicting_columns(table(spark, rows, SOURCED_TEXTS_SCHEMA))
    assert count_rows_by(
        mix_sources(edge_case_df), "doc_id", "text", "source"
    ) == Counter(rows)
    upsampled_df = mix_sources(edge_case_df, budget=2 * len(rows), tokens=lit(None))
    assert count_rows_by(upsampled_df, "doc_id", "text", "source") == Counter(rows * 2)
    assert count_rows_by(upsampled_df, "origin", "block", "tokens") == {
        ("mine", "mine", 1): 2 * len(rows)
    }


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, [], SOURCED_TEXTS_SCHEMA)).collect() == []


def test_recorded_documents_with_balanced_sources_are_each_sampled_once(
    spark, recorded
):
    data_dir = str(recorded / "sf0.01")
    docs_df = read_table(spark, data_dir, "documents")
    assert count_rows_by(
        mixed_documents(spark, data_dir), *docs_df.columns
    ) == count_rows_by(docs_df, "*")
