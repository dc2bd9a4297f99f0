"""Tests for the toxicity classifier on held-out rows. The insults are made-up words."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from actiontally.llm.plans import toxicity_scores
from actiontally.llm.toxicity import Ftrl
from actiontally.sources.tables import read_table
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    make_edge_case_texts,
    table,
    count_rows_by,
    with_conflicting_columns,
    generate_words,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_text(rng, *inserted, length=40):
    return " ".join([*generate_words(rng, length), *inserted, *generate_words(rng, 5)])


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where "blargh" and "you ... snork" are toxic, but not "you" or "snork" alone."""
    rng, rows = random.Random(1), []
    for _ in range(150):
        rows += [
            (generate_text(rng, "blargh"), 1),
            (generate_text(rng, "you", *generate_words(rng, 1), "snork"), 1),
        ]
        rows += [
            (generate_text(rng, "snork", *generate_words(rng, 6), "you"), 0)
            for _ in range(3)
        ]
        rows += [(generate_text(rng), 0) for _ in range(3)]
    docs = [
        (doc_id, text) for doc_id, (text, _) in enumerate(rows)
    ] + make_edge_case_texts()
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(rows)]
    labels += [(0, 0), (None, 1), (-9, 0), (-8, None), (-4, 0), (-4, 0), (99_999, 1)]
    training_dfs = (
        with_conflicting_columns(table(spark, docs, TEXTS_SCHEMA)),
        table(spark, labels, LABELS_SCHEMA),
    )
    return Ftrl(examples_per_class=600).fit(*training_dfs)


def test_two_ftrl_updates_match_manual_calculation():
    # The first gradient is -1, which gives a weight of 0.5 / 3. The second is 2 * sigmoid(1/3) - 2.
    ftrl = Ftrl(alpha=1, beta=1, l1=0.5, l2=1, epochs=2)
    gradient = 2 / (1 + np.exp(-1 / 3)) - 2
    norm = np.hypot(1, gradient)
    z_accumulator = -1 + gradient - (norm - 1) / 6
    weights = ftrl.descend([np.array([0, 1])], np.array([1]), np.array([2.0, 0.1, 5.0]))
    assert weights == pytest.approx([(-z_accumulator - 0.5) / (2 + norm), 0, 0])


def test_sparse_model_detects_insults_at_any_position(spark, model):
    rng = random.Random(2)
    cases = [
        (generate_text(rng, "“BLARGH!”"), 1),
        (generate_text(rng, "blargh", length=200_000), 1),
        (generate_text(rng, "you utter snork"), 1),
        (generate_text(rng, "snork, said you"), 0),
        (generate_text(rng, length=5000), 0),
        (None, 0),
        ("", 0),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [(None, text) for text, _ in cases] * 2, TEXTS_SCHEMA)
    )
    assert count_rows_by(model.score(docs_df), "text", "predicted") == dict.fromkeys(
        cases, 2
    )
    assert 2 <= len(model.weights) < 100 and model.weights.all()
    assert model.score(docs_df.limit(0)).collect() == []


def test_learns_word_that_is_toxic_only_when_repeated(spark):
    rng = random.Random(3)

    def generate_text_with_repeats(count):
        return generate_text(
            rng, *(f"grum {generate_text(rng, length=0)}" for _ in range(count))
        )

    counts = [0, 1, 1, 1, 3] * 100
    train_df = table(
        spark, list(enumerate(map(generate_text_with_repeats, counts))), TEXTS_SCHEMA
    )
    labels_df = table(
        spark,
        [(doc_id, count // 3) for doc_id, count in enumerate(counts)],
        LABELS_SCHEMA,
    )
    test_df = table(
        spark,
        [(count, generate_text_with_repeats(count)) for count in (0, 1, 3, 40)],
        TEXTS_SCHEMA,
    )
    scored_df = Ftrl().fit(train_df, labels_df).score(test_df)
    assert dict(scored_df.select("doc_id", "predicted").collect()) == {
        0: 0,
        1: 0,
        3: 1,
        40: 1,
    }


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([(1, 0), (2, 0)], 0, 0.4)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, low, high):
    docs_df = table(spark, [(1, "one text"), (2, "another"), (3, None)], TEXTS_SCHEMA)
    [(score,)] = count_rows_by(
        Ftrl().fit(docs_df, table(spark, labels, LABELS_SCHEMA)).score(docs_df), "score"
    )
    assert low <= score <= high


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, recorded, tmp_path
):
    data_dir = recorded / "sf0.1"
    true_labels = dict(
        read_table(spark, data_dir, "labels").select("doc_id", "toxic").collect()
    )
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    corrupted_labels = [
        (doc_id, toxic ^ (doc_id in held_out_ids))
        for doc_id, toxic in true_labels.items()
    ]
    table(spark, corrupted_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")

    scored_rows = [
        row
        for row in toxicity_scores(spark, str(tmp_path)).collect()
        if row.doc_id in true_labels
    ]
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)
    predictions_by_label = [[], []]
    for row in scored_rows:
        predictions_by_label[true_labels[row.doc_id]] += [row.predicted] * row.held_out
    assert (
        np.mean(predictions_by_label[0]) < 0.005
        and np.mean(predictions_by_label[1]) > 0.9
    )
