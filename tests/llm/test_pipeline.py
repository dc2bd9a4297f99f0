"""Tests for each stage of the corpus pipeline. The documents and the toxic term are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from actiontally.llm.staging import materialize_result
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_texts,
    generate_sentences,
    table,
    count_rows_by,
    with_conflicting_columns,
)

TOXIC_DOC_IDS = range(0, 300, 5)
COPY, NEAR_COPY = 1000, 1001


def write_tables(spark, data_dir, docs, labels):
    with_conflicting_columns(table(spark, docs, DOCUMENTS_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the stages in order and return the input and each stage's output, keyed by name."""
    rng = random.Random(1)
    texts = {
        n: "\n".join(generate_sentences(rng, 12)) + " Blargh!" * (n in TOXIC_DOC_IDS)
        for n in range(300)
    }
    texts |= {COPY: texts[1], NEAR_COPY: texts[2].replace("\n", " ") + " More."}
    docs = [
        (n, texts[n], "en", "rare" if n % 7 == 3 else "web", len(texts[n]))
        for n in texts
    ]
    docs += [
        (doc_id, text, None, None, None)
        for doc_id, text in make_edge_case_texts()
        if doc_id != -5
    ]
    labels = [(n, int(n in TOXIC_DOC_IDS)) for n in range(200)]
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), docs, labels)
    current_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {"input": current_df}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = current_df = materialize_result(
            stage(spark, current_df, data_dir), name
        )
    return stage_outputs


def test_stages_before_packing_preserve_schema_and_passthrough_values(outputs):
    *stage_dfs, _ = outputs.values()
    for df in stage_dfs:
        assert df.dtypes == outputs["input"].dtypes
        passthrough_values = count_rows_by(
            df, "score", "removed_chars", "Links", "tokens", "row"
        )
        assert set(passthrough_values) == {("mine",) * 5}


def test_toxicity_filter_removes_only_toxic_documents_including_unlabelled(outputs):
    removed_ids = count_rows_by(outputs["input"], "doc_id") - count_rows_by(
        outputs["toxicity"], "doc_id"
    )
    assert removed_ids == Counter((doc_id,) for doc_id in TOXIC_DOC_IDS)


def test_line_dedup_removes_duplicate_lines_and_updates_n_chars(outputs):
    before_df, after_df = (
        outputs[name].filter("doc_id >= 0") for name in ("toxicity", "line_dedup")
    )
    changed_rows = count_rows_by(after_df, "doc_id", "text", "n_chars") - count_rows_by(
        before_df, "doc_id", "text", "n_chars"
    )
    first_two_lines = "Again and again, and on and on.\n" * 2
    assert changed_rows == {
        (COPY, "", 0): 1,
        (2**63 - 1, first_two_lines, len(first_two_lines)): 1,
    }
    assert before_df.count() == after_df.count()


def test_jaccard_join_keeps_one_document_per_cluster(outputs):
    removed_ids = count_rows_by(outputs["line_dedup"], "doc_id") - count_rows_by(
        outputs["jaccard_join"], "doc_id"
    )
    blank_ids = [-9, -8, -7, None, None, COPY]
    duplicate_ids = [-4]
    assert removed_ids == Counter(
        (doc_id,) for doc_id in [*blank_ids, *duplicate_ids, NEAR_COPY]
    )


def test_mixing_downsamples_large_source_and_upsamples_small_source(outputs):
    before, after = (
        count_rows_by(outputs[name], "source")
        for name in ("jaccard_join", "source_mixing")
    )
    assert after["web",] < before["web",] and after["rare",] > before["rare",]


def test_packing_preserves_all_tokens_of_every_mixed_row(outputs):
    pieces_df = outputs["packing"]
    assert count_rows_by(pieces_df.filter("start = 0"), "doc_id") == count_rows_by(
        outputs["source_mixing"], "doc_id"
    )
    packed_lengths = (
        pieces_df.groupBy("doc_id", "copy", "doc_tokens").sum("length").collect()
    )
    assert all(row.doc_tokens == row[-1] for row in packed_lengths)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )


def test_pipeline_handles_single_very_long_unlabelled_document(spark, tmp_path):
    docs = [(None, " ".join(["word"] * 300_000), None, None, None)]
    pieces_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs, []))
    assert pieces_df.groupBy().sum("length").first()[0] == 300_001
