"""Tests for line-chunk and sentence-span deduplication against a pure Python reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import islice, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, length
from xxhash import xxh64_intdigest

from actiontally.llm import line_chunks
from actiontally.llm.line_chunks import chunks, remove_repeated_chunks
from actiontally.llm.plans import without_repeated_lines, without_repeated_sentences
from actiontally.llm.repeats import shortest_runs
from actiontally.llm.sentence_spans import remove_repeated_spans, split_sentences
from actiontally.sources.tables import read_table
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    make_edge_case_texts,
    generate_sentences,
    table,
    count_rows_by,
    with_conflicting_columns,
    generate_words,
)
from tests.running import get_physical_plan


def evaluate_text_column(spark, texts, column_fn):
    df = table(spark, enumerate(texts), TEXTS_SCHEMA).select(
        "doc_id", column_fn(col("text"))
    )
    return [value for _, value in sorted(df.collect())]


def collect_cleaned_texts(spark, dedup_fn, texts):
    return [
        row.text
        for row in sorted(
            dedup_fn(table(spark, enumerate(texts), TEXTS_SCHEMA)).collect()
        )
    ]


def make_docs_with_shared_passages(separators):
    rng = random.Random(1)
    passages = [generate_sentences(rng, count) for count in (1, 2, 3, 6, 15, 40)] + [
        ["No."] * 3
    ]
    rows = []
    for doc_id in rng.sample(range(1000), 150):
        parts = [
            rng.choice(
                [*passages, generate_sentences(rng, 5), generate_sentences(rng, 1)]
            )
            for _ in range(4)
        ]
        rows.append(
            (
                doc_id,
                "".join(
                    sentence + rng.choice(separators) for sentence in sum(parts, [])
                ),
            )
        )
    return rows + make_edge_case_texts()


def find_shortest_runs(units, min_units, is_long_enough):
    """Return (start, width, units) for the shortest valid runs starting or ending at each unit."""
    runs = set()
    for i in range(len(units) + 1):
        forward = ((i, end) for end in range(i + min_units, len(units) + 1))
        backward = ((start, i) for start in range(i - min_units, -1, -1))
        for candidates in (forward, backward):
            runs.update(
                islice(
                    (
                        bounds
                        for bounds in candidates
                        if is_long_enough(units[slice(*bounds)])
                    ),
                    1,
                )
            )
    return [
        (start, end - start, tuple(units[start:end])) for start, end in sorted(runs)
    ]


def keep_first_occurrences(
    rows, split_units, find_passages, separator, spare_overlaps=False
):
    """Deduplicate passages in ID order and return a Counter of (``doc_id``, text, units removed)."""
    seen, results = {}, {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        units, removed = split_units(text or ""), set()
        for start, width, content in find_passages(text) if text else []:
            if content in seen:
                first_doc, first_end = seen[content]
                if not (
                    spare_overlaps and first_doc == (doc_id, text) and start < first_end
                ):
                    removed.update(range(start, start + width))
            seen.setdefault(content, ((doc_id, text), start + width))
        cleaned_text = separator.join(
            unit for i, unit in enumerate(units) if i not in removed
        )
        results[doc_id, text] = (doc_id, text and cleaned_text, len(removed))
    return Counter(map(results.get, rows))


def expected_without_chunks(spark, rows):
    texts = [text for _, text in rows]
    chunks_by_text = dict(zip(texts, evaluate_text_column(spark, texts, chunks)))

    def find_multiline_passages(text):
        eligible_chunks = [
            c
            for c in chunks_by_text[text]
            if c.width > 1 and len(c.chunk.encode()) >= 16
        ]
        return eligible_chunks + find_shortest_runs(
            text.split("\n"), 2, lambda run: len("\n".join(run).encode()) >= 16
        )

    return keep_first_occurrences(
        rows,
        lambda text: text.split("\n"),
        find_multiline_passages,
        "\n",
        spare_overlaps=True,
    )


def split_into_clauses(sentence):
    """Split a sentence of over 50 words after each local rolling-hash minimum (7-word window)."""
    words = re.findall(r"\s*\S+\s*", sentence, re.ASCII)
    if len(words) <= 50:
        return [sentence]
    hashes = np.array(
        [0, *(xxh64_intdigest(word.encode(), 42) for word in words)], np.uint64
    )
    rolling_hashes = (
        (hashes[1:] ^ (hashes[:-1] << 1 | hashes[:-1] >> 63)).view(np.int64).tolist()
    )
    ends = [
        i + 1
        for i in range(3, len(words) - 4)
        if rolling_hashes[i]
        < min(rolling_hashes[i - 3 : i] + rolling_hashes[i + 1 : i + 4])
    ]
    starts = [
        i
        for start, end in pairwise([0, *ends, len(words)])
        for i in (range(start, end - 3, 4) if end - start > 16 else [start])
    ]
    return ["".join(words[start:end]) for start, end in pairwise([*starts, len(words)])]


def expected_without_spans(rows):
    def split_units(text):
        sentences = re.findall(
            r"(?=[\s\S]).*?(?:[.!?]\s+|。\s*|\n\s*|\Z)", text, re.ASCII
        )
        return [
            clause for sentence in sentences for clause in split_into_clauses(sentence)
        ]

    def find_spans(text):
        trimmed = [unit.strip() for unit in split_units(text)]
        for width, min_chars in [(1, 150), (2, 150)]:
            for start in range(len(trimmed) - width + 1):
                if (
                    sum(map(len, run := tuple(trimmed[start : start + width])))
                    >= min_chars
                ):
                    yield start, width, run
        yield from find_shortest_runs(trimmed, 3, lambda run: sum(map(len, run)) >= 50)

    return keep_first_occurrences(rows, split_units, find_spans, "")


def test_chunks_cover_text_and_are_stable_under_insertions(spark):
    lines = generate_sentences(random.Random(1), 300)
    texts = [
        "\n".join(variant)
        for variant in (lines, ["new", *lines[:150], "line", *lines[150:]])
    ]
    original, shifted, single_line = evaluate_text_column(
        spark, [*texts, "one line"], chunks
    )
    assert "\n".join(c.chunk for c in original) == texts[0]
    assert min(c.width for c in original) == 2 and 80 < len(original) < 120
    assert len({c.chunk for c in original} - {c.chunk for c in shifted}) <= 5
    assert single_line == [(0, 1, "one line")]


def test_removes_duplicate_chunks_with_shuffle_joins(spark, never_broadcast):
    rows = make_docs_with_shared_passages(["\n"])
    deduped_df = remove_repeated_chunks(table(spark, rows, TEXTS_SCHEMA))
    expected = expected_without_chunks(spark, rows)
    assert count_rows_by(deduped_df, "doc_id", "text", "removed_lines") == expected
    assert sum(removed for *_, removed in expected) > 3000


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "chunk_hash", lambda chunk: length(chunk) % 2)
    rows = make_docs_with_shared_passages(["\n"])[:30]
    deduped_df = remove_repeated_chunks(table(spark, rows, TEXTS_SCHEMA))
    assert count_rows_by(
        deduped_df, "doc_id", "text", "removed_lines"
    ) == expected_without_chunks(spark, rows)


def test_fully_removes_embedded_duplicate_blocks_of_two_to_eight_lines(spark):
    rng = random.Random(5)
    blocks = [
        generate_sentences(rng, width) for width in range(2, 9) for _ in range(20)
    ]
    parts = [
        (generate_sentences(rng, 4), block, generate_sentences(rng, 4))
        for block in blocks * 2
    ]
    texts = ["\n".join(head + block + tail) for head, block, tail in parts]
    without_blocks = ["\n".join(head + tail) for head, _, tail in parts]
    assert (
        collect_cleaned_texts(spark, remove_repeated_chunks, texts)
        == texts[:140] + without_blocks[140:]
    )


def test_removes_partial_and_short_line_blocks_but_keeps_single_lines(spark):
    a, b, c, d = generate_sentences(random.Random(6), 4)
    cases = [
        ([a, b, c, d, *"0123456789"], [a, b, c, d, *"0123456789"]),
        (["e", a, b, "f"], "ef"),
        (["g", b, c, d, *"012", "h"], "gh"),
        ("i0123456789j", "ij"),
        (["k", b, "l", *"345"], ["k", b, "l", *"345"]),
    ]
    texts, expected = (list(map("\n".join, docs)) for docs in zip(*cases))
    assert collect_cleaned_texts(spark, remove_repeated_chunks, texts) == expected


def test_identical_lines_form_equal_chunks_and_only_first_is_kept(spark):
    line = "the same line again"
    run = "\n".join([line] * 100)
    pair = f"{line}\n{line}"
    assert evaluate_text_column(spark, [run], chunks) == [
        [(start, 2, pair) for start in range(0, 100, 2)]
    ]
    texts = [f"head\n{run}\ntail", run, f"top\n{run}\n{line}\nend"]
    cleaned = collect_cleaned_texts(spark, remove_repeated_chunks, texts)
    assert cleaned == [f"head\n{pair}\ntail", "", "top\nend"]


def test_split_sentences_preserves_whitespace(spark):
    cases = [
        ["One. ", "Two 3.5 e.g.x?!  ", '"Three." ', "four\n\n  ", "five"],
        ["\n", "中文。", "终！", "Wait... ", "end."],
        [],
    ]
    assert evaluate_text_column(spark, map("".join, cases), split_sentences) == cases


def test_sentences_split_only_on_terminal_punctuation_and_newlines_across_unicode(
    spark,
):
    code_points = [*range(0xD800), *range(0xE000, 0x10100), 0x1F600, 0x10FFFF]
    texts = [f"a{chr(code_point)} b" for code_point in code_points]
    *results, null_result = evaluate_text_column(spark, [*texts, None], split_sentences)
    assert list(map("".join, results)) == texts and null_result is None
    assert [sentences[0][1] for sentences in results if len(sentences) > 1] == [
        *"\n!.?。！？"
    ]


@pytest.mark.parametrize("least_units, least_size", [(1, 9), (2, 17), (3, 50), (3, 0)])
def test_shortest_runs_match_reference_without_duplicates(
    spark, least_units, least_size
):
    rng = random.Random(7)
    tails = (rng.choices([1, 1, 2, 7, 20, 60], k=rng.randrange(25)) for _ in range(300))
    cases = [None, [], [0, *[1] * 70], *([rng.choice([0, 5]), *tail] for tail in tails)]
    df = table(spark, zip(cases), "sizes ARRAY<INT>")
    runs_df = df.select("sizes", shortest_runs(col("sizes"), least_units, least_size))
    for sizes, runs in runs_df.collect():
        expected = find_shortest_runs(
            sizes or [], least_units, lambda run: sum(run) >= least_size
        )
        assert sorted(runs or []) == [
            (start, width, sum(run)) for start, width, run in expected
        ]


def test_physical_plan_sums_run_sizes_once(spark):
    df = table(spark, [([1, 2, 3],)], "sizes ARRAY<INT>")
    plan = get_physical_plan(
        df.select(shortest_runs(col("sizes"), 3, 50).alias("runs"))
    )
    third_unit_reads = plan.count("+ 2)]")
    assert third_unit_reads == 1


def test_removes_duplicate_spans_with_shuffle_joins(spark, never_broadcast):
    rows = make_docs_with_shared_passages([" ", "  ", "\n"])
    deduped_df = remove_repeated_spans(table(spark, rows, TEXTS_SCHEMA))
    assert count_rows_by(
        deduped_df, "doc_id", "text", "removed_sentences"
    ) == expected_without_spans(rows)


def test_removes_long_duplicates_regardless_of_punctuation_and_keeps_short_ones(spark):
    rng = random.Random(3)
    passage = " ".join(generate_sentences(rng, 10))
    unpunctuated = " ".join(generate_words(rng, 51))
    first = f"Yes. No. Maybe. {passage}\n{unpunctuated}"
    rows = [
        (1, first),
        (2, f"Intro. {passage} Outro."),
        (3, f"Yes. No. Maybe.\n{unpunctuated}\nEnd"),
    ]
    deduped_df = remove_repeated_spans(table(spark, rows, TEXTS_SCHEMA)).select(
        "doc_id", "text"
    )
    assert dict(deduped_df.collect()) == {
        1: first,
        2: "Intro. Outro.",
        3: "Yes. No. Maybe.\nEnd",
    }


def test_fully_removes_duplicate_passages_of_short_sentences(spark):
    short_sentences = " ".join(f"Go{i}!" for i in range(60))
    long_then_short = "This one sentence has more than fifty characters all by itself. Oh. Ah. So. No."
    originals = [short_sentences, long_then_short]
    texts = [
        *originals,
        *originals,
        f"Intro. {short_sentences} Outro.",
        f"Start. {long_then_short} End.",
    ]
    cleaned = collect_cleaned_texts(spark, remove_repeated_spans, texts)
    assert cleaned == [*originals, "", "", "Intro. Outro.", "Start. End."]


def test_removes_duplicates_embedded_in_unpunctuated_text(spark):
    rng = random.Random(4)
    passages = [generate_words(rng, 51) for _ in range(100)]
    texts = [
        [*generate_words(rng, rng.randint(5, 60)), *passage, *generate_words(rng, 30)]
        for passage in passages * 2
    ]
    docs_df = table(spark, enumerate(map(" ".join, texts)), TEXTS_SCHEMA)
    cleaned = [
        row.text.split() for row in sorted(remove_repeated_spans(docs_df).collect())
    ]
    assert cleaned[:100] == texts[:100]
    for before, after in zip(texts[100:], cleaned[100:]):
        assert after[: len(before) - 81] == before[:-81] and after[-30:] == before[-30:]
    removed_counts = [
        len(before) - len(after) for before, after in zip(texts[100:], cleaned[100:])
    ]
    assert np.count_nonzero(removed_counts) >= 98 and np.mean(removed_counts) > 34


@pytest.mark.parametrize("remove", [remove_repeated_chunks, remove_repeated_spans])
def test_preserves_extra_columns_and_handles_empty_input(spark, remove):
    text = "\n".join(generate_sentences(random.Random(1), 6))
    docs_df = with_conflicting_columns(
        table(spark, [(2, text), (1, text)], TEXTS_SCHEMA)
    )
    first, second = sorted(remove(docs_df).collect())
    passthrough = dict.fromkeys(docs_df.columns, "mine")
    assert (
        first.asDict().items()
        > (passthrough | {"doc_id": 1, "text": text, "removed_chars": 0}).items()
    )
    assert (second.text, second.removed_chars, second[-1]) == ("", len(text), 6)
    assert remove(docs_df.limit(0)).collect() == []


def test_deduplication_matches_reference_on_recorded_documents(spark, small_dir):
    rows = list(
        count_rows_by(read_table(spark, small_dir, "documents"), "doc_id", "text")
    )
    line_results = count_rows_by(
        without_repeated_lines(spark, small_dir), "doc_id", "text", "removed_lines"
    )
    assert line_results == expected_without_chunks(spark, rows)
    span_results_df = without_repeated_sentences(spark, small_dir)
    assert count_rows_by(
        span_results_df, "doc_id", "text", "removed_sentences"
    ) == expected_without_spans(rows)
