"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
DOCUMENTS_SCHEMA = f"{TEXTS_SCHEMA}, lang STRING, source STRING, n_chars BIGINT"

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "hash",
    "start",
    "width",
    "chunk",
    "cut",
    "rest",
    "count",
    "removed_chars",
    "class_id",
    "Links",
    "root",
    "rows",
    "digest",
    "fingerprint",
    "score",
    "predicted",
    "toxic",
    "origin",
    "tokens",
    "block",
    "epoch",
    "weight",
    "budget",
    "shard",
    "copy",
    "ids",
    "host",
    "site",
    "verdict",
    "part",
    "end",
    "lists",
    "query_id",
    "rank",
    "a.b",
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = ["ka", "lo", "mi", "né", "ßu", "tor", "vex", "zy", "qua", "ren"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_sentences(rng: random.Random, count: int) -> list[str]:
    return [
        " ".join(generate_words(rng, rng.randint(3, 9))).capitalize() + "."
        for _ in range(count)
    ]


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, a very long text, duplicate rows and IDs, and extreme IDs."""
    rng = random.Random(0)
    duplicate_text, other_text = (
        "\n".join(generate_sentences(rng, 9)) for _ in range(2)
    )
    return [
        (-(2**63), None),
        (-9, None),
        (-8, ""),
        (-7, " \n\n\t "),
        (-6, "Two words"),
        (-5, "\n".join(generate_sentences(rng, 30_000))),
        (-4, duplicate_text),
        (-4, duplicate_text),
        (-3, other_text),
        (-3, "The same id with another text. 😀 中文。终 \x00"),
        (None, other_text),
        (None, None),
        (None, "\n".join(generate_sentences(rng, 4))),
        (2**63 - 1, "Again and again, and on and on.\n" * 40),
    ]


def generate_near_duplicates(seed: int = 1) -> list[tuple[int, str]]:
    """Generate a corpus for near-duplicate detection.

    Includes exact duplicates, edited copies above and below 0.8 Jaccard similarity, a chain of
    overlapping texts, a large cluster of near duplicates and many texts with shared boilerplate.
    """
    rng, texts = random.Random(seed), []

    def replace_words(text: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(text)), num_edits)
        return [
            generate_words(rng, 1)[0] if i in positions else word
            for i, word in enumerate(text)
        ]

    for _ in range(12):
        original = generate_words(rng, 200)
        texts += [
            replace_words(original, num_edits) for num_edits in (0, 0, 2, 4, 5, 6, 12)
        ]
    chain = generate_words(rng, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 8)]
    cluster_base = generate_words(rng, 90)
    boilerplate = generate_words(rng, 70)
    short_text = generate_words(rng, 14)
    texts += [replace_words(cluster_base, rng.randint(0, 2)) for _ in range(150)]
    texts += [boilerplate + generate_words(rng, 20) for _ in range(60)]
    texts += [
        short_text,
        short_text[:12],
        [word.upper().replace("SS", "ß") + " " for word in short_text],
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    }


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force_classes(
    rows: list[tuple], threshold: float = 0.8, width: int = 5
) -> Counter:
    """Compute (``doc_id``, ``class_id``, ``links``) for every row by comparing all pairs."""
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for left, right in combinations(range(len(rows)), 2):
        if jaccard(shingle_sets[left], shingle_sets[right]) >= threshold:
            link_counts.update([left, right])
            if clusters[left] is not clusters[right]:
                merged = clusters[left] | clusters[right]
                for member in merged:
                    clusters[member] = merged
    class_ids = [
        min({rows[i][0] for i in members} - {None}, default=None)
        for members in clusters
    ]
    return Counter((row[0], class_ids[i], link_counts[i]) for i, row in enumerate(rows))
