"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
Every stage except the last preserves the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from actiontally.llm.columns import nest_row, unnest_row
from actiontally.llm.jaccard import JaccardJoin
from actiontally.llm.line_chunks import remove_repeated_chunks
from actiontally.llm.mixing import mix_sources
from actiontally.llm.packing import pack_documents
from actiontally.llm.plans import train_toxicity_model
from actiontally.llm.staging import materialize_result, scratch_tables
from actiontally.sources.tables import read_table


def _pack_original_row(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's input columns and nest the full row to avoid column name collisions."""
    return nest_row(docs, **{name: col(name) for name in required_cols})


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the document labels and drop documents predicted to be toxic.

    Null and empty texts are scored like any other. If there are no labels, all documents are kept.
    """
    scored_df = train_toxicity_model(docs, sf_dir).score(
        _pack_original_row(docs, "text")
    )
    return unnest_row(scored_df.filter("predicted = 0"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks across the corpus, keeping first occurrences, and update ``n_chars``.

    No rows are dropped, even if their text is null or ends up empty.
    """
    deduped_df = remove_repeated_chunks(_pack_original_row(docs, "doc_id", "text"))
    n_chars = when(col("removed_lines") > 0, length("text")).otherwise(
        col("row.n_chars")
    )
    return unnest_row(deduped_df, text=col("text"), n_chars=n_chars)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Exact duplicates also count as a cluster, and all null and blank texts form a single cluster.
    """
    return JaccardJoin().deduplicate(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Null is treated as a separate source."""
    return unnest_row(mix_sources(_pack_original_row(docs, "doc_id", "text", "source")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including duplicates, into 2048-token sequences.

    Returns one row per document segment, with its token IDs. Null text is treated as empty.
    """
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing to Parquet between stages.

    An empty table produces an empty result.
    """
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark, "corpus") as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir), "packed-corpus")
