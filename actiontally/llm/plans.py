"""Query plans that run the corpus operators on stored tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_extract

from actiontally.llm.jaccard import JaccardJoin
from actiontally.llm.line_chunks import remove_repeated_chunks
from actiontally.llm.mixing import mix_sources
from actiontally.llm.neighbours import VectorIndex
from actiontally.llm.packing import pack_documents
from actiontally.llm.sentence_spans import remove_repeated_spans
from actiontally.llm.toxicity import Ftrl, ToxicityModel
from actiontally.llm.urls import Rule, UrlFilter, extract_path
from actiontally.operators.joins import lookup_join
from actiontally.sources.tables import read_table

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the location of each piece."""
    return build_piece_manifest(
        pack_documents(read_table(spark, data_dir, "documents"))
    )


def build_piece_manifest(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token ids with a CRC32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks across the corpus, keeping the first occurrence."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_chunks(docs.select("doc_id", "text"))


def without_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans across the corpus, keeping the first occurrence."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_spans(docs.select("doc_id", "text"))


def is_held_out() -> Column:
    """Flag the one third of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity classifier on the stored labels, excluding the holdout set."""
    return Ftrl().fit(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_toxicity_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 100 == 0)
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin().classes(docs).select("doc_id", "class_id", "links")


JACCARD_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '\S+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, w[i:i + 4] AS shingle
    FROM words, unnest(range(1, greatest(len(w) - 4, 1) + 1)) AS starts(i)
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT s.doc_id, other
    FROM shared s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 5 * s.n >= 4 * (a.n + b.n - s.n)
), reached AS (
    SELECT * FROM links
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, class_id, links
FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY ALL)
JOIN (SELECT doc_id, count(*) - 1 AS links FROM links GROUP BY ALL) USING (doc_id)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation.

    The trailing number in a page's path is its document id. A page counts as bad if that document
    is labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(
        extract_path(col("url")), r"/(\d+)(?:/|\.html)?\z", 1
    ).try_cast("bigint")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic", "quality")
    labelled_pages = lookup_join(
        pages.select("url", doc_id.alias("doc_id")), labels, ["doc_id"]
    )
    outcomes = labelled_pages.withColumn(
        "bad", (col("toxic") == 1) | (col("quality") == 0)
    )
    return UrlFilter(URL_RULES).judge(pages, outcomes).drop("url")


RULED_URLS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(url, '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, verdict
FROM urls u JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the corpus size."""
    return mix_sources(read_table(spark, data_dir, "documents"))
