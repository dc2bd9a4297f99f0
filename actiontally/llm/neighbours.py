"""Approximate nearest neighbour search over balanced posting lists (SPANN; Chen et al., 2021)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from actiontally.functions.literals import array_literal
from actiontally.llm.centroids import (
    CentroidGraph,
    balanced_centroids,
    squared_distances,
)
from actiontally.llm.staging import (
    Materializer,
    join_materialized,
    materialize_result,
    scratch_tables,
)
from actiontally.llm.workers import counts_to_offsets, prepare_workers
from actiontally.operators.ordered import top_n_per_group
from actiontally.session import create_empty_df

# Parallel arrays of query ids, vector ids and distances.
Shortlist = tuple[np.ndarray, np.ndarray, np.ndarray]

_CANDIDATE_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
_NEIGHBOUR_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"
_SAMPLE_PER_LIST = 8
_ASSIGNMENT_BEAM_WIDTH = 16
_DISTANCES_PER_BATCH = 2**20
_CANDIDATES_PER_BATCH = 2**19


@dataclass(frozen=True)
class VectorIndex:
    """An index of deduplicated vectors, each with its smallest ``vec_id`` and posting ``lists``.

    ``members`` maps every row to its vector, so duplicates share a single posting list entry.
    """

    graph: CentroidGraph | None
    postings: DataFrame
    members: DataFrame
    block_rows: int = 8192

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        list_size: int = 128,
        max_replicas: int = 3,
        boundary_ratio: float = 1.05,
        sample_size: int = 2**15,
    ) -> VectorIndex:
        """Build an index from the valid (``vec_id``, ``embedding``) rows.

        Centroids are fitted on at most ``sample_size`` vectors, targeting ``list_size`` vectors per
        posting list. There is at most one list per eight sampled vectors, so lists grow once that
        cap is reached. Each vector is assigned to its nearest list and replicated to those whose
        centroids are within ``boundary_ratio`` of that distance, up to ``max_replicas`` in total.

        A row is skipped if its id is null, or if its vector is null, empty, all zeros, has a null
        or non-finite component, or lacks the most common dimension. Other columns are ignored.
        """
        prepare_workers(embeddings.sparkSession)
        valid_rows = _filter_valid_vectors(embeddings)
        dim_counts = valid_rows.groupBy(size("embedding").alias("length")).count()
        most_common_dim = dim_counts.orderBy(desc("count"), "length").first()
        if most_common_dim is None:
            return cls(None, valid_rows, valid_rows)
        valid_rows = valid_rows.filter(size("embedding") == most_common_dim.length)
        digest = struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
        members = materialize_result(
            valid_rows.select(digest.alias("digest"), "vec_id").distinct(),
            "index-members",
        )
        with scratch_tables(embeddings.sparkSession, "index") as materialize:
            vectors = materialize(
                valid_rows.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
            )
            num_vectors = vectors.count()
            sample_key = xxhash64("embedding")
            # This prefilter is only an optimization: the sort and limit would drop these rows anyway.
            prefiltered = vectors.filter(
                sample_key / 2.0**64 + 0.5 <= (2 * sample_size + 100) / num_vectors
            )
            sample = _to_matrix(
                prefiltered.orderBy(sample_key)
                .limit(sample_size)
                .toArrow()["embedding"]
            )
            num_lists = min(
                math.ceil(num_vectors / list_size),
                max(len(sample) // _SAMPLE_PER_LIST, 1),
            )
            graph = CentroidGraph.over(balanced_centroids(sample, num_lists))

            def assign_lists(batch: pa.Array) -> pa.Array:
                nearest = graph.nearest(
                    _to_matrix(batch), max(_ASSIGNMENT_BEAM_WIDTH, max_replicas)
                )
                list_ids, distances = (matrix[:, :max_replicas] for matrix in nearest)
                return _select_lists(
                    list_ids, distances <= boundary_ratio * distances[:, :1]
                )

            postings = vectors.withColumn(
                "lists", arrow_udf(assign_lists, "array<int>")("embedding")
            )
            return cls(graph, materialize_result(postings, "index-postings"), members)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        ratio: float = 1.25,
        beam_width: int = 64,
        min_recall: float = 0.95,
        recall_sample_size: int = 200,
    ) -> DataFrame:
        """Find ``k`` approximate neighbours per (``vec_id``, ``embedding``), excluding its own id.

        Each query gets its ``beam_width`` nearest centroids from the graph. It probes the lists of
        those within ``ratio`` of the nearest distance, and more if they hold fewer than ``k`` other
        vectors. Large or hot lists are split into blocks and scanned by several tasks. Recall is
        measured against :meth:`exact_search` on ``recall_sample_size`` queries, and the whole
        search is retried with a larger beam width and ratio until it reaches ``min_recall``.

        Returns ``query_id``, a one-based ``rank``, ``vec_id``, the double-precision Euclidean
        distance ``score``, and the measured ``recall``. Ties are broken by smallest id, and
        duplicate rows count once. If queries share an id, the greatest vector is used. Invalid
        queries and queries against an empty index return no rows.
        """
        if k < 1 or ratio < 1 or beam_width < 1:
            raise ValueError("k, ratio and beam must be at least 1")
        spark = queries.sparkSession
        if self.graph is None:
            return create_empty_df(spark, f"{_NEIGHBOUR_SCHEMA}, recall DOUBLE")
        with scratch_tables(spark, "search") as materialize:
            queries, duplicates = materialize(self._as_queries(queries)), materialize(
                self._copies(k)
            )
            sample = queries.orderBy(xxhash64("query_id")).limit(recall_sample_size)
            ground_truth = materialize(
                _rank_candidates(self._scan_all(sample, k), duplicates, k)
            )
            beam_width = max(beam_width, k + 1)
            while True:
                results = materialize(
                    _rank_candidates(
                        self._scan_lists(queries, k, ratio, beam_width, materialize),
                        duplicates,
                        k,
                    )
                )
                measured_recall = recall(results, ground_truth)
                if measured_recall >= min_recall or ratio == math.inf:
                    return materialize_result(
                        results.withColumn("recall", lit(measured_recall)), "neighbours"
                    )
                covers_all_lists = beam_width >= 2 * len(self.graph.centroids)
                ratio, beam_width = (
                    math.inf if covers_all_lists else ratio**2
                ), 2 * beam_width

    def exact_search(
        self, queries: DataFrame, k: int = 10, max_queries: int = 10_000
    ) -> DataFrame:
        """Run a brute-force :meth:`search`. Every task gets all queries, hence ``max_queries``."""
        if self.graph is None:
            return create_empty_df(queries.sparkSession, _NEIGHBOUR_SCHEMA)
        queries = self._as_queries(queries)
        if queries.count() > max_queries:
            raise ValueError(f"an exact search takes at most {max_queries} queries")
        return _rank_candidates(
            self._scan_all(queries, k),
            materialize_result(self._copies(k), "index-copies"),
            k,
        )

    def _as_queries(self, df: DataFrame) -> DataFrame:
        return (
            _filter_valid_vectors(df)
            .filter(size("embedding") == self.graph.centroids.shape[1])
            .groupBy(col("vec_id").alias("query_id"))
            .agg(F.max("embedding").alias("embedding"))
        )

    def _copies(self, k: int) -> DataFrame:
        """Return the ``k + 1`` smallest ``ids`` per duplicated vector; the rest always lose ties."""
        return (
            top_n_per_group(self.members, ["digest"], [asc("vec_id")], k + 1)
            .groupBy("digest")
            .agg(F.min("vec_id").alias("vec_id"), collect_list("vec_id").alias("ids"))
            .filter(size("ids") > 1)
            .drop("digest")
        )

    def _scan_all(self, queries: DataFrame, k: int) -> DataFrame:
        query_table = queries.toArrow()

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _scan(((query_table, pa.table(batch)) for batch in batches), k + 1)

        return self.postings.drop("lists").mapInArrow(scan_partition, _CANDIDATE_SCHEMA)

    def _scan_lists(
        self,
        queries: DataFrame,
        k: int,
        ratio: float,
        beam_width: int,
        materialize: Materializer,
    ) -> DataFrame:
        graph = self.graph
        list_sizes, primary_counts = self._loads(self.postings)

        def select_probe_lists(batch: pa.Array) -> pa.Array:
            list_ids, distances = graph.nearest(_to_matrix(batch), beam_width)
            needs_candidates = (
                np.cumsum(primary_counts[list_ids], axis=1) - primary_counts[list_ids]
                <= k
            )
            return _select_lists(
                list_ids, (distances / ratio <= distances[:, :1]) | needs_candidates
            )

        probes = materialize(
            queries.withColumn(
                "lists", arrow_udf(select_probe_lists, "array<int>")("embedding")
            )
        )
        row_counts = {"query_id": self._loads(probes)[0], "vec_id": list_sizes}
        num_blocks = {
            id_col: array_literal((counts // self.block_rows + 1).tolist(), "BIGINT")[
                col("list")
            ]
            for id_col, counts in row_counts.items()
        }

        def assign_blocks(df: DataFrame, id_col: str, other_id_col: str) -> DataFrame:
            """Hash each row to one block per list and replicate it across the other side's blocks."""
            other_blocks = explode(sequence(lit(0), num_blocks[other_id_col] - 1))
            return (
                df.select(id_col, "embedding", explode("lists").alias("list"))
                .withColumn(
                    f"{id_col}_block", pmod(xxhash64(id_col), num_blocks[id_col])
                )
                .withColumn(f"{other_id_col}_block", other_blocks)
            )

        block_key = xxhash64("list", "query_id_block", "vec_id_block").alias("block")
        return (
            assign_blocks(probes, "query_id", "vec_id")
            .unionByName(
                assign_blocks(self.postings, "vec_id", "query_id"),
                allowMissingColumns=True,
            )
            .select(block_key, "query_id", "vec_id", "embedding")
            .repartition("block")
            .sortWithinPartitions("block")
            .mapInArrow(
                lambda batches: _scan(_iter_blocks(batches), k + 1), _CANDIDATE_SCHEMA
            )
        )

    def _loads(self, df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Count the total and primary (nearest-centroid) assignments of each posting list."""
        list_counts = (
            df.select(posexplode("lists").alias("place", "list"))
            .groupBy("list")
            .agg(count("*"), count_if(col("place") == 0))
        )
        count_matrix = np.zeros((2, len(self.graph.centroids)), np.int64)
        for list_id, *counts in list_counts.collect():
            count_matrix[:, list_id] = counts
        return count_matrix[0], count_matrix[1]


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    hits = results.select(*join_keys, lit(1).alias("hit"))
    hit_rate = (
        ground_truth.join(hits, join_keys, "left")
        .agg(avg(coalesce("hit", lit(0))))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    all_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False))
    )
    return df.select(col("vec_id").cast("bigint"), "embedding").filter(
        col("vec_id").isNotNull() & all_finite & exists("embedding", lambda x: x != 0)
    )


def _rank_candidates(candidates: DataFrame, duplicates: DataFrame, k: int) -> DataFrame:
    """Merge per-block candidates, expand duplicates and return the top ``k`` rows per query."""
    order_by = [asc("score"), asc("vec_id")]
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy(*order_by))
    top_vectors = (
        candidates.withColumn("place", rank).filter(col("place") <= k + 1).distinct()
    )
    vec_ids = explode(coalesce("ids", array("vec_id")))
    neighbours = (
        join_materialized(top_vectors, duplicates, "vec_id", "left")
        .select("query_id", vec_ids.alias("vec_id"), "score")
        .filter("vec_id != query_id")
    )
    top_k = top_n_per_group(neighbours, ["query_id"], order_by, k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield (queries, vectors) for each block. The input must be sorted by ``block``."""

    def split_by_block(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(batch["block"].to_numpy())) + 1
        return [
            batch[start:end]
            for start, end in pairwise([0, *starts.tolist(), len(batch)])
        ]

    chunks = (chunk for batch in batches for chunk in split_by_block(batch))
    for _, block_chunks in groupby(chunks, key=lambda chunk: chunk["block"][0]):
        table = pa.Table.from_batches(list(block_chunks))
        yield table.filter(table["query_id"].is_valid()), table.filter(
            table["vec_id"].is_valid()
        )


def _scan(
    blocks: Iterable[tuple[pa.Table, pa.Table]], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``k`` nearest vectors per query, merged in batches across one task's blocks."""
    shortlists, num_candidates = [], 0
    for shortlist in (
        candidates for block in blocks for candidates in _iter_shortlists(*block, k)
    ):
        shortlists.append(shortlist)
        num_candidates += len(shortlist[0])
        if num_candidates >= _CANDIDATES_PER_BATCH:
            yield _select_top_k(shortlists, k)
            shortlists, num_candidates = [], 0
    if shortlists:
        yield _select_top_k(shortlists, k)


def _iter_shortlists(
    queries: pa.Table, vectors: pa.Table, k: int
) -> Iterator[Shortlist]:
    """Yield at least the ``k`` nearest ``vectors`` for each query, with exact distances."""
    if not len(queries) or not len(vectors):
        return
    vector_matrix = _to_matrix(vectors["embedding"])
    vec_ids = vectors["vec_id"].to_numpy()
    kth = min(k, len(vec_ids)) - 1
    for batch in queries.combine_chunks().to_batches(
        _DISTANCES_PER_BATCH // len(vec_ids) + 1
    ):
        query_matrix = _to_matrix(batch["embedding"])
        # Preselect candidates by matrix product, with a tolerance well above its rounding error.
        approx_distances = squared_distances(query_matrix, vector_matrix)
        tolerance = 1e-10 * (
            (query_matrix**2).sum(axis=1)[:, None] + (vector_matrix**2).sum(axis=1)
        )
        cutoff = np.partition(approx_distances + tolerance, kth, axis=1)[:, kth, None]
        rows, columns = np.nonzero(~(approx_distances - tolerance > cutoff))
        scores = np.sqrt(
            ((query_matrix[rows] - vector_matrix[columns]) ** 2).sum(axis=1)
        )
        yield batch["query_id"].to_numpy()[rows], vec_ids[columns], scores


def _select_top_k(shortlists: list[Shortlist], k: int) -> pa.RecordBatch:
    query_ids, vec_ids, scores = map(np.concatenate, zip(*shortlists))
    order = np.lexsort((vec_ids, scores, query_ids))
    is_replica = (np.diff(query_ids[order]) == 0) & (np.diff(vec_ids[order]) == 0)
    order = order[~np.append(False, is_replica)]
    top_k = order[
        np.arange(len(order)) - query_ids[order].searchsorted(query_ids[order]) < k
    ]
    return pa.record_batch(
        {"query_id": query_ids, "vec_id": vec_ids, "score": scores}
    ).take(top_k)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    return values.astype(np.float64).reshape(len(vectors), -1)


def _select_lists(list_ids: np.ndarray, mask: np.ndarray) -> pa.Array:
    offsets = counts_to_offsets(mask.sum(axis=1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, list_ids[mask].astype(np.int32))
