"""LSH band join and exact Jaccard verification, shared by both near-duplicate operators.

Document pairs are never materialized as rows. Exact duplicates are first collapsed into one *text*.
Texts that share enough bands with others are partitioned into *cells* of bounded size, so that the
texts in a bucket mostly land in the same cell. A *tile* is a pair of cells that share a bucket, or
a cell paired with itself, and is compared as a matrix in a single task. Each pair of texts belongs
to only one tile, so links are counted once.

Two optimizations limit the number of tiles that skewed buckets produce. First, a candidate pair
shares several buckets, so each text can skip its largest ones, which come from common passages.
Second, near duplicates that span several cells are compared with their group's centre up front
(:mod:`crowds`). Those close to it form a *core*, whose cells need no tiles among themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from actiontally.llm.columns import nest_row, document_key, unnest_row
from actiontally.llm.components import connected_components
from actiontally.llm.crowds import Clique, Star, find_cores
from actiontally.llm.minhash import (
    SIGNATURE_DTYPE,
    Banding,
    MinHash,
    signatures_to_matrix,
)
from actiontally.llm.staging import (
    Materializer,
    join_materialized,
    materialize_result,
    scratch_tables,
)
from actiontally.llm.words import combine_hashes
from actiontally.llm.workers import (
    counts_to_parent_indices,
    prepare_workers,
    iter_text_slices,
)
from actiontally.operators.joins import hot_keys_from_counts, salted_join

# Takes a tile's signatures and the row indices of its candidate pairs; returns the pairs to verify.
Pruner = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_TILE = ["low_cell", "high_cell"]
_KEY = "STRUCT<no_id BOOLEAN, id BIGINT, text_hash INT>"
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class BandJoin:
    """Links LSH candidate pairs whose exact Jaccard similarity is at least ``threshold``.

    Disabling ``count_links`` gives the same clusters but skips more comparisons in large ones.
    """

    minhash: MinHash
    threshold: float
    banding: Banding
    prune: Pruner | None = None
    count_links: bool = True
    cell_texts: int = 256
    cell_bytes: int = 2**21

    def duplicates(self, docs: DataFrame) -> DataFrame:
        """Return one row per document that has an exact or near duplicate.

        ``doc`` is the document key, ``root`` the smallest key in its cluster and ``rows`` the row
        count for that document. With ``count_links``, ``links`` counts the other rows whose
        similarity to it meets the threshold.
        """
        prepare_workers(docs.sparkSession)
        keyed_docs = docs.select(document_key().alias("doc"), "text")
        with scratch_tables(docs.sparkSession, "band-join") as store:
            schema = f"doc {_KEY}, bytes BIGINT, digest BINARY, signature BINARY"
            signatures = store(keyed_docs.mapInArrow(self._sign, schema))
            texts = store(
                signatures.groupBy("digest", "signature").agg(
                    F.min("doc").alias("doc"),
                    F.max("bytes").alias("bytes"),
                    count("*").alias("copies"),
                )
            )
            cells = self._cells(store(self._anchored(texts, store)), keyed_docs, store)
            verified = self._verified(self._candidates(cells, store), keyed_docs, store)
            linked = store(verified.union(_count_core_links(cells, store)))
            clusters = store(_build_clusters(texts, linked, store))
            duplicates = (
                join_materialized(
                    signatures.select("doc", "digest"), clusters, "digest"
                )
                .groupBy("doc", "root", "links")
                .agg(count("*").alias("rows"))
            )
            return materialize_result(
                duplicates if self.count_links else duplicates.drop("links"),
                "duplicates",
            )

    def _anchored(self, texts: DataFrame, store: Materializer) -> DataFrame:
        """Return texts that may have a match, with ``buckets`` to search and an ``anchor`` key."""
        texts = texts.withColumn("rank", xxhash64("digest"))
        band_bytes = self.banding.rows * SIGNATURE_DTYPE.itemsize
        band_indices = sequence(lit(0), lit(self.banding.bands - 1))
        band_values = substring("signature", col("band") * band_bytes + 1, band_bytes)
        bands = texts.withColumn("band", explode(band_indices)).select(
            "rank", xxhash64("band", band_values).alias("bucket")
        )
        shared_buckets = store(
            bands.groupBy("bucket")
            .agg(F.min("rank").alias("anchor"), count("*").alias("texts"))
            .filter("texts > 1")
        )
        # Bucket order is global, so both texts in a candidate pair keep their smallest shared one.
        buckets_by_size = sort_array(collect_list(struct("texts", "bucket", "anchor")))
        num_retained = size("shared") - (self.banding.least_shared - 1)
        retained_buckets = F.slice("shared", 1, num_retained)
        # Anchor on the minimum rank across retained buckets, which most neighbours also pick.
        anchor = array_min(retained_buckets["anchor"])
        # Shared buckets grow with the corpus, so they are never broadcast.
        hot_keys = hot_keys_from_counts(shared_buckets, ["bucket"], "texts")
        anchors = (
            salted_join(bands, shared_buckets.hint("merge"), ["bucket"], hot_keys)
            .groupBy("rank")
            .agg(buckets_by_size.alias("shared"))
            .filter(num_retained > 0)
            .select(
                "rank",
                anchor.alias("anchor"),
                retained_buckets["bucket"].alias("buckets"),
            )
        )
        return texts.join(anchors, "rank").drop("digest")

    def _crowds(self, anchored: DataFrame) -> DataFrame:
        """Return anchors that need several cells, with their ``parts`` count and ``first`` rank."""
        load_factor = greatest(
            count("*") / self.cell_texts, F.sum("bytes") / self.cell_bytes
        )
        aggregates = ceil(load_factor).alias("parts"), F.min("rank").alias("first")
        return anchored.groupBy("anchor").agg(*aggregates).filter("parts > 1")

    def _cells(
        self, anchored: DataFrame, keyed_docs: DataFrame, store: Materializer
    ) -> DataFrame:
        """Assign each text a ``cell`` and a nullable ``core``. Each core gets dedicated cells."""
        large_groups = store(self._crowds(anchored))
        if large_groups.isEmpty():
            return anchored.withColumns(
                {"cell": col("anchor"), "core": lit(None).cast("long")}
            )
        partition = pmod("rank", coalesce("parts", lit(1)))
        members = join_materialized(anchored, large_groups, "anchor").select(
            "doc",
            col("anchor").alias("crowd"),
            "parts",
            partition.alias("part"),
            (partition == pmod("first", "parts")).alias("sets_centre"),
        )
        strategy = Clique(self.threshold) if self.count_links else Star(self.threshold)
        cores = store(
            find_cores(
                store(_join_text(store(members), keyed_docs)), self.minhash, strategy
            )
        )
        regrouped = join_materialized(anchored, cores, "doc", "left").withColumn(
            "anchor", coalesce("core", "anchor")
        )
        with_part_counts = join_materialized(
            regrouped, store(self._crowds(regrouped)), "anchor", "left"
        )
        return store(with_part_counts.withColumn("cell", xxhash64("anchor", partition)))

    def _candidates(self, cells: DataFrame, store: Materializer) -> DataFrame:
        """Return each tile's texts that need verification, with a bitmap of candidate matches."""
        schema = f"low_cell BIGINT, high_cell BIGINT, doc {_KEY}, copies BIGINT, partners BINARY"
        return store(
            _tiles(cells)
            .withColumn("cell", explode(array_distinct(array(*_TILE))))
            .join(cells.select("cell", "doc", "copies", "signature"), "cell")
            .groupBy(*_TILE)
            .applyInArrow(lambda tile: self._pair_up(tile), schema)
        )

    def _verified(
        self, candidates: DataFrame, keyed_docs: DataFrame, store: Materializer
    ) -> DataFrame:
        """Return texts with verified links, with their component root and link count per tile."""
        return (
            candidates.join(
                _join_text(store(candidates.select("doc").distinct()), keyed_docs),
                "doc",
            )
            .groupBy(*_TILE)
            .applyInArrow(
                lambda tile: self._verify(tile),
                f"doc {_KEY}, root {_KEY}, links BIGINT",
            )
        )

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in iter_text_slices(batch["text"])
        ):
            shingles = self.minhash.shingles(rows["text"])
            yield pa.record_batch(
                {
                    "doc": rows["doc"],
                    "bytes": pc.binary_length(rows["text"])
                    .cast(pa.int64())
                    .fill_null(0),
                    "digest": pa.array(
                        map(xxh3_128_digest, shingles.per_text()), pa.binary()
                    ),
                    "signature": self.minhash.signatures(shingles),
                }
            )

    def _pair_up(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc")
        signatures = signatures_to_matrix(tile["signature"])
        cells = tile["cell"].to_numpy()
        num_bands, rows, min_shared = self.banding
        bands = combine_hashes(
            *signatures[:, : num_bands * rows]
            .astype(np.uint64)
            .reshape(-1, num_bands, rows)
            .T
        )
        is_candidate = (bands[:, :, None] == bands[:, None, :]).sum(
            0, np.uint16
        ) >= min_shared
        if tile["low_cell"][0] != tile["high_cell"][0]:
            is_candidate &= cells[:, None] != cells
        left, right = np.nonzero(np.triu(is_candidate, 1))
        if self.prune:
            left, right = self.prune(signatures, left, right)
        is_candidate[:] = False
        is_candidate[left, right] = is_candidate[right, left] = True
        candidate_indices = np.flatnonzero(is_candidate.any(axis=1))
        bitmaps = np.packbits(
            is_candidate[np.ix_(candidate_indices, candidate_indices)], axis=1
        )
        partners = pa.array([bitmap.tobytes() for bitmap in bitmaps], pa.binary())
        candidates = tile.select([*_TILE, "doc", "copies"]).take(candidate_indices)
        return candidates.append_column("partners", partners)

    def _verify(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc")
        bitmaps = np.frombuffer(b"".join(tile["partners"].to_pylist()), np.uint8)
        is_candidate = (
            np.unpackbits(bitmaps.reshape(len(tile), -1), axis=1, count=len(tile)) == 1
        )
        similarity = _pairwise_jaccard(self.minhash.shingle_sets(tile["text"]))
        adjacency = is_candidate & (similarity >= self.threshold)
        link_counts = adjacency @ tile["copies"].to_numpy()
        roots = tile["doc"].take(_label_components(adjacency))
        return pa.table(
            {"doc": tile["doc"], "root": roots, "links": link_counts}
        ).filter(link_counts > 0)


def _join_text(selected_docs: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Join ``text`` onto a materialized table that has one row per ``doc``."""
    joined = join_materialized(keyed_docs, selected_docs, "doc")
    return joined.groupBy(*selected_docs.columns).agg(F.max("text").alias("text"))


def _tiles(cells: DataFrame) -> DataFrame:
    """Return the pairs of cells that share a bucket and are not in the same core.

    The ``party`` column is a cell's group key: its core, or the cell itself if it has none. Cells
    are first joined to the other groups in a bucket, so pairs within a core are never generated.
    """
    group_key = coalesce("core", "cell").alias("party")
    bucket_cells = cells.select(
        explode("buckets").alias("bucket"), group_key, "cell"
    ).distinct()
    return (
        bucket_cells.toDF("bucket", "low_party", "low_cell")
        .join(bucket_cells.select("bucket", "party").distinct(), "bucket")
        .filter("low_party < party")
        .join(bucket_cells.toDF("bucket", "party", "high_cell"), ["bucket", "party"])
        .select(*_TILE)
        .union(cells.filter("core IS NULL").select("cell", "cell"))
        .distinct()
    )


def _count_core_links(cells: DataFrame, store: Materializer) -> DataFrame:
    """Link each core member to the rest of its core and return (``doc``, ``root``, ``links``)."""
    members = cells.filter("core IS NOT NULL").select("doc", "core", "copies")
    totals = members.groupBy("core").agg(
        F.min("doc").alias("root"), F.sum("copies").alias("rows")
    )
    link_count = col("rows") - col("copies")
    return join_materialized(members, store(totals), "core").select(
        "doc", "root", link_count.alias("links")
    )


def _pairwise_jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the Jaccard matrix from dot products of binary vectors over the shared shingles."""
    sizes = np.array([len(shingles) for shingles in sets])
    values = np.concatenate(sets)
    order = values.argsort()
    is_first = np.append(True, np.diff(values[order]) != 0)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = counts_to_parent_indices(sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)))
    block_starts = np.flatnonzero(np.diff(columns // _MATRIX_COLUMNS)) + 1
    for block_rows, block_columns in zip(
        np.split(rows, block_starts), np.split(columns, block_starts)
    ):
        vectors = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, len(block_rows))), np.float32
        )
        vectors[block_rows, block_columns % _MATRIX_COLUMNS] = 1
        intersections += vectors @ vectors.T
    return intersections / (sizes[:, None] + sizes - intersections)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _build_clusters(
    texts: DataFrame, linked: DataFrame, store: Materializer
) -> DataFrame:
    """Return (``digest``, ``root``, ``links``) for texts that have exact or near duplicates."""
    roots = connected_components(
        linked.select("doc", "root").toDF("child", "parent"), store
    )
    link_count = col("copies") - 1 + coalesce("to_others", lit(0))
    return (
        texts.join(
            linked.groupBy("doc").agg(F.sum("links").alias("to_others")), "doc", "left"
        )
        .join(roots.toDF("doc", "root"), "doc", "left")
        .select(
            "digest", coalesce("root", "doc").alias("root"), link_count.alias("links")
        )
        .filter("links > 0")
    )


def with_duplicate_clusters(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in the row's cluster, and the ``links`` count."""
    return unnest_row(
        join_materialized(
            nest_row(docs, doc=document_key()), duplicates, "doc", "left"
        ),
        class_id=coalesce("root", "doc")["id"],
        links=coalesce("links", lit(0)),
    )


def deduplicate_by_cluster(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, only once if it is duplicated."""
    rows = nest_row(docs, doc=document_key())
    excluded_keys = duplicates.filter("doc != root OR rows > 1").select("doc")
    deduplicated = join_materialized(rows, excluded_keys, "doc", "left_anti")
    repeated_roots = duplicates.filter("doc = root AND rows > 1").select("doc")
    if not repeated_roots.isEmpty():
        root_rows = join_materialized(
            rows, repeated_roots, "doc", "left_semi"
        ).dropDuplicates(["doc"])
        deduplicated = deduplicated.unionByName(root_rows)
    return unnest_row(deduplicated)
