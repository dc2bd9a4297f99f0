"""Find the cores of large near-duplicate groups in one pass, without pairwise comparisons.

Each text in a group (the ``crowd`` column) is compared exactly with a single shingle set, the
group's centre. Texts close enough to it form the *core*, within which no pairs need comparing. The
centre is computed from one partition of the group. A poor centre shrinks the core and leaves more
pairs to compare, but does not affect correctness.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from actiontally.llm.minhash import MinHash

# Safety margin, in shingles, so that rounding error never admits a text to a core.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Clique:
    """A core in which every pair meets ``threshold``, so link counts follow from its size.

    Sets A and B have Jaccard similarity of at least ``t`` if they share
    ``t / (1 + t) * (|A| + |B|)`` elements. Within a centre C they share at least
    ``|A & C| + |B & C| - |C|``. A text is admitted if it satisfies its half of that inequality.
    """

    threshold: float

    def centre(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        return _majority_shingles(sets)

    def admits(self, sets: Sequence[np.ndarray], centre: np.ndarray) -> np.ndarray:
        sizes, intersections = _overlaps(sets, centre)
        return (
            intersections - len(centre) / 2
            > self.threshold / (1 + self.threshold) * sizes + _ROUNDING_TOLERANCE
        )


@dataclass(frozen=True)
class Star:
    """A looser core whose texts all meet ``threshold`` with a central text, forming one cluster."""

    threshold: float

    def centre(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        return sets[_similarities(sets, _majority_shingles(sets)).argmax()]

    def admits(self, sets: Sequence[np.ndarray], centre: np.ndarray) -> np.ndarray:
        return _similarities(sets, centre) >= self.threshold


def find_cores(
    members: DataFrame, minhash: MinHash, strategy: Clique | Star
) -> DataFrame:
    """Return (``doc``, ``core``) for each text that belongs to its group's core.

    ``members`` has each ``doc`` with its ``text``, its group (``crowd``), the group's partition
    count (``parts``), its partition (``part``) and whether that partition is used to compute the
    centre (``sets_centre``). A task processes one partition at a time.
    """

    def compute_centre(sample: pa.Table) -> pa.Table:
        centre = strategy.centre(minhash.shingle_sets(sample.sort_by("doc")["text"]))
        group = sample.select(["crowd", "parts"]).slice(0, 1)
        return group.append_column("centre", pa.array([centre.tobytes()], pa.binary()))

    def filter_core_members(texts: pa.Table, centres: pa.Table) -> pa.Table:
        keys = texts.select(["doc", "crowd"])
        if not len(texts):
            return keys
        centre = np.frombuffer(centres["centre"][0].as_py(), np.uint64)
        return keys.filter(strategy.admits(minhash.shingle_sets(texts["text"]), centre))

    centres = (
        members.filter("sets_centre")
        .groupBy("crowd")
        .applyInArrow(
            lambda sample: compute_centre(sample),
            "crowd BIGINT, parts BIGINT, centre BINARY",
        )
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    )
    return (
        members.groupBy("crowd", "part")
        .cogroup(centres.groupBy("crowd", "part"))
        .applyInArrow(filter_core_members, members.select("doc", "crowd").schema)
        .select("doc", xxhash64("crowd").alias("core"))
    )


def _majority_shingles(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shingles that appear in more than half of the sets."""
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    return values[2 * counts > len(sets)]


def _overlaps(
    sets: Sequence[np.ndarray], centre: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's size and its intersection size with ``centre``, which must be sorted."""
    intersections = [
        (centre.searchsorted(s, "right") - centre.searchsorted(s)).sum() for s in sets
    ]
    return np.array([len(s) for s in sets]), np.array(intersections)


def _similarities(sets: Sequence[np.ndarray], centre: np.ndarray) -> np.ndarray:
    sizes, intersections = _overlaps(sets, centre)
    return intersections / (sizes + len(centre) - intersections)
