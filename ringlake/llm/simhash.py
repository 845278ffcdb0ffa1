"""Near-duplicate detection with 64-bit SimHash fingerprints and a grid join on their bit counts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segments' bit counts.
Flipping a bit moves the point by one step, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. Each point probes the grid cells within half the maximum distance.
Any two points in range probe at least one common cell, where their fingerprints are compared exactly.

Oversized cells are skipped, and their fingerprints are joined again on a grid with more segments. The last grid
has one segment per bit, so a cell holds at most the neighbours of a single fingerprint. This handles both large
groups of near-duplicates and very large corpora.

Points are counted per cell before the probes are generated. If a cell's own points already exceed the limit, one
weighted placeholder row probes for all of them, so the rows per cell stay bounded regardless of data skew.
"""

from __future__ import annotations

import functools
import itertools
import operator
import sys

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlake.llm.arrays import flatten_list_array, mix64
from ringlake.llm.corpus import texts_by_id, exclude_documents
from ringlake.llm.tasks import Batches, map_batches, store
from ringlake.operators.graphs import connected_components
from ringlake.operators.joins import join_lookup

_SEED = 42
_GRID_SEGMENTS = (16, 32, 64)
# Beyond this distance, each point would probe thousands of cells.
_MAX_DISTANCE = 4
_SHINGLES_PER_VOTE = 2**15


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the `doc_id` and SimHash `fingerprint` (a signed long) of each document.

    Shingles are sequences of `shingle_words` words, including duplicates, after ASCII lowercasing. A shorter text
    is a single shingle. A bit is set if it is set in the XXH64 hashes of more than half the shingles, so a tie
    gives 0. A text that is null or has no words gets the fingerprint 0.
    """
    schema = "doc_id long, fingerprint long"
    return map_batches(
        texts_by_id(docs), _fingerprint_batches, schema, shingle_words=shingle_words
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_limit: int = 256,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Two fingerprints are connected if they differ in at most `max_distance` bits. Texts without words all have the
    same fingerprint and form one group. See `corpus` for how document ids are handled.
    """
    return group_fingerprints(
        store(compute_fingerprints(docs, shingle_words)), max_distance, cell_limit
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_documents(
        docs, store(groups.filter("doc_id != component_id").select("doc_id"))
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, cell_limit: int = 256
) -> DataFrame:
    """Add `component_id` to rows of `doc_id` and `fingerprint`. `cell_limit` affects only the execution plan."""
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {_MAX_DISTANCE}")
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = _build_similarity_edges(
        distinct.select("fingerprint"), max_distance, cell_limit
    )
    components = connected_components(edges).selectExpr(
        "node AS fingerprint", "component"
    )
    members = distinct.join(components, "fingerprint", "left")
    members = store(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels = join_lookup(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return join_lookup(fingerprints, labels, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def generate_grid_probes(
    points: DataFrame, segments: int, radius: int, cell_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Expand distinct fingerprints into one probe per cell within Manhattan distance `radius`.

    A probe has a `cell`, a `fingerprint` and a `weight` of 1. If more than `cell_limit` points share a home cell,
    they are skipped, and one placeholder with a null fingerprint and their count as its weight probes instead.

    Returns the probes and the skipped fingerprints.
    """
    home_cell, offsets = _grid_cell_and_offsets(segments, radius)
    point_cells = points.select("fingerprint", home_cell.alias("home"))
    hot_cells = store(
        point_cells.groupBy("home")
        .agg(F.count("*").alias("weight"))
        .filter(F.col("weight") > cell_limit)
    )
    regular_points = join_lookup(
        point_cells, hot_cells, ["home"], "left_anti"
    ).withColumn("weight", F.lit(1))
    exploded = regular_points.unionByName(
        hot_cells, allowMissingColumns=True
    ).withColumn("move", F.explode(offsets))
    probes = exploded.selectExpr("home + move AS cell", "fingerprint", "weight")
    return probes, join_lookup(point_cells, hot_cells, ["home"], "left_semi").select(
        "fingerprint"
    )


def _build_similarity_edges(
    points: DataFrame, max_distance: int, cell_limit: int
) -> DataFrame:
    """Build edges between distinct fingerprints that give the same components as all pairs within `max_distance`."""
    cell_dfs = []
    for segments in _GRID_SEGMENTS:
        limit = cell_limit if segments < _GRID_SEGMENTS[-1] else sys.maxsize
        probes, skipped_points = generate_grid_probes(
            points, segments, (max_distance + 1) // 2, limit
        )
        counted = probes.selectExpr(
            "cell", "fingerprint", "sum(weight) OVER (PARTITION BY cell) AS visitors"
        )
        candidates = store(counted.filter("visitors > 1 AND fingerprint IS NOT NULL"))
        is_hot = F.col("visitors") > limit
        cell_dfs.append(
            candidates.filter(~is_hot)
            .groupBy("cell")
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        points = store(
            candidates.filter(is_hot)
            .select("fingerprint")
            .distinct()
            .union(skipped_points)
        )
        if points.isEmpty():
            break
    members = functools.reduce(DataFrame.union, cell_dfs).select("members")
    # A retried task may emit different edges, so materialize them before a shuffle can mix two attempts.
    return store(
        map_batches(
            members,
            _verify_cells,
            "source long, target long",
            max_distance=max_distance,
        )
    )


def _grid_cell_and_offsets(segments: int, radius: int) -> tuple[Column, Column]:
    """Return expressions for the cell id of `fingerprint` and the array of offsets to the cells within `radius`.

    A cell id is a weighted sum of its coordinates, so a step along an axis adds that axis's stride.
    """
    width = 64 // segments
    strides = (mix64(np.arange(1, segments + 1, dtype=np.uint64)) >> 8).tolist()
    counts = (
        F.expr(
            f"bit_count(shiftrightunsigned(fingerprint, {i * width}) & {2**width - 1})"
        )
        for i in range(64)
    )
    home_cell = functools.reduce(
        operator.add, (count * stride for stride, count in zip(strides, counts))
    )
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in strides
            for sign in (1, -1)
        }
    offsets_sql = ", ".join(f"{offset}L" for offset in sorted(offsets))
    return home_cell, F.expr(f"array({offsets_sql})")


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        packed = b"".join(
            _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": np.frombuffer(packed, "<i8")}
        )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(_SEED)),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _verify_cells(batches: Batches, max_distance: int) -> Batches:
    """Compare all pairs in each cell and emit an edge from each non-root fingerprint to the smallest in its set."""
    for batch in batches:
        fingerprints, offsets = flatten_list_array(batch["members"])
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        cell_ends = np.repeat(offsets[1:], np.diff(offsets))
        left, gap = np.arange(len(fingerprints)), 1
        while len(left := left[left + gap < cell_ends[left]]):
            matches = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + gap]).view(np.uint64)
                )
                <= max_distance
            ]
            roots = _union_sets(
                roots, node_indices[matches], node_indices[matches + gap]
            )
            gap += 1
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"source": nodes[non_roots], "target": nodes[roots[non_roots]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each node pair (union-find) and return the smallest member of each node's set."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
