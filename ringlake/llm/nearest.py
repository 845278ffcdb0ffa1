"""Exact top-k inner product search using a Voronoi kNN join (based on Lu et al., "Efficient Processing of k Nearest
Neighbor Joins using MapReduce", 2012).

Vectors and queries are partitioned into cells by their nearest pivot. For each group of queries, compact cell
statistics give a lower bound on the top-k scores and an upper bound on the scores in each data cell. A query is
compared only with the cells that these bounds do not prune. The same bounds give the minimum norm and pivot distance
a vector needs to reach the top k of any query routed to its cell. Only those vectors are shuffled, and a task emits
no more duplicates of a vector than a result can hold. Queries are replicated because they are the smaller side of
the join. Tasks then score their blocks with matrix multiplication, and the partial results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.llm.arrays import (
    changes,
    expand_ranges,
    list_array,
    flatten_list_array,
    mix64,
    lengths_to_offsets,
    find_runs,
)
from ringlake.llm.tasks import Batches, map_batches, store

_SAMPLE_PER_PIVOT = 16
_LLOYD_STEPS = 4
_ROWS_PER_PRODUCT = 256
# Bounds are widened by this fraction of the maximum possible score to allow for floating-point error.
_ROUNDING = 1e-6


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    max_pivots: int = 1024,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top `k` rows of `vectors` by inner product for each query, breaking ties by smaller ID.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. A query never matches the
    row with its own ID. Rows with a null ID, vector or component are dropped, and rows are deduplicated by ID,
    keeping the greatest vector. Shorter vectors are zero-padded. Scores are exact, and clamped to the int64
    range. Returns `query_id`, `rank` (1-based), `vec_id` and `score`, with no rows if either input is empty.

    Pivots are fitted on a sample of 16 rows per pivot. `block_rows` limits the data rows a task holds in memory
    at a time. Both `max_pivots` and `block_rows` affect only performance, not results.
    """
    blocks = generate_candidates(
        queries, vectors, k, max_pivots, block_rows
    ).repartition("cell", "block")
    sorted_blocks = blocks.sortWithinPartitions("cell", "block", "is_query", "vec_id")
    partial_results = map_batches(
        sorted_blocks, _search_blocks, "query_id long, vec_id long, score long", k=k
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return partial_results.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def generate_candidates(
    queries: DataFrame, vectors: DataFrame, k: int, max_pivots: int, block_rows: int
) -> DataFrame:
    """Return the data and query rows left after pruning: `cell`, `block`, `is_query`, `vec_id` and `vector`."""
    sc = vectors.sparkSession.sparkContext
    vectors = store(_clean_vectors(vectors))
    pivots = _choose_pivots(vectors, max_pivots)
    schema = "vec_id long, vector array<long>, cell long, distance double, norm double"
    assignments = store(
        map_batches(vectors, _assign_to_cells, schema, pivots=sc.broadcast(pivots), k=k)
    )
    cell_index = _CellIndex.summarize(assignments, pivots, k)

    schema = "vec_id long, vector array<long>, cells array<long>, min_distances array<double>, min_norm double"
    routes = store(
        map_batches(
            _clean_vectors(queries),
            _route_queries,
            schema,
            cells=sc.broadcast(cell_index),
            k=k,
        )
    )
    probes = routes.selectExpr(
        "*", "inline(arrays_zip(cells, min_distances)) AS (cell, min_distance)"
    )
    thresholds = probes.groupBy("cell").agg(
        *(F.min(name).alias(name) for name in ("min_distance", "min_norm"))
    )
    n_blocks = F.lit(np.maximum(1, -(-cell_index.counts // block_rows)).tolist())[
        F.col("cell").cast("int")
    ]
    # Safe to broadcast: at most one row per pivot. Large cells are split into multiple blocks.
    probed_cells = F.broadcast(thresholds.withColumn("blocks", n_blocks))
    data_rows = (
        assignments.join(probed_cells, "cell")
        .filter("distance >= min_distance AND norm >= min_norm")
        .selectExpr(
            "cell",
            "pmod(xxhash64(vec_id), blocks) AS block",
            "false AS is_query",
            "vec_id",
            "vector",
        )
    )
    query_rows = probes.join(probed_cells, "cell").selectExpr(
        "cell",
        "explode(sequence(0L, blocks - 1L)) AS block",
        "true AS is_query",
        "vec_id",
        "vector",
    )
    return data_rows.union(query_rows)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and `vector`, mapping each `embedding` component x to floor(scale * x), or null if not finite."""
    component_expr = (
        f"if(abs(x) < double('Infinity'), floor({scale} * double(x)), NULL)"
    )
    return embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> {component_expr}) AS vector"
    )


@dataclass(frozen=True)
class _CellIndex:
    """Per-cell vector count, radius and maximum norm. `witnesses` holds the vectors nearest to each pivot."""

    pivots: np.ndarray
    counts: np.ndarray
    radii: np.ndarray
    norms: np.ndarray
    witnesses: np.ndarray

    @classmethod
    def summarize(
        cls, assignments: DataFrame, pivots: np.ndarray, k: int
    ) -> _CellIndex:
        stats = np.zeros((len(pivots), 3))
        for cell, *values in (
            assignments.groupBy("cell")
            .agg(F.count("*"), F.max("distance"), F.max("norm"))
            .collect()
        ):
            stats[cell] = values
        rank_expr = (
            "row_number() OVER (PARTITION BY cell ORDER BY distance, vec_id) AS place"
        )
        nearest = (
            assignments.selectExpr("vector", rank_expr)
            .filter(F.col("place") <= k + 1)
            .toArrow()
        )
        counts, radii, norms = stats.T
        return cls(
            pivots,
            counts.astype(np.int64),
            radii,
            norms,
            _to_matrix(nearest["vector"].combine_chunks(), float),
        )

    def in_play(self, queries: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
        """Return a query-by-cell mask of the cells that may contain a top-k result."""
        query_norms = np.linalg.norm(queries, axis=1)
        pivot_norms = np.linalg.norm(self.pivots, axis=1)
        pivot_ids, distances = _find_nearest_pivots(queries, self.pivots)
        candidate_mask = np.zeros((len(queries), len(self.pivots)), bool)
        for pivot_id in np.unique(pivot_ids):
            group = np.flatnonzero(pivot_ids == pivot_id)
            max_deviation = (
                distances[group].max() * (pivot_norms + self.radii)
                + pivot_norms[pivot_id] * self.radii
            )
            reachable = (
                self.pivots @ self.pivots[pivot_id] + max_deviation
                >= lower_bounds[group].min()
            )
            cells = np.flatnonzero(reachable & (self.counts > 0))
            radius_bounds = _inner_products(
                queries[group], self.pivots[cells]
            ) + np.outer(query_norms[group], self.radii[cells])
            upper_bounds = np.minimum(
                radius_bounds, np.outer(query_norms[group], self.norms[cells])
            )
            candidate_mask[np.ix_(group, cells)] = (
                upper_bounds >= lower_bounds[group, None]
            )
        return candidate_mask

    def demands(
        self, queries: np.ndarray, lower_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum pivot distance (per cell) and norm a vector needs to reach each query's lower bound.

        A vector's score is at most the query norm times its own norm, and at most its pivot's score plus the query
        norm times its pivot distance. The zero query, the only one with a norm below 1, prunes nothing.
        """
        query_norms = np.maximum(np.linalg.norm(queries, axis=1), 1)
        return (
            lower_bounds[:, None] - _inner_products(queries, self.pivots)
        ) / query_norms[:, None], lower_bounds / query_norms

    def floors(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a lower bound on each query's k-th best score, allowing for one excluded self-match."""
        if len(self.witnesses) <= k:
            return np.full(len(queries), -np.inf)
        max_query_norm, max_pivot_norm = (
            np.linalg.norm(matrix, axis=1).max() for matrix in (queries, self.pivots)
        )
        tolerance = (
            _ROUNDING
            * (max_query_norm + max_pivot_norm)
            * (self.norms.max() + max_pivot_norm)
        )
        return (
            np.partition(_inner_products(queries, self.witnesses), -k - 1, axis=1)[
                :, -k - 1
            ]
            - tolerance
        )


def _clean_vectors(df: DataFrame) -> DataFrame:
    df = df.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    df = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _choose_pivots(vectors: DataFrame, max_pivots: int) -> np.ndarray:
    n_pivots = min(max_pivots, math.ceil(math.sqrt(vectors.count()) / 4))
    if not n_pivots:
        return np.zeros((1, 0))
    rows = (
        vectors.orderBy(F.xxhash64("vec_id"))
        .limit(n_pivots * _SAMPLE_PER_PIVOT)
        .toArrow()
    )
    sample = _to_matrix(rows["vector"].combine_chunks(), float)
    pivots = sample[:n_pivots].copy()
    for _ in range(_LLOYD_STEPS):
        pivot_ids, _ = _find_nearest_pivots(sample, pivots)
        for pivot_id in np.unique(pivot_ids):
            pivots[pivot_id] = sample[pivot_ids == pivot_id].mean(axis=0)
    return pivots


def _assign_to_cells(batches: Batches, pivots: Broadcast, k: int) -> Batches:
    for batch in (_limit_duplicate_vectors(batch, k + 1) for batch in batches):
        points = _to_matrix(batch["vector"], float)
        cells, distances = _find_nearest_pivots(points, pivots.value)
        assignments = {
            "cell": cells,
            "distance": distances,
            "norm": np.linalg.norm(points, axis=1),
        }
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "vector": batch["vector"], **assignments}
        )


def _limit_duplicate_vectors(batch: pa.RecordBatch, max_copies: int) -> pa.RecordBatch:
    """Keep up to `max_copies` rows per distinct vector, preferring smaller IDs because they win ties."""
    points = _to_matrix(batch["vector"], np.int64)
    hashes = points.view(np.uint64) @ mix64(
        np.arange(1, points.shape[1] + 1, dtype=np.uint64)
    )
    order = np.lexsort((batch["vec_id"].to_numpy(), hashes))
    starts, lengths = find_runs(
        np.append(True, (points[order[1:]] != points[order[:-1]]).any(axis=1))
    )
    return batch.take(order[expand_ranges(starts, np.minimum(lengths, max_copies))])


def _route_queries(batches: Batches, cells: Broadcast, k: int) -> Batches:
    for batch in (chunk for batch in batches for chunk in _iter_chunks(batch)):
        queries = _to_matrix(batch["vector"], float)
        lower_bounds = cells.value.floors(queries, k)
        candidate_mask = cells.value.in_play(queries, lower_bounds)
        min_distances, min_norms = cells.value.demands(queries, lower_bounds)
        offsets = lengths_to_offsets(candidate_mask.sum(axis=1))
        yield (
            batch.append_column(
                "cells", list_array(np.nonzero(candidate_mask)[1], offsets)
            )
            .append_column(
                "min_distances", list_array(min_distances[candidate_mask], offsets)
            )
            .append_column("min_norm", pa.array(min_norms))
        )


def _search_blocks(batches: Batches, k: int) -> Batches:
    """Buffer each block's data rows, which are sorted first, then score its queries against them as they stream in."""
    current_block, buffered, data = None, [], None
    for batch in batches:
        cells, blocks, is_query = (
            batch[name].to_numpy(False) for name in ("cell", "block", "is_query")
        )
        for start, length in zip(*find_runs(changes(cells, blocks, is_query))):
            rows = batch.slice(start, length)
            if current_block != (cells[start], blocks[start]):
                current_block, buffered, data = (cells[start], blocks[start]), [], None
            if not is_query[start]:
                buffered.append(rows)
            elif buffered:
                if data is None:
                    combined = pa.concat_batches(buffered)
                    data = combined["vec_id"].to_numpy(), _to_matrix(
                        combined["vector"], np.int64
                    )
                yield from (
                    _find_top_k_in_block(queries, *data, k)
                    for queries in _iter_chunks(rows)
                )


def _find_top_k_in_block(
    queries: pa.RecordBatch, ids: np.ndarray, data: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each query's top `k + 1` rows, minus any self-match. `ids` must be ascending to break ties correctly."""
    query_ids = queries["vec_id"].to_numpy()
    scores = _exact_inner_products(_to_matrix(queries["vector"], np.int64), data)
    limit = min(k + 1, len(ids))
    cutoff = np.partition(scores, -limit, axis=1)[:, [-limit]]
    above, tied = scores > cutoff, scores == cutoff
    top_mask = above | (
        tied
        & (
            tied.cumsum(axis=1, dtype=np.int32)
            <= limit - above.sum(axis=1, keepdims=True)
        )
    )
    rows, columns = np.nonzero(top_mask & (ids != query_ids[:, None]))
    return pa.record_batch(
        {
            "query_id": query_ids[rows],
            "vec_id": ids[columns],
            "score": scores[rows, columns],
        }
    )


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute integer inner products using the fastest dtype that cannot round or overflow on these inputs."""
    floats = left.astype(float), right.astype(float)
    upper_bound = math.prod(np.linalg.norm(matrix, axis=1).max() for matrix in floats)
    if upper_bound < 2**52:
        return _inner_products(*floats).astype(np.int64)
    if upper_bound < 2**62:
        return _inner_products(left, right)
    return np.clip(
        _inner_products(left.astype(object), right.astype(object)), -(2**63), 2**63 - 1
    ).astype(np.int64)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_dims = min(left.shape[1], right.shape[1])
    return left[:, :n_dims] @ right[:, :n_dims].T


def _find_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest pivot and the distance to it."""
    pivot_ids = []
    squared_distances = []
    squared_norms = np.square(pivots).sum(axis=1)
    for chunk in _iter_chunks(points):
        partial_distances = squared_norms - 2 * _inner_products(chunk, pivots)
        pivot_ids.append(partial_distances.argmin(axis=1))
        squared_distances.append(
            partial_distances.min(axis=1) + np.square(chunk).sum(axis=1)
        )
    return np.concatenate(pivot_ids), np.sqrt(
        np.maximum(np.concatenate(squared_distances), 0)
    )


def _iter_chunks[Rows: (np.ndarray, pa.RecordBatch)](rows: Rows) -> Iterator[Rows]:
    return (
        rows[start : start + _ROWS_PER_PRODUCT]
        for start in range(0, len(rows), _ROWS_PER_PRODUCT)
    )


def _to_matrix(vectors: pa.ListArray, dtype: type) -> np.ndarray:
    values, offsets = flatten_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
