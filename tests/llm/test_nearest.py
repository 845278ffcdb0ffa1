import math
import random

import numpy as np
import pyarrow as pa
import pytest

from ringlake.llm import nearest
from ringlake.llm.nearest import quantize, top_inner_products
from tests.support.frames import create_df_from_tuples, collect_sorted_tuples

_COLUMNS = "vec_id long, vector array<long>"


def _brute_force_top_k(rows, query_stride, k):
    vectors = {}
    for vec_id, vector in rows:
        if None not in (vec_id, vector) and None not in vector:
            vectors[vec_id] = max(vectors.get(vec_id, []), vector)
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        products = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        scores = {
            vec_id: max(-(2**63), min(2**63 - 1, product))
            for vec_id, product in products.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def _generate_clustered_vectors(count):
    rng = random.Random(0)
    centroids = [[rng.randint(-900, 900) for _ in range(8)] for _ in range(12)]
    return [
        (vec_id, [x + rng.randint(-30, 30) for x in rng.choice(centroids)])
        for vec_id in range(count)
    ]


def _generate_edge_case_vectors():
    duplicate_rows = [(vec_id, [700] * 8) for vec_id in range(400, 600)]
    malformed_rows = [
        (600, None),
        (610, [1, None]),
        (None, [1] * 8),
        (620, []),
        (630, [0] * 8),
        (640, [5]),
        (650, [9] * 20),
    ]
    return [
        *_generate_clustered_vectors(400),
        *duplicate_rows,
        *malformed_rows,
        duplicate_rows[0],
        (10, [999] * 8),
        (-10, [-1] * 8),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(_generate_edge_case_vectors(), id="odd rows and ties"),
        pytest.param([(0, [1]), (1, [2]), (2, [-3])], id="fewer than k"),
        pytest.param(
            [
                (0, [2**30 + 1, 1]),
                (1, [2**30 + 1, 1]),
                (10, [2**62, 0]),
                (3, [-(2**62), 1]),
            ],
            id="huge",
        ),
    ],
)
def test_top_k_matches_brute_force(crowded, rows):
    vectors_df = create_df_from_tuples(crowded, rows, _COLUMNS).selectExpr(
        "*", "'x' AS cell", "'x' AS score"
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, k=10, block_rows=40
    )
    assert collect_sorted_tuples(result_df) == list(_brute_force_top_k(rows, 10, 10))


def test_bounds_prune_most_cells_for_clustered_queries(spark, monkeypatch):
    rows = _generate_clustered_vectors(4000)
    summaries = []
    original_summarize = nearest._CellIndex.summarize
    monkeypatch.setattr(
        nearest._CellIndex,
        "summarize",
        lambda *args: summaries.append(original_summarize(*args)) or summaries[0],
    )
    vectors_df = create_df_from_tuples(spark, rows, _COLUMNS)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 200 = 0"), vectors_df, k=3
    )
    assert collect_sorted_tuples(result_df) == list(_brute_force_top_k(rows, 200, 3))
    queries = np.array([vector for _, vector in rows[::200]], float)
    assert summaries[0].in_play(queries, summaries[0].floors(queries, 3)).mean() < 0.4


def test_low_norm_vectors_and_excess_duplicates_are_not_shuffled(spark):
    rng = random.Random(1)
    low_norm_rows = [
        (vec_id, [rng.randint(-9, 9) for _ in range(8)])
        for vec_id in range(1001, 3000, 2)
    ]
    duplicate_rows = [(vec_id, [2000] * 8) for vec_id in range(3000, 4000)]
    rows = [*low_norm_rows, *duplicate_rows]
    vectors_df = create_df_from_tuples(spark, rows, _COLUMNS)
    queries_df = vectors_df.filter("vec_id % 200 = 0")
    assert collect_sorted_tuples(
        top_inner_products(queries_df, vectors_df, k=3)
    ) == list(_brute_force_top_k(rows, 200, 3))
    assert (
        nearest.generate_candidates(queries_df, vectors_df, 3, 1024, 8192)
        .filter("NOT is_query")
        .count()
        <= 4 * 8
    )


@pytest.mark.parametrize("seed", range(20))
def test_distance_and_norm_thresholds_keep_all_top_k_results(seed):
    rng = np.random.default_rng(seed)
    points = (
        rng.normal(size=(500, 3)) * rng.choice([0, 1, 30, 1000], (500, 1))
    ).round()
    pivots = points[:8] + rng.normal(size=(8, 3))
    cell_ids, distances = nearest._find_nearest_pivots(points, pivots)
    norms = np.linalg.norm(points, axis=1)
    cell_index = nearest._CellIndex(
        pivots,
        np.ones(8),
        np.full(8, distances.max()),
        np.full(8, norms.max()),
        points[:80],
    )
    min_distances, min_norms = cell_index.demands(points, cell_index.floors(points, 3))
    is_candidate = (distances >= min_distances[:, cell_ids]) & (
        norms >= min_norms[:, None]
    )
    scores = points @ points.T
    assert is_candidate[scores >= np.sort(scores, axis=1)[:, [-4]]].all()
    assert is_candidate[norms > 0].mean() < 0.5


def test_quantize_floors_values_and_nulls_non_finite_components(spark):
    components = pa.array(
        [[0.5, -0.0001, math.nan, math.inf, -math.inf, None]], pa.list_(pa.float32())
    )
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": [1], "embedding": components})
    )
    assert collect_sorted_tuples(quantize(embeddings_df)) == [
        (1, [512, -1, None, None, None, None])
    ]
