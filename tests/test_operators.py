"""Test operators against brute-force Python implementations, including on skewed keys."""

import itertools
import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringlake.operators import dimensions, periods
from ringlake.operators.graphs import connected_components, page_rank
from ringlake.operators.intervals import find_overlapping_pairs
from ringlake.operators.joins import join_lookup
from ringlake.operators.ordered import (
    count_before,
    lead,
    with_window_measures,
    lag,
    sum_before,
)
from ringlake.operators.quantiles import exact_percentile
from tests.support.frames import (
    create_df_from_tuples,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
    values,
)
from tests.support.rows import NOON


@pytest.fixture
def rng():
    return random.Random(1)


def _sample_skewed_key(rng):
    return 7 if rng.random() < 0.5 else rng.randrange(6)


@pytest.mark.parametrize("crowd", [0, 1000], ids=["few copies", "a crowd of copies"])
@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_window_measures_are_independent_of_partitioning(request, rng, session, crowd):
    keys = [None, None, 7, 7, 7, *range(5)]
    rows = [
        (rng.choice(keys), position, rng.choice([None] * 20 + [-3, 5]))
        for position in range(2000)
    ]
    rows_with_duplicates = rows + rows[::9] + [rows[1000]] * crowd
    result_df = with_window_measures(
        create_df_from_tuples(
            request.getfixturevalue(session),
            rows_with_duplicates,
            "key long, position long, value long",
        ),
        ["key"],
        ["position"],
        drop_copies=True,
        before=lag("position"),
        after=lead("position"),
        total=sum_before("value"),
        earlier=count_before(),
    )
    expected = set()
    for key in set(keys):
        key_rows = [row for row in rows if row[0] == key]
        positions = [None, *(position for _, position, _ in key_rows), None]
        for index, row in enumerate(key_rows):
            total = sum(value or 0 for _, _, value in key_rows[:index])
            expected.add((*row, positions[index], positions[index + 2], total, index))
    actual = collect_sorted_tuples(result_df)
    assert (len(actual), set(actual)) == (len(rows), expected)


def test_window_measures_distribute_single_key_across_partitions(as_if_large):
    df = as_if_large.range(20_000).selectExpr("id div 20000 AS key", "id")
    with settings(
        as_if_large, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_window_measures(df, ["key"], ["id"], earlier=count_before())
        partition_counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
            F.expr("count_if(earlier = id) AS right")
        )
        partition_sizes = [row.right for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 5_000


@pytest.mark.parametrize(("session", "passes"), [("spark", 0), ("as_if_large", 1)])
def test_slice_selection_scans_large_inputs_once_and_skips_small_inputs(
    request, session, passes
):
    spark = request.getfixturevalue(session)
    scanned_row_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: scanned_row_count.add(1) or value, "long")
    df = spark.range(2_000, numPartitions=2).select(
        F.lit(7).alias("key"), counting_udf("id").alias("position")
    )
    with_window_measures(df.distinct(), ["key"], ["position"], earlier=count_before())
    assert scanned_row_count.value == passes * 2_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, how):
    fact_df = as_if_large.range(5_000).selectExpr(
        "if(id % 2 = 0, 7, nullif(id % 300, 1)) AS key", "id"
    )
    dimension_df = as_if_large.range(400).selectExpr("id % 250 AS key", "id AS version")
    salted_df = dimensions.join_dimension(fact_df, dimension_df, "key", how)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        fact_df.join(dimension_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(as_if_large):
    fact_df = as_if_large.range(40_000).selectExpr(
        "if(id % 10 = 0, id, 7) AS key", "id"
    )
    with settings(as_if_large, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = dimensions.join_dimension(
            fact_df, as_if_large.range(40_000).toDF("key"), "key"
        )
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 12_000


@pytest.mark.parametrize(("name_length", "is_broadcast"), [(10, True), (2_000, False)])
def test_dimension_from_large_log_is_broadcast_based_on_measured_size(
    spark, monkeypatch, name_length, is_broadcast
):
    monkeypatch.setattr(dimensions, "MAX_BROADCAST_BYTES", 100_000)
    keys_df = spark.range(2_000_000).selectExpr("id % 100 AS key").distinct()
    dimension_df = keys_df.withColumn(
        "name", F.lpad(F.col("key").cast("string"), name_length, "x")
    )
    joined_df = dimensions.join_dimension(
        spark.range(2_000_000).toDF("key"), dimension_df, "key"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_lookup_join_supports_aqe_skew_optimization(as_if_large):
    fact_df = as_if_large.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, 7) AS key", "xxhash64(id) AS load"
    )
    lookup_df = as_if_large.range(100).groupBy(F.col("id").alias("key")).count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(as_if_large, skew_conf):
        joined_df = join_lookup(fact_df, lookup_df, ["key"])
        assert joined_df.toArrow().num_rows == 180_010
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "max_compared", [4, 50, 1000], ids=["blocks of blocks", "blocks", "no blocks"]
)
def test_as_of_join(as_if_large, rng, monkeypatch, max_compared):
    monkeypatch.setattr(periods, "MAX_COMPARED", max_compared)

    def sample_timestamp():
        return NOON + timedelta(minutes=rng.randrange(100))

    changelog = [
        (
            _sample_skewed_key(rng),
            sample_timestamp(),
            offset,
            rng.choice([offset, None]),
        )
        for offset in range(300)
    ]
    facts = [
        (
            rng.choice([_sample_skewed_key(rng), 99]),
            rng.choice([sample_timestamp()] * 9 + [None]),
            n,
        )
        for n in range(600)
    ]
    joined_df = periods.as_of_join(
        create_df_from_tuples(
            as_if_large, facts, "key long, at timestamp_ntz, fact long"
        ),
        create_df_from_tuples(
            as_if_large,
            changelog + changelog[:30],
            "key long, ts_ms timestamp_ntz, msg_offset long, value long",
        ),
        "key",
        "at",
        ["value"],
        "left",
    )

    def get_value_as_of(key, ts):
        return max(
            (row for row in changelog if ts and row[0] == key and row[1] <= ts),
            default=[None],
        )[-1]

    assert collect_sorted_tuples(joined_df, "fact", "value") == [
        (fact_id, get_value_as_of(key, ts)) for key, ts, fact_id in facts
    ]


def test_finds_overlaps_for_interval_lengths_from_seconds_to_years(as_if_large, rng):
    intervals = []
    for interval_id in range(400):
        start = NOON + timedelta(seconds=64 * rng.randrange(200))
        duration = timedelta(seconds=rng.choice([1, 64, 64, 128, 256, 4096, 10**8]))
        intervals.append(
            (
                start,
                interval_id,
                start + duration,
                rng.choice("ab"),
                _sample_skewed_key(rng),
            )
        )
    intervals_df = create_df_from_tuples(
        as_if_large,
        intervals,
        "since timestamp_ntz, id long, until timestamp_ntz, s string, key long",
    )
    pairs_df = find_overlapping_pairs(intervals_df, "key", "s", "since", "until", "id")
    expected = [
        (first[1], second[1])
        for first, second in itertools.combinations(sorted(intervals), 2)
        if first[4] == second[4] and first[3] != second[3] and second[0] < first[2]
    ]
    assert collect_sorted_tuples(pairs_df, "first.id", "second.id") == sorted(expected)


def test_connected_components_on_chain_star_and_cycle_graphs(spark, rng):
    chain = rng.sample(range(200), 200)
    star = range(300, 400)
    cycle = [-5, 2**63 - 1, 500]
    edges = [
        *itertools.pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        *itertools.pairwise(cycle * 2),
        (900, 900),
    ]
    expected = sorted(
        (node, min(component), len(component))
        for component in (chain, star, cycle)
        for node in component
    )
    assert (
        collect_sorted_tuples(
            connected_components(
                create_df_from_tuples(spark, edges, "source long, target long")
            )
        )
        == expected
    )


def test_page_rank_matches_power_iteration(spark, rng):
    num_nodes, damping = 12, 0.85
    weights = np.array(
        [
            [rng.choice([0, 0, 1, 5]) * (source < 9) for _ in range(num_nodes)]
            for source in range(num_nodes)
        ]
    )
    edges = [
        (source, target, int(weight))
        for (source, target), weight in np.ndenumerate(weights)
        if weight
    ]
    transition_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        scores = (1 - damping) / num_nodes + damping * scores @ (
            transition_weights / transition_weights.sum(axis=1, keepdims=True)
        )
    ranks_df = page_rank(
        create_df_from_tuples(spark, edges, "source long, target long, weight long"),
        7,
        damping,
    )
    assert [score for _, score in collect_sorted_tuples(ranks_df)] == pytest.approx(
        scores, rel=1e-12
    )


@pytest.mark.parametrize("percent", [1, 50, 99])
def test_exact_percentile(spark, rng, percent):
    groups = {
        0: [5],
        1: [3] * 100,
        2: list(range(100)),
        3: [rng.randrange(-(10**6), 10**6) for _ in range(1001)],
    }
    df = create_df_from_tuples(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key long, value long",
    )
    expected = [
        (key, sorted(group)[math.ceil(len(group) * percent / 100) - 1])
        for key, group in groups.items()
    ]
    assert (
        collect_sorted_tuples(exact_percentile(df, ["key"], "value", percent, "result"))
        == expected
    )
