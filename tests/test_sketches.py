"""Test sketch estimates against exact counts at cardinalities too high for the sketches to store exactly."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ringlake.analytics.sketches import (
    approx_duration_quantiles,
    approx_heavy_subscribers,
    approx_region_overlap,
    approx_unique_subscribers,
    find_heavy_hitters,
)
from tests.support.frames import collect_sorted_tuples
from tests.support.rows import NOON, call, create_input_df, tower, write_tables

_REGIONS = {1: "North", 2: "North", 3: "north", 4: "", 5: "\U0001f5fc", 6: "～"}


@pytest.fixture(scope="module")
def calls():
    rng = random.Random(0)
    subscribers_by_tower = {
        1: range(40_000),
        2: range(30_000, 60_000),
        3: range(50_000, 90_000),
        4: range(-20, 3),
        99: [1],
    }
    subscribers_by_tower |= {5: [2**63 - 1], 6: [7] * 30_000}
    return [
        call(
            rng.choice(
                [NOON] * 10 + [NOON + timedelta(days=1), NOON + timedelta(days=6), None]
            ),
            rng.choice([int(rng.expovariate(0.001))] * 5 + [0, -4]),
            subscribers_id=subscriber_id,
            tower_id=tower_id,
            call_type=rng.choice(["voice", "voice", "sms", None]),
        )
        for tower_id, subscriber_ids in subscribers_by_tower.items()
        for subscriber_id in subscriber_ids
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, calls):
    towers = [
        tower(1, region="Former"),
        *(tower(tower_id, region=region) for tower_id, region in _REGIONS.items()),
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowds"), hot_calls=calls, tower_log=towers
    )


def _group_values(calls, column, key_func):
    groups = defaultdict(list)
    for row in calls:
        if row["tower_id"] in _REGIONS:
            groups[_REGIONS[row["tower_id"]], key_func(row)].append(row[column])
    return groups


def test_unique_subscribers_are_estimated_from_compact_persisted_sketches(
    spark, calls, data_dir, target
):
    dated_calls = [row for row in calls if row["call_start"]]
    subscribers_by_group = _group_values(
        dated_calls, "subscribers_id", lambda row: row["call_start"].isocalendar().week
    )
    estimates = collect_sorted_tuples(
        approx_unique_subscribers(spark, data_dir, target)
    )
    assert len(estimates) == len(subscribers_by_group)
    for region, week_start, count, estimate in estimates:
        subscribers = subscribers_by_group[region, week_start.isocalendar().week]
        assert (week_start.weekday(), count) == (0, len(subscribers))
        assert estimate == pytest.approx(len(set(subscribers)), rel=0.03)
    assert (
        spark.read.parquet(target).agg(F.max(F.length("subscribers"))).first()[0]
        < 17_000
    )


def test_duration_quantiles_are_within_rank_error_tolerance(spark, calls, data_dir):
    durations_by_group = _group_values(
        calls, "duration_sec", lambda row: row["call_type"]
    )
    estimates = collect_sorted_tuples(approx_duration_quantiles(spark, data_dir))
    assert len(estimates) == len(durations_by_group)
    for region, call_type, count, *quantiles in estimates:
        durations = durations_by_group[region, call_type]
        assert count == len(durations)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert estimate in durations
            assert (
                sum(duration <= estimate for duration in durations)
                >= (probability - 0.001) * count - 1
            )
            assert (
                sum(duration < estimate for duration in durations)
                <= (probability + 0.001) * count + 1
            )


def test_region_overlap_error_is_within_three_percent_of_union(spark, calls, data_dir):
    callers = _group_values(calls, "subscribers_id", lambda row: None)
    ids_by_region = {
        region: set(subscribers) - {0} for (region, _), subscribers in callers.items()
    }
    estimates = collect_sorted_tuples(approx_region_overlap(spark, data_dir))
    assert [row[:2] for row in estimates] == list(
        itertools.combinations(sorted(ids_by_region), 2)
    )
    for region_a, region_b, approx_union, approx_overlap in estimates:
        exact_union = len(ids_by_region[region_a] | ids_by_region[region_b])
        exact_overlap = len(ids_by_region[region_a] & ids_by_region[region_b])
        assert (approx_union, approx_overlap) == pytest.approx(
            (exact_union, exact_overlap), abs=0.03 * exact_union
        )


@pytest.mark.parametrize("tasks", [1, 16])
def test_finds_heavy_hitters_among_low_volume_subscribers(spark, calls, tasks):
    edge_case_counts = {-1: 860, -2: 410, 0: 5000}
    rows = [
        call(subscribers_id=key)
        for key, count in edge_case_counts.items()
        for _ in range(count)
    ] + calls
    exact_counts = Counter(
        (row["tower_id"], row["subscribers_id"])
        for row in rows
        if row["subscribers_id"]
    )
    tower_totals = Counter(tower_id for tower_id, _ in exact_counts.elements())
    heavy_hitters = collect_sorted_tuples(
        find_heavy_hitters(create_input_df(spark, "hot_calls", rows).repartition(tasks))
    )

    def get_pairs_with_min_share(min_share):
        return {
            pair
            for pair, count in exact_counts.items()
            if count >= min_share * tower_totals[pair[0]]
        }

    assert (
        (1, -1)
        in get_pairs_with_min_share(0.02)
        <= {row[:2] for row in heavy_hitters}
        <= get_pairs_with_min_share(0.01)
    )
    for tower_id, subscriber_id, tower_calls, estimate in heavy_hitters:
        assert tower_calls == tower_totals[tower_id]
        assert estimate == pytest.approx(
            exact_counts[tower_id, subscriber_id], abs=0.005 * tower_calls
        )


@pytest.mark.parametrize(
    "job",
    [
        approx_unique_subscribers,
        approx_duration_quantiles,
        approx_region_overlap,
        approx_heavy_subscribers,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
