"""Test query plan properties that determine performance at scale."""

import re

from ringlake.analytics.network import net_perf_daily
from ringlake.changelog.history import subscriber_field_changes
from ringlake.functions.calls import starts_within
from ringlake.messages.feeds import FEEDS
from ringlake.plans.gold import gold_hourly
from ringlake.plans.silver import Dimensions
from ringlake.sources.datasets import read_table
from tests.support.frames import get_physical_plan, settings
from tests.support.rows import NOON


def _get_full_plan(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return get_physical_plan(df)


def _get_scanned_columns(df):
    return [
        set(re.findall(r"(\w+):", read_schema))
        for read_schema in re.findall(r"ReadSchema: (.*)", _get_full_plan(df))
    ]


def test_load_date_filter_is_pushed_down_to_scan(spark, sample_dir):
    calls_df = read_table(spark, sample_dir, "hot_calls").filter(
        starts_within(NOON.date(), NOON.date())
    )
    plan = _get_full_plan(Dimensions.read(spark, sample_dir).enrich(calls_df))
    assert "GreaterThanOrEqual(call_start,2025-03-18T00:00)" in plan
    assert "LessThan(call_start,2025-03-19T00:00)" in plan


def test_reports_prune_unused_columns(spark, sample_dir):
    assert {
        "subscribers_id",
        "call_start",
        "duration_sec",
        "tower_id",
    } in _get_scanned_columns(net_perf_daily(spark, sample_dir))
    assert {"subscriber_id"} in _get_scanned_columns(gold_hourly(spark, sample_dir))


def test_only_small_dimensions_are_broadcast(spark, as_if_large, sample_dir):
    assert (
        get_physical_plan(gold_hourly(spark, sample_dir)).count("BroadcastHashJoin")
        == 2
    )
    assert "Broadcast" not in get_physical_plan(gold_hourly(as_if_large, sample_dir))


def test_call_message_is_parsed_once_when_filtered(spark, sample_dir):
    calls_df = (
        FEEDS["call_topic"]
        .accepted(read_table(spark, sample_dir, "call_topic"))
        .filter("tower_id = 17")
    )
    assert get_physical_plan(calls_df).count("from_json") == 1


def test_deduplication_and_version_ordering_share_one_shuffle(spark, sample_dir):
    assert (
        get_physical_plan(subscriber_field_changes(spark, sample_dir)).count("Exchange")
        == 1
    )
