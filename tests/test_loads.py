"""Test that load plans are idempotent, recover from failures and support single-day runs."""

import uuid
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from ringlake.concurrency import run_concurrently
from ringlake.plans import expected_sql
from ringlake.plans.balance import reconcile_layers
from ringlake.plans.bronze import move_hot_to_bronze, move_hot_to_warm_bronze
from ringlake.plans.daily import backfill, catch_up, daily_warm_run, run_daily
from ringlake.plans.end_to_end import call_topic_to_gold, run_all_feeds_to_gold
from ringlake.plans.gold import gold_hourly_backfill, gold_late_arrival_refresh
from ringlake.plans.silver import VersionPolicy, silver_enrich_latest
from ringlake.sources.datasets import read_table
from ringlake.sources.lake import Lake
from tests.support.failures import run_with_failure_after, run_with_restarts
from tests.support.frames import (
    assert_matches_sql,
    list_data_files,
    collect_sorted_tuples,
    values,
)
from tests.support.rows import (
    NOON,
    call,
    append_export_file,
    create_input_df,
    message,
    subscriber,
    tower,
    write_tables,
)

_DAY = timedelta(days=1)


def _append_to_tables(lake, **tables):
    for name, rows in tables.items():
        lake[name].append(create_input_df(lake.spark, name, rows))


def _assert_resumes_after_any_failure(
    spark, job, data_dir, most_changes, gold_calls, table_sizes
):
    """Inject a failure after each write of `job`, using a separate lake each time, and check that a rerun recovers."""

    def fail_and_resume(num_writes):
        lake = Lake(spark, f"{data_dir}/lake-{num_writes}")
        run = partial(job, spark, data_dir, target=lake.root)
        failed, _ = run_with_failure_after(num_writes, lake.root, run)
        assert values(run(), "total_calls") == [gold_calls]
        assert {name: lake[name].read().count() for name in table_sizes} == table_sizes
        return failed

    failure_flags = run_concurrently(
        *(
            partial(fail_and_resume, num_writes)
            for num_writes in range(1, most_changes + 2)
        )
    )
    assert failure_flags == [True] * most_changes + [False]


def test_calls_arriving_during_bronze_load_are_deferred_to_next_run(lake):
    _append_to_tables(lake, hot_calls=[call(tower_id=1)])
    original_append = lake["bronze"].append

    def append_with_concurrent_insert(*args, **kwargs):
        _append_to_tables(lake, hot_calls=[call(tower_id=2)])
        original_append(*args, **kwargs)

    with mock.patch.object(lake["bronze"], "append", append_with_concurrent_insert):
        move_hot_to_bronze(lake)
    assert [
        values(lake[name].read(), "tower_id") for name in ("bronze", "hot_calls")
    ] == [[1], [2]]
    move_hot_to_bronze(lake)
    move_hot_to_bronze(lake)
    assert [
        values(lake[name].read(), "tower_id") for name in ("bronze", "hot_calls")
    ] == [[1, 2], []]


def test_concurrent_bronze_loads_write_each_call_once(spark, lake):
    _append_to_tables(lake, hot_calls=[call(tower_id=1)])
    original_append = lake["bronze"].append

    def append_after_concurrent_load(*args, **kwargs):
        _append_to_tables(lake, hot_calls=[call(tower_id=2)])
        move_hot_to_bronze(Lake(spark, lake.root))
        original_append(*args, **kwargs)

    with mock.patch.object(lake["bronze"], "append", append_after_concurrent_load):
        move_hot_to_bronze(lake)
    assert values(lake["bronze"].read(), "tower_id") == [1, 2]


def test_bronze_load_deletes_hot_files_and_is_idempotent_across_equivalent_paths(
    spark, tmp_path, target
):
    data_dir = write_tables(tmp_path, hot_calls=[call(), call(NOON + 9 * _DAY)])
    for source_path in (data_dir, f"{data_dir}/", f"file://{data_dir}"):
        assert move_hot_to_warm_bronze(spark, source_path, target=target).count() == 2
    assert not list(Path(target, "hot_calls").rglob("*.parquet"))


@pytest.mark.parametrize("steps", [1, 2], ids=["planned", "written"])
def test_bronze_load_failure_before_cleanup_creates_no_duplicates(spark, lake, steps):
    _append_to_tables(lake, hot_calls=[call(tower_id=1)] * 2)
    assert run_with_failure_after(steps, lake.root, lambda: move_hot_to_bronze(lake))[0]
    _append_to_tables(lake, hot_calls=[call(None, tower_id=2)])
    assert values(read_table(spark, lake.root, "hot_calls"), "tower_id") == [1, 1, 2]
    move_hot_to_bronze(lake)
    assert values(lake["bronze"].read(), "tower_id") == [1, 1, 2]
    assert lake["hot_calls"].read().isEmpty()


def test_daily_job_resumes_after_any_failure(spark, tmp_path):
    calls = [call(), call(NOON + _DAY), call(call_id="NULL")]
    data_dir = write_tables(
        tmp_path,
        hot_calls=calls,
        subscriber_log=[subscriber(), subscriber()],
        tower_log=[tower()],
    )
    expected_counts = {"hot_calls": 0, "bronze": 3, "silver": 2, "silver_quarantine": 1}
    _assert_resumes_after_any_failure(
        spark,
        daily_warm_run,
        data_dir,
        most_changes=9,
        gold_calls=2,
        table_sizes=expected_counts,
    )


def test_daily_job_defaults_to_today_and_preserves_other_partitions(lake):
    now = datetime.now(UTC).replace(tzinfo=None)
    _append_to_tables(
        lake,
        hot_calls=[call(), call(now), call(now + _DAY)],
        subscriber_log=[subscriber()],
        tower_log=[tower()],
    )
    run_daily(lake, NOON.date())
    files_before = {
        name: list_data_files(lake[name].read()) for name in ("silver", "gold")
    }
    run_daily(lake)
    first_day, today = (
        hour.date() for hour in values(lake["gold"].read(), "call_hour")
    )
    assert first_day == NOON.date()
    assert now.date() <= today <= datetime.now(UTC).date()
    assert all(
        files < list_data_files(lake[name].read())
        for name, files in files_before.items()
    )


def test_catch_up_loads_only_partitions_with_new_calls(lake):
    _append_to_tables(
        lake,
        hot_calls=[call(), call(NOON + _DAY), call(None)],
        subscriber_log=[subscriber()],
        tower_log=[tower()],
    )
    assert catch_up(lake) == {"2025-03-18", "2025-03-19", "undated"}
    _append_to_tables(lake, hot_calls=[call(received_at=NOON + 9 * _DAY)])
    move_hot_to_bronze(lake)
    assert values(reconcile_layers(lake).filter("NOT is_balanced"), "call_date") == [
        NOON.date()
    ]
    assert catch_up(lake) == {"2025-03-18"}
    assert catch_up(lake) == set()
    assert collect_sorted_tuples(lake["gold"].read(), "call_hour", "total_calls") == [
        (NOON, 2),
        (NOON + _DAY, 1),
    ]
    assert reconcile_layers(lake).filter("NOT is_balanced").isEmpty()


def test_catch_up_interrupted_after_clearing_quarantine_loads_gold_on_retry(lake):
    _append_to_tables(lake, hot_calls=[call()], tower_log=[tower()])
    catch_up(lake)
    _append_to_tables(lake, subscriber_log=[subscriber()])
    assert run_with_failure_after(3, lake.root, lambda: catch_up(lake))[0]
    assert lake["silver_quarantine"].read().isEmpty() and lake["gold"].read().isEmpty()
    assert catch_up(lake) == {"2025-03-18"}
    assert values(lake["gold"].read(), "total_calls") == [1]


def test_backfill_reprocesses_quarantined_calls_for_late_arriving_subscriber(lake):
    _append_to_tables(lake, hot_calls=[call(), call(NOON + _DAY)], tower_log=[tower()])
    catch_up(lake)
    assert values(lake["silver_quarantine"].read(), "unknown_subscriber") == [
        True,
        True,
    ]
    _append_to_tables(lake, subscriber_log=[subscriber(ts_ms=NOON + _DAY)])
    backfill(lake, last_day=NOON.date())
    assert values(lake["gold"].read(), "call_hour") == [NOON]
    backfill(lake, versions=VersionPolicy.AS_OF)
    assert values(lake["gold"].read(), "call_hour") == [NOON + _DAY]
    assert values(lake["silver_quarantine"].read(), "call_start") == [NOON]


def test_each_call_is_written_once_to_silver_or_quarantine(
    spark, awkward, awkward_dir, lake
):
    for _ in range(2):
        silver_df = silver_enrich_latest(spark, awkward_dir, lake.root)
    assert silver_df.count() + lake["silver_quarantine"].read().count() == len(
        awkward["hot_calls"]
    )


def test_broadcast_and_shuffle_joins_produce_identical_tables(
    spark, as_if_large, awkward_dir, tmp_path
):
    broadcast_lake = Lake(spark, str(tmp_path / "streamed"))
    shuffle_lake = Lake(as_if_large, str(tmp_path / "shuffled"))
    for lake in (broadcast_lake, shuffle_lake):
        silver_enrich_latest(lake.spark, awkward_dir, lake.root)
    for name in ("silver", "silver_quarantine"):
        assert (
            collect_sorted_tuples(broadcast_lake[name].read())
            == collect_sorted_tuples(shuffle_lake[name].read())
            != []
        )


def test_gold_files_are_sorted_and_reload_overwrites_only_target_partition(
    spark, awkward_dir, target
):
    files_before = list_data_files(
        gold_hourly_backfill(spark, awkward_dir, reload_day=None, target=target)
    )
    gold_df = gold_hourly_backfill(
        spark, awkward_dir, NOON.date(), NOON.date(), reload_day=None, target=target
    )
    assert {
        path.split("/")[-2] for path in files_before ^ list_data_files(gold_df)
    } == {"day=2025-03-18"}
    assert_matches_sql(gold_df, awkward_dir, expected_sql.GOLD_HOURLY)
    for path in list_data_files(gold_df):
        sort_keys = pq.read_table(
            path, columns=["tower_region", "tower_id", "call_hour"]
        )
        assert sort_keys == sort_keys.sort_by(
            [(name, "ascending") for name in sort_keys.column_names]
        )


def test_refresh_is_restartable_and_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path, target
):
    late_arrival_time = NOON + 30 * _DAY
    calls = [
        call(NOON - _DAY),
        call(),
        call(received_at=late_arrival_time),
        call(late_arrival_time),
    ]
    data_dir = write_tables(
        tmp_path, hot_calls=calls, subscriber_log=[subscriber()], tower_log=[tower()]
    )
    gold_df = run_with_restarts(
        target, lambda: gold_late_arrival_refresh(spark, data_dir, target=target)
    )
    assert collect_sorted_tuples(
        gold_df, "call_hour", "total_calls", "unique_subscribers", "refresh_action"
    ) == [
        (NOON - _DAY, 1, 1, "kept"),
        (NOON, 2, 1, "updated"),
        (late_arrival_time, 1, 1, "inserted"),
    ]
    write_id_by_day = {
        day: name.split("-", 2)[2]
        for *_, day, name in (path.split("/") for path in list_data_files(gold_df))
    }
    assert write_id_by_day["day=2025-03-17"] != write_id_by_day["day=2025-03-18"]
    assert list_data_files(
        gold_late_arrival_refresh(spark, f"{data_dir}/", target=target)
    ) == list_data_files(gold_df)


def test_raw_messages_load_to_gold_exactly_once_after_any_failure(spark, tmp_path):
    record = {
        "call_id": str(uuid.UUID(int=1)),
        "subscribers_id": 1,
        "tower_id": 1,
        "call_start": NOON.isoformat(),
    }
    data_dir = write_tables(
        tmp_path,
        # The truncated message is synthetic test data.
        call_topic=map(
            message, [record, record | {"call_id": "no uuid"}, '{"call_id":']
        ),
        subscriber_log=[subscriber()],
        tower_log=[tower()],
    )
    expected_counts = {
        "hot_calls": 0,
        "call_topic_quarantine": 1,
        "bronze": 2,
        "silver_quarantine": 1,
    }
    _assert_resumes_after_any_failure(
        spark,
        call_topic_to_gold,
        data_dir,
        most_changes=12,
        gold_calls=1,
        table_sizes=expected_counts,
    )


def test_incremental_gold_matches_full_load_with_late_arriving_dimensions(
    spark, tmp_path, lake
):
    calls = [call(NOON - _DAY, subscribers_id=2), call(tower_id=2), call(NOON + _DAY)]
    data_dir = write_tables(
        tmp_path,
        hot_calls=calls,
        subscriber_log=[subscriber()],
        tower_log=[tower(), tower(2)],
    )
    run_all_feeds_to_gold(spark, data_dir, lake.root)
    unaffected_files = list_data_files(lake["gold"].read(["2025-03-19"]))
    towers = [
        {"tower_id": 2, "region": "South"},
        {"tower_id": 1, "region": "North", "location": "Hill"},
    ]
    append_export_file(
        data_dir,
        "tower_topic",
        [message({"ts_ms": 2 * 10**12, "after": row}) for row in towers],
    )
    append_export_file(
        data_dir,
        "subscriber_topic",
        [message({"ts_ms": 0, "after": {"subscriber_id": 2}})],
    )
    gold_df = run_all_feeds_to_gold(spark, data_dir, lake.root)
    assert [
        region
        for _, region in collect_sorted_tuples(gold_df, "call_hour", "tower_region")
    ] == ["North", "South", "North"]
    assert collect_sorted_tuples(gold_df) == collect_sorted_tuples(
        run_all_feeds_to_gold(spark, data_dir)
    )
    assert list_data_files(lake["gold"].read(["2025-03-19"])) == unaffected_files


def test_all_feeds_rerun_ingests_only_new_messages(spark, tmp_path, target):
    data_dir = write_tables(
        tmp_path, hot_calls=[call()], subscriber_log=[subscriber()], tower_log=[tower()]
    )
    run_all_feeds_to_gold(spark, data_dir, target)
    record = {
        "call_id": str(uuid.UUID(int=1)),
        "subscribers_id": 2,
        "tower_id": 1,
        "call_start": NOON.isoformat(),
    }
    append_export_file(data_dir, "call_topic", [message(record)])
    append_export_file(
        data_dir,
        "subscriber_topic",
        [message({"ts_ms": 0, "after": {"subscriber_id": 2}})],
    )
    assert run_with_failure_after(
        1, target, lambda: run_all_feeds_to_gold(spark, data_dir, target)
    )[0]
    assert collect_sorted_tuples(
        run_all_feeds_to_gold(spark, data_dir, target),
        "total_calls",
        "unique_subscribers",
    ) == [(2, 2)]
