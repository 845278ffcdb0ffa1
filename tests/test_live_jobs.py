"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ringlake.messages.feeds import FEEDS
from ringlake.sources.datasets import stream_table
from ringlake.streaming import accounts, bills, sessions, towers, traffic
from ringlake.streaming.jobs import Pace, await_queries
from tests.support.background import started_ahead
from tests.support.failures import run_with_failure_after, run_with_restarts
from tests.support.frames import (
    assert_matches_sql,
    list_data_files,
    collect_sorted_tuples,
    values,
)
from tests.support.rows import (
    NOON,
    bill,
    call,
    append_export_file,
    message,
    subscriber,
    tower,
    write_tables,
)
from tests.support.statements import EXPECTED_SQL

_MINUTE = timedelta(minutes=1)
_HOUR = timedelta(hours=1)

# Maps each job to its streaming source tables and the column its input batches are ordered by, if any.
_STREAMS = {
    traffic.stream_gold_exact: (["hot_calls"], None),
    traffic.stream_dedupe_calls: (["hot_calls"], "msg_offset"),
    traffic.stream_region_sliding_load: (["hot_calls"], None),
    sessions.stream_subscriber_sessions: (["hot_calls"], None),
    towers.stream_closed_hour_counts: (["hot_calls"], "received_at"),
    towers.stream_alert_tower_spike: (["hot_calls"], "received_at"),
    towers.stream_alert_tower_silence: (["hot_calls"], "received_at"),
    accounts.stream_alert_usage_burst: (["hot_calls"], "msg_offset"),
    accounts.stream_alert_barred_calls: (["hot_calls", "subscriber_log"], None),
    bills.stream_current_bills: (["billing_topic"], None),
    bills.stream_outstanding_balance: (["billing_log"], None),
    bills.stream_bill_status_history: (["billing_log"], None),
    bills.stream_alert_new_bill: (["billing_log"], "msg_offset"),
}


@pytest.fixture
def after_batch(tmp_path):
    """Return a function that appends rows, runs a job on them as one micro-batch and returns its result."""
    data_dir = write_tables(tmp_path)

    def run(job, **tables):
        for name, rows in tables.items():
            append_export_file(data_dir, name, rows)
        return job.follow(data_dir)

    return run


@pytest.fixture
def rows_read_by(tmp_path):
    """Like `after_batch`, but the function returns the input row count, including repeated scans of a batch."""
    data_dir = write_tables(tmp_path)

    def run(job, **tables):
        for name, rows in tables.items():
            append_export_file(data_dir, name, rows)
        query = job.start(
            *(stream_table(job.spark, data_dir, name) for name in job.inputs)
        )
        await_queries([query])
        return sum(progress.numInputRows for progress in query.recentProgress)

    return run


@pytest.fixture(scope="module")
def runs_in_three_batches(request, spark, as_if_large, awkward, tmp_path_factory):
    """Check each job against its reference SQL after every batch. The second batch fails after each write."""
    job_dirs = {job: tmp_path_factory.mktemp(job.__name__) for job in _STREAMS}

    def check(job):
        (source_tables, order_column), target = _STREAMS[job], str(
            job_dirs[job] / "target"
        )
        data_dir = write_tables(
            job_dirs[job],
            **{name: awkward[name] for name in awkward if name not in source_tables},
        )
        for batch_index, session in enumerate((spark, spark, as_if_large)):
            run = partial(job, session, data_dir, target)
            for name in source_tables:
                rows = (
                    sorted(awkward[name], key=lambda row: row[order_column])
                    if order_column
                    else awkward[name]
                )
                append_export_file(
                    data_dir,
                    name,
                    rows[
                        len(rows)
                        * batch_index
                        // 3 : len(rows)
                        * (batch_index + 1)
                        // 3
                    ],
                )
            assert_matches_sql(
                run_with_restarts(target, run) if batch_index == 1 else run(),
                data_dir,
                EXPECTED_SQL[job],
            )

    with started_ahead(request, "job", check) as futures:
        yield futures


@pytest.mark.parametrize("job", _STREAMS)
def test_results_are_independent_of_batching_and_restarts(runs_in_three_batches, job):
    runs_in_three_batches[job].result()


@pytest.fixture(scope="module")
def runs_on_shuffled_files(request, spark, awkward, tmp_path_factory):
    job_dirs = {job: tmp_path_factory.mktemp(job.__name__) for job in _STREAMS}

    def check(job):
        ((name,), _), target = _STREAMS[job], str(job_dirs[job] / "target")
        rows = random.Random(0).sample(awkward[name], len(awkward[name]))
        data_dir = write_tables(job_dirs[job], **{name: rows[::3]})
        for file_index in (1, 2):
            append_export_file(data_dir, name, rows[file_index::3])
        run = partial(job, spark, data_dir, target, Pace(files_per_batch=1))
        assert run_with_failure_after(4, target, run)[0]
        assert assert_matches_sql(run(), data_dir, EXPECTED_SQL[job])
        assert not list(Path(target, "out_of_order").rglob("*.parquet"))

    with started_ahead(request, "ordered_job", check) as futures:
        yield futures


@pytest.mark.parametrize(
    "ordered_job", [job for job, (_, order_column) in _STREAMS.items() if order_column]
)
def test_results_match_sql_for_unordered_input_with_one_file_per_batch(
    runs_on_shuffled_files, ordered_job
):
    runs_on_shuffled_files[ordered_job].result()


def test_out_of_order_row_is_emitted_and_reported(spark, after_batch, caplog):
    job = traffic.CallDeduplicationJob(spark)
    earlier = call()
    later = call()
    after_batch(job, hot_calls=[later])
    assert after_batch(job, hot_calls=[earlier]).count() == 2
    assert values(job.out_of_order.read(), "msg_offset") == [earlier["msg_offset"]]
    assert "1 rows came out of msg_offset order" in caplog.text


def test_deduplication_reads_each_batch_once(spark, rows_read_by):
    job = traffic.CallDeduplicationJob(spark)
    first = call()
    second = call()
    assert rows_read_by(job, hot_calls=[first, first]) == 2
    assert rows_read_by(job, hot_calls=[second, call(call_id=first["call_id"])]) == 2
    assert values(job.result(), "msg_offset") == [
        first["msg_offset"],
        second["msg_offset"],
    ]


@pytest.mark.parametrize("stopped", [False, True])
def test_dropped_duplicates_advance_high_water_mark_and_empty_batches_preserve_it(
    spark, tmp_path, target, stopped
):
    data_dir = write_tables(tmp_path)
    first = call()
    late = call(NOON + 24 * _HOUR)
    duplicate = call(call_id=first["call_id"])
    later = call()
    second_duplicate = call(call_id=first["call_id"])
    run = partial(traffic.stream_dedupe_calls, spark, data_dir, target)
    for rows in ([first, duplicate], [], [late], [second_duplicate], [later]):
        append_export_file(data_dir, "hot_calls", rows)
        deduplicated_df = run_with_restarts(target, run) if stopped else run()
    assert values(deduplicated_df, "msg_offset") == [
        row["msg_offset"] for row in (first, late, later)
    ]
    out_of_order_df = traffic.CallDeduplicationJob(spark, target).out_of_order.read()
    assert values(out_of_order_df, "msg_offset") == [
        late["msg_offset"],
        later["msg_offset"],
    ]


def test_deduplication_handles_nulls_replays_and_empty_batches(spark, after_batch):
    job = traffic.CallDeduplicationJob(spark)
    originals = [
        call(None),
        call(call_id=None),
        call(None, call_id=None),
        call(call_id="NULL"),
        call(call_id="NULL"),
    ]
    duplicates = [
        call(row["call_start"], call_id=row["call_id"]) for row in originals[:3]
    ]
    assert after_batch(job).isEmpty()
    for rows in ([*originals, *duplicates, *originals], [], [*originals, *duplicates]):
        assert values(after_batch(job, hot_calls=rows), "msg_offset") == [
            row["msg_offset"] for row in originals
        ]


@pytest.fixture(scope="module")
def small_batches_after_a_month(request, spark, tmp_path_factory):
    """Run a small batch on a month of state, with older partitions corrupted so that any read of them fails."""
    job_dirs = {job: tmp_path_factory.mktemp(job.__name__) for job in _STREAMS}
    days = [NOON - timedelta(days=days_ago) for days_ago in range(27, -1, -1)]

    def check(job):
        versions = [
            subscriber(status="suspended"),
            subscriber(ts_ms=days[0] - 48 * _HOUR),
        ]
        data_dir = write_tables(
            job_dirs[job],
            hot_calls=[call(day + hours * _HOUR) for day in days for hours in range(3)],
            subscriber_log=versions,
            tower_log=[tower()],
            billing_log=[bill(bill_id, subscriber_id=bill_id) for bill_id in range(99)],
            billing_topic=[
                message({"ts_ms": 0, "after": {"bill_id": bill_id, "bill_date": 0}})
                for bill_id in range(99)
            ],
        )
        target = job_dirs[job] / "target"
        job(spark, data_dir, str(target))
        original_files = {path: path.read_bytes() for path in target.rglob("*.parquet")}
        old_paths = [
            path
            for path in original_files
            if any(f"day={day.date()}" in path.parts for day in days[:-3])
        ]
        for path in old_paths:
            path.write_bytes(b"?" * len(original_files[path]))
        append_export_file(
            data_dir,
            "hot_calls",
            [call(), call(datetime(2000, 1, 1), received_at=NOON)],
        )
        append_export_file(
            data_dir,
            "subscriber_log",
            [version | {"msg_offset": call()["msg_offset"]} for version in versions],
        )
        append_export_file(
            data_dir,
            "billing_log",
            [bill(5, subscriber_id=5, status="paid", ts_ms=NOON)],
        )
        append_export_file(
            data_dir,
            "billing_topic",
            [message({"ts_ms": 1, "op": "d", "before": {"bill_id": 5}})],
        )
        result_df = job(spark, data_dir, str(target))
        for path in old_paths:
            path.write_bytes(original_files[path])
        assert (
            sum(
                pq.read_metadata(path).num_rows
                for path in set(target.rglob("*.parquet")) - set(original_files)
            )
            <= 12
        )
        assert_matches_sql(result_df, data_dir, EXPECTED_SQL[job])

    with started_ahead(request, "stateful_job", check) as futures:
        yield futures


@pytest.mark.parametrize(
    "stateful_job", [job for job in _STREAMS if job.__module__ != towers.__name__]
)
def test_small_batch_reads_and_writes_only_affected_state(
    small_batches_after_a_month, stateful_job
):
    small_batches_after_a_month[stateful_job].result()


def test_long_running_job_compacts_small_files(spark, after_batch):
    job = bills.StatusHistory(spark)
    job.batches_per_compaction = 2
    for batch_index, status in enumerate(["unpaid", "paid", "paid"]):
        history_df = after_batch(
            job, billing_log=[bill(status=status, ts_ms=NOON + batch_index * _HOUR)]
        )
    assert len(list_data_files(history_df)) == 2
    assert collect_sorted_tuples(history_df, "status", "valid_to") == [
        ("paid", None),
        ("unpaid", NOON + _HOUR),
    ]
    assert len(job.unused_folders()) == 2


def test_closed_window_is_final_and_late_calls_are_stored_separately(
    spark, after_batch
):
    job = towers.HourlyCountsJob(spark)
    deadline = NOON + 2 * _HOUR
    future_dated_call = call(NOON + 50 * _HOUR, received_at=NOON)
    assert after_batch(
        job, hot_calls=[call(), future_dated_call, call(received_at=deadline - _MINUTE)]
    ).isEmpty()
    late_calls = [call(received_at=deadline), call(None, received_at=deadline)]
    for row in late_calls:
        assert collect_sorted_tuples(
            after_batch(job, hot_calls=[row]), "call_hour", "total_calls"
        ) == [(NOON, 2)]
    assert values(job.late_calls.read(), "msg_offset") == [
        row["msg_offset"] for row in late_calls
    ]


def test_silence_alert_stays_open_until_tower_recovers(spark, after_batch):
    job = towers.SilenceAlertsJob(spark)
    assert after_batch(
        job, hot_calls=[call(), call(NOON + 3 * _HOUR, tower_id=2)]
    ).isEmpty()
    late_call = call(received_at=NOON + 4 * _HOUR)
    assert collect_sorted_tuples(after_batch(job, hot_calls=[late_call])) == [
        (1, NOON, None)
    ]
    assert collect_sorted_tuples(
        after_batch(job, hot_calls=[call(NOON + 5 * _HOUR)])
    ) == [(1, NOON, NOON + 5 * _HOUR)]


def test_late_account_changes_add_and_retract_alerts(spark, after_batch):
    job = accounts.BarredCallAlerts(spark)
    assert after_batch(job, hot_calls=[call()]).isEmpty()
    suspension = subscriber(status="suspended", ts_ms=NOON - _HOUR)
    assert values(after_batch(job, subscriber_log=[suspension]), "status") == [
        "suspended"
    ]
    assert after_batch(job, subscriber_log=[subscriber(ts_ms=NOON)]).isEmpty()


def test_barred_call_alerts_read_each_batch_once(spark, rows_read_by):
    job = accounts.BarredCallAlerts(spark)
    first = call()
    second = call(NOON + _HOUR)
    assert rows_read_by(job, hot_calls=[first], subscriber_log=[subscriber()]) == 2
    suspension = subscriber(status="suspended", ts_ms=NOON - _HOUR)
    assert rows_read_by(job, hot_calls=[second], subscriber_log=[suspension]) == 2
    assert values(job.result(), "msg_offset") == [
        first["msg_offset"],
        second["msg_offset"],
    ]


def test_barred_call_alerts_handle_nulls_replays_and_empty_batches(spark, after_batch):
    job = accounts.BarredCallAlerts(spark)
    barred_calls = [call(), call(call_id=None)]
    calls = [
        *barred_calls,
        call(None),
        call(subscribers_id=None),
        call(subscribers_id=2),
    ]
    changes = [subscriber(key, status="inactive") for key in (1, 2, None)] + [
        subscriber(2, status=None, ts_ms=NOON)
    ]
    expected = [(row["msg_offset"], row["call_id"], "inactive") for row in barred_calls]
    assert after_batch(job).isEmpty()
    for num_copies in (2, 0, 1):
        alerts_df = after_batch(
            job, hot_calls=calls * num_copies, subscriber_log=changes * num_copies
        )
        assert (
            collect_sorted_tuples(alerts_df, "msg_offset", "call_id", "status")
            == expected
        )


def test_late_call_merges_two_sessions_across_midnight(spark, after_batch):
    job = sessions.SessionizationJob(spark)
    midnight = NOON + 12 * _HOUR
    first_start = midnight - 15 * _MINUTE
    last_start = midnight + 15 * _MINUTE
    assert values(
        after_batch(job, hot_calls=[call(first_start), call(last_start)]),
        "session_start",
    ) == [first_start, last_start]
    assert collect_sorted_tuples(
        after_batch(job, hot_calls=[call(midnight, tower_id=2)])
    ) == [(1, first_start, last_start, 3, 180, 2)]


def test_late_call_is_assigned_to_multi_day_session(spark, after_batch):
    job = sessions.SessionizationJob(spark)
    interval = 20 * _MINUTE
    after_batch(job, hot_calls=[call(NOON + i * interval) for i in range(50)])
    after_batch(job, hot_calls=[call(NOON + i * interval) for i in range(50, 400)])
    assert collect_sorted_tuples(
        after_batch(job, hot_calls=[call(NOON + 300 * interval)]),
        "session_start",
        "calls",
    ) == [(NOON, 401)]


def test_reassigned_bill_is_removed_from_previous_subscriber_balance(
    spark, after_batch
):
    job = bills.Balances(spark)
    after_batch(job, billing_log=[bill(1, bill_date=NOON - _HOUR), bill(2, "5.00")])
    balances_df = after_batch(
        job, billing_log=[bill(1, subscriber_id=2**40, ts_ms=NOON)]
    )
    assert collect_sorted_tuples(balances_df) == [
        (1, 1, Decimal(5), NOON),
        (2**40, 1, Decimal(100), NOON),
    ]


def test_burst_on_raw_topic_alerts_once_on_tenth_call(spark, tmp_path):
    job = accounts.BurstAlerts(spark)
    messages = [
        message({"subscribers_id": 1, "call_start": NOON.isoformat()})
        for _ in range(25)
    ]
    alert_offsets = []
    for batch in (messages[:9], messages[9:10], messages[10:]):
        append_export_file(tmp_path, "call_topic", batch)
        await_queries(
            [
                job.start(
                    FEEDS["call_topic"].accepted(
                        stream_table(spark, str(tmp_path), "call_topic")
                    )
                )
            ]
        )
        alert_offsets.append(values(job.result(), "trigger_offset"))
    assert alert_offsets == [
        [],
        [messages[9]["msg_offset"]],
        [messages[9]["msg_offset"]],
    ]
