from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ringlake.changelog import expected_sql
from ringlake.changelog.capture import FEED, capture_changes, capture_source_changes
from ringlake.changelog.history import compact_log
from ringlake.changelog.mirror import Mirror, repair_replicas_from_dumps
from ringlake.functions.times import EPOCH, MILLISECOND
from ringlake.messages.changes import BILLS, SUBSCRIBERS, TOWERS
from ringlake.plans.end_to_end import source_dumps_to_logs
from ringlake.plans.erasure import erase_deleted_subscribers
from ringlake.schemas import MESSAGE
from ringlake.sources.datasets import read_table
from ringlake.sources.tables import BatchTable
from tests.support.failures import run_with_failure_after
from tests.support.frames import assert_matches_sql, collect_sorted_tuples, values
from tests.support.rows import (
    NOON,
    bill,
    call,
    append_export_file,
    create_input_df,
    message,
    subscriber,
    tower,
    write_tables,
)

_DAY = timedelta(days=1)


def _make_cdc_message(op, subscriber_id, changed_at, **attributes):
    side = "before" if op == "d" else "after"
    row_image = {"subscriber_id": subscriber_id, **attributes}
    return message(
        {"op": op, "ts_ms": (changed_at - EPOCH) // MILLISECOND, side: row_image}
    )


@pytest.mark.parametrize(
    ("source", "build", "changed"),
    [
        (
            SUBSCRIBERS,
            subscriber,
            {"name": 'Zoë "Z"\nO\'Test', "join_date": date(1500, 3, 1)},
        ),
        (BILLS, bill, {"amount": "-1234567890.10", "bill_date": EPOCH - MILLISECOND}),
        (TOWERS, tower, {"location": "", "capacity": -1}),
    ],
    ids=["subscribers", "bills", "towers"],
)
def test_merging_captured_changes_reproduces_latest_dump(
    spark, tmp_path, source, build, changed
):
    dumps = [
        [build(1), build(2), build(3)],
        [build(1, **changed), build(4)],
        [build(1, **changed), build(2)],
    ]
    rows = [
        row | {"dumped_at": NOON + index * _DAY}
        for index, dump in enumerate(dumps)
        for row in dump
    ]
    feed = BatchTable(spark, str(tmp_path / "feed"), FEED)
    capture_changes(create_input_df(spark, source.dump, rows), source, feed)

    mirror = Mirror(spark, str(tmp_path / "mirror"), source)
    mirror.merge(feed.read().select(*MESSAGE.names))
    columns = source.schema.names
    assert collect_sorted_tuples(mirror.read(), *columns) == [
        tuple(row[name] for name in columns) for row in dumps[-1]
    ]


def test_incremental_capture_processes_only_new_dumps(spark, awkward, tmp_path, target):
    data_dir = write_tables(tmp_path)
    for is_early in (True, False):
        for name in ("subscriber_dump", "billing_dump", "tower_dump"):
            append_export_file(
                data_dir,
                name,
                [
                    row
                    for row in awkward[name]
                    if (row["dumped_at"] < NOON - _DAY) == is_early
                ],
            )
        changes_df = capture_source_changes(spark, data_dir, target)
        assert_matches_sql(changes_df, data_dir, expected_sql.CAPTURE_SOURCE_CHANGES)
    assert set(capture_source_changes(spark, data_dir, target).inputFiles()) == set(
        changes_df.inputFiles()
    )


def test_incremental_dump_replication_with_failures_matches_single_run(
    spark, awkward, awkward_dir, tmp_path, lake
):
    data_dir = write_tables(tmp_path)
    for is_early in (True, False):
        for name in ("subscriber_dump", "billing_dump", "tower_dump"):
            append_export_file(
                data_dir,
                name,
                [
                    row
                    for row in awkward[name]
                    if (row["dumped_at"] < NOON - _DAY) == is_early
                ],
            )
        assert run_with_failure_after(
            4, lake.root, lambda: source_dumps_to_logs(spark, data_dir, lake.root)
        )[0]
    logs_df = source_dumps_to_logs(spark, data_dir, lake.root)
    assert assert_matches_sql(
        logs_df.drop("msg_offset"), data_dir, expected_sql.LOGGED_DUMP_CHANGES
    )
    assert collect_sorted_tuples(logs_df) == collect_sorted_tuples(
        source_dumps_to_logs(spark, awkward_dir)
    )
    rows_by_offset = collect_sorted_tuples(
        logs_df, "source_table", "msg_offset", "ts_ms"
    )
    assert len({row[:2] for row in rows_by_offset}) == len(rows_by_offset)
    assert [(table, ts) for table, _, ts in rows_by_offset] == collect_sorted_tuples(
        logs_df, "source_table", "ts_ms"
    )


def test_repair_fixes_drift_preserves_newer_changes_and_is_idempotent(
    spark, tmp_path, target
):
    log = [
        tower(1),
        tower(2),
        tower(3),
        tower(4, capacity=7, ts_ms=NOON + MILLISECOND),
        tower(6, ts_ms=NOON),
    ]
    dump = [tower(1), tower(2, capacity=None), tower(4), tower(5), tower(6, capacity=1)]
    data_dir = write_tables(
        tmp_path, tower_log=log, tower_dump=[row | {"dumped_at": NOON} for row in dump]
    )
    expected = [
        (1, 10, "kept"),
        (2, None, "updated"),
        (4, 7, "kept"),
        (5, 10, "inserted"),
        (6, 1, "updated"),
    ]
    for _ in range(2):
        towers_df = repair_replicas_from_dumps(spark, data_dir, target)
        assert (
            collect_sorted_tuples(towers_df, "row_id", "capacity", "repair_action")
            == expected
        )


def test_erasure_removes_pii_from_all_files_after_interrupted_run(
    spark, tmp_path, target
):
    data_dir = write_tables(
        tmp_path,
        subscriber_log=[
            subscriber(1, name="Gone"),
            subscriber(1, name="Gone"),
            subscriber(2, name="Back"),
        ],
        subscriber_topic=[
            _make_cdc_message("d", 1, NOON),
            _make_cdc_message("d", 2, NOON),
            _make_cdc_message("c", 2, NOON, join_date="unreadable"),
        ],
        hot_calls=[call(), call(NOON + _DAY), call(subscribers_id=2)],
        tower_log=[tower()],
    )
    assert run_with_failure_after(
        3, target, lambda: erase_deleted_subscribers(spark, data_dir, target)
    )[0]
    for _ in range(2):
        assert collect_sorted_tuples(
            erase_deleted_subscribers(spark, data_dir, target)
        ) == [(1, NOON, 2, 2)]
        file_contents = str(
            [
                pq.ParquetFile(path).read().to_pylist()
                for path in Path(target).rglob("*.parquet")
            ]
        )
        assert (
            "Gone" in file_contents,
            "+9991" in file_contents,
            file_contents.count("Back"),
        ) == (False, False, 2)


def test_capture_raises_when_last_captured_dump_is_missing(spark, target):
    feed = BatchTable(spark, target, FEED)
    capture_changes(
        create_input_df(spark, "tower_dump", [tower(dumped_at=NOON)]), TOWERS, feed
    )
    with pytest.raises(ValueError, match="is needed"):
        capture_changes(
            create_input_df(spark, "tower_dump", [tower(dumped_at=NOON + _DAY)]),
            TOWERS,
            feed,
        )


def test_stale_changes_do_not_overwrite_newer_rows_or_undo_deletes(spark, target):
    mirror = Mirror(spark, target, SUBSCRIBERS)
    mirror.seed(
        create_input_df(
            spark,
            "subscriber_log",
            [subscriber(key, name="stored", ts_ms=NOON) for key in (1, 2, 3, 4)],
        )
    )
    first_batch = [
        _make_cdc_message("d", 1, NOON + _DAY),
        _make_cdc_message("u", 2, NOON, name="tie"),
        _make_cdc_message("d", 4, NOON),
        message(None),
    ]
    second_batch = [
        _make_cdc_message("u", 1, NOON),
        _make_cdc_message("u", 3, NOON - _DAY),
        _make_cdc_message("c", 4, NOON + _DAY, name="back"),
    ]
    for messages in (first_batch, second_batch, first_batch):
        mirror.merge(create_input_df(spark, "subscriber_topic", messages))
    assert collect_sorted_tuples(mirror.read(), "subscriber_id", "name") == [
        (2, "tie"),
        (3, "stored"),
        (4, "back"),
    ]
    assert values(mirror.quarantine.read(), "reason") == ["payload"]


def test_failed_merge_leaves_table_unchanged(spark, target):
    mirror = Mirror(spark, target, SUBSCRIBERS)
    mirror.seed(create_input_df(spark, "subscriber_log", [subscriber(1)]))
    messages_df = create_input_df(
        spark,
        "subscriber_topic",
        [_make_cdc_message("d", 1, NOON), _make_cdc_message("c", 2, NOON)],
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        mirror.merge(
            messages_df.filter(
                F.assert_true(F.col("payload").contains("before")).isNull()
            )
        )
    assert values(Mirror(spark, target, SUBSCRIBERS).read(), "subscriber_id") == [1]


def test_log_compaction_is_idempotent(spark, awkward_dir):
    compacted_df = compact_log(read_table(spark, awkward_dir, "billing_log"), BILLS)
    assert collect_sorted_tuples(
        compact_log(compacted_df, BILLS)
    ) == collect_sorted_tuples(compacted_df)
