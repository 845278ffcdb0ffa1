"""Tests for the topic consumers. All messages, including corrupt ones, are synthetic test data."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from ringlake.messages.changes import BILLS_WITH_BINARY_AMOUNTS
from ringlake.messages.expected_sql import CALL_MESSAGE_QUARANTINE
from ringlake.messages.feeds import FEEDS, change_feed
from ringlake.sources.files import export_path
from ringlake.sources.topics import FileTopic, KafkaTopic, messages_from_kafka
from ringlake.streaming.consumers import (
    replay_quarantine,
    start_consumer,
    stream_bill_changes_to_log,
    stream_calls_to_hot_bronze,
)
from ringlake.streaming.jobs import Pace
from tests.support.failures import run_with_failure_after, run_with_restarts
from tests.support.frames import assert_matches_sql, collect_sorted_tuples, values
from tests.support.rows import NOON, append_export_file, message, write_tables


def test_call_messages_are_stored_or_quarantined_exactly_once(
    spark, awkward, tmp_path, lake
):
    messages = awkward["call_topic"]
    data_dir = write_tables(tmp_path, call_topic=messages[::2])
    append_export_file(data_dir, "call_topic", messages[1::2])
    trigger_config = Pace(files_per_batch=1)
    stored_df = run_with_restarts(
        lake.root,
        lambda: stream_calls_to_hot_bronze(
            spark, data_dir, lake.root, pace=trigger_config
        ),
    )
    quarantined_count = assert_matches_sql(
        lake["call_topic_quarantine"].read(), data_dir, CALL_MESSAGE_QUARANTINE
    )
    assert stored_df.count() + quarantined_count == len(messages)


@pytest.mark.parametrize(
    ("start", "towers"), [("earliest", [1, 2, 3]), ("latest", [3]), ("20", [2, 3])]
)
def test_starting_offset_applies_only_to_first_run(
    spark, tmp_path, target, start, towers
):
    first, second, third = (
        message({"tower_id": tower_id}) | {"msg_offset": 10 * tower_id}
        for tower_id in (1, 2, 3)
    )
    data_dir = write_tables(tmp_path, call_topic=[first, second])
    stream_calls_to_hot_bronze(spark, data_dir, target, start)
    append_export_file(data_dir, "call_topic", [third])
    assert (
        values(
            stream_calls_to_hot_bronze(spark, data_dir, target, "latest"), "tower_id"
        )
        == towers
    )


def test_consumer_fails_on_null_offset(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, call_topic=[message({"tower_id": 1}) | {"msg_offset": None}]
    )
    with pytest.raises(StreamingQueryException, match="without a msg_offset"):
        stream_calls_to_hot_bronze(spark, data_dir)


def test_running_consumer_ingests_new_messages(tmp_path, lake):
    data_dir = write_tables(tmp_path)
    query = start_consumer(
        FEEDS["call_topic"],
        FileTopic(export_path(data_dir, "call_topic")),
        lake,
        "50 milliseconds",
    )
    try:
        query.processAllAvailable()
        append_export_file(data_dir, "call_topic", [message({"tower_id": 5})])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(lake["hot_calls"].read(), "tower_id") == [5]


def test_interrupted_replay_recovers_messages_exactly_once(spark, tmp_path, lake):
    def consume(*amounts):
        bills = [
            message({"ts_ms": 0, "after": {"bill_date": 0, "amount": amount}})
            for amount in amounts
        ]
        append_export_file(tmp_path, "billing_topic", bills)
        stream_bill_changes_to_log(spark, str(tmp_path), lake.root)

    def replay():
        replay_quarantine(change_feed(BILLS_WITH_BINARY_AMOUNTS), lake)

    consume("5", "/4U=", "no amount")
    assert run_with_failure_after(1, lake.root, replay)[0]
    consume("AQ==")
    for _ in range(2):
        replay()
        assert values(lake["billing_log"].read(), "amount") == [
            Decimal("-1.23"),
            Decimal("0.01"),
            Decimal(5),
        ]
        assert lake["billing_topic_quarantine"].read().count() == 1


def test_kafka_records_get_unique_offsets_preserving_per_partition_order(spark):
    kafka_df = spark.sql("""
        SELECT partition, offset, binary(text) AS value, TIMESTAMP '2025-03-18 12:00:00Z' AS timestamp
        FROM VALUES (0, 9L, 'a'), (1, 9L, 'é'), (0, 10L, NULL) AS records(partition, offset, text)
    """)
    messages = collect_sorted_tuples(messages_from_kafka(kafka_df))
    assert [row[1:] for row in messages] == [(NOON, "a"), (NOON, "é"), (NOON, None)]
    assert len({offset for offset, _, _ in messages}) == 3


def test_kafka_topic_defaults_to_earliest_offset_and_forwards_options():
    assert KafkaTopic(
        "broker.invalid:9092", "calls", options={"maxOffsetsPerTrigger": "5"}
    ).reader_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "calls",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }
