"""The four topic consumers: each appends valid messages to its table and invalid ones to a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringlake.concurrency import run_concurrently
from ringlake.messages.changes import BILLS_WITH_BINARY_AMOUNTS
from ringlake.messages.feeds import FEEDS, Feed, change_feed, rejected_messages
from ringlake.schemas import MESSAGE
from ringlake.sources.files import export_path
from ringlake.sources.lake import Lake
from ringlake.sources.tables import Step
from ringlake.sources.topics import EARLIEST, FileTopic, Topic
from ringlake.streaming.jobs import (
    AVAILABLE_NOW,
    Pace,
    await_queries,
    start_foreach_batch,
)
from ringlake.workspace import cached

_REPLAY = "replay"


def start_consumer(
    feed: Feed, topic: Topic, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Consume `topic` into the feed's table in `lake`, from its start position or the last checkpoint.

    Each message is parsed once and written exactly once to the table or its quarantine, except for deletes,
    which the change logs skip. The checkpoint is stored in the table's directory.
    """
    target = lake[feed.table].create()
    quarantine = lake[feed.quarantine]
    checkpoint_dir = f"{target.path}/_checkpoint"

    def write_batch(batch: DataFrame, step: Step) -> None:
        with cached(feed.decode(batch)) as decoded:
            run_concurrently(
                lambda: target.append(feed.stored_rows(decoded), step),
                lambda: quarantine.append(rejected_messages(decoded), step),
            )

    return start_foreach_batch(
        topic.stream(lake.spark, checkpoint_dir),
        checkpoint_dir,
        write_batch,
        trigger_interval,
    )


def replay_quarantine(feed: Feed, lake: Lake) -> None:
    """Move the quarantined messages that `feed` can now parse into its table, leaving the rest in quarantine.

    A replay interrupted between the two writes is completed first to avoid duplicates.
    """
    target = lake[feed.table]
    quarantine = lake[feed.quarantine]

    def move_valid_messages(step: Step) -> None:
        target.append(feed.accepted(quarantine.read().select(*MESSAGE.names)), step)
        recovered_offsets = target.read_steps(step).select("msg_offset")
        quarantine.correct(
            lambda df: df.join(recovered_offsets, "msg_offset", "left_semi"),
            lambda df: df.join(recovered_offsets, "msg_offset", "left_anti"),
        )
        quarantine.mark(step)

    if target.has_taken(pending_step := quarantine.next_step(_REPLAY)):
        move_valid_messages(pending_step)
    move_valid_messages(quarantine.next_step(_REPLAY))


def stream_calls_to_hot_bronze(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: str = EARLIEST,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Consume the call topic into the hot table, decoding messages and applying defaults, and return that table.

    A missing id is stored as `NULL` and a missing number as 0, and timestamps are truncated to seconds.
    Malformed messages are quarantined. `start` is `earliest`, `latest` or an offset.
    """
    return _consume_export(
        FEEDS["call_topic"], data_dir, Lake(spark, target), start, pace
    )


def stream_subscriber_changes_to_log(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: str = EARLIEST,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Consume the subscriber CDC topic into its log of row images, and return that log.

    Missing or empty strings are stored as `NULL`. Deletes are skipped, and malformed messages are
    quarantined. `start` is `earliest`, `latest` or an offset.
    """
    return _consume_export(
        FEEDS["subscriber_topic"], data_dir, Lake(spark, target), start, pace
    )


def stream_bill_changes_to_log(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: str = EARLIEST,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Consume the billing CDC topic into its log of row images, and return that log.

    Amounts are rounded to the nearest cent, and a missing status defaults to `unpaid`. Deletes are skipped, and
    malformed messages are quarantined. `start` is `earliest`, `latest` or an offset.
    """
    return _consume_export(
        FEEDS["billing_topic"], data_dir, Lake(spark, target), start, pace
    )


def stream_tower_changes_to_log(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: str = EARLIEST,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Consume the tower CDC topic into its log of row images, and return that log.

    A missing location or region is stored as an empty string, but an explicit null quarantines the message.
    Deletes are skipped. `start` is `earliest`, `latest` or an offset.
    """
    return _consume_export(
        FEEDS["tower_topic"], data_dir, Lake(spark, target), start, pace
    )


def replay_quarantined_bills(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Consume the billing topic, reprocess bills quarantined for a binary-encoded amount, and return the log.

    Some connectors send decimals as base64, which would otherwise exclude those bills from all revenue metrics.
    """
    lake = Lake(spark, target)
    _consume_export(FEEDS["billing_topic"], data_dir, lake, EARLIEST, AVAILABLE_NOW)
    replay_quarantine(change_feed(BILLS_WITH_BINARY_AMOUNTS), lake)
    return lake["billing_log"].read()


def _consume_export(
    feed: Feed, data_dir: str, lake: Lake, start: str, pace: Pace
) -> DataFrame:
    topic = FileTopic(export_path(data_dir, feed.topic), start, pace.files_per_batch)
    await_queries([start_consumer(feed, topic, lake, pace.every)])
    return lake[feed.table].read()
