"""End-to-end pipelines: source dumps to change logs, and raw topics to gold."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ringlake.changelog.capture import capture_feeds
from ringlake.concurrency import run_concurrently
from ringlake.messages.changes import ALL_ATTRIBUTES, union_sources, with_all_attributes
from ringlake.messages.feeds import FEEDS
from ringlake.plans.daily import catch_up
from ringlake.plans.silver import VersionPolicy
from ringlake.sources.files import export_path
from ringlake.sources.lake import Lake
from ringlake.sources.topics import FileTopic, Topic
from ringlake.streaming.consumers import start_consumer
from ringlake.streaming.jobs import await_queries


def run_feeds_to_gold(
    lake: Lake,
    topics: Mapping[str, Topic],
    versions: VersionPolicy = VersionPolicy.LATEST,
) -> None:
    """Consume all available messages from `topics`, keyed as in `FEEDS`, then load every stale day.

    The consumers run concurrently and finish before the load, so a call is not rejected just because
    its subscriber's message was read later. Each stage stores its progress with its output, so rerunning
    after an interruption at any point resumes without data loss or duplicates.
    """
    await_queries(
        start_consumer(FEEDS[name], topic, lake) for name, topic in topics.items()
    )
    catch_up(lake, versions)


def source_dumps_to_logs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replicate the three source tables by capturing their dumps as CDC topics and consuming those into the logs.

    Deletes are published but not logged, and rejected rows are quarantined. Rerunning with the same `target`
    processes only newer dumps and completes any interrupted run. Returns the union of the logs.
    """
    lake = Lake(spark, target)
    feeds = capture_feeds(f"{lake.root}/topics", spark, data_dir)
    await_queries(
        start_consumer(FEEDS[source.topic], FileTopic(feed.path), lake)
        for source, feed in feeds.items()
    )
    logs = union_sources(
        lambda source: with_all_attributes(lake[source.log].read(), source)
    )
    return logs.select(
        "source_table", "row_id", "ts_ms", "op", *ALL_ATTRIBUTES, "msg_offset"
    )


def call_topic_to_gold(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process the raw call messages through the hot, bronze, silver and gold layers, and return gold.

    Every affected day is loaded using the latest log versions. Malformed messages and calls that cannot be
    enriched are quarantined. Rerunning with the same `target` resumes where the last run stopped.
    """
    lake = Lake(spark, target)
    topic = FileTopic(export_path(data_dir, "call_topic"))
    run_concurrently(
        lambda: lake.import_exports(data_dir, "subscriber_log", "tower_log"),
        lambda: await_queries([start_consumer(FEEDS["call_topic"], topic, lake)]),
    )
    catch_up(lake)
    return lake["gold"].read()


def run_all_feeds_to_gold(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append all four topics to the stored calls and logs, load every day, and return gold.

    Runs the full pipeline and can be interrupted at any point. Rerunning with the same `target` resumes
    from there and also processes newly arrived messages.
    """
    lake = Lake(spark, target).import_exports(
        data_dir, *(feed.table for feed in FEEDS.values())
    )
    run_feeds_to_gold(
        lake, {name: FileTopic(export_path(data_dir, name)) for name in FEEDS}
    )
    return lake["gold"].read()
