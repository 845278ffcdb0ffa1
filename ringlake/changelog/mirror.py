"""A persisted replica of a source table, kept in sync by applying CDC messages, including deletes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.changelog.reconcile import normalize_dump
from ringlake.concurrency import run_concurrently
from ringlake.functions.times import time_literal
from ringlake.messages.changes import (
    ALL_ATTRIBUTES,
    SOURCE_TABLES,
    SUBSCRIBERS,
    SourceTable,
    decode_changes,
    union_sources,
    with_all_attributes,
)
from ringlake.messages.feeds import rejected_messages
from ringlake.operators.versions import latest
from ringlake.schemas import BIGINT, BOOLEAN, REJECTED_MESSAGE, STRING, TIME, schema
from ringlake.sources.datasets import read_table
from ringlake.sources.state import KeyedState
from ringlake.sources.tables import Step
from ringlake.workspace import cached, create_scratch_dir

# Seed log offsets and topic offsets are not comparable, so topic messages take precedence on timestamp ties.
_PRECEDENCE = ("ts_ms", "is_message", "msg_offset")
# A dump reflects all changes up to its timestamp, so repairs use the maximum offset to take precedence over them.
_MAX_OFFSET = 2**63 - 1


class Mirror:
    """A replica of `source` that stores the latest change for each key in `folder`.

    A deleted key is retained as a tombstone with its delete timestamp, so that an older, late-arriving
    message cannot restore it. Merges are idempotent and order-independent: the result depends only on
    the set of changes seen.
    """

    def __init__(self, spark: SparkSession, folder: str, source: SourceTable) -> None:
        self.source = source
        metadata_schema = schema(
            ts_ms=TIME,
            is_message=BOOLEAN,
            msg_offset=BIGINT,
            is_deleted=BOOLEAN,
            repair_action=STRING,
        )
        self.state = KeyedState(
            spark,
            f"{folder}/current",
            schema(source.schema, metadata_schema),
            [source.key],
            _PRECEDENCE,
        )
        self.quarantine = KeyedState(
            spark, f"{folder}/quarantine", REJECTED_MESSAGE, ["msg_offset"]
        )

    def seed(self, log_df: DataFrame) -> None:
        """Merge a change log into the replica."""
        self._apply(
            log_df.withColumns(
                {"is_message": F.lit(False), "is_deleted": F.lit(False)}
            ),
            self._own_step(),
        )

    def merge(self, messages_df: DataFrame, step: Step | None = None) -> None:
        """Merge raw CDC messages into the replica and quarantine invalid ones."""
        step = step or self._own_step()
        with cached(decode_changes(messages_df, self.source)) as decoded_df:
            run_concurrently(
                lambda: self.quarantine.update(rejected_messages(decoded_df), step),
                lambda: self._apply(
                    decoded_df.filter("reason IS NULL").withColumn(
                        "is_message", F.lit(True)
                    ),
                    step,
                ),
            )

    def repair(self, dumps_df: DataFrame) -> None:
        """Repair missed changes and deletes using the latest dump.

        Each key that has not changed since the dump is upserted from it, or deleted if absent from it. Only
        keys that differ are written, so the repair is idempotent. It is a no-op if there is no dump.
        """
        if (dumped_at := dumps_df.agg(F.max("dumped_at")).first()[0]) is None:
            return
        step = self._own_step()
        key = self.source.key
        dump_time = time_literal(dumped_at)
        row_image = F.struct(*self.source.attributes)
        dump_df = normalize_dump(
            dumps_df.filter(F.col("dumped_at") == dump_time), self.source
        ).select(key, row_image.alias("dumped"))
        replica_df = self.state.read().select(
            key, "ts_ms", F.when(~F.col("is_deleted"), row_image).alias("mirrored")
        )
        mismatched_df = dump_df.join(replica_df, key, "full").filter(
            "NOT dumped <=> mirrored"
        )
        repairs_df = mismatched_df.filter(
            F.isnull("ts_ms") | (F.col("ts_ms") <= dump_time)
        ).selectExpr(
            key,
            "dumped.*",
            "true AS is_message",
            f"{_MAX_OFFSET} AS msg_offset",
            "dumped IS NULL AS is_deleted",
            "if(mirrored IS NULL, 'inserted', 'updated') AS repair_action",
        )
        self.state.update(repairs_df.withColumn("ts_ms", dump_time), step)

    def read(self, *extra_exprs: str) -> DataFrame:
        """Return non-deleted rows with their last change timestamp and any SQL expressions in `extra_exprs`."""
        return (
            self.state.read()
            .filter("NOT is_deleted")
            .selectExpr(*self.source.schema.names, "ts_ms", *extra_exprs)
        )

    def _own_step(self) -> Step:
        """Create a step for a non-streaming write and compact the state. Streams compact it between batches."""
        step = Step.single()
        self.state.compact(step)
        self.quarantine.compact(step)
        return step

    def _apply(self, changes_df: DataFrame, step: Step) -> None:
        key, *value_columns = self.state.columns.names
        changes_df = changes_df.withColumn("repair_action", F.lit(None).cast(STRING))
        self.state.update(
            latest(changes_df, [key], value_columns, order=_PRECEDENCE), step
        )


def merge_subscriber_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Seed the subscriber replica from its log, merge pending topic messages, and return the table.

    Unlike the log, the replica applies deletes. The latest change for each subscriber takes precedence, so stale
    messages are ignored and the merge is idempotent. Invalid messages go to a quarantine next to the table.
    """
    mirror = Mirror(
        spark, target or create_scratch_dir(spark, "subscribers"), SUBSCRIBERS
    )
    mirror.seed(read_table(spark, data_dir, "subscriber_log"))
    mirror.merge(read_table(spark, data_dir, "subscriber_topic"))
    return mirror.read()


def repair_replicas_from_dumps(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Seed the subscriber, bill and tower replicas from their logs and repair them from the latest dumps.

    Changes made after a dump are never reverted. Returns the union of the three tables; `repair_action` indicates
    whether a row was `inserted`, `updated` or `kept`. Rows deleted from the source are excluded.
    """
    folder = target or create_scratch_dir(spark, "replicas")
    mirrors = {
        source: Mirror(spark, f"{folder}/{source.name}", source)
        for source in SOURCE_TABLES
    }

    def seed_and_repair(source: SourceTable) -> None:
        mirrors[source].seed(read_table(spark, data_dir, source.log))
        mirrors[source].repair(read_table(spark, data_dir, source.dump))

    run_concurrently(*(partial(seed_and_repair, source) for source in SOURCE_TABLES))
    action_expr = "coalesce(repair_action, 'kept') AS repair_action"
    replicas_df = union_sources(
        lambda source: with_all_attributes(mirrors[source].read(action_expr), source)
    )
    return replicas_df.select(
        "source_table", "row_id", *ALL_ATTRIBUTES, "repair_action"
    )
