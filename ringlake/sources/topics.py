"""Streaming sources that read message topics as `(msg_offset, received_at, payload)` rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.functions.times import EPOCH, time_literal
from ringlake.schemas import MESSAGE
from ringlake.sources.datasets import stream_parquet
from ringlake.sources.files import Folder

EARLIEST = "earliest"
LATEST = "latest"

# The low bits of a Kafka message's `msg_offset` hold its partition.
_PARTITION_BITS = 16


class Topic(Protocol):
    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Return the message stream for the consumer that checkpoints to `checkpoint_dir`."""


@dataclass(frozen=True)
class FileTopic:
    """A topic archived as Parquet files.

    `start` is `earliest` for the first message, `latest` for the first one to arrive after the consumer's
    first run, or an offset. As with a broker, it only applies to that first run. A message without an offset
    fails the stream.
    """

    path: str
    start: str | int = EARLIEST
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        messages = stream_parquet(spark, self.path, MESSAGE, self.files_per_batch)
        missing_offset_error = F.raise_error(
            f"The topic at {self.path} has a message without a msg_offset."
        )
        messages = messages.withColumn(
            "msg_offset", F.coalesce("msg_offset", missing_offset_error)
        )
        start_offset = Folder(spark, checkpoint_dir).remember(
            "start-position", lambda: str(self._first_offset(spark))
        )
        return (
            messages
            if start_offset == EARLIEST
            else messages.filter(F.col("msg_offset") >= int(start_offset))
        )

    def _first_offset(self, spark: SparkSession) -> str | int:
        if self.start != LATEST:
            return EARLIEST if self.start == EARLIEST else int(self.start)
        max_offset = (
            spark.read.schema(MESSAGE)
            .parquet(self.path)
            .agg(F.max("msg_offset"))
            .first()[0]
        )
        return EARLIEST if max_offset is None else max_offset + 1


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker. Requires Spark's Kafka connector on the classpath.

    `start` is `earliest`, `latest` or the connector's JSON of offsets per partition. `options` are passed
    through to the connector, for example security settings or `maxOffsetsPerTrigger`.
    """

    brokers: str
    name: str
    start: str = EARLIEST
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        required = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": self.start,
        }
        return {**self.options, **required}

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        return messages_from_kafka(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema. `msg_offset` is unique and preserves per-partition order."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "msg_offset"
        ),
        F.timestamp_add(
            "MICROSECOND", F.unix_micros("timestamp"), time_literal(EPOCH)
        ).alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )
