"""Shuffle billions of small records by packing many into each row.

Spark's per-row overhead far exceeds the twenty bytes of a typical record. Each task therefore packs its records for
a bucket into one binary value, a shuffle block. Blocks are byte-transposed (stored one byte plane at a time) so that
shuffle compression removes the redundancy between records. With very many buckets the blocks would become tiny
again, so records are then shuffled in multiple rounds, each with a bounded fan-out per sender.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ringlake.llm.arrays import changes, find_runs
from ringlake.llm.tasks import map_groups

SHUFFLE_BLOCK_SCHEMA = "bucket long, records binary"

# Spark config keys: the number of records a task holds in memory at once, and the maximum receivers per sender.
BUCKET_RECORDS = "spark.ringlake.llm.bucketRecords"
FAN_OUT = "spark.ringlake.llm.fanOut"

Records = np.ndarray


@dataclass(frozen=True)
class BucketSpec:
    """The bucket count, target records per bucket and fan-out per shuffle round of an exchange."""

    count: int
    records: int
    fan_out: int

    @classmethod
    def holding(cls, spark: SparkSession, expected_records: float) -> BucketSpec:
        records_per_bucket = int(spark.conf.get(BUCKET_RECORDS, str(2**19)))
        # Shrink buckets, down to about 1/16 of the target size, if there would be too few to use all cores.
        min_buckets = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(16 * expected_records / records_per_bucket),
        )
        num_buckets = max(
            1, min_buckets, math.ceil(expected_records / records_per_bucket)
        )
        return cls(num_buckets, records_per_bucket, int(spark.conf.get(FAN_OUT, "512")))

    def of_hashes(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes to bucket ids using equal-width ranges, preserving hash order."""
        return (hashes >> 32) * np.uint64(self.count) >> 32

    def strides(self) -> list[int]:
        """Return the stride of each shuffle round.

        After a round, each record is in the same range of `stride` buckets as its destination.
        """
        full_rounds = next(
            rounds
            for rounds in itertools.count()
            if self.fan_out ** (rounds + 1) >= self.count
        )
        last_fan_out = math.ceil(self.count / self.fan_out**full_rounds)
        return [
            *(
                last_fan_out * self.fan_out**rounds
                for rounds in reversed(range(full_rounds))
            ),
            1,
        ]


@dataclass(frozen=True)
class Exchange:
    """Shuffles records of one `dtype` to the buckets assigned by `bucket_of`.

    Tasks serialize records into shuffle blocks with `send`. After `route`, the blocks of each `bucket` contain
    exactly its records, in no particular order, and `receive` deserializes them. The optional `combine` function
    runs map-side before each round and may aggregate or reroute records.
    """

    dtype: np.dtype
    buckets: BucketSpec
    bucket_of: Callable[[Records], np.ndarray]
    combine: Callable[[Records], Records] | None = None

    def send(self, records: Records, sender_id: int) -> pa.Table:
        """Pack records into shuffle blocks. `sender_id` selects the route, so task retries are deterministic."""
        return self._parcels(records, self.buckets.strides()[0], sender_id)

    def send_all(self, batches: Iterable[Records]) -> Iterator[pa.RecordBatch]:
        """Buffer and send a task's records, flushing at the target bucket size.

        A retried task must produce the same stream of records.
        """
        sender_id = TaskContext.get().partitionId()
        buffer, num_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            num_buffered += len(batch)
            if num_buffered >= self.buckets.records:
                records = self._joined(buffer)
                buffer = []
                num_buffered = 0
                yield from self.send(records, sender_id).to_batches()
        if num_buffered:
            yield from self.send(self._joined(buffer), sender_id).to_batches()

    def route(self, shuffle_blocks: DataFrame) -> DataFrame:
        for stride in self.buckets.strides()[1:]:
            shuffle_blocks = map_groups(
                shuffle_blocks,
                "bucket",
                self._forward,
                SHUFFLE_BLOCK_SCHEMA,
                stride=stride,
            )
        return shuffle_blocks

    def receive(self, shuffle_blocks: pa.Table) -> Records:
        record_size = self.dtype.itemsize
        byte_planes = [
            np.frombuffer(block.as_buffer(), np.uint8).reshape(record_size, -1)
            for block in shuffle_blocks["records"]
        ]
        record_bytes = np.empty(
            (sum(block.shape[1] for block in byte_planes), record_size), np.uint8
        )
        if byte_planes:
            np.concatenate([block.T for block in byte_planes], out=record_bytes)
        return record_bytes.reshape(-1).view(self.dtype)

    def _joined(self, batches: list[Records]) -> Records:
        return np.concatenate([batch.view(np.uint8) for batch in batches]).view(
            self.dtype
        )

    def _forward(self, shuffle_blocks: pa.Table, stride: int) -> pa.Table:
        return self._parcels(
            self.receive(shuffle_blocks), stride, shuffle_blocks["bucket"][0].as_py()
        )

    def _parcels(self, records: Records, stride: int, sender_id: int) -> pa.Table:
        if self.combine:
            records = self.combine(records)
        target_buckets = (
            self.bucket_of(records).astype(np.int64) // stride * stride
            + sender_id % stride
        )
        # Sorting packed (bucket, row index) keys is much faster than a stable argsort.
        order = np.sort(target_buckets << 32 | np.arange(len(records)))
        target_buckets, order = order >> 32, order & (2**32 - 1)
        record_bytes = records.view(np.uint8).reshape(-1, self.dtype.itemsize)
        starts, lengths = find_runs(changes(target_buckets))
        byte_planes = (
            record_bytes.take(order[start:end], axis=0).T
            for start, end in zip(starts, starts + lengths)
        )
        # Without the contiguous copy, `tobytes` is several times slower.
        payloads = [block.copy().tobytes() for block in byte_planes]
        return pa.table(
            {
                "bucket": target_buckets[starts],
                "records": pa.array(payloads, pa.binary()),
            }
        )


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> Records:
    """Build a structured array from `fields`, zero-filling the rest. The first field given must be an array."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records
