"""Base classes and helpers for micro-batch streaming jobs with exactly-once semantics."""

from __future__ import annotations

import json
import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ringlake.schemas import INPUT_TABLES, INT, schema
from ringlake.sources.datasets import stream_table
from ringlake.sources.files import Folder
from ringlake.sources.layouts import Layout, Partitioning
from ringlake.sources.state import BATCHES_PER_COMPACTION, KeyedState
from ringlake.sources.tables import BATCH, BatchTable, Step, Table
from ringlake.workspace import create_scratch_dir

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pace:
    """File stream settings: the trigger interval (`every`, None for availableNow) and the files per micro-batch."""

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, Step], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, with a step that is stable across retries.

    If `every` is a trigger interval, such as "1 minute", the query runs until it is stopped. Otherwise it
    processes the data available at startup and terminates.
    """
    writer_id = Folder(stream_df.sparkSession, checkpoint_dir).remember(
        "writer", lambda: f"stream-{uuid.uuid4().hex[:16]}"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, Step(writer_id, batch_id)
            )
        )
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    with ExitStack() as stack:
        started_queries = []
        for query in queries:
            stack.callback(query.stop)
            started_queries.append(query)
        for query in started_queries:
            query.awaitTermination()


class StreamingJob(ABC):
    """Base class for jobs that maintain the `output` table from streams with the schemas of the `inputs` tables.

    All tables and the checkpoint are stored under `folder`. Per-call, per-bill and per-subscriber state is kept
    in these tables, because Spark's state store could never evict it when rows may arrive arbitrarily late.

    After a failure, Spark replays the last micro-batch. `apply` must produce the same rows on replay, so it reads
    state as of the start of the step. Tables that have already committed the step skip the write.
    """

    inputs: tuple[str, ...] = ("hot_calls",)
    output: Table | BatchTable | KeyedState
    output_mode = "append"
    batches_per_compaction = BATCHES_PER_COMPACTION

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or create_scratch_dir(spark, "live")
        self.states: list[KeyedState] = []

    def table(self, name: str, layout: Layout) -> Table:
        """Declare a table that the job updates by overwriting partitions."""
        return Table(self.spark, f"{self.folder}/{name}", layout)

    def log(self, name: str, layout: Layout) -> BatchTable:
        """Declare an append-only table."""
        return BatchTable(self.spark, f"{self.folder}/{name}", layout)

    def state(
        self, name: str, state_schema: StructType, keys: Sequence[str], **options
    ) -> KeyedState:
        """Declare keyed state, which is compacted between micro-batches."""
        self.states.append(
            KeyedState(
                self.spark, f"{self.folder}/{name}", state_schema, keys, **options
            )
        )
        return self.states[-1]

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the plan. It should select only the columns that `apply` needs."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, step: Step) -> None:
        """Update the tables with one micro-batch of the prepared stream. Step numbers are consecutive."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        return start_foreach_batch(
            self.prepare(*streams),
            self._checkpoint(),
            self._process,
            every,
            self.output_mode,
        )

    def follow(self, data_dir: str, trigger: Pace = AVAILABLE_NOW) -> DataFrame:
        """Stream the exported files of the `inputs` tables and return the result once the query terminates."""
        streams = (
            stream_table(self.spark, data_dir, name, trigger.files_per_batch)
            for name in self.inputs
        )
        await_queries([self.start(*streams, every=trigger.every)])
        return self.result()

    def result(self) -> DataFrame:
        return self.output.read()

    def unused_folders(self) -> list[str]:
        """Return the state directories superseded by compaction, for a retention job to delete."""
        return [folder for state in self.states for folder in state.unused_folders()]

    def _checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def _process(self, batch_df: DataFrame, step: Step) -> None:
        for state in self.states:
            state.compact(step, self.batches_per_compaction)
        self.apply(batch_df, step)


class OrderedStreamingJob(StreamingJob):
    """Base class for single-stream jobs that must process rows in the order of the column named by `order`.

    Input files may be unsorted, so each trigger reads all pending files. If the batch size is limited, their rows
    are range-partitioned into the same number of new files, which are then applied a few at a time.

    A row that arrives after a later row has been applied can no longer be reordered. It is processed on a
    best-effort basis and also copied to the `out_of_order` table, and a warning is logged.

    Detecting these rows and computing the new high-water mark takes an extra pass over the input. To avoid it, set
    `reads_whole_batch`, which requires that `apply` evaluates every row of a new batch in its first action on it.
    """

    order: str
    reads_whole_batch = False

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        input_schema = INPUT_TABLES[self.inputs[0]]
        self.out_of_order = self.log("out_of_order", Layout(input_schema))
        partitioning = Partitioning("slice", "string(slice_number)")
        self._sorted = self.log(
            "sorted_input", Layout(schema(input_schema, slice_number=INT), partitioning)
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        (stream_df,) = streams
        return start_foreach_batch(stream_df, self._checkpoint(), self._deliver, every)

    def follow(self, data_dir: str, trigger: Pace = AVAILABLE_NOW) -> DataFrame:
        stream_df = stream_table(self.spark, data_dir, self.inputs[0]).select(
            "*", "_metadata.file_path"
        )
        process_batch = partial(self._deliver, files_per_batch=trigger.files_per_batch)
        await_queries(
            [
                start_foreach_batch(
                    stream_df, self._checkpoint(), process_batch, trigger.every
                )
            ]
        )
        return self.result()

    def _deliver(
        self, input_df: DataFrame, input_step: Step, files_per_batch: int | None = None
    ) -> None:
        if self.out_of_order.has_taken(input_step):
            return
        next_batch_id, high_water_mark = json.loads(
            self.out_of_order.memo(input_step.plus(-1)) or "[0, null]"
        )
        previous_max = F.lit(high_water_mark).cast(input_df.schema[self.order].dataType)
        is_late = F.col(self.order) < previous_max
        metrics = F.count_if(is_late), F.greatest(F.max(self.order), previous_max).cast(
            "string"
        )
        # A replayed micro-batch may skip all its writes, in which case no metrics would be observed.
        is_replay = self._sorted.has_taken(input_step)
        batches = self._in_order(input_df, input_step, files_per_batch)
        observation = None
        if self.reads_whole_batch and len(batches) == 1 and not is_replay:
            observation = Observation()
            batches = [batches[0].observe(observation, *metrics)]
        for batch_id, batch_df in enumerate(batches, next_batch_id):
            self._process(self.prepare(batch_df), Step(input_step.writer, batch_id))
        late_count, high_water_mark = (
            _get_observed_metrics(observation) or input_df.agg(*metrics).first()
        )
        progress_json = json.dumps([next_batch_id + len(batches), high_water_mark])
        if late_count:
            _LOG.warning(
                "%d rows came out of %s order; see %s",
                late_count,
                self.order,
                self.out_of_order.path,
            )
            self.out_of_order.append(
                input_df.filter(is_late), input_step, memo=progress_json
            )
        else:
            self.out_of_order.mark(input_step, progress_json)
        self._sorted.release(input_step)

    def _in_order(
        self, input_df: DataFrame, input_step: Step, files_per_batch: int | None
    ) -> list[DataFrame]:
        """Split the input into ordered batches. Retries reuse the first split, even if `files_per_batch` changes."""
        if not self._sorted.has_taken(input_step):
            file_count = (
                input_df.select("file_path").distinct().count()
                if files_per_batch
                else 0
            )
            if file_count > (files_per_batch or 0):
                slice_number = F.expr(
                    f"int(spark_partition_id() DIV {files_per_batch})"
                )
                sliced_df = input_df.repartitionByRange(
                    file_count, self.order
                ).withColumn("slice_number", slice_number)
                self._sorted.append(
                    sliced_df, input_step, clustered=True, memo="sliced"
                )
            else:
                self._sorted.mark(input_step)
        if not self._sorted.memo(input_step):
            return [input_df]
        partitions = sorted(self._sorted.partitions_of_steps(input_step), key=int)
        return [
            self._sorted.scan([name]).filter(F.col(BATCH) == input_step.name)
            for name in partitions
        ]


def _get_observed_metrics(observation: Observation | None) -> tuple:
    """Return the observed metrics, if any. Spark loses them when it prunes an empty stage, which makes `get` fail."""
    try:
        return tuple(observation.get.values()) if observation else ()
    except Py4JJavaError:
        return ()
