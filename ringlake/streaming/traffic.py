"""Tables maintained incrementally from the call stream, with no cutoff for late-arriving calls."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.concurrency import run_concurrently
from ringlake.functions.calls import (
    COUNTED_TYPES,
    call_dedup_key,
    count_of_type,
    has_start,
)
from ringlake.functions.times import hour_number, start_of_hour
from ringlake.operators.joins import matching, filter_new_rows
from ringlake.operators.versions import current_towers, earliest
from ringlake.plans.gold import GOLD_KEY
from ringlake.plans.silver import Dimensions
from ringlake.schemas import BIGINT, CALL, HOT_CALL, INT, STRING, TIME, schema
from ringlake.sources.datasets import read_table
from ringlake.sources.lake import LAYOUTS
from ringlake.sources.layouts import Layout, by_day
from ringlake.sources.state import by_hour, read_matching_hours
from ringlake.sources.tables import Step
from ringlake.streaming.jobs import (
    AVAILABLE_NOW,
    StreamingJob,
    OrderedStreamingJob,
    Pace,
)
from ringlake.workspace import cached, materialize


class ExactGoldJob(StreamingJob):
    """Appends enriched calls to silver and updates hourly gold, with exact distinct subscriber counts.

    Silver is never re-read. For each tower and hour, the job stores running totals and the subscribers seen so
    far, which it uses to identify the new subscribers in each micro-batch.
    """

    _SUMS = (
        "total_calls",
        "total_duration",
        "unique_subscribers",
        *(f"{call_type}_calls" for call_type in COUNTED_TYPES),
    )
    _TOWER_HOUR = schema(hour=BIGINT, call_hour=TIME, tower_id=BIGINT)
    _VISIT = schema(_TOWER_HOUR, subscribers_id=BIGINT)
    _TOTALS = schema(
        _TOWER_HOUR,
        tower_region=STRING,
        max_duration=INT,
        min_duration=INT,
        **dict.fromkeys(_SUMS, BIGINT),
    )

    def __init__(
        self, spark: SparkSession, dimensions: Dimensions, folder: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.dimensions = dimensions.stored()
        self.silver = self.log("silver", LAYOUTS["silver"])
        self.visits = self.log("visits", by_hour(self._VISIT, "call_hour"))
        self.totals = self.state("totals", self._TOTALS, ["hour", "tower_id"])
        self.output = self.table("gold", LAYOUTS["gold"])

    def prepare(self, calls_df: DataFrame) -> DataFrame:
        return calls_df.select(*CALL.names)

    def apply(self, batch_df: DataFrame, step: Step) -> None:
        calls_df = self.dimensions.enrich(batch_df)
        run_concurrently(
            lambda: self.silver.append(calls_df, step, self.dimensions.keeps_order),
            lambda: self._count(calls_df, step),
        )

    def _count(self, calls_df: DataFrame, step: Step) -> None:
        hour_columns = {
            "hour": hour_number("call_start"),
            "call_hour": start_of_hour("call_start"),
        }
        visits_df = calls_df.withColumns(hour_columns).groupBy(
            *self._VISIT.names, "tower_region"
        )
        visits_df = visits_df.agg(
            F.count("*").alias("total_calls"),
            F.sum("duration_sec").alias("total_duration"),
            F.max("duration_sec").alias("max_duration"),
            F.min("duration_sec").alias("min_duration"),
            *(
                count_of_type(call_type).alias(f"{call_type}_calls")
                for call_type in COUNTED_TYPES
            ),
        )
        with cached(visits_df):
            new_visits_df = filter_new_rows(
                visits_df,
                read_matching_hours(self.visits, visits_df, step),
                self._VISIT.names,
            )
            new_subscribers_df = new_visits_df.select(
                *self._TOWER_HOUR.names, F.lit(1).alias("unique_subscribers")
            )
            prev_totals_df = matching(
                self.totals.lookup(visits_df, step), visits_df, GOLD_KEY
            ).drop("tower_region")
            partials_df = visits_df.unionByName(
                new_subscribers_df, allowMissingColumns=True
            )
            partials_df = partials_df.unionByName(
                prev_totals_df, allowMissingColumns=True
            )
            run_concurrently(
                lambda: self.visits.append(new_visits_df, step),
                lambda: self._add_up(partials_df, step),
            )

    def _add_up(self, partials_df: DataFrame, step: Step) -> None:
        totals_df = partials_df.groupBy(*self._TOWER_HOUR.names).agg(
            F.max("tower_region").alias("tower_region"),
            F.max("max_duration").alias("max_duration"),
            F.min("min_duration").alias("min_duration"),
            *(F.sum(name).alias(name) for name in self._SUMS),
        )
        updated_df = self.totals.update(totals_df, step)
        self.output.upsert(
            updated_df.withColumn(
                "avg_duration", F.expr("total_duration / total_calls")
            ),
            GOLD_KEY,
            step,
        )


class CallDeduplicationJob(OrderedStreamingJob):
    """Deduplicates calls by identity and start time, emitting only the first occurrence.

    The output table also serves as the deduplication state. Duplicates share a start time, so each micro-batch is
    compared only with the hours in which its calls start, and no state has to expire. An out-of-order call is
    also emitted, unless a duplicate of it already has been.
    """

    order = "msg_offset"
    reads_whole_batch = True
    _SAME_CALL = ("identity", "call_start")

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.output = self.log(
            "calls", by_hour(schema(HOT_CALL, hour=BIGINT), "call_start")
        )

    def prepare(self, calls_df: DataFrame) -> DataFrame:
        return calls_df.select(*HOT_CALL.names, hour_number("call_start").alias("hour"))

    def apply(self, batch_df: DataFrame, step: Step) -> None:
        dedup_key = call_dedup_key()
        value_columns = [
            name for name in batch_df.columns if name not in self._SAME_CALL
        ]
        deduped_df = earliest(
            batch_df.withColumn("identity", dedup_key),
            self._SAME_CALL,
            value_columns,
            order=["msg_offset"],
        )
        # Cache only when there are stored calls to compare against; otherwise `deduped_df` is used just once.
        with cached(deduped_df) if self.output.partitions() else nullcontext():
            existing_df = read_matching_hours(self.output, deduped_df, step).withColumn(
                "identity", dedup_key
            )
            self.output.append(
                filter_new_rows(deduped_df, existing_df, self._SAME_CALL), step
            )

    def result(self) -> DataFrame:
        return self.output.read().drop("hour")


class RegionLoadJob(StreamingJob):
    """Aggregates call count and total duration in seconds per region over sliding windows.

    The aggregation has no watermark, so late calls are never dropped. Its state grows only with regions and
    time (288 rows per region per day by default), not with the number of calls.
    """

    output_mode = "update"
    _COLUMNS = schema(
        tower_region=STRING,
        window_start=TIME,
        window_end=TIME,
        calls=BIGINT,
        total_duration=BIGINT,
    )

    def __init__(
        self,
        spark: SparkSession,
        tower_log: DataFrame,
        folder: str | None = None,
        length: str = "15 minutes",
        slide: str = "5 minutes",
    ) -> None:
        super().__init__(spark, folder)
        # Materialize once to avoid re-aggregating the log in every micro-batch and give the planner an accurate size.
        self.regions = materialize(
            current_towers(tower_log).select("tower_id", "tower_region")
        )
        self.window = F.window("call_start", length, slide)
        self.output = self.table(
            "windows", Layout(self._COLUMNS, by_day("window_start"))
        )

    def prepare(self, calls_df: DataFrame) -> DataFrame:
        return (
            calls_df.filter(has_start())
            .join(self.regions, "tower_id")
            .groupBy("tower_region", self.window)
            .agg(
                F.count("*").alias("calls"),
                F.sum("duration_sec").alias("total_duration"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .select(*self._COLUMNS.names)
        )

    def apply(self, batch_df: DataFrame, step: Step) -> None:
        # Evaluating the micro-batch updates the aggregation state, so it must happen once, even on a replay.
        with cached(batch_df):
            batch_df.count()
            self.output.upsert(batch_df, ["tower_region", "window_start"], step)


def stream_gold_exact(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the stored calls into silver and exact hourly gold aggregates, and return the gold table.

    After every micro-batch, gold matches a full rebuild from all calls so far, including late calls and partial hours.
    """
    return ExactGoldJob(spark, Dimensions.read(spark, data_dir), target).follow(
        data_dir, pace
    )


def stream_dedupe_calls(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the stored calls and return them with replayed and resent duplicates removed.

    Keeps the first occurrence, since it has already been emitted when a correction arrives; `dedupe_calls` keeps
    the last one instead. Calls are processed in offset order.
    """
    return CallDeduplicationJob(spark, target).follow(data_dir, pace)


def stream_region_sliding_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the stored calls and return each region's load in 15-minute windows that slide every 5 minutes.

    Each call falls into three windows. Late calls update past windows, and the latest windows are included with
    partial results.
    """
    return RegionLoadJob(
        spark, read_table(spark, data_dir, "tower_log"), target
    ).follow(data_dir, pace)
