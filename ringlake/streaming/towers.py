"""Tower monitoring based on arrival time: finalized hourly counts, traffic spikes and outages.

The arrival clock is the maximum `received_at` seen so far, so calls are processed in arrival order.
Spark's watermark would track event time (the call start) and lag by one micro-batch: a handset clock
that runs ahead would close windows early, and results would depend on batch boundaries. These jobs
keep only a few rows of state per tower.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.analytics.alerts import BASELINE_HOURS, detect_traffic_spikes
from ringlake.concurrency import run_concurrently
from ringlake.functions.calls import COUNTED_TYPES, has_start, has_tower
from ringlake.functions.times import start_of_hour, time_literal
from ringlake.schemas import BIGINT, DOUBLE, HOT_CALL, TIME, schema
from ringlake.sources.layouts import Layout, by_day
from ringlake.sources.tables import BatchTable, Step
from ringlake.streaming.jobs import AVAILABLE_NOW, OrderedStreamingJob, Pace
from ringlake.workspace import cached

# An hourly window closes this long after its start.
WINDOW_CLOSE_DELAY = timedelta(hours=2)
# A call counts as a tower heartbeat if it arrives within this time of its start.
FRESHNESS_THRESHOLD = timedelta(minutes=5)
# A tower is considered silent once it has gone longer than this without a heartbeat.
MAX_SILENCE = timedelta(hours=3)

_COUNT_COLUMNS = ("total_calls", *(f"{call_type}_calls" for call_type in COUNTED_TYPES))
_HOURLY_COUNTS_SCHEMA = schema(
    tower_id=BIGINT, call_hour=TIME, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)
)


def _get_previous_arrival_clock(state: BatchTable, step: Step) -> datetime:
    return datetime.fromisoformat(state.memo(step.plus(-1)) or datetime.min.isoformat())


def _get_arrival_clocks(
    state: BatchTable, summary_df: DataFrame, step: Step
) -> tuple[datetime, datetime]:
    """Return the arrival clock before and after a micro-batch. `summary_df` must have a `last_received` column."""
    prev_clock = _get_previous_arrival_clock(state, step)
    return prev_clock, max(
        prev_clock, summary_df.agg(F.max("last_received")).first()[0] or prev_clock
    )


def _save_state(
    state: BatchTable, state_df: DataFrame, clock: datetime, step: Step
) -> None:
    """Save the state for the next step. Keep the previous snapshot for replays of this step and release older state."""
    state.append(state_df, step, memo=clock.isoformat())
    state.release(step.plus(-2))


def _is_window_closed(clock: datetime) -> Column:
    return F.col("call_hour") + WINDOW_CLOSE_DELAY <= time_literal(clock)


def _is_on_time() -> Column:
    return has_start() & (
        F.col("received_at") < F.col("call_hour") + WINDOW_CLOSE_DELAY
    )


class _HourlyJob(OrderedStreamingJob):
    """Base class for jobs that count on-time calls per tower and hour and publish results as windows close."""

    order = "received_at"

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.recent = self.log("recent_hours", Layout(_HOURLY_COUNTS_SCHEMA))

    @abstractmethod
    def publish(
        self,
        batch_df: DataFrame,
        hourly_df: DataFrame,
        prev_clock: datetime,
        clock: datetime,
        step: Step,
    ) -> None:
        """Write the output produced by advancing the arrival clock from `prev_clock` to `clock`."""

    @abstractmethod
    def retain(self, hourly_df: DataFrame, clock: datetime) -> DataFrame:
        """Return the hourly counts to keep in state for later micro-batches."""

    def apply(self, batch_df: DataFrame, step: Step) -> None:
        batch_df = batch_df.withColumn(
            "call_hour", start_of_hour("call_start")
        ).withColumn("on_time", _is_on_time())
        counts_df = batch_df.groupBy("tower_id", "call_hour").agg(
            F.count_if("on_time").alias("total_calls"),
            *(
                F.expr(
                    f"count_if(on_time AND call_type = '{call_type}') AS {call_type}_calls"
                )
                for call_type in COUNTED_TYPES
            ),
            F.max("received_at").alias("last_received"),
        )
        with cached(counts_df):
            prev_clock, clock = _get_arrival_clocks(self.recent, counts_df, step)
            hourly_df = (
                counts_df.filter(
                    (F.col("total_calls") > 0) & ~_is_window_closed(prev_clock)
                )
                .drop("last_received")
                .unionByName(self.recent.read_steps(step.plus(-1)))
                .groupBy("tower_id", "call_hour")
                .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            )
            self.publish(batch_df, hourly_df, prev_clock, clock, step)
            _save_state(self.recent, self.retain(hourly_df, clock), clock, step)


class HourlyCountsJob(_HourlyJob):
    """Appends each tower's hourly counts once, when the window closes, and never updates them.

    Calls that arrive after their window has closed, or have no start time, go to the `late_calls` table.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.output = self.log(
            "closed_hours", Layout(_HOURLY_COUNTS_SCHEMA, by_day("call_hour"))
        )
        self.late_calls = self.log(
            "late_calls", Layout(HOT_CALL, by_day("received_at"))
        )

    def prepare(self, calls_df: DataFrame) -> DataFrame:
        return calls_df.select(*HOT_CALL.names)

    def publish(
        self,
        batch_df: DataFrame,
        hourly_df: DataFrame,
        prev_clock: datetime,
        clock: datetime,
        step: Step,
    ) -> None:
        run_concurrently(
            lambda: self.late_calls.append(
                batch_df.filter(~F.col("on_time") | _is_window_closed(prev_clock)),
                step,
                clustered=True,
            ),
            lambda: self.output.append(
                hourly_df.filter(_is_window_closed(clock)), step
            ),
        )

    def retain(self, hourly_df: DataFrame, clock: datetime) -> DataFrame:
        return hourly_df.filter(~_is_window_closed(clock))


class SpikeAlertsJob(_HourlyJob):
    """Appends an alert when a tower's hourly window closes with a call count far above its recent baseline."""

    _ALERT = schema(
        tower_id=BIGINT,
        call_hour=TIME,
        calls=BIGINT,
        baseline_mean=DOUBLE,
        baseline_stddev=DOUBLE,
    )

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.output = self.log("alerts", Layout(self._ALERT))

    def prepare(self, calls_df: DataFrame) -> DataFrame:
        return calls_df.select("tower_id", "call_start", "call_type", "received_at")

    def publish(
        self,
        batch_df: DataFrame,
        hourly_df: DataFrame,
        prev_clock: datetime,
        clock: datetime,
        step: Step,
    ) -> None:
        spikes_df = detect_traffic_spikes(
            hourly_df.withColumnRenamed("total_calls", "calls")
        )
        self.output.append(
            spikes_df.filter(_is_window_closed(clock) & ~_is_window_closed(prev_clock)),
            step,
        )

    def retain(self, hourly_df: DataFrame, clock: datetime) -> DataFrame:
        latest_first_window = Window.partitionBy("tower_id").orderBy(
            F.desc("call_hour")
        )
        ranked_df = hourly_df.withColumn(
            "closed_since",
            F.count_if(_is_window_closed(clock)).over(latest_first_window),
        )
        return ranked_df.filter(F.col("closed_since") <= BASELINE_HOURS)


class SilenceAlertsJob(OrderedStreamingJob):
    """Raises an alert when a tower's heartbeat times out, and sets `recovered_at` once heartbeats resume.

    An out-of-order heartbeat does not retract an alert.
    """

    order = "received_at"

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.recent = self.log(
            "last_signs", Layout(schema(tower_id=BIGINT, last_received=TIME))
        )
        self.output = self.table(
            "alerts",
            Layout(schema(tower_id=BIGINT, silent_since=TIME, recovered_at=TIME)),
        )

    def prepare(self, calls_df: DataFrame) -> DataFrame:
        # Keep non-heartbeat calls with a null `tower_id`, because they still advance the arrival clock.
        call_start = F.col("call_start")
        is_heartbeat = has_tower() & F.col("received_at").between(
            call_start, call_start + FRESHNESS_THRESHOLD
        )
        return calls_df.select(
            F.when(is_heartbeat, F.col("tower_id")).alias("tower_id"), "received_at"
        )

    def apply(self, batch_df: DataFrame, step: Step) -> None:
        in_order_df = batch_df.filter(
            F.col("received_at")
            >= time_literal(_get_previous_arrival_clock(self.recent, step))
        )
        # An outage is always longer than an hour, so only the first and last heartbeat of each hour are needed.
        hourly_df = in_order_df.groupBy(
            "tower_id", start_of_hour("received_at").alias("hour")
        ).agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        with cached(hourly_df.drop("hour")) as summary_df:
            _, clock = _get_arrival_clocks(self.recent, summary_df, step)
            prev_state_df = self.recent.read_steps(step.plus(-1)).withColumn(
                "first_received", F.col("last_received")
            )
            heartbeats_df = summary_df.filter("tower_id IS NOT NULL").unionByName(
                prev_state_df
            )
            tower_window = Window.partitionBy("tower_id").orderBy(
                "first_received", "last_received"
            )
            gaps_df = heartbeats_df.select(
                "tower_id",
                F.col("last_received").alias("silent_since"),
                F.lead("first_received").over(tower_window).alias("recovered_at"),
            )
            is_outage = (
                F.coalesce("recovered_at", time_literal(clock))
                > F.col("silent_since") + MAX_SILENCE
            )
            self.output.upsert(
                gaps_df.filter(is_outage), ["tower_id", "silent_since"], step
            )
            latest_heartbeats_df = heartbeats_df.groupBy("tower_id").agg(
                F.max("last_received").alias("last_received")
            )
            _save_state(self.recent, latest_heartbeats_df, clock, step)


def stream_closed_hour_counts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the stored calls and return the final counts per tower for every closed hourly window.

    A window closes one hour after its end and is never updated afterwards, so its counts are safe to use
    downstream. Calls that arrive later are written to a side table.
    """
    return HourlyCountsJob(spark, target).follow(data_dir, pace)


def stream_alert_tower_spike(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the stored calls and return the traffic spikes detected as hourly windows closed.

    Uses the same rule as `alert_network`, evaluated once on the calls received by the time the window closed.
    """
    return SpikeAlertsJob(spark, target).follow(data_dir, pace)


def stream_alert_tower_silence(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the stored calls and return every outage longer than three hours, whether resolved or ongoing.

    Only fresh calls count as heartbeats, since backlogged calls can still arrive from a tower that is down.
    `recovered_at` is null while the outage is ongoing.
    """
    return SilenceAlertsJob(spark, target).follow(data_dir, pace)
