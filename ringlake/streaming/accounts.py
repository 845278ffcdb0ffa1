"""Streaming alerts on account activity: call bursts and calls from barred accounts."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.concurrency import run_concurrently
from ringlake.functions.calls import has_start, has_subscriber
from ringlake.functions.times import day_of, floor_time, hour_number, time_literal
from ringlake.operators.joins import matching
from ringlake.operators.ordered import lead, with_window_measures
from ringlake.operators.periods import as_of_join
from ringlake.operators.versions import latest
from ringlake.schemas import BIGINT, STRING, TIME, schema
from ringlake.sources.layouts import Layout, by_day, days_within
from ringlake.sources.state import by_hour, read_matching_hours
from ringlake.sources.tables import Step
from ringlake.streaming.jobs import (
    AVAILABLE_NOW,
    StreamingJob,
    OrderedStreamingJob,
    Pace,
)
from ringlake.workspace import cached

BURST_SLOT = timedelta(minutes=5)
BURST_CALLS = 10
BARRED_STATUSES = ("suspended", "inactive")


class BurstAlerts(OrderedStreamingJob):
    """Appends one alert on a subscriber's tenth call in a five-minute tumbling window, however late it arrives.

    Only the first ten messages per window matter, so only those are kept in state, by the window's hour. Replayed
    messages are deduplicated first, then each task keeps ten per window, so a hot key cannot overload one task.
    An out-of-order message is ranked after those already processed.
    """

    order = "msg_offset"
    _SLOT = ("subscribers_id", "slot_start")
    _CALL = schema(
        subscribers_id=BIGINT,
        slot_start=TIME,
        msg_offset=BIGINT,
        received_at=TIME,
        tower_id=BIGINT,
    )
    _COUNTED = schema(_CALL, hour=BIGINT, position=BIGINT)
    _ALERT = schema(
        subscribers_id=BIGINT,
        slot_start=TIME,
        trigger_offset=BIGINT,
        alerted_at=TIME,
        tower_id=BIGINT,
    )

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.counted = self.log("counted_calls", by_hour(self._COUNTED, "slot_start"))
        self.output = self.log("alerts", Layout(self._ALERT))

    def prepare(self, calls: DataFrame) -> DataFrame:
        time_cols = {
            "slot_start": floor_time("call_start", BURST_SLOT),
            "hour": hour_number("call_start"),
        }
        return (
            calls.filter(has_start() & has_subscriber())
            .withColumns(time_cols)
            .select(*self._CALL.names, "hour")
        )

    def apply(self, batch: DataFrame, step: Step) -> None:
        previous_calls = matching(
            read_matching_hours(self.counted, batch, step), batch, self._SLOT
        )
        slot_window = Window.partitionBy(*self._SLOT)
        ranked_calls = (
            batch.unionByName(previous_calls, allowMissingColumns=True)
            .groupBy(*batch.columns)
            .agg(F.expr("max(position) IS NULL AS is_new"))
            .withColumn(
                "position",
                F.row_number().over(slot_window.orderBy("is_new", "msg_offset")),
            )
            .filter(F.col("position") <= BURST_CALLS)
        )
        self.counted.append(ranked_calls.filter("is_new"), step)
        trigger_calls = self.counted.read_steps(step).filter(
            F.col("position") == BURST_CALLS
        )
        alerts = trigger_calls.withColumnsRenamed(
            {"msg_offset": "trigger_offset", "received_at": "alerted_at"}
        )
        self.output.append(alerts, step)


def barred_calls(calls: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return distinct messages for calls started while the account was barred, with its `status` and `version_ts`."""
    status_log = statuses.withColumn("version_ts", F.col("ts_ms"))
    calls_with_status = as_of_join(
        calls, status_log, "subscribers_id", "call_start", ["status", "version_ts"]
    )
    return calls_with_status.filter(F.col("status").isin(*BARRED_STATUSES)).distinct()


class BarredCallAlerts(StreamingJob):
    """Joins the call stream with the subscriber CDC stream, regardless of which one lags.

    Both are persisted to tables. Each micro-batch evaluates its new calls. Stored calls are re-evaluated only for
    the days on which one of its changes bars or unbars an account, which can add or retract alerts.
    """

    inputs = ("hot_calls", "subscriber_log")
    _CALL = schema(
        msg_offset=BIGINT, call_id=STRING, subscribers_id=BIGINT, call_start=TIME
    )
    _STATUS = schema(
        subscribers_id=BIGINT, status=STRING, ts_ms=TIME, msg_offset=BIGINT
    )

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.calls = self.log("calls", Layout(self._CALL, by_day("call_start")))
        # Among versions with the same timestamp, only the one with the highest offset can take effect.
        self.statuses = self.state(
            "statuses", self._STATUS, ["subscribers_id", "ts_ms"], order=["msg_offset"]
        )
        alert_schema = schema(self._CALL, status=STRING, version_ts=TIME)
        self.output = self.table("alerts", Layout(alert_schema, by_day("call_start")))

    def prepare(self, calls: DataFrame, subscriber_log: DataFrame) -> DataFrame:
        changes = subscriber_log.withColumnRenamed(
            "subscriber_id", "subscribers_id"
        ).select(*self._STATUS.names)
        return (
            calls.filter(has_start())
            .select(*self._CALL.names)
            .unionByName(changes, allowMissingColumns=True)
        )

    def apply(self, batch: DataFrame, step: Step) -> None:
        calls = batch.filter(has_start()).select(*self._CALL.names)
        changes = batch.filter(~has_start()).select(*self._STATUS.names)
        has_stored_calls = bool(self.calls.partitions())
        with ExitStack() as caches:
            # Each use of an uncached batch reads both streams in full. Materialise it before the concurrent writes.
            caches.enter_context(cached(batch)).count()
            run_concurrently(
                lambda: self.calls.append(calls, step, clustered=True),
                lambda: self.statuses.update(changes, step),
            )
            candidate_calls = (
                calls.unionByName(self._governed_by(changes, step, caches))
                if has_stored_calls
                else calls
            )
            # The as-of join scans the status versions several times to choose its plan, so cache them.
            statuses = caches.enter_context(
                cached(self.statuses.lookup(candidate_calls, step).unionByName(changes))
            )
            self.output.upsert(
                barred_calls(candidate_calls, statuses),
                ["msg_offset"],
                step,
                scope=candidate_calls,
            )

    def _governed_by(
        self, changes: DataFrame, step: Step, caches: ExitStack
    ) -> DataFrame:
        """Return stored calls for the accounts and days where `changes` can affect an alert, cached in `caches`."""
        stored_statuses = caches.enter_context(
            cached(self.statuses.lookup(changes, step))
        )
        periods = caches.enter_context(
            cached(_changed_barred_periods(changes, stored_statuses))
        )
        date_ranges = (
            periods.groupBy(day_of("since")).agg(day_of(F.max("until"))).collect()
        )
        stored_days = self.calls.partitions()
        days = {
            day
            for first_day, last_day in date_ranges
            for day in days_within(stored_days, first_day, last_day)
        }
        return caches.enter_context(
            cached(
                matching(
                    self.calls.read(days, before=step), periods, ["subscribers_id"]
                )
            )
        )


def _changed_barred_periods(
    changes: DataFrame, stored_statuses: DataFrame
) -> DataFrame:
    """Return the validity period (`since`, `until`) of each unseen change to or from a barred status."""
    key = "subscribers_id"
    versions = latest(
        changes.unionByName(stored_statuses),
        [key, "ts_ms"],
        ["status"],
        order=["msg_offset"],
    )
    periods = with_window_measures(
        versions, [key], ["ts_ms"], until=lead("ts_ms")
    ).select(
        key,
        F.col("ts_ms").alias("since"),
        F.coalesce("until", time_literal(datetime.max)).alias("until"),
        F.col("status").alias("new_status"),
    )
    previous_versions = stored_statuses.withColumn("version_ts", F.col("ts_ms"))
    return (
        as_of_join(
            periods, previous_versions, key, "since", ["status", "version_ts"], "left"
        )
        .filter("NOT (new_status <=> status AND since <=> version_ts)")
        .filter(
            F.col("new_status").isin(*BARRED_STATUSES)
            | F.col("status").isin(*BARRED_STATUSES)
        )
    )


def stream_alert_usage_burst(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the stored calls and return an alert for every burst of ten in a five-minute tumbling window.

    Windows are aligned to the clock. The alert references the tenth distinct message, the earliest point at which
    an SMS flood or an autodialler could be detected.
    """
    return BurstAlerts(spark, target).follow(data_dir, pace)


def stream_alert_barred_calls(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream calls and account changes, and return the calls from suspended or inactive accounts.

    Account status is evaluated as of the call's start time, so a late-arriving change can still add or
    retract alerts.
    """
    return BarredCallAlerts(spark, target).follow(data_dir, pace)
