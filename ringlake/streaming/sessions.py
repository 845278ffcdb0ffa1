"""Streaming sessionization of subscriber activity, with exact results for out-of-order calls."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ringlake.functions.calls import has_start, has_subscriber
from ringlake.functions.times import day_of, floor_time
from ringlake.schemas import BIGINT, BOOLEAN, TIME, schema
from ringlake.sources.layouts import Layout, Partitioning
from ringlake.sources.tables import Step
from ringlake.streaming.jobs import AVAILABLE_NOW, StreamingJob, Pace
from ringlake.workspace import cached

# A gap of at least this length between consecutive call start times begins a new session.
SESSION_GAP = timedelta(minutes=30)

# A span is a partial aggregate of consecutive calls in the same session. `towers` holds distinct IDs,
# so its size is bounded by the number of towers in the network, regardless of call volume.
SPAN_SCHEMA = schema(
    subscribers_id=BIGINT,
    session_start=TIME,
    last_start=TIME,
    calls=BIGINT,
    total_duration=BIGINT,
    towers=ArrayType(BIGINT),
)


def aggregate_call_spans(calls_df: DataFrame) -> DataFrame:
    """Aggregate calls into one span per subscriber and `SESSION_GAP` bucket: at most 48 a day, even for a gateway."""
    return (
        calls_df.groupBy(
            "subscribers_id", floor_time("call_start", SESSION_GAP).alias("slot")
        )
        .agg(
            F.min("call_start").alias("session_start"),
            F.max("call_start").alias("last_start"),
            F.count("*").alias("calls"),
            F.sum("duration_sec").alias("total_duration"),
            F.collect_set("tower_id").alias("towers"),
        )
        .drop("slot")
    )


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each subscriber's spans that overlap or are less than `SESSION_GAP` apart."""
    subscriber_window = Window.partitionBy("subscribers_id").orderBy(
        "session_start", "last_start"
    )
    previous_end = F.max("last_start").over(
        subscriber_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_end.isNull() | (
        F.col("session_start") >= previous_end + SESSION_GAP
    )
    return (
        spans_df.withColumn("opening", F.when(is_new_session, F.col("session_start")))
        .withColumn("opening", F.max("opening").over(subscriber_window))
        .select("*", F.posexplode("towers").alias("position", "tower_id"))
        .groupBy("subscribers_id", F.col("opening").alias("session_start"))
        .agg(
            F.max("last_start").alias("last_start"),
            F.expr("sum(calls) FILTER (WHERE position = 0) AS calls"),
            F.expr("sum(total_duration) FILTER (WHERE position = 0) AS total_duration"),
            F.collect_set("tower_id").alias("towers"),
        )
    )


class SessionizationJob(StreamingJob):
    """Maintains one row per session. A late call may extend an existing session or merge two sessions.

    Sessions never split, so only their aggregates are stored. They are partitioned by start date, with a separate
    partition for the few that last longer than a day. A call can therefore only affect that partition, its own date
    and the adjacent dates. Each micro-batch stages its changes first, then upserts them into the output.
    """

    _KEY = ("subscribers_id", "session_start")
    _LONG = "long"
    _DAY = f"if(last_start > session_start + INTERVAL 1 DAY, '{_LONG}', string(date(session_start)))"

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.changes = self.log(
            "changes", Layout(schema(SPAN_SCHEMA, is_superseded=BOOLEAN))
        )
        self.output = self.table(
            "sessions", Layout(SPAN_SCHEMA, Partitioning("day", self._DAY))
        )

    def prepare(self, calls_df: DataFrame) -> DataFrame:
        valid_df = calls_df.filter(has_start() & has_subscriber())
        return valid_df.select(
            "subscribers_id", "call_start", "duration_sec", "tower_id"
        )

    def apply(self, batch_df: DataFrame, step: Step) -> None:
        if self.output.has_taken(step):
            return
        with cached(aggregate_call_spans(batch_df)) as spans_df, cached(
            self._within_reach(spans_df)
        ) as affected_df:
            sessions_df = merge_spans(spans_df.unionByName(affected_df)).withColumn(
                "is_superseded", F.lit(False)
            )
            self.changes.append(
                sessions_df.unionByName(
                    affected_df.withColumn("is_superseded", F.lit(True))
                ),
                step,
            )
        changes_df = self.changes.read_steps(step)
        self.output.upsert(
            changes_df.filter("NOT is_superseded"), self._KEY, step, scope=changes_df
        )
        self.changes.release(step)

    def result(self) -> DataFrame:
        return (
            self.output.read()
            .withColumn("distinct_towers", F.size("towers").cast(BIGINT))
            .drop("towers")
        )

    def _within_reach(self, spans_df: DataFrame) -> DataFrame:
        if not self.output.partitions():
            return self.output.read()
        bounds_df = spans_df.groupBy(
            F.col("subscribers_id").alias("caller"),
            day_of("session_start").alias("day"),
        ).agg(
            (F.min("session_start") - SESSION_GAP).alias("since"),
            (F.max("last_start") + SESSION_GAP).alias("until"),
        )
        days = (
            bounds_df.select(
                F.explode(F.sequence(day_of("since") - 1, day_of("until")))
            )
            .distinct()
            .collect()
        )
        existing_df = self.output.read(
            {self._LONG, *(day.isoformat() for (day,) in days)}
        )
        join_condition = F.expr(
            "subscribers_id = caller AND last_start > since AND session_start < until"
        )
        return existing_df.join(bounds_df, join_condition, "left_semi")


def stream_subscriber_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the stored calls and return every subscriber's activity sessions.

    A gap of 30 minutes or more between consecutive call start times ends a session. Calls without a start time
    or a subscriber are excluded.
    """
    return SessionizationJob(spark, target).follow(data_dir, pace)
