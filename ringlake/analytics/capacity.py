"""Load and capacity utilization reports for towers and regions.

Calls are always pre-aggregated by tower and hour or timestamp before sorting, so window partition sizes
are bounded by the time range rather than by a tower's call volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.analytics.network import count_hourly_calls
from ringlake.functions.calls import has_start
from ringlake.functions.measures import coalesce_to_zero, safe_divide, utilization
from ringlake.functions.times import (
    HOUR,
    SECOND,
    day_of,
    second_number,
    second_number_to_timestamp,
)
from ringlake.operators.dimensions import with_current_tower
from ringlake.operators.periods import as_of_join
from ringlake.operators.versions import current_towers
from ringlake.sources.datasets import read_table, read_tables

_HOUR_SECONDS = HOUR // SECOND


def find_peak_hours(calls: DataFrame, tower_log: DataFrame) -> DataFrame:
    """Return the peak clock hour (the earliest on ties) and its utilization for every tower in the log."""
    peaks = (
        count_hourly_calls(calls)
        .groupBy("tower_id")
        .agg(
            F.expr("min_by(call_hour, struct(-calls, call_hour)) AS peak_hour"),
            F.max("calls").alias("peak_calls"),
        )
    )
    return (
        current_towers(tower_log)
        .join(peaks, "tower_id", "left")
        .withColumns(coalesce_to_zero("peak_calls"))
        .select("tower_id", "tower_region", "capacity", "peak_hour", "peak_calls")
        .withColumn("peak_utilization", utilization("peak_calls"))
    )


def compute_region_load(calls: DataFrame, tower_log: DataFrame) -> DataFrame:
    """Compute calls, utilization of total tower capacity and maximum tower utilization per region and hour."""
    capacities = (
        current_towers(tower_log)
        .groupBy("tower_region")
        .agg(F.expr("sum(greatest(capacity, 0)) AS region_capacity"))
    )
    return (
        with_current_tower(count_hourly_calls(calls), tower_log)
        .groupBy("tower_region", "call_hour")
        .agg(
            F.sum("calls").alias("calls"),
            F.count("*").alias("active_towers"),
            F.max(utilization("calls")).alias("max_tower_utilization"),
        )
        .join(capacities, "tower_region")
        .select(
            "tower_region",
            "call_hour",
            "calls",
            "active_towers",
            "region_capacity",
            utilization("calls", "region_capacity").alias("utilization"),
            "max_tower_utilization",
        )
    )


def find_busy_hours(calls: DataFrame) -> DataFrame:
    """Find the 60-minute window with the most call starts per tower and day. Each window begins at a call start.

    Window counts are computed as the difference of two running totals, because a sliding frame would
    re-aggregate the whole hour for every row.
    """
    start_counts = (
        calls.filter(has_start())
        .groupBy("tower_id", "call_start")
        .agg(F.count("*").alias("calls"))
    )
    window_prefix = "PARTITION BY tower_id, call_date ORDER BY call_start RANGE BETWEEN UNBOUNDED PRECEDING AND"
    total_before_start = f"sum(calls) OVER ({window_prefix} CURRENT ROW) - calls"
    total_at_end = f"sum(calls) OVER ({window_prefix} INTERVAL '59:59.999999' MINUTE TO SECOND FOLLOWING)"
    return (
        start_counts.withColumn("call_date", day_of("call_start"))
        .withColumn("in_period", F.expr(total_at_end) - F.expr(total_before_start))
        .groupBy("tower_id", "call_date")
        .agg(
            F.sum("calls").alias("day_calls"),
            F.expr("min_by(call_start, struct(-in_period, call_start)) AS busy_start"),
            F.max("in_period").alias("busy_calls"),
        )
        .withColumn("busy_share", safe_divide("busy_calls", "day_calls"))
    )


def compute_peak_concurrency(calls: DataFrame, tower_log: DataFrame) -> DataFrame:
    """Compute each tower's peak number of concurrent calls and when it was first reached.

    Uses a sweep line with +1 for each start and -1 for each end. Each day is processed independently, and its
    peak is then offset by the calls carried over from previous days.
    """
    deltas = (
        calls.filter("call_end > call_start")
        .select("msg_offset", "tower_id", "call_start", "call_end")
        .distinct()
        .selectExpr("tower_id", "stack(2, call_start, 1, call_end, -1) AS (at, change)")
        .groupBy("tower_id", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("day", day_of("at"))
    )
    peak_aggs = [
        F.max("level").alias("level"),
        F.expr("min_by(at, struct(-level, at)) AS at"),
    ]
    daily_peaks = (
        deltas.withColumn(
            "level",
            F.sum("change").over(Window.partitionBy("tower_id", "day").orderBy("at")),
        )
        .groupBy("tower_id", "day")
        .agg(F.sum("change").alias("change"), *peak_aggs)
    )
    carryover = F.sum("change").over(
        Window.partitionBy("tower_id").orderBy("day")
    ) - F.col("change")
    peaks = (
        daily_peaks.withColumn("level", F.col("level") + carryover)
        .groupBy("tower_id")
        .agg(*peak_aggs)
    )
    return (
        with_current_tower(peaks, tower_log, "left")
        .selectExpr("tower_id", "level AS peak_concurrent", "at AS peak_at", "capacity")
        .withColumn("peak_utilization", utilization("peak_concurrent"))
    )


def compute_carried_load(calls: DataFrame) -> DataFrame:
    """Compute carried load per tower and clock hour, in call-seconds and erlangs.

    Calls that span the same hours are pre-aggregated before being exploded into one row per hour.
    """
    spans = (
        calls.filter(has_start() & (F.col("duration_sec") > 0))
        .withColumn("first_second", second_number("call_start"))
        .withColumn("last_second", F.expr("first_second + duration_sec - 1"))
        .groupBy(
            "tower_id",
            F.expr(f"first_second div {_HOUR_SECONDS} AS first_hour"),
            F.expr(f"last_second div {_HOUR_SECONDS} AS last_hour"),
        )
        .agg(
            F.count("*").alias("calls"),
            F.expr(f"sum(first_second % {_HOUR_SECONDS}) AS idle_before"),
            F.expr(
                f"sum({_HOUR_SECONDS} - 1 - last_second % {_HOUR_SECONDS}) AS idle_after"
            ),
        )
    )
    busy_sec = f"calls * {_HOUR_SECONDS} - if(hour = first_hour, idle_before, 0) - if(hour = last_hour, idle_after, 0)"
    return (
        spans.withColumn("hour", F.explode(F.sequence("first_hour", "last_hour")))
        .groupBy(
            "tower_id",
            second_number_to_timestamp(F.col("hour") * _HOUR_SECONDS).alias(
                "load_hour"
            ),
        )
        .agg(
            F.sum("calls").alias("calls_in_progress"),
            F.sum(F.expr(busy_sec)).alias("busy_seconds"),
        )
        .withColumn("erlangs", F.col("busy_seconds") / _HOUR_SECONDS)
    )


def find_overload_episodes(calls: DataFrame, tower_log: DataFrame) -> DataFrame:
    """Find runs of consecutive hours in which a tower's call count exceeded its capacity as of the hour's start."""
    hourly_calls = as_of_join(
        count_hourly_calls(calls), tower_log, "tower_id", "call_hour", ["capacity"]
    )
    row_num = F.row_number().over(Window.partitionBy("tower_id").orderBy("call_hour"))
    return (
        hourly_calls.filter("capacity > 0 AND calls > capacity")
        .withColumn(
            "episode", second_number("call_hour") - row_num.cast("long") * _HOUR_SECONDS
        )
        .groupBy("tower_id", "episode")
        .agg(
            F.min("call_hour").alias("episode_start"),
            (F.max("call_hour") + HOUR).alias("episode_end"),
            F.count("*").cast("int").alias("overloaded_hours"),
            F.sum("calls").alias("calls"),
            F.max(utilization("calls")).alias("peak_utilization"),
        )
        .drop("episode")
    )


def tower_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tower's peak hourly load relative to its capacity.

    Lists every tower in the log with its current capacity, including idle towers. Utilization is null unless
    that capacity is positive.
    """
    return find_peak_hours(*read_tables(spark, data_dir, "hot_calls", "tower_log"))


def region_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's hourly load relative to the total capacity of its towers.

    Idle towers count toward capacity. `max_tower_utilization` exposes a single overloaded tower that the
    regional total would hide.
    """
    return compute_region_load(*read_tables(spark, data_dir, "hot_calls", "tower_log"))


def tower_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tower's busiest sliding 60-minute window per day.

    Towers must be sized for this load, which clock-hour buckets can split in two. Windows do not cross
    midnight, and ties resolve to the earliest window.
    """
    return find_busy_hours(read_table(spark, data_dir, "hot_calls"))


def tower_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tower's peak number of concurrent calls relative to its capacity.

    A call is active over the half-open interval `[call_start, call_end)`. Replayed messages are deduplicated,
    and calls without a positive duration are excluded.
    """
    return compute_peak_concurrency(
        *read_tables(spark, data_dir, "hot_calls", "tower_log")
    )


def tower_hourly_carried_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report carried traffic per tower and hour in erlangs.

    One erlang is one channel in use for the whole hour. A call's `duration_sec` is split over the hours that it
    spans.
    """
    return compute_carried_load(read_table(spark, data_dir, "hot_calls"))


def tower_overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of consecutive hours in which a tower's call count exceeded its capacity at the time.

    Point-in-time capacity reveals overloads during repairs that the current capacity would hide. An episode
    may cross midnight.
    """
    return find_overload_episodes(
        *read_tables(spark, data_dir, "hot_calls", "tower_log")
    )
