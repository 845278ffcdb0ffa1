"""Call volume, duration and patterns by region and tower.

All stored rows whose tower is in the change log are counted, including duplicates. Towers are assigned to their
current region. Calls are pre-aggregated by tower so that the tower join runs on aggregates instead of raw calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.functions.calls import has_start
from ringlake.functions.measures import coalesce_to_zero, safe_divide
from ringlake.functions.times import HOURS_PER_WEEK, day_of, hour_of_week, start_of_hour
from ringlake.operators.dimensions import with_current_tower
from ringlake.sources.datasets import read_tables

DURATION_BUCKET_SECONDS = 30
LAST_DURATION_BUCKET = 300


def aggregate_tower_traffic(calls: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate `calls` and `total_duration` by tower and any additional `group_cols`."""
    return calls.groupBy("tower_id", *group_cols).agg(
        F.count("*").alias("calls"), F.sum("duration_sec").alias("total_duration")
    )


def count_hourly_calls(calls: DataFrame) -> DataFrame:
    """Count calls by `tower_id` and `call_hour`. Hours without calls are omitted."""
    call_hour = start_of_hour("call_start").alias("call_hour")
    return aggregate_tower_traffic(calls.filter(has_start()), call_hour).drop(
        "total_duration"
    )


def compute_daily_performance(calls: DataFrame, tower_log: DataFrame) -> DataFrame:
    """Compute call count, duration and exact distinct subscribers per day and tower."""
    subscriber_traffic = aggregate_tower_traffic(
        calls.filter(has_start()), _call_date(), "subscribers_id"
    )
    tower_traffic = subscriber_traffic.groupBy("call_date", "tower_id").agg(
        *_traffic_aggregates(), F.count("*").alias("unique_subscribers")
    )
    return with_current_tower(tower_traffic, tower_log).select(
        "call_date", "tower_region", "tower_id", *_performance_columns()
    )


def compute_performance_rollup(calls: DataFrame, tower_log: DataFrame) -> DataFrame:
    """Roll up the performance metrics for the whole period at tower, region and network `grain`."""
    subscriber_traffic = with_current_tower(
        aggregate_tower_traffic(calls.filter(has_start()), "subscribers_id"), tower_log
    )
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'tower' WHEN 1 THEN 'region' ELSE 'network' END AS grain"
    )
    return (
        subscriber_traffic.rollup("tower_region", "tower_id")
        .agg(
            grain,
            *_traffic_aggregates(),
            F.count_distinct("subscribers_id").alias("unique_subscribers"),
        )
        .filter("calls > 0")
        .select("grain", "tower_region", "tower_id", *_performance_columns())
    )


def compute_weekly_pattern(calls: DataFrame, tower_log: DataFrame) -> DataFrame:
    """Compute traffic for all 168 hours of the week in each region with calls. `day_of_week` is 1 for Monday."""
    tower_traffic = aggregate_tower_traffic(
        calls.filter(has_start()), hour_of_week("call_start").alias("slot")
    )
    hourly_traffic = (
        with_current_tower(tower_traffic, tower_log)
        .groupBy("tower_region", "slot")
        .agg(*_traffic_aggregates())
    )
    region_traffic = hourly_traffic.groupBy("tower_region").agg(
        F.sum("calls").alias("region_calls"),
        F.expr(
            "map_from_entries(collect_list(struct(slot, struct(calls, total_duration)))) AS week"
        ),
    )
    return (
        region_traffic.selectExpr(
            "*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot"
        )
        .selectExpr(
            "*",
            "coalesce(week[slot].calls, 0) AS calls",
            "week[slot].total_duration AS total_duration",
        )
        .select(
            "tower_region",
            F.expr("cast(slot div 24 + 1 AS int) AS day_of_week"),
            F.expr("slot % 24 AS hour_of_day"),
            "calls",
            safe_divide("total_duration", "calls").alias("avg_duration"),
            safe_divide("calls", "region_calls").alias("call_share"),
        )
    )


def compute_week_over_week(calls: DataFrame, tower_log: DataFrame) -> DataFrame:
    """Compare each region's daily call count with the count exactly seven days earlier."""
    tower_traffic = with_current_tower(
        aggregate_tower_traffic(calls.filter(has_start()), _call_date()), tower_log
    )
    prior_week_window = (
        Window.partitionBy("tower_region")
        .orderBy(F.unix_date("call_date"))
        .rangeBetween(-7, -7)
    )
    return (
        tower_traffic.groupBy("tower_region", "call_date")
        .agg(F.sum("calls").alias("calls"))
        .withColumn("calls_week_before", F.sum("calls").over(prior_week_window))
        .withColumns(coalesce_to_zero("calls_week_before"))
        .withColumn(
            "growth", F.expr("try_divide(calls - calls_week_before, calls_week_before)")
        )
    )


def compute_duration_histogram(calls: DataFrame, tower_log: DataFrame) -> DataFrame:
    """Count calls by region, type and duration bucket. Negative durations map to -1; the last bucket is unbounded."""
    width = DURATION_BUCKET_SECONDS
    bucket_expr = f"cast(if(duration_sec < 0, -1, least(duration_sec div {width} * {width}, {LAST_DURATION_BUCKET})) AS int)"
    tower_traffic = aggregate_tower_traffic(
        calls, "call_type", F.expr(bucket_expr).alias("bucket_start")
    )
    window = Window.partitionBy("tower_region", "call_type")
    return (
        with_current_tower(tower_traffic, tower_log)
        .groupBy("tower_region", "call_type", "bucket_start")
        .agg(F.sum("calls").alias("calls"))
        .withColumn(
            "cumulative_share",
            F.sum("calls").over(window.orderBy("bucket_start"))
            / F.sum("calls").over(window),
        )
    )


def find_busiest_towers(
    calls: DataFrame, tower_log: DataFrame, top: int = 5
) -> DataFrame:
    """Return the `top` towers by call count for each region and day, breaking ties by lowest tower ID."""
    tower_traffic = with_current_tower(
        aggregate_tower_traffic(calls.filter(has_start()), _call_date()), tower_log
    )
    region_day_window = Window.partitionBy("call_date", "tower_region")
    ranked_towers = tower_traffic.select(
        "call_date",
        "tower_region",
        F.row_number()
        .over(region_day_window.orderBy(F.desc("calls"), "tower_id"))
        .alias("tower_rank"),
        "tower_id",
        "tower_location",
        "calls",
        (F.col("calls") / F.sum("calls").over(region_day_window)).alias("call_share"),
    )
    return ranked_towers.filter(F.col("tower_rank") <= top)


def net_perf_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily call volume and duration by region and tower.

    Calls are attributed to their start date, and distinct subscriber counts are exact.
    """
    return compute_daily_performance(
        *read_tables(spark, data_dir, "hot_calls", "tower_log")
    )


def net_perf_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call volume, duration and distinct subscribers per tower, with region subtotals and a network total.

    Call counts and total durations are additive. Distinct subscriber counts are not, so they are computed per level.
    """
    return compute_performance_rollup(
        *read_tables(spark, data_dir, "hot_calls", "tower_log")
    )


def region_weekly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's traffic by day of week and hour of day.

    All 168 hours of the week are returned, including those with zero calls, to help choose maintenance windows.
    """
    return compute_weekly_pattern(
        *read_tables(spark, data_dir, "hot_calls", "tower_log")
    )


def region_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report week-over-week growth in each region's daily call count.

    Comparing the same weekday removes weekly seasonality. Growth is null if the earlier day had no calls.
    """
    return compute_week_over_week(
        *read_tables(spark, data_dir, "hot_calls", "tower_log")
    )


def call_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of call durations by region and call type.

    Buckets are 30 seconds wide up to five minutes. `cumulative_share` is the fraction of calls in the current
    bucket or a lower one.
    """
    return compute_duration_histogram(
        *read_tables(spark, data_dir, "hot_calls", "tower_log")
    )


def top_towers_per_region(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the busiest towers for each region and day.

    `call_share` is relative to all calls in the region that day, including those at towers outside the top N.
    """
    return find_busiest_towers(
        *read_tables(spark, data_dir, "hot_calls", "tower_log"), top
    )


def _call_date() -> Column:
    return day_of("call_start").alias("call_date")


def _traffic_aggregates() -> list[Column]:
    return [
        F.sum("calls").alias("calls"),
        F.sum("total_duration").alias("total_duration"),
    ]


def _performance_columns() -> list[Column | str]:
    return [
        "calls",
        "total_duration",
        safe_divide("total_duration", "calls").alias("avg_duration"),
        "unique_subscribers",
    ]
