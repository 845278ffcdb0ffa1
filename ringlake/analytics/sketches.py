"""Approximate dashboard metrics from bounded-size sketches that can be merged across towers and days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.functions.calls import has_start, has_subscriber
from ringlake.functions.times import day_of, week_of
from ringlake.operators.dimensions import with_current_tower
from ringlake.sources.datasets import read_table, read_tables, save_result
from ringlake.workspace import materialize

# 2 ** 14 registers (HyperLogLog) or entries (theta) give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# This many counters bounds the error in a subscriber's count at 0.35% of all calls in the sketch.
TRACKED_SUBSCRIBERS = 700
HEAVY_HITTER_SHARE = 0.015


def build_daily_subscriber_sketches(calls: DataFrame) -> DataFrame:
    """Compute the call count and a HyperLogLog sketch of subscribers (at most 16 kB) per tower and day."""
    return (
        calls.filter(has_start())
        .groupBy("tower_id", day_of("call_start").alias("call_date"))
        .agg(
            F.count("*").alias("calls"),
            F.hll_sketch_agg("subscribers_id", SKETCH_BITS).alias("subscribers"),
        )
    )


def estimate_weekly_reach(sketches: DataFrame, tower_log: DataFrame) -> DataFrame:
    """Merge the daily sketches into call counts and approximate distinct subscribers per region and week."""
    return (
        with_current_tower(sketches, tower_log)
        .groupBy("tower_region", week_of("call_date").alias("week_start"))
        .agg(
            F.sum("calls").alias("calls"),
            F.hll_sketch_estimate(F.hll_union_agg("subscribers")).alias(
                "approx_subscribers"
            ),
        )
    )


def estimate_duration_quantiles(calls: DataFrame, tower_log: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of call duration per region and call type."""
    quantiles = F.percentile_approx(
        "duration_sec", [0.5, 0.95, 0.99], QUANTILE_ACCURACY
    )
    return (
        with_current_tower(calls, tower_log)
        .groupBy("tower_region", "call_type")
        .agg(F.count("*").alias("calls"), quantiles.alias("q"))
        .selectExpr(
            "tower_region",
            "call_type",
            "calls",
            "q[0] AS p50",
            "q[1] AS p95",
            "q[2] AS p99",
        )
    )


def find_heavy_hitters(calls: DataFrame) -> DataFrame:
    """Find each tower's heavy hitters: all subscribers with more than 2% of its calls and none with less than 1%.

    One frequent-items sketch per tower avoids counting every (tower, subscriber) pair. Its error is
    below 0.5% of the tower's calls, so the threshold is set midway between the two bounds.
    """
    top_subscribers = F.expr(
        f"approx_top_k(subscribers_id, 100, {TRACKED_SUBSCRIBERS})"
    )
    return (
        calls.filter(has_subscriber())
        .groupBy("tower_id")
        .agg(F.count("*").alias("tower_calls"), top_subscribers.alias("top"))
        .selectExpr(
            "tower_id", "tower_calls", "inline(top) AS (subscribers_id, approx_calls)"
        )
        .filter(F.col("approx_calls") > F.col("tower_calls") * HEAVY_HITTER_SHARE)
        .select("tower_id", "subscribers_id", "tower_calls", "approx_calls")
    )


def estimate_region_overlap(calls: DataFrame, tower_log: DataFrame) -> DataFrame:
    """Estimate the size of the subscriber union and intersection for each pair of regions.

    Each region's subscribers are aggregated into one theta sketch, which avoids a subscriber-level self-join.
    """
    region_sketches = materialize(
        with_current_tower(calls.filter(has_subscriber()), tower_log)
        .groupBy("tower_region")
        .agg(F.theta_sketch_agg("subscribers_id", SKETCH_BITS).alias("audience"))
    )
    regions = region_sketches.agg(F.collect_list("tower_region")).scalar()
    return (
        region_sketches.toDF("region_a", "a")
        .withColumn("regions", regions)
        .withColumn("region_b", F.explode("regions"))
        .filter("region_a < region_b")
        .join(region_sketches.toDF("region_b", "b"), "region_b")
        .selectExpr(
            "region_a",
            "region_b",
            f"theta_sketch_estimate(theta_union(a, b, {SKETCH_BITS})) AS approx_union",
            "least(theta_sketch_estimate(theta_intersection(a, b)), approx_union) AS approx_shared",
        )
    )


def approx_unique_subscribers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save a HyperLogLog sketch per tower and day, then estimate each region's weekly distinct subscribers.

    Unlike exact distinct counts, sketches can be merged across towers and days without rescanning the
    calls. The estimate is typically within 1%.
    """
    calls, tower_log = read_tables(spark, data_dir, "hot_calls", "tower_log")
    return estimate_weekly_reach(
        save_result(build_daily_subscriber_sketches(calls), target), tower_log
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 call duration per region and call type.

    Each value is an observed duration, with a rank error of at most 0.05%.
    """
    return estimate_duration_quantiles(
        *read_tables(spark, data_dir, "hot_calls", "tower_log")
    )


def approx_heavy_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers who account for a large share of a tower's calls.

    These are usually gateways or automated callers. All subscribers above 2% are returned, and none below 1%.
    Tower totals are exact; per-subscriber call counts are approximate.
    """
    return find_heavy_hitters(read_table(spark, data_dir, "hot_calls"))


def approx_region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the subscriber overlap between each pair of regions.

    The error in both the union and intersection estimates is typically within 1% of the union size.
    """
    return estimate_region_overlap(
        *read_tables(spark, data_dir, "hot_calls", "tower_log")
    )
