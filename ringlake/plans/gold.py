"""Gold layer: hourly call metrics per tower, partitioned by day and sorted by region, tower and hour."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.functions.calls import COUNTED_TYPES, count_of_type, starts_within
from ringlake.functions.times import start_of_hour
from ringlake.operators.joins import join_lookup, replace_by_key
from ringlake.plans.bronze import split_by_arrival
from ringlake.plans.silver import Dimensions
from ringlake.schemas import GOLD, STRING, schema
from ringlake.sources.datasets import read_table
from ringlake.sources.lake import LAYOUTS, Lake
from ringlake.sources.layouts import days_within
from ringlake.sources.tables import BatchTable, Step, Table
from ringlake.workspace import create_scratch_dir

GOLD_KEY = ("tower_id", "call_hour")
# Gold layout with an extra column recording each row's last refresh action.
REFRESHED_GOLD = replace(LAYOUTS["gold"], schema=schema(GOLD, refresh_action=STRING))


def hourly_gold(silver_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate call counts (total and by type), durations and exact distinct subscribers by region, tower and hour."""
    return silver_df.groupBy(
        "tower_region", "tower_id", start_of_hour("call_start").alias("call_hour")
    ).agg(
        F.count("*").cast("int").alias("total_calls"),
        F.avg("duration_sec").cast("float").alias("avg_duration"),
        F.max("duration_sec").alias("max_duration"),
        F.min("duration_sec").alias("min_duration"),
        F.count_distinct("subscribers_id").cast("int").alias("unique_subscribers"),
        *(
            count_of_type(call_type).cast("int").alias(f"{call_type}_calls")
            for call_type in COUNTED_TYPES
        ),
        *extra_aggs,
    )


def backfill_gold(
    gold: Table,
    calls: DataFrame,
    dimensions: Dimensions,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Overwrite the gold partitions in a date range (default: all) directly from `calls`, leaving others unchanged."""
    days_to_overwrite = days_within(gold.partitions(), first_day, last_day)
    gold.replace(
        hourly_gold(
            dimensions.enrich(calls.filter(starts_within(first_day, last_day)))
        ),
        days_to_overwrite,
    )


def refresh_gold(
    silver: BatchTable,
    gold: Table,
    calls: DataFrame,
    dimensions: Dimensions,
    step: Step,
) -> None:
    """Append new calls to silver, however late they arrive, and upsert the gold rows for the affected hours.

    Distinct subscriber counts are not additive, so those hours are re-aggregated from silver; only their day
    partitions are read and rewritten. A `REFRESHED_GOLD` table also records whether a row was `inserted` or
    `updated`. The refresh is idempotent: rerunning a step, even after a partial failure, never double-counts calls.
    """
    silver.append(dimensions.enrich(calls), step, dimensions.keeps_order)
    call_hour = start_of_hour("call_start").alias("call_hour")
    affected_keys = (
        silver.read_steps(step)
        .groupBy("tower_id", call_hour)
        .agg(F.count("*").alias("new_calls"))
    )
    days = silver.partitions_of_steps(step)
    affected = join_lookup(
        silver.read(days).select("*", call_hour), affected_keys, GOLD_KEY
    )
    refreshed = hourly_gold(
        affected,
        F.expr(
            "if(count(*) = max(new_calls), 'inserted', 'updated') AS refresh_action"
        ),
    )
    gold.replace(
        replace_by_key(gold.read(days), affected_keys, refreshed, GOLD_KEY), days, step
    )


def gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly gold metrics for all stored calls without writing any table.

    A call is counted once if it has a valid UUID, a start time, and a matching subscriber and tower in the change
    logs. It is attributed to the tower's current region.
    """
    return hourly_gold(
        Dimensions.read(spark, data_dir).enrich(
            read_table(spark, data_dir, "hot_calls")
        )
    )


def gold_hourly_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    reload_day: date | None = date(2025, 3, 18),
    target: str | None = None,
) -> DataFrame:
    """Backfill gold for a date range (default: all days) and return the table.

    If `reload_day` is within the range, its partition is then reloaded in place.
    """
    gold = Lake(spark, target)["gold"]
    calls = read_table(spark, data_dir, "hot_calls")
    dimensions = Dimensions.read(spark, data_dir)
    backfill_gold(gold, calls, dimensions, first_day, last_day)
    if reload_day and (first_day or reload_day) <= reload_day <= (
        last_day or reload_day
    ):
        backfill_gold(gold, calls, dimensions, reload_day, reload_day)
    return gold.read()


def gold_late_arrival_refresh(
    spark: SparkSession,
    data_dir: str,
    published_at: datetime = datetime(2025, 3, 24),
    target: str | None = None,
) -> DataFrame:
    """Publish gold from the calls received before `published_at`, then refresh it with the late arrivals.

    `refresh_action` shows which rows were `kept`, `updated` by late calls, or newly `inserted`.
    """
    output_dir = target or create_scratch_dir(spark, "refresh")
    silver = BatchTable(spark, f"{output_dir}/arrived_silver", LAYOUTS["silver"])
    gold = Table(spark, f"{output_dir}/refreshed_gold", REFRESHED_GOLD)
    dimensions = Dimensions.read(spark, data_dir).stored()
    on_time_calls, late_calls = split_by_arrival(
        read_table(spark, data_dir, "hot_calls"), published_at
    )
    initial_step, refresh_step = (
        Step.importing(spark, data_dir, step_number) for step_number in range(2)
    )
    silver.append(
        dimensions.enrich(on_time_calls), initial_step, dimensions.keeps_order
    )
    gold.replace(
        hourly_gold(silver.read()).withColumn("refresh_action", F.lit("kept")),
        step=initial_step,
    )
    refresh_gold(silver, gold, late_calls, dimensions, refresh_step)
    return gold.read()
