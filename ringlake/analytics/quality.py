"""Data quality metrics for stored calls: missing values, late arrivals and join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.functions.calls import (
    CALL_TYPES,
    has_start,
    has_subscriber,
    has_tower,
    has_uuid,
)
from ringlake.functions.measures import coalesce_to_zero, safe_divide
from ringlake.functions.times import MILLISECOND, day_of, units_between
from ringlake.operators.dimensions import join_dimension
from ringlake.operators.quantiles import exact_percentile
from ringlake.schemas import MISSING_TEXT
from ringlake.sources.datasets import read_table, read_tables


def compute_daily_quality(calls: DataFrame) -> DataFrame:
    """Count total rows, replayed rows and failures of each check by arrival date. A row can fail multiple checks."""
    failure_conditions = {
        "missing_call_id": F.col("call_id") == MISSING_TEXT,
        "missing_subscriber": ~has_subscriber(),
        "missing_tower": ~has_tower(),
        "missing_time": F.expr("call_start IS NULL OR call_end IS NULL"),
        "bad_duration": F.expr("duration_sec <= 0"),
        "duration_mismatch": F.expr(
            "call_end - call_start != cast(duration_sec AS interval second)"
        ),
        "unknown_type": F.isnull("call_type") | ~F.col("call_type").isin(*CALL_TYPES),
    }
    return calls.groupBy(day_of("received_at").alias("received_date")).agg(
        F.count("*").alias("total_rows"),
        F.expr("count(*) - count(DISTINCT msg_offset) AS replayed_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )


def compute_arrival_lag(calls: DataFrame) -> DataFrame:
    """Compute arrival lag metrics by call start date, including the number of records received on a later date."""
    arrival_lags = calls.filter(has_start()).select(
        day_of("call_start").alias("call_date"),
        day_of("received_at").alias("received_date"),
        units_between("call_start", "received_at", MILLISECOND).alias("lag_ms"),
    )
    daily_stats = arrival_lags.groupBy("call_date").agg(
        F.count("*").alias("calls"),
        F.expr("count_if(lag_ms < 0) AS early_calls"),
        F.expr("count_if(lag_ms > 60000) AS late_minute"),
        F.expr("count_if(lag_ms > 3600000) AS late_hour"),
        F.expr("count_if(received_date > call_date) AS missed_midnight"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    p99_lag = exact_percentile(arrival_lags, ["call_date"], "lag_ms", 99, "p99_lag_ms")
    return daily_stats.join(p99_lag, "call_date").select(
        *daily_stats.columns[:-1], "p99_lag_ms", "max_lag_ms"
    )


def compute_join_fanout(
    calls: DataFrame, subscriber_log: DataFrame, tower_log: DataFrame
) -> DataFrame:
    """Count the rows per day and tower that joining both raw change logs would produce, without running that join."""
    subscriber_version_counts = subscriber_log.groupBy(
        F.col("subscriber_id").alias("subscribers_id")
    ).agg(F.count("*").alias("subscriber_rows"))
    tower_version_counts = tower_log.groupBy("tower_id").agg(
        F.count("*").alias("tower_rows")
    )
    dated_calls = calls.filter(has_start()).select(
        day_of("call_start").alias("call_date"),
        "tower_id",
        "subscribers_id",
        has_uuid().alias("has_uuid"),
    )
    daily_tower_counts = (
        join_dimension(dated_calls, subscriber_version_counts, "subscribers_id", "left")
        .groupBy("call_date", "tower_id")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.expr("count(subscriber_rows) FILTER (WHERE has_uuid) AS with_subscriber"),
            F.expr("sum(subscriber_rows) FILTER (WHERE has_uuid) AS subscriber_pairs"),
        )
    )
    return (
        join_dimension(daily_tower_counts, tower_version_counts, "tower_id", "left")
        .selectExpr(
            "call_date",
            "tower_id",
            "bronze_rows",
            "if(tower_rows IS NULL, 0, with_subscriber) AS matched_rows",
            "subscriber_pairs * tower_rows AS joined_rows",
        )
        .withColumns(coalesce_to_zero("joined_rows"))
        .withColumn("inflation", safe_divide("joined_rows", "matched_rows"))
    )


def call_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of replayed rows, defaulted fields, missing timestamps and inconsistent durations.

    Rows are grouped by arrival date because their event timestamps may be missing or invalid.
    """
    return compute_daily_quality(read_table(spark, data_dir, "hot_calls"))


def call_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of call records and how many a midnight run would miss.

    Returns one row per call start date. The exact 99th percentile indicates how long a load should wait for
    late-arriving data before finalising a day.
    """
    return compute_arrival_lag(read_table(spark, data_dir, "hot_calls"))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out caused by joining calls to the raw change logs.

    `inflation` is the average number of silver rows a matched call would produce, per day and tower. It
    explains the row count difference between loads that join all versions and loads that join only the latest.
    """
    return compute_join_fanout(
        *read_tables(spark, data_dir, "hot_calls", "subscriber_log", "tower_log")
    )
