"""Subscriber behaviour: usage by plan, profiles, subscriber counts, cohorts and dormancy."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.analytics.billing import summarize_bills_by_subscriber
from ringlake.analytics.network import aggregate_tower_traffic
from ringlake.changelog.history import with_previous_version
from ringlake.functions.calls import has_start, has_subscriber
from ringlake.functions.measures import coalesce_to_zero, safe_divide
from ringlake.functions.times import WEEK, day_of, month_of, time_literal, week_of
from ringlake.operators.dimensions import join_dimension, with_current_tower
from ringlake.operators.intervals import totals_before
from ringlake.operators.joins import join_lookup
from ringlake.operators.versions import current_subscribers, latest
from ringlake.sources.datasets import read_table, read_tables
from ringlake.workspace import materialize

DORMANT_AFTER = timedelta(days=14)


def compute_usage_by_plan(calls: DataFrame, subscriber_log: DataFrame) -> DataFrame:
    """Compute total and calling subscribers, call volume, duration and distinct towers per current plan."""
    current_plans = current_subscribers(subscriber_log, "plan_type")
    usage = (
        join_lookup(
            aggregate_tower_traffic(_rename_subscriber_key(calls), "subscriber_id"),
            current_plans,
            ["subscriber_id"],
        )
        .groupBy("plan_type")
        .agg(
            F.count_distinct("subscriber_id").alias("calling_subscribers"),
            F.sum("calls").alias("calls"),
            F.sum("total_duration").alias("total_duration"),
            F.count_distinct("tower_id").alias("distinct_towers"),
        )
    )
    return (
        current_plans.groupBy("plan_type")
        .agg(F.count("*").alias("subscribers"))
        .join(usage, "plan_type", "left")
        .withColumns(coalesce_to_zero(*usage.columns[1:]))
        .withColumn("calls_per_subscriber", safe_divide("calls", "subscribers"))
    )


def build_subscriber_profiles(
    subscriber_log: DataFrame, calls: DataFrame, billing_log: DataFrame
) -> DataFrame:
    """Build one row per subscriber in the change log, with plan, status, usage metrics and billing totals."""
    calls = _rename_subscriber_key(calls)
    usage = (
        aggregate_tower_traffic(calls, "subscriber_id")
        .groupBy("subscriber_id")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("total_duration").alias("total_duration"),
            F.expr("min_by(tower_id, struct(-calls, tower_id)) AS main_tower"),
        )
    )
    activity = calls.groupBy("subscriber_id").agg(
        F.count_distinct(day_of("call_start")).alias("active_days"),
        F.max("call_start").alias("last_call"),
    )
    billing_totals = summarize_bills_by_subscriber(billing_log).withColumnRenamed(
        "total_amount", "billed_amount"
    )
    return (
        current_subscribers(subscriber_log, "plan_type", "status")
        .join(usage, "subscriber_id", "left")
        .join(activity, "subscriber_id", "left")
        .join(billing_totals, "subscriber_id", "left")
        .withColumns(
            coalesce_to_zero(
                "calls",
                "total_duration",
                "active_days",
                "bills",
                "billed_amount",
                "unpaid_amount",
            )
        )
        .select(
            "subscriber_id",
            "plan_type",
            "status",
            "calls",
            "total_duration",
            "active_days",
            "last_call",
            "main_tower",
            "bills",
            "billed_amount",
            "unpaid_amount",
        )
    )


def compute_daily_subscriber_base(subscriber_log: DataFrame) -> DataFrame:
    """Count subscribers by plan and status at the end of each day covered by the change log.

    Each end-of-day state emits a delta of +1 for the subscriber's new group and -1 for the previous one. The
    running totals per group are then forward-filled, which avoids generating a row per subscriber per day.
    """
    states = subscriber_log.withColumns(
        {"day": day_of("ts_ms"), "state": F.struct("plan_type", "status")}
    )
    previous_state = F.lag("state").over(
        Window.partitionBy("subscriber_id").orderBy("day")
    )
    deltas = (
        latest(states, ["subscriber_id", "day"], ["state"])
        .withColumn("left", previous_state)
        .selectExpr("day", "stack(2, state, 1, left, -1) AS (state, change)")
        .filter("state IS NOT NULL")
        .groupBy("day", "state.plan_type", "state.status")
        .agg(F.sum("change").alias("change"))
    )
    window = Window.partitionBy("plan_type", "status").orderBy("day")
    last_day = states.agg(F.max("day")).scalar()
    return (
        deltas.withColumns(
            {
                "subscribers": F.sum("change").over(window),
                "next_change": F.lead("day").over(window),
            }
        )
        .filter("subscribers > 0")
        .withColumn("until", F.coalesce(F.date_sub("next_change", 1), last_day))
        .selectExpr(
            "explode(sequence(day, until)) AS base_date",
            "plan_type",
            "status",
            "subscribers",
        )
    )


def compute_plan_change_usage(
    subscriber_log: DataFrame, calls: DataFrame, period: timedelta = WEEK
) -> DataFrame:
    """Compute the subscriber's call count and duration in the `period` before and after each plan change."""
    plan_changes = materialize(
        with_previous_version(subscriber_log, "subscriber_id", ["plan_type"])
        .filter("new != old")
        .selectExpr(
            "subscriber_id",
            "msg_offset",
            "ts_ms AS changed_at",
            "old.plan_type AS from_plan",
            "new.plan_type AS to_plan",
        )
    )
    changed_at = F.col("changed_at")
    time_ranges = plan_changes.groupBy("subscriber_id").agg(
        F.min(changed_at - period).alias("since"),
        F.max(changed_at + period).alias("until"),
    )
    call_times = _rename_subscriber_key(calls).select(
        "subscriber_id", "call_start", "duration_sec"
    )
    usage = (
        join_dimension(call_times, time_ranges, "subscriber_id")
        .filter("call_start >= since AND call_start < until")
        .selectExpr(
            "subscriber_id",
            "call_start AS at",
            "1 AS calls",
            "duration_sec AS duration",
        )
    )
    boundary_times = F.array(changed_at - period, changed_at, changed_at + period)
    boundaries = plan_changes.select(
        "*", F.posexplode(boundary_times).alias("edge", "at")
    )
    running_totals = totals_before(
        boundaries, usage, "subscriber_id", ["msg_offset"], ["calls", "duration"]
    )
    return running_totals.groupBy(*plan_changes.columns).agg(
        *(
            F.expr(
                f"sum(CASE edge WHEN {i + 1} THEN {measure} WHEN {i} THEN -{measure} END) AS {measure}_{suffix}"
            )
            for measure in ("calls", "duration")
            for i, suffix in enumerate(("before", "after"))
        )
    )


def compute_cohort_activity(subscriber_log: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute the share of each monthly signup cohort that made a call in each week."""
    cohorts = current_subscribers(subscriber_log, "join_date").select(
        "subscriber_id", month_of("join_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_weeks = (
        _rename_subscriber_key(calls)
        .filter(has_start())
        .select("subscriber_id", week_of("call_start").alias("week_start"))
    )
    return (
        active_weeks.distinct()
        .join(cohorts, "subscriber_id")
        .groupBy("cohort_month", "week_start")
        .agg(F.count("*").alias("active_subscribers"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "week_start", "cohort_size", "active_subscribers")
        .withColumn("active_share", safe_divide("active_subscribers", "cohort_size"))
    )


def active_subscribers(calls: DataFrame, tower_log: DataFrame) -> DataFrame:
    """Compute exact daily, rolling seven-day and first-time subscriber counts for each region and day with calls.

    Each active day starts an interval that ends after seven days or at the subscriber's next active day in the region,
    whichever comes first. These intervals never overlap, so they can be summed without another distinct count.
    """
    activity = with_current_tower(
        calls.filter(has_start() & has_subscriber()), tower_log
    ).select("tower_region", "subscribers_id", day_of("call_start").alias("day"))
    window = Window.partitionBy("tower_region", "subscribers_id").orderBy("day")
    active_intervals = (
        activity.distinct()
        .withColumns(
            {
                "days": F.least(
                    F.datediff(F.lead("day").over(window), "day"), F.lit(WEEK.days)
                ),
                "is_first": F.lag("day").over(window).isNull(),
            }
        )
        .groupBy("tower_region", "day", "days")
        .agg(
            F.count("*").alias("subscribers"), F.count_if("is_first").alias("newcomers")
        )
    )
    return (
        active_intervals.selectExpr(
            "*", "explode(sequence(day, day + days - 1)) AS call_date"
        )
        .groupBy("tower_region", "call_date")
        .agg(
            F.expr("sum(subscribers) FILTER (WHERE day = call_date) AS active_1d"),
            F.sum("subscribers").alias("active_7d"),
            F.expr("sum(newcomers) FILTER (WHERE day = call_date) AS first_seen"),
        )
        .filter("active_1d IS NOT NULL")
    )


def find_dormant_accounts(
    subscriber_log: DataFrame, calls: DataFrame, as_of: datetime
) -> DataFrame:
    """Find accounts that had active status just before `as_of` but no calls in the preceding two weeks."""
    cutoff = time_literal(as_of)
    accounts = current_subscribers(
        subscriber_log.filter(F.col("ts_ms") < cutoff),
        "plan_type",
        "region",
        "join_date",
        "status",
    )
    last_calls = (
        _rename_subscriber_key(calls)
        .filter(F.col("call_start") < cutoff)
        .groupBy("subscriber_id")
        .agg(F.max("call_start").alias("last_call"))
    )
    return (
        accounts.filter("status = 'active'")
        .drop("status")
        .join(last_calls, "subscriber_id", "left")
        .filter(
            F.isnull("last_call")
            | (F.col("last_call") < time_literal(as_of - DORMANT_AFTER))
        )
        .withColumn("idle_days", F.datediff(day_of(cutoff), day_of("last_call")))
    )


def plan_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report network usage by plan type.

    All calls are attributed to the subscriber's current plan. `calls_per_subscriber` includes subscribers with
    no calls.
    """
    return compute_usage_by_plan(
        *read_tables(spark, data_dir, "hot_calls", "subscriber_log")
    )


def subscriber_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per subscriber with account state, usage metrics and billing totals.

    Counts and totals default to zero for subscribers without calls or bills. `main_tower` is the tower with the
    most calls, with ties broken by lowest ID.
    """
    return build_subscriber_profiles(
        *read_tables(spark, data_dir, "subscriber_log", "hot_calls", "billing_log")
    )


def subscriber_base_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-day subscriber counts by plan and status.

    Subscribers are counted from the date of their first version. Days without changes are forward-filled.
    """
    return compute_daily_subscriber_base(read_table(spark, data_dir, "subscriber_log"))


def plan_change_usage_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare usage in the week before and the week after each plan change.

    This shows whether a new plan changes behaviour. If the periods around several changes overlap, a call in the
    overlap is counted for each change.
    """
    return compute_plan_change_usage(
        *read_tables(spark, data_dir, "subscriber_log", "hot_calls")
    )


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly share of subscribers who made a call, by monthly signup cohort.

    Cohorts include all subscribers regardless of status. Subscribers with an unknown `join_date` fall into the
    January 1970 cohort.
    """
    return compute_cohort_activity(
        *read_tables(spark, data_dir, "subscriber_log", "hot_calls")
    )


def rolling_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily and rolling seven-day active subscriber counts per region.

    `first_seen` counts subscribers making their first call in the region. A subscriber who calls from multiple
    regions is counted in each.
    """
    return active_subscribers(*read_tables(spark, data_dir, "hot_calls", "tower_log"))


def dormant_subscribers(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 3, 31)
) -> DataFrame:
    """Find accounts that are marked active but have made no calls for two weeks.

    These are candidates for a win-back offer. Only records before `as_of` are considered, and `last_call` is null
    for accounts with no calls.
    """
    return find_dormant_accounts(
        *read_tables(spark, data_dir, "subscriber_log", "hot_calls"), as_of
    )


def _rename_subscriber_key(calls: DataFrame) -> DataFrame:
    """Rename `subscribers_id` to `subscriber_id` to match the join key in the change logs."""
    return calls.withColumnRenamed("subscribers_id", "subscriber_id")
