"""Anomaly detection on daily subscriber activity, using a per-subscriber baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.functions.calls import has_start, has_subscriber
from ringlake.functions.measures import coalesce_to_zero, total_amount
from ringlake.functions.times import day_of
from ringlake.models.segments import NIGHT_ENDS_AT_HOUR
from ringlake.operators.dimensions import join_dimension
from ringlake.operators.versions import current_bills, current_subscribers
from ringlake.schemas import MISSING_ID, MISSING_TEXT
from ringlake.sources.datasets import read_tables
from ringlake.workspace import materialize

# Minimum log-scale standard deviation per signal, so that a low-variance subscriber is not flagged for a small
# change such as one night session. From a zero baseline, it takes eight night calls to reach the review threshold.
SIGNALS = {
    "calls": 0.35,
    "total_duration": 0.5,
    "distinct_towers": 0.35,
    "night_calls": 0.6,
    "billed_amount": 0.2,
}
REVIEW_THRESHOLD = 3.5

# Weight, in days, of the same-plan peer average in each subscriber's baseline.
_PEER_PRIOR_DAYS = 2


def daily_subscriber_signals(
    calls: DataFrame, billing_log: DataFrame, subscriber_log: DataFrame
) -> DataFrame:
    """Aggregate `SIGNALS` for each subscriber-day with a call or bill.

    Usage signals are null on days without calls, and `billed_amount` is null on days without bills.
    """
    daily_usage = (
        calls.filter(has_start() & has_subscriber())
        .select(
            "msg_offset", "subscribers_id", "call_start", "duration_sec", "tower_id"
        )
        .distinct()
        .groupBy(
            F.col("subscribers_id").alias("subscriber_id"),
            day_of("call_start").alias("activity_date"),
        )
        .agg(
            F.count("*").alias("calls"),
            F.expr("sum(greatest(duration_sec, 0)) AS total_duration"),
            F.count_distinct("tower_id").alias("distinct_towers"),
            F.expr(f"count_if(hour(call_start) < {NIGHT_ENDS_AT_HOUR}) AS night_calls"),
        )
    )
    daily_billing = (
        current_bills(billing_log, "subscriber_id", "bill_date", "amount")
        .filter(F.col("subscriber_id") != MISSING_ID)
        .groupBy("subscriber_id", day_of("bill_date").alias("activity_date"))
        .agg(total_amount().alias("billed_amount"))
    )
    return (
        daily_usage.join(daily_billing, ["subscriber_id", "activity_date"], "full")
        .join(current_subscribers(subscriber_log, "plan_type"), "subscriber_id", "left")
        .fillna({"plan_type": MISSING_TEXT})
        .select("subscriber_id", "activity_date", "plan_type", *SIGNALS)
    )


def score_days(daily_signals: DataFrame) -> DataFrame:
    """Add `anomaly_score`, the `main_signal` that produced it, and a `needs_review` flag.

    The score is the largest z-score among the log-transformed signals, floored at 0. The baseline is a
    leave-one-out estimate over the subscriber's days, so an outlier cannot mask itself, and is shrunk
    towards the plan average when the history is short.
    """
    daily_signals = materialize(daily_signals)
    moments = {f"mean_{signal}": _log_signal(signal) for signal in SIGNALS}
    moments |= {
        f"square_{signal}": _log_signal(signal) * _log_signal(signal)
        for signal in SIGNALS
    }
    daily_moments = daily_signals.withColumns(moments)
    peer_means = daily_moments.groupBy("plan_type").agg(
        *(F.avg(moment).alias(f"peer_{moment}") for moment in moments)
    )
    z_scores = (
        F.struct(_z_score(signal).alias("excess"), F.lit(signal).alias("signal"))
        for signal in SIGNALS
    )
    return (
        join_dimension(daily_moments, materialize(peer_means), "plan_type")
        .withColumns({f"usual_{moment}": _baseline(moment) for moment in moments})
        .withColumn("worst", F.greatest(*z_scores))
        .withColumns(coalesce_to_zero(*SIGNALS))
        .selectExpr(
            *daily_signals.columns,
            "greatest(worst.excess, 0D) AS anomaly_score",
            "worst.signal AS main_signal",
            f"worst.excess >= {REVIEW_THRESHOLD} AS needs_review",
        )
    )


def usage_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each subscriber-day with calls or bills against that subscriber's baseline.

    A gateway's usual thousand calls score low, while fifty calls on a low-usage account score high.
    `main_signal` names the most anomalous signal.
    """
    return score_days(
        daily_subscriber_signals(
            *read_tables(spark, data_dir, "hot_calls", "billing_log", "subscriber_log")
        )
    )


def _log_signal(signal: str) -> Column:
    """Apply log1p to a signal, clipping negative values (credits) to 0 and preserving nulls."""
    return F.expr(f"log1p(double(if({signal} < 0, 0, {signal})))")


def _baseline(moment: str) -> Column:
    """Return the subscriber's leave-one-out mean of a column, smoothed with the peer prior."""
    by_subscriber = Window.partitionBy("subscriber_id")
    total = (
        F.sum(moment).over(by_subscriber)
        - F.col(moment)
        + _PEER_PRIOR_DAYS * F.col(f"peer_{moment}")
    )
    return total / (F.count(moment).over(by_subscriber) - 1 + _PEER_PRIOR_DAYS)


def _z_score(signal: str) -> Column:
    """Return the z-score of a log-transformed signal relative to its baseline."""
    mean = F.col(f"usual_mean_{signal}")
    variance = F.col(f"usual_square_{signal}") - mean * mean
    return (_log_signal(signal) - mean) / F.sqrt(
        F.greatest(variance, F.lit(SIGNALS[signal] ** 2))
    )
