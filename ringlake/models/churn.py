"""Churn model: predicts the risk that an active subscriber becomes inactive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.functions.measures import coalesce_to_zero
from ringlake.functions.times import DAY, SECOND, seconds_between, time_literal
from ringlake.models.logistic import cross_fitted_probability
from ringlake.operators.versions import current_bills, current_subscribers
from ringlake.sources.datasets import read_tables
from ringlake.workspace import materialize

# Counts are log-transformed so that a gateway with millions of calls does not distort the fit.
FEATURES = {
    "log_calls": "log1p(calls)",
    "log_calls_last_week": "log1p(calls_last_week)",
    "log_calls_last_days": "log1p(calls_last_days)",
    "log_idle_days": "log1p(least(idle_days, 30))",
    "log_unpaid_bills": "log1p(unpaid_bills)",
    "unpaid_share": "unpaid_bills / (bills + 1)",
    "is_prepaid": "double(plan_type = 'Prepaid')",
}


def churn_features(
    subscriber_log: DataFrame,
    calls: DataFrame,
    billing_log: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Compute `FEATURES` for subscribers active at `cutoff`, using only data available before it."""
    is_before_cutoff = F.col("ts_ms") < time_literal(cutoff)
    usage = (
        calls.filter(F.col("received_at") < time_literal(cutoff))
        .withColumn(
            "age",
            seconds_between("received_at", time_literal(cutoff)).cast("double")
            / (DAY // SECOND),
        )
        .groupBy(F.col("subscribers_id").alias("subscriber_id"))
        .agg(
            F.count("*").alias("calls"),
            F.expr("count_if(age <= 7) AS calls_last_week"),
            F.expr("count_if(age <= 3) AS calls_last_days"),
            F.min("age").alias("idle_days"),
        )
    )
    bill_counts = (
        current_bills(billing_log.filter(is_before_cutoff), "subscriber_id", "status")
        .groupBy("subscriber_id")
        .agg(
            F.count("*").alias("bills"),
            F.expr("count_if(status = 'unpaid') AS unpaid_bills"),
        )
    )
    return (
        current_subscribers(
            subscriber_log.filter(is_before_cutoff), "plan_type", "status"
        )
        .filter("status = 'active'")
        .join(usage, "subscriber_id", "left")
        .join(bill_counts, "subscriber_id", "left")
        .withColumns(
            coalesce_to_zero(
                "calls", "calls_last_week", "calls_last_days", "bills", "unpaid_bills"
            )
        )
        .selectExpr(
            "subscriber_id",
            *(f"{expression} AS {name}" for name, expression in FEATURES.items()),
        )
    )


def score_churn(
    subscriber_log: DataFrame,
    calls: DataFrame,
    billing_log: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Return the `churned` label and an out-of-fold `churn_score` for each subscriber active at `cutoff`."""
    statuses = current_subscribers(subscriber_log, "status")
    labels = statuses.selectExpr("subscriber_id", "status = 'inactive' AS churned")
    examples = materialize(
        churn_features(subscriber_log, calls, billing_log, cutoff).join(
            labels, "subscriber_id"
        )
    )
    score = cross_fitted_probability(
        examples, "subscriber_id", "churned", list(FEATURES)
    )
    return examples.select("subscriber_id", "churned", score.alias("churn_score"))


def churn_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 17)
) -> DataFrame:
    """Score the churn risk of active subscribers from their usage and billing history.

    Features use only data available before `cutoff`, and `churned` is the outcome observed since. Scores are
    out-of-fold predictions, so they can be evaluated against `churned` without label leakage.
    """
    return score_churn(
        *read_tables(spark, data_dir, "subscriber_log", "hot_calls", "billing_log"),
        cutoff,
    )
