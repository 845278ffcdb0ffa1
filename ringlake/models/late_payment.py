"""Late payment model: predicts, at issue time, the risk that a bill is still unpaid after thirty days."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.functions.times import time_literal
from ringlake.models.logistic import fit_probability
from ringlake.operators.intervals import totals_before
from ringlake.operators.versions import earliest
from ringlake.sources.datasets import read_table
from ringlake.workspace import materialize

PAYMENT_TERM = timedelta(days=30)

# `raised`, `paid`, `punctual` and `missed` are running counts of the subscriber's bills when the new one is issued.
FEATURES = {
    "log_amount": "log1p(greatest(double(amount), 0))",
    "log_open_bills": "log1p(raised - paid)",
    "open_share": "(raised - paid + 0.5D) / (raised + 2)",
    "missed_share": "(missed + 0.5D) / (missed + punctual + 2)",
}


def bill_features(billing_log: DataFrame) -> DataFrame:
    """Compute `raised_at`, `deadline`, the `is_late` label and `FEATURES` for each bill issued as unpaid.

    Payment history is built from three event types, each timestamped when it became known: bill issued,
    bill paid and deadline missed. Features are point-in-time, summing only events before `raised_at`.
    """
    first_paid_at = F.expr("min(ts_ms) FILTER (WHERE status = 'paid') AS paid_at")
    bills = materialize(
        earliest(
            billing_log,
            ["bill_id"],
            ["subscriber_id", "amount", "status", "ts_ms"],
            first_paid_at,
        )
        .withColumnRenamed("ts_ms", "raised_at")
        .withColumn("deadline", F.col("raised_at") + PAYMENT_TERM)
        .withColumn("is_late", F.expr("paid_at IS NULL OR paid_at > deadline"))
    )
    events = bills.selectExpr(
        "subscriber_id",
        """stack(3,
                 raised_at, 1, 0, 0, 0,
                 paid_at, 0, 1, int(NOT is_late), 0,
                 if(is_late, deadline, NULL), 0, 0, 0, 1) AS (at, raised, paid, punctual, missed)""",
    )
    unpaid = bills.filter("status = 'unpaid'").withColumn("at", F.col("raised_at"))
    history = totals_before(
        unpaid,
        events.filter("at IS NOT NULL"),
        "subscriber_id",
        ["bill_id"],
        events.columns[2:],
    )
    features = (f"{expression} AS {name}" for name, expression in FEATURES.items())
    return history.selectExpr(
        "bill_id", "subscriber_id", "raised_at", "deadline", "is_late", *features
    )


def score_late_payment(billing_log: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on bills due before `cutoff` and score bills issued at or after it.

    `overdue` is the actual outcome, or null if the deadline is after the latest timestamp in the log.
    """
    bills = materialize(bill_features(billing_log))
    score = fit_probability(
        bills.filter(F.col("deadline") < time_literal(cutoff)),
        "is_late",
        list(FEATURES),
    )
    is_outcome_known = F.col("deadline") <= billing_log.agg(F.max("ts_ms")).scalar()
    return bills.filter(F.col("raised_at") >= time_literal(cutoff)).select(
        "bill_id",
        "subscriber_id",
        "raised_at",
        F.when(is_outcome_known, F.col("is_late")).alias("overdue"),
        score.alias("risk_score"),
    )


def unpaid_bill_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 2, 1)
) -> DataFrame:
    """Score new bills by their risk of remaining unpaid for thirty days.

    The model is trained on bills due before `cutoff` and scores those issued since, using the
    subscriber's payment history as of the issue time.
    """
    return score_late_payment(read_table(spark, data_dir, "billing_log"), cutoff)
