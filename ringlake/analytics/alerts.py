"""Alert rules for traffic spikes, outlier bills, double charges and cloned lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.analytics.network import count_hourly_calls
from ringlake.functions.calls import has_subscriber
from ringlake.functions.measures import safe_divide
from ringlake.functions.times import DAY
from ringlake.operators.dimensions import with_current_tower
from ringlake.operators.intervals import find_overlapping_pairs
from ringlake.operators.ordered import (
    count_before,
    with_window_measures,
    lag,
    sum_before,
)
from ringlake.operators.versions import current_bills
from ringlake.schemas import MISSING_ID
from ringlake.sources.datasets import read_table, read_tables

BASELINE_HOURS = 24
MIN_BASELINE_HOURS = 6
SPIKE_DEVIATIONS = 3
OUTLIER_BILL_FACTOR = 3
DOUBLE_CHARGE_WINDOW = DAY

_BILL_ORDER = ("bill_date", "bill_id")


def detect_traffic_spikes(hourly_calls: DataFrame) -> DataFrame:
    """Return tower hours with `calls` over three standard deviations above the mean of the previous 24 observed hours.

    The comparison uses integer arithmetic, so an hour exactly at the threshold never raises an alert.
    """
    window = (
        Window.partitionBy("tower_id")
        .orderBy("call_hour")
        .rowsBetween(-BASELINE_HOURS, -1)
    )
    baselines = hourly_calls.withColumn(
        "square", F.expr("cast(calls AS decimal(14,0)) * calls")
    ).withColumns(
        {
            "n": F.count("*").over(window),
            "total": F.sum("calls").over(window),
            "squares": F.sum("square").over(window),
        }
    )
    return (
        baselines.filter(f"n >= {MIN_BASELINE_HOURS} AND n * calls > total")
        .selectExpr(
            "*",
            "cast(n * calls - total AS decimal(16,0)) AS excess",
            "n * squares - cast(total AS decimal(16,0)) * total AS spread",
        )
        .filter(f"excess * excess * (n - 1) > {SPIKE_DEVIATIONS**2} * n * spread")
        .selectExpr(
            "tower_id",
            "call_hour",
            "calls",
            "cast(n AS int) AS baseline_hours",
            "total / n AS baseline_mean",
            "sqrt(double(spread) / (n * (n - 1))) AS baseline_stddev",
        )
    )


def filter_outlier_bills(bills: DataFrame) -> DataFrame:
    """Return bills whose `amount` exceeds three times the prior mean, `earlier_amount / earlier_bills`."""
    is_outlier = f"earlier_bills > 0 AND amount * earlier_bills > {OUTLIER_BILL_FACTOR} * earlier_amount"
    earlier_mean = safe_divide("earlier_amount", "earlier_bills")
    return (
        bills.filter(is_outlier)
        .withColumn("earlier_mean", earlier_mean)
        .drop("earlier_amount")
    )


def detect_billing_spikes(billing_log: DataFrame) -> DataFrame:
    """Return bills that are outliers against all of the subscriber's earlier bills, using their latest versions."""
    bills = with_window_measures(
        current_bills(billing_log, "subscriber_id", "bill_date", "amount"),
        ["subscriber_id"],
        _BILL_ORDER,
        like=billing_log,
        earlier_bills=count_before(),
        earlier_amount=sum_before("amount"),
    )
    return filter_outlier_bills(bills)


def detect_double_charges(billing_log: DataFrame) -> DataFrame:
    """Return bills dated within 24 hours of a previous bill with the same subscriber and positive amount."""
    charges = current_bills(billing_log, "subscriber_id", "amount", "bill_date").filter(
        f"amount > 0 AND subscriber_id != {MISSING_ID}"
    )
    charges_with_previous = with_window_measures(
        charges,
        ["subscriber_id", "amount"],
        _BILL_ORDER,
        like=billing_log,
        previous_bill_id=lag("bill_id"),
        previous_bill_date=lag("bill_date"),
    )
    return charges_with_previous.filter(
        F.col("bill_date") <= F.col("previous_bill_date") + DOUBLE_CHARGE_WINDOW
    )


def detect_cloned_lines(calls: DataFrame, tower_log: DataFrame) -> DataFrame:
    """Return all pairs of overlapping voice calls by the same subscriber at towers in different regions."""
    voice_calls = calls.filter(has_subscriber()).filter(
        "call_type = 'voice' AND call_end > call_start"
    )
    enriched = with_current_tower(voice_calls, tower_log).select(
        "subscribers_id", "tower_region", "call_start", "call_end", "msg_offset"
    )
    pairs = find_overlapping_pairs(
        enriched.distinct(),
        "subscribers_id",
        "tower_region",
        "call_start",
        "call_end",
        "msg_offset",
    )
    return pairs.selectExpr(
        "subscribers_id",
        "first.msg_offset AS first_offset",
        "second.msg_offset AS second_offset",
        "first.tower_region AS first_region",
        "second.tower_region AS second_region",
        "second.call_start AS overlap_start",
        "least(first.call_end, second.call_end) AS overlap_end",
    )


def alert_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tower hours whose call volume is far above the tower's rolling baseline.

    The baseline covers the tower's previous 24 hours with calls and requires at least six. An alert fires when
    volume is more than three standard deviations above the baseline mean.
    """
    return detect_traffic_spikes(
        count_hourly_calls(read_table(spark, data_dir, "hot_calls"))
    )


def alert_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bills that exceed three times the average of the subscriber's earlier bills.

    Uses the latest version of each bill, ordered by bill date. A subscriber's first bill has no prior average
    and is never flagged.
    """
    return detect_billing_spikes(read_table(spark, data_dir, "billing_log"))


def alert_double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate charges to the same subscriber within 24 hours.

    Each alert references the bill it duplicates. Credits, zero amounts and bills without a subscriber are
    excluded.
    """
    return detect_double_charges(read_table(spark, data_dir, "billing_log"))


def alert_cloned_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag subscribers with concurrent voice calls in different regions.

    A single handset cannot make such calls, so the line has probably been cloned. Returns one row per pair of
    overlapping calls; a call that starts exactly when another ends does not overlap it.
    """
    return detect_cloned_lines(*read_tables(spark, data_dir, "hot_calls", "tower_log"))
