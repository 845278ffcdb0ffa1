"""Revenue, receivables and payment reports. Bills are deduplicated, and amounts are summed with exact arithmetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.functions.calls import has_start
from ringlake.functions.measures import coalesce_to_zero, safe_divide, total_amount
from ringlake.functions.times import TICK, day_of, month_of
from ringlake.operators.ordered import count_before, with_window_measures, lag
from ringlake.operators.periods import as_of_join, max_rows_per_key, period_join
from ringlake.operators.versions import current_bills, latest
from ringlake.sources.datasets import read_table, read_tables
from ringlake.workspace import materialize

_AGE_BAND = "CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '91+' END"


def summarize_bills_by_subscriber(billing_log: DataFrame) -> DataFrame:
    """Aggregate total and unpaid bill counts and amounts per subscriber."""
    return (
        current_bills(billing_log, "subscriber_id", "amount", "bill_date", "status")
        .groupBy("subscriber_id")
        .agg(
            F.count("*").alias("bills"),
            total_amount().alias("total_amount"),
            F.expr("count_if(status = 'unpaid') AS unpaid_bills"),
            total_amount("unpaid").alias("unpaid_amount"),
            F.max("bill_date").alias("last_bill_date"),
        )
        .select(
            "subscriber_id",
            "bills",
            "total_amount",
            "unpaid_bills",
            "unpaid_amount",
            safe_divide("unpaid_amount", "total_amount").alias("unpaid_share"),
            "last_bill_date",
        )
    )


def compute_monthly_revenue(
    billing_log: DataFrame, subscriber_log: DataFrame
) -> DataFrame:
    """Aggregate billed and paid amounts by month and by the region and plan, if any, as of the bill date."""
    bills = current_bills(billing_log, "subscriber_id", "amount", "bill_date", "status")
    return (
        as_of_join(
            bills,
            subscriber_log,
            "subscriber_id",
            "bill_date",
            ["region", "plan_type"],
            "left",
        )
        .groupBy(month_of("bill_date").alias("bill_month"), "region", "plan_type")
        .agg(
            F.count("*").alias("bills"),
            F.count_distinct("subscriber_id").alias("billed_subscribers"),
            total_amount().alias("billed_amount"),
            total_amount("paid").alias("paid_amount"),
        )
        .withColumn(
            "revenue_per_subscriber", safe_divide("billed_amount", "billed_subscribers")
        )
    )


def compute_receivables_aging(billing_log: DataFrame) -> DataFrame:
    """Aggregate unpaid bills by age band as of the end of each month covered by the log."""
    log_with_month = billing_log.withColumn("month", month_of("ts_ms"))
    next_change = F.lead("month").over(Window.partitionBy("bill_id").orderBy("month"))
    last_month = log_with_month.agg(F.max("month")).scalar()
    return (
        latest(
            log_with_month,
            ["bill_id", "month"],
            ["subscriber_id", "amount", "bill_date", "status"],
        )
        .withColumn("next_change", next_change)
        .filter("status = 'unpaid'")
        .withColumn("until", F.coalesce(F.add_months("next_change", -1), last_month))
        .selectExpr(
            "*", "explode(sequence(month, until, INTERVAL 1 MONTH)) AS open_month"
        )
        .withColumn("month_end", F.last_day("open_month"))
        .withColumn("age", F.datediff("month_end", day_of("bill_date")))
        .groupBy("month_end", F.expr(_AGE_BAND).alias("age_band"))
        .agg(
            F.count("*").alias("open_bills"),
            F.count_distinct("subscriber_id").alias("subscribers"),
            total_amount().alias("open_amount"),
        )
    )


def compute_payment_delays(billing_log: DataFrame) -> DataFrame:
    """Compute bill, first-payment and reversal counts, and days to first payment, per billing month.

    The exact median is derived from a histogram of delays in days, which avoids sorting each month's bills.
    """
    first_paid_at = F.expr("min(ts_ms) FILTER (WHERE status = 'paid') AS paid_at")
    delay = F.datediff(day_of("paid_at"), day_of("bill_date")).alias("delay")
    histogram = (
        latest(billing_log, ["bill_id"], ["bill_date", "status"], first_paid_at)
        .groupBy(month_of("bill_date").alias("bill_month"), delay)
        .agg(
            F.count("*").alias("bills"),
            F.count("paid_at").alias("paid"),
            F.expr("count(paid_at) FILTER (WHERE status != 'paid') AS reversed"),
        )
    )
    month_window = Window.partitionBy("bill_month")
    is_median_bucket = (
        "paid > 0 AND 2 * through >= total AND 2 * (through - paid) <= total"
    )
    return (
        histogram.withColumn(
            "through", F.sum("paid").over(month_window.orderBy("delay"))
        )
        .withColumn("total", F.sum("paid").over(month_window))
        .groupBy("bill_month")
        .agg(
            F.sum("bills").alias("bills"),
            F.sum("paid").alias("ever_paid"),
            F.sum("reversed").alias("reversed_bills"),
            F.expr("try_divide(sum(delay * paid), sum(paid)) AS avg_delay_days"),
            F.expr(
                f"avg(delay) FILTER (WHERE {is_median_bucket}) AS median_delay_days"
            ),
            F.max("delay").alias("max_delay_days"),
        )
    )


def compute_usage_per_bill(billing_log: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each bill with the call count and duration between the subscriber's previous bill and its own date."""
    bills = materialize(
        with_window_measures(
            current_bills(billing_log, "subscriber_id", "bill_date", "amount"),
            ["subscriber_id"],
            ["bill_date", "bill_id"],
            like=billing_log,
            position=count_before(),
            period_start=lag("bill_date"),
        )
    )
    # A billing period excludes its start and includes its end, so shift both bounds forward by one tick.
    periods = bills.select(
        "subscriber_id",
        "position",
        (F.col("period_start") + TICK).alias("valid_from"),
        (F.col("bill_date") + TICK).alias("valid_to"),
        "bill_id",
    )
    dated_calls = calls.filter(has_start()).selectExpr(
        "subscribers_id AS subscriber_id", "call_start", "duration_sec"
    )
    usage = (
        period_join(
            dated_calls,
            periods,
            "subscriber_id",
            "call_start",
            max_rows_per_key(bills, "subscriber_id"),
        )
        .groupBy("bill_id")
        .agg(F.count("*").alias("calls"), F.sum("duration_sec").alias("total_duration"))
    )
    return (
        bills.select("bill_id", "subscriber_id", "period_start", "bill_date", "amount")
        .join(usage, "bill_id", "left")
        .withColumns(coalesce_to_zero("calls", "total_duration"))
    )


def billing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bill count, total billed and unpaid amount per subscriber.

    Uses the latest version of each bill, including credits. `unpaid_share` is null when the total is zero.
    """
    return summarize_bills_by_subscriber(read_table(spark, data_dir, "billing_log"))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue and revenue per subscriber by region and plan as of the bill date.

    Later region or plan changes do not restate past revenue. Bills that predate the subscriber's first record
    are kept with a null region and plan, so the totals stay complete.
    """
    return compute_monthly_revenue(
        *read_tables(spark, data_dir, "billing_log", "subscriber_log")
    )


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unpaid bills by age at each month end.

    Each month is a point-in-time snapshot, so later payments do not change it. The age bands are 0-30, 31-60,
    61-90 and 91+ days.
    """
    return compute_receivables_aging(read_table(spark, data_dir, "billing_log"))


def bill_payment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long bills take to be paid and how often payments are reversed.

    Returns one row per billing month. The delay is measured in calendar days to the first payment. A bill counts
    as reversed if it was once paid but its latest status is not paid.
    """
    return compute_payment_delays(read_table(spark, data_dir, "billing_log"))


def bill_period_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bill with its billing period's usage, to reconcile charges with traffic.

    A bill covers calls that start after the subscriber's previous bill and up to and including its own date, so
    no call is double-counted.
    """
    return compute_usage_per_bill(
        *read_tables(spark, data_dir, "billing_log", "hot_calls")
    )
