"""Streaming billing tables. Each micro-batch looks up the affected bills and subscribers and appends their new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.analytics.alerts import filter_outlier_bills
from ringlake.changelog.history import with_previous_version
from ringlake.changelog.mirror import Mirror
from ringlake.concurrency import run_concurrently
from ringlake.functions.measures import coalesce_to_zero, total_amount
from ringlake.messages.changes import BILLS, SourceTable
from ringlake.operators.joins import join_lookup
from ringlake.operators.ordered import (
    count_before,
    lead,
    with_window_measures,
    sum_before,
)
from ringlake.operators.versions import VERSION_ORDER, current_bills, earliest
from ringlake.schemas import (
    BIGINT,
    BILL,
    DOUBLE,
    INT,
    MESSAGE,
    MONEY,
    MONEY_TOTAL,
    STRING,
    TIME,
    schema,
)
from ringlake.sources.layouts import Layout
from ringlake.sources.tables import Step
from ringlake.streaming.jobs import (
    AVAILABLE_NOW,
    StreamingJob,
    OrderedStreamingJob,
    Pace,
)
from ringlake.workspace import cached


class StreamingMirror(StreamingJob):
    """Keeps a `Mirror` of a source table up to date from its CDC topic."""

    def __init__(
        self, spark: SparkSession, source: SourceTable, folder: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.inputs = (source.topic,)
        self.mirror = Mirror(spark, self.folder, source)
        self.output = self.mirror.state
        self.states += [self.mirror.state, self.mirror.quarantine]

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select(*MESSAGE.names)

    def apply(self, batch: DataFrame, step: Step) -> None:
        self.mirror.merge(batch, step)

    def result(self) -> DataFrame:
        return self.mirror.read()


class Balances(StreamingJob):
    """Maintains each subscriber's unpaid bill count and balance from the latest version of every bill.

    Each micro-batch recomputes the subscribers it contains and the previous owners of any reassigned bills.
    Applying deltas is not enough, because paying the oldest bill requires finding the next oldest, so open bills
    are also stored by subscriber.
    """

    inputs = ("billing_log",)
    _VERSION = schema(BILL, ts_ms=TIME, msg_offset=BIGINT)
    _BALANCE = schema(
        subscriber_id=BIGINT,
        unpaid_bills=BIGINT,
        balance=MONEY_TOTAL,
        oldest_unpaid=TIME,
    )

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.bills = self.state("bills", self._VERSION, ["bill_id"])
        self.open_bills = self.state(
            "open_bills", BILL, ["subscriber_id", "bill_id"], exists="status = 'unpaid'"
        )
        self.output = self.state("balances", self._BALANCE, ["subscriber_id"])

    def prepare(self, billing_log: DataFrame) -> DataFrame:
        return billing_log.select(*self._VERSION.names)

    def apply(self, batch: DataFrame, step: Step) -> None:
        with cached(self.bills.lookup(batch, step)) as stored_bills:
            versions = batch.unionByName(stored_bills)
            updated_bills = self.bills.update(
                current_bills(versions, *self._VERSION.names[1:]), step
            )
            unpaid = updated_bills.filter("status = 'unpaid'")
            closed = stored_bills.filter("status = 'unpaid'").join(
                unpaid, ["subscriber_id", "bill_id"], "left_anti"
            )
            subscribers = versions.select("subscriber_id")
            unchanged_unpaid = self.open_bills.lookup(subscribers, step).join(
                updated_bills, "bill_id", "left_anti"
            )
            balances = (
                unpaid.unionByName(unchanged_unpaid, allowMissingColumns=True)
                .unionByName(subscribers, allowMissingColumns=True)
                .groupBy("subscriber_id")
                .agg(
                    F.count("bill_id").alias("unpaid_bills"),
                    total_amount("unpaid").alias("balance"),
                    F.min("bill_date").alias("oldest_unpaid"),
                )
            )
            run_concurrently(
                lambda: self.output.update(balances, step),
                lambda: self.open_bills.update(
                    unpaid.unionByName(closed.withColumn("status", F.lit("closed"))),
                    step,
                ),
            )


def status_periods(billing_log: DataFrame) -> DataFrame:
    """Collapse each bill's consecutive versions with the same status into periods, numbered from 1."""
    versions = with_previous_version(billing_log, "bill_id", ["status"])
    transitions = versions.filter("NOT new <=> old").select(
        "bill_id", "new.status", *VERSION_ORDER
    )
    periods = with_window_measures(
        transitions,
        ["bill_id"],
        VERSION_ORDER,
        like=billing_log,
        earlier=count_before(),
        valid_to=lead("ts_ms"),
    )
    return periods.selectExpr(
        "bill_id",
        "cast(earlier + 1 AS int) AS period_no",
        "status",
        "ts_ms AS valid_from",
        "valid_to",
    )


class StatusHistory(StreamingJob):
    """Maintains each bill's status history as SCD Type 2 periods.

    A late-arriving version can split a stored period, so all versions are retained, and each micro-batch
    rebuilds the periods of only the bills it contains.
    """

    inputs = ("billing_log",)
    _VERSION = schema(bill_id=BIGINT, status=STRING, ts_ms=TIME, msg_offset=BIGINT)
    _PERIOD = schema(
        bill_id=BIGINT, period_no=INT, status=STRING, valid_from=TIME, valid_to=TIME
    )

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.versions = self.state("versions", self._VERSION, ["bill_id", "msg_offset"])
        self.output = self.state("periods", self._PERIOD, ["bill_id", "period_no"])

    def prepare(self, billing_log: DataFrame) -> DataFrame:
        return billing_log.select(*self._VERSION.names)

    def apply(self, batch: DataFrame, step: Step) -> None:
        with cached(batch.unionByName(self.versions.lookup(batch, step))) as versions:
            self.output.update(status_periods(versions), step)
        self.versions.update(batch, step)


class NewBillAlerts(OrderedStreamingJob):
    """Flags outliers by comparing each bill once, on first arrival, with its subscriber's previous bills.

    An out-of-order bill is compared with all those that arrived before it.
    """

    inputs = ("billing_log",)
    order = "msg_offset"
    _ALERT = schema(
        bill_id=BIGINT,
        subscriber_id=BIGINT,
        amount=MONEY,
        ts_ms=TIME,
        earlier_bills=BIGINT,
        earlier_mean=DOUBLE,
    )
    _FIRST = schema(
        bill_id=BIGINT,
        subscriber_id=BIGINT,
        amount=MONEY,
        ts_ms=TIME,
        msg_offset=BIGINT,
    )
    _TOTALS = schema(subscriber_id=BIGINT, known_bills=BIGINT, known_amount=MONEY_TOTAL)

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.judged = self.state("judged_bills", self._FIRST, ["bill_id"])
        self.totals = self.state("totals", self._TOTALS, ["subscriber_id"])
        self.output = self.log("alerts", Layout(self._ALERT))

    def prepare(self, billing_log: DataFrame) -> DataFrame:
        return billing_log.select(*self._FIRST.names)

    def apply(self, batch: DataFrame, step: Step) -> None:
        first_seen = earliest(
            batch, ["bill_id"], batch.columns[1:], order=["msg_offset"]
        )
        new_bills = self.judged.update(
            first_seen.join(self.judged.lookup(batch, step), "bill_id", "left_anti"),
            step,
        )
        with cached(self.totals.lookup(new_bills, step)) as stored_totals:
            self.output.append(self._judge(new_bills, stored_totals), step)
            totals = (
                new_bills.selectExpr(
                    "subscriber_id", "1L AS known_bills", "amount AS known_amount"
                )
                .unionByName(stored_totals)
                .groupBy("subscriber_id")
                .agg(
                    F.sum("known_bills").alias("known_bills"),
                    F.sum("known_amount").alias("known_amount"),
                )
            )
            self.totals.update(totals, step)

    @staticmethod
    def _judge(new_bills: DataFrame, stored_totals: DataFrame) -> DataFrame:
        running_totals = with_window_measures(
            new_bills,
            ["subscriber_id"],
            ["msg_offset"],
            bills=count_before(),
            total=sum_before("amount"),
        )
        return filter_outlier_bills(
            join_lookup(running_totals, stored_totals, ["subscriber_id"], "left")
            .withColumns(coalesce_to_zero("known_bills", "known_amount"))
            .selectExpr(
                "*",
                "known_bills + bills AS earlier_bills",
                "known_amount + total AS earlier_amount",
            )
        )


def stream_current_bills(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Mirror the billing table from its CDC topic, including deletes, and return it.

    The latest change to each bill is kept regardless of arrival order, and an older message never restores a
    deleted bill. Invalid messages are quarantined.
    """
    return StreamingMirror(spark, BILLS, target).follow(data_dir, pace)


def stream_outstanding_balance(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the billing log and return every subscriber's unpaid balance.

    Each bill's latest version determines its amount, status and subscriber. Subscribers with no unpaid bills
    remain in the table with zero totals.
    """
    return Balances(spark, target).follow(data_dir, pace)


def stream_bill_status_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the billing log and return each bill's status periods.

    Consecutive versions with the same status form a period, and the last period is open-ended. Late-arriving
    versions are ordered by event time.
    """
    return StatusHistory(spark, target).follow(data_dir, pace)


def stream_alert_new_bill(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the billing log and return the new bills that exceed three times their subscriber's average.

    Only the first message for each bill is evaluated and kept in state, so later corrections neither raise nor
    retract alerts. The log must arrive in offset order.
    """
    return NewBillAlerts(spark, target).follow(data_dir, pace)
