"""Reconcile change logs against source dumps to detect missed changes and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.changelog.capture import get_dump_times
from ringlake.functions.measures import differing_fields
from ringlake.functions.times import month_of, start_of_millisecond, time_literal
from ringlake.messages.changes import BILLS, SUBSCRIBERS, TOWERS, SourceTable
from ringlake.messages.fields import MissingPolicy
from ringlake.operators.versions import latest
from ringlake.schemas import TIME
from ringlake.sources.datasets import read_tables


def detect_source_drift(
    dumps_df: DataFrame, log_df: DataFrame, source: SourceTable
) -> DataFrame:
    """Return the keys that differ between the latest dump and the log as of that dump's timestamp.

    `issue` is `missing_in_log`, `missing_in_source` or `differs`; `differing_columns` is set only for
    `differs`. Dump values are first normalized to match what the consumer would have stored.
    """
    latest_dump_time = dumps_df.agg(F.max("dumped_at")).scalar()
    row_image = F.struct(*source.attributes)
    dump_df = normalize_dump(
        dumps_df.filter(F.col("dumped_at") == latest_dump_time), source
    ).select(source.key, row_image.alias("dumped"))
    log_state_df = latest(
        log_df.filter(F.col("ts_ms") <= latest_dump_time),
        [source.key],
        source.attributes,
    )
    issue_expr = """
        CASE WHEN logged IS NULL THEN 'missing_in_log' WHEN dumped IS NULL THEN 'missing_in_source' ELSE 'differs' END
    """
    differing_columns = differing_fields(
        F.col("dumped"), F.col("logged"), source.attributes
    )
    return (
        dump_df.join(
            log_state_df.select(source.key, row_image.alias("logged")),
            source.key,
            "full",
        )
        .filter("NOT dumped <=> logged")
        .withColumn("issue", F.expr(issue_expr))
        .select(
            source.key,
            "issue",
            F.when(F.col("issue") == "differs", differing_columns).alias(
                "differing_columns"
            ),
        )
    )


def compute_billing_control_totals(
    dumps_df: DataFrame, billing_log_df: DataFrame
) -> DataFrame:
    """Compute monthly bill counts and amounts for each dump and for the log as of that dump.

    Each log row is assigned to the first dump taken at or after its timestamp. A bill then has at most one
    version per dump, valid until its next version. Versions are pre-aggregated by validity range, so only
    the totals are exploded across dumps.
    """
    dump_times = get_dump_times(dumps_df)
    dump_times_array = F.array(*map(time_literal, dump_times)).cast(
        "array<timestamp_ntz>"
    )
    first_dump_index = F.size(
        F.filter(dump_times_array, lambda dump_time: dump_time < F.col("ts_ms"))
    )
    indexed_log_df = billing_log_df.withColumn("first_dump", first_dump_index).filter(
        F.col("first_dump") < len(dump_times)
    )
    next_dump_index = F.lead("first_dump", default=len(dump_times)).over(
        Window.partitionBy("bill_id").orderBy("first_dump")
    )
    covered_dump_times = F.slice(
        dump_times_array, F.expr("first_dump + 1"), F.expr("next_dump - first_dump")
    )
    agg_exprs = [F.count("*").alias("bills"), F.sum("amount").alias("amount")]
    log_totals_df = (
        latest(indexed_log_df, ["bill_id", "first_dump"], ["bill_date", "amount"])
        .withColumn("next_dump", next_dump_index)
        .groupBy("first_dump", "next_dump", month_of("bill_date").alias("bill_month"))
        .agg(*agg_exprs)
        .withColumn("dumped_at", F.explode(covered_dump_times))
        .selectExpr(
            "dumped_at", "bill_month", "bills AS log_bills", "amount AS log_amount"
        )
    )
    source_totals_df = (
        dumps_df.groupBy("dumped_at", month_of("bill_date").alias("bill_month"))
        .agg(*agg_exprs)
        .withColumnsRenamed({"bills": "source_bills", "amount": "source_amount"})
    )
    return (
        source_totals_df.unionByName(log_totals_df, allowMissingColumns=True)
        .groupBy("dumped_at", "bill_month")
        .agg(
            F.expr("coalesce(sum(source_bills), 0) AS source_bills"),
            F.expr("coalesce(sum(log_bills), 0) AS log_bills"),
            F.expr(
                "cast(coalesce(sum(source_amount), 0) AS decimal(22,2)) AS source_amount"
            ),
            F.expr("cast(coalesce(sum(log_amount), 0) AS decimal(22,2)) AS log_amount"),
        )
        .withColumn(
            "amount_gap", F.expr("cast(log_amount - source_amount AS decimal(22,2))")
        )
    )


def reconcile_subscribers_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscribers whose replicated state has drifted from the source table.

    The latest dump is compared with the log as of the same timestamp. Keys only in the dump indicate missed
    inserts, keys only in the log indicate missed deletes, and differing columns indicate missed updates.
    """
    return detect_source_drift(
        *read_tables(spark, data_dir, "subscriber_dump", "subscriber_log"), SUBSCRIBERS
    )


def reconcile_bills_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills behind a control total mismatch: missing from the log, deleted in the source, or stale."""
    return detect_source_drift(
        *read_tables(spark, data_dir, "billing_dump", "billing_log"), BILLS
    )


def reconcile_towers_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return towers whose replicated state has drifted, which misattributes their calls or drops them from silver."""
    return detect_source_drift(
        *read_tables(spark, data_dir, "tower_dump", "tower_log"), TOWERS
    )


def reconcile_billing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly control totals of every billing dump with the billing log.

    Each dump is compared with the log as of the dump's timestamp. `amount_gap` is the log amount minus the
    source amount. Months that match are included too.
    """
    return compute_billing_control_totals(
        *read_tables(spark, data_dir, "billing_dump", "billing_log")
    )


def normalize_dump(dump_df: DataFrame, source: SourceTable) -> DataFrame:
    """Apply the consumer's defaults to null or empty strings and truncate timestamps to the log's precision."""
    defaulted_columns = {
        field.name: F.coalesce(F.nullif(field.name, F.lit("")), F.lit(field.default))
        for field in source.fields
        if field.missing is MissingPolicy.ABSENT_NULL_OR_EMPTY
    }
    truncated_columns = {
        field.name: start_of_millisecond(field.name)
        for field in source.schema
        if field.dataType == TIME
    }
    return dump_df.withColumns(defaulted_columns | truncated_columns)
