"""Views derived from a change log: current state, SCD Type 2 history and field-level changes.

A log may contain duplicate messages and out-of-order changes. All jobs in this module deduplicate
messages and order versions by event time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.messages.changes import BILLS, SUBSCRIBERS, SourceTable
from ringlake.operators.ordered import count_before, lead, with_window_measures, lag
from ringlake.operators.versions import VERSION_ORDER, latest
from ringlake.sources.datasets import read_table, save_result


def get_current_state(log_df: DataFrame, source: SourceTable) -> DataFrame:
    """Return the latest version of each key, with its version count in `versions`."""
    # Count separately so that the distinct count shuffles only offsets rather than full rows.
    version_counts_df = log_df.groupBy(source.key).agg(
        F.count_distinct("msg_offset").alias("versions")
    )
    return latest(log_df, [source.key], [*source.attributes, "op", "ts_ms"]).join(
        version_counts_df, source.key
    )


def build_scd2_history(log_df: DataFrame, source: SourceTable) -> DataFrame:
    """Return every version with its version number and validity interval `[valid_from, valid_to)`."""
    versions_df = log_df.select(*source.schema.names, *VERSION_ORDER)
    windowed_df = with_window_measures(
        versions_df,
        [source.key],
        VERSION_ORDER,
        drop_copies=True,
        earlier=count_before(),
        valid_to=lead("ts_ms"),
    )
    return windowed_df.selectExpr(
        *source.schema.names,
        "msg_offset",
        "cast(earlier + 1 AS int) AS version_no",
        "ts_ms AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def with_previous_version(
    log_df: DataFrame, key: str, columns: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return every version with `columns` in the struct `new` and the previous version's values in `old`."""
    versions_df = log_df.select(
        key, *VERSION_ORDER, *carry, F.struct(*columns).alias("new")
    )
    return with_window_measures(
        versions_df, [key], VERSION_ORDER, drop_copies=True, old=lag("new")
    )


def compact_log(log_df: DataFrame, source: SourceTable) -> DataFrame:
    """Remove duplicate messages and no-op updates from the log."""
    versions_df = with_previous_version(
        log_df, source.key, source.attributes, carry=["op"]
    )
    return versions_df.filter("NOT new <=> old").select(
        source.key, "new.*", "op", *VERSION_ORDER
    )


def extract_field_changes(log_df: DataFrame, source: SourceTable) -> DataFrame:
    """Return one row per version and changed attribute, with the old and new values as strings."""
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})"
        for name in source.attributes
    )
    return (
        with_previous_version(log_df, source.key, source.attributes)
        .filter("new != old")
        .selectExpr(
            source.key,
            "msg_offset",
            "ts_ms AS changed_at",
            f"stack({len(source.attributes)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )


def subscribers_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each subscriber.

    All attributes come from the latest change by event time, even if older changes arrived after it.
    `versions` counts the subscriber's distinct messages.
    """
    return get_current_state(read_table(spark, data_dir, "subscriber_log"), SUBSCRIBERS)


def subscriber_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 subscriber dimension, with a validity interval for each version.

    Intervals are contiguous, and the last one is open-ended and flagged `is_current`. No-op updates
    are kept so that every message can be traced.
    """
    return save_result(
        build_scd2_history(read_table(spark, data_dir, "subscriber_log"), SUBSCRIBERS),
        target,
    )


def compact_billing_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a compacted billing log that preserves the point-in-time state of every bill.

    Replayed messages and no-op updates are dropped. Reverting to an earlier value counts as a change and
    is kept.
    """
    return save_result(
        compact_log(read_table(spark, data_dir, "billing_log"), BILLS), target
    )


def subscriber_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriber audit trail: each field change with its timestamp and its old and new values.

    Values are compared exactly and returned as strings. A subscriber's first version has no predecessor and
    produces no rows.
    """
    return extract_field_changes(
        read_table(spark, data_dir, "subscriber_log"), SUBSCRIBERS
    )
