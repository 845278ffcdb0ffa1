"""Audits of the raw topics: rejected messages, skipped messages and schema drift."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.functions import parsing
from ringlake.functions.json_objects import (
    is_nested,
    get_member,
    get_member_names,
    value_to_text,
)
from ringlake.functions.measures import coalesce_to_zero
from ringlake.functions.times import day_of
from ringlake.messages.calls import decode_calls
from ringlake.messages.changes import (
    DELETE,
    SOURCE_TABLES,
    SourceTable,
    decode_row_images,
    deleted_key,
    union_sources,
    parse_envelopes,
)
from ringlake.messages.feeds import FEEDS, rejected_messages
from ringlake.messages.fields import add_pushdown_barrier, with_message
from ringlake.operators.joins import join_lookup, matching
from ringlake.sources.datasets import read_table, save_result
from ringlake.workspace import materialize


def daily_outcomes(messages_by_topic: Mapping[str, DataFrame]) -> DataFrame:
    """Count `stored`, `skipped` and `rejected` messages per topic and received date.

    Rejections are broken down by `reason`. `message_share` is the fraction of the topic's messages for that day.
    """
    outcome_sql = "CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN skipped THEN 'skipped' ELSE 'stored' END AS outcome"
    outcomes_by_topic = {
        topic: FEEDS[topic]
        .decode(messages)
        .select(_received_date(), F.expr(outcome_sql), "reason")
        for topic, messages in messages_by_topic.items()
    }
    daily_total = F.sum("messages").over(Window.partitionBy("topic", "received_date"))
    return (
        _union_topics(outcomes_by_topic)
        .groupBy("topic", "received_date", "outcome", "reason")
        .agg(F.count("*").alias("messages"))
        .withColumn("message_share", F.col("messages") / daily_total)
    )


def envelope_fields(messages: DataFrame) -> DataFrame:
    """Explode each envelope's `before` and `after` images into one row per field, with its raw value.

    No schema or defaults are applied, so the output tolerates any schema change in the source table.
    Nested values are flagged with `is_nested` and have a null `field_value`.
    """
    envelopes = parse_envelopes(messages).select(
        "msg_offset",
        "before",
        "after",
        "op",
        parsing.parse_bigint(F.col("ts_text")).alias("ts_ms"),
    )
    value = F.col("value")
    return (
        envelopes.selectExpr(
            "msg_offset",
            "op",
            "ts_ms",
            "stack(2, 'before', before, 'after', after) AS (side, image)",
        )
        .withColumn("field_name", F.explode(get_member_names(F.col("image"))))
        .withColumn("value", get_member(F.col("image"), F.col("field_name")))
        .select(
            "msg_offset",
            "side",
            "field_name",
            F.when(~is_nested(value), value_to_text(value)).alias("field_value"),
            is_nested(value).alias("is_nested"),
            "op",
            "ts_ms",
        )
    )


def delete_messages(messages: DataFrame, source: SourceTable) -> DataFrame:
    """Return the key and timestamp of every delete on a CDC topic, with null for unparseable values."""
    deletes = (
        parse_envelopes(messages)
        .filter(F.col("op") == DELETE)
        .select("msg_offset", "before", "ts_text")
    )
    return add_pushdown_barrier(deletes).select(
        "msg_offset",
        deleted_key(source).alias("row_id"),
        parsing.parse_epoch_millis(F.col("ts_text")).alias("deleted_at"),
    )


def with_stored_version_counts(deletes: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the number of distinct `versions` stored for each deleted `source_table` and `row_id`.

    Deletes are rare, so they are materialized first and used to filter the change logs before the shuffle.
    """
    join_keys = ["source_table", "row_id"]
    deletes = materialize(deletes)
    counts = (
        matching(versions, deletes, join_keys)
        .groupBy(*join_keys)
        .agg(F.count_distinct("msg_offset").alias("stored_versions"))
    )
    joined = join_lookup(deletes, counts, join_keys, "left").withColumns(
        coalesce_to_zero("stored_versions")
    )
    return joined.select(*deletes.columns, "stored_versions")


def decoded_amounts(messages: DataFrame) -> DataFrame:
    """Return the `encoding` (`plain`, `base64` or `invalid`) and value of every amount on the billing topic."""
    after_images = add_pushdown_barrier(
        parse_envelopes(messages).select("msg_offset", "after")
    )
    raw_amounts = add_pushdown_barrier(
        after_images.select(
            "msg_offset",
            value_to_text(get_member(F.col("after"), "amount")).alias("text"),
        )
    )
    text = F.col("text")
    encoding = F.when(parsing.is_decimal_text(text), "plain").when(
        parsing.is_base64(text), "base64"
    )
    return raw_amounts.filter(text.isNotNull()).select(
        "msg_offset",
        encoding.otherwise("invalid").alias("encoding"),
        parsing.parse_any_amount(text).alias("amount"),
    )


def field_profile(records_by_topic: Mapping[str, DataFrame]) -> DataFrame:
    """Count the records in which each field is absent, null, empty or populated, per topic and day.

    Each input DataFrame has `received_at` and the parsed object `record`. A field seen in a topic on any
    day is reported for all of that topic's days, which shows when it was added or removed.
    """
    records = add_pushdown_barrier(_union_topics(records_by_topic))
    # Append a null field name as a sentinel that counts the record itself, so payloads are parsed only once.
    field_names = F.array_append(
        get_member_names(F.col("record")), F.lit(None).cast("string")
    )
    counts = materialize(
        records.filter("record IS NOT NULL")
        .withColumn("field_name", F.explode(field_names))
        .withColumn("value", get_member(F.col("record"), F.col("field_name")))
        .groupBy("topic", _received_date(), "field_name")
        .agg(
            F.expr("count_if(value IS NULL) AS null_count"),
            F.expr("count_if(value = '') AS empty_count"),
            F.expr("count_if(value != '') AS filled_count"),
        )
    )
    daily_totals = counts.filter("field_name IS NULL").selectExpr(
        "topic", "received_date", "null_count AS records"
    )
    fields = (
        counts.filter("field_name IS NOT NULL").select("topic", "field_name").distinct()
    )
    count_cols = ["null_count", "empty_count", "filled_count"]
    return (
        fields.join(daily_totals, "topic")
        .join(counts, ["topic", "received_date", "field_name"], "left")
        .withColumns(coalesce_to_zero(*count_cols))
        .withColumn(
            "absent_count", F.expr("records - null_count - empty_count - filled_count")
        )
        .select(
            "topic",
            "received_date",
            "field_name",
            "records",
            "absent_count",
            *count_cols,
        )
    )


def call_message_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine call messages that cannot be decoded, with the rejection reason, for repair and replay.

    The reason is `payload` if the message is not a JSON object, or else the first malformed id, timestamp or
    duration field. Missing fields are not errors, since the consumer has defaults for them.
    """
    return save_result(
        rejected_messages(decode_calls(read_table(spark, data_dir, "call_topic"))),
        target,
    )


def change_message_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine messages rejected by the three CDC consumers, with the rejection reason.

    The reason is `payload`, `after`, `ts_ms` or the first invalid column of the after image. Deletes are skipped
    by the consumers, not rejected, so they are not included.
    """
    rejected = union_sources(
        lambda source: rejected_messages(
            decode_row_images(read_table(spark, data_dir, source.topic), source)
        )
    )
    return save_result(rejected.drop("received_at"), target)


def change_envelope_fields(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive every field value from the three CDC topics in one key-value table that needs no schema migrations.

    Each row holds one field of a message's `before` or `after` image, with its raw text. Columns added to the
    source later can be recovered from this archive, even though the change logs do not store them.
    """
    fields = union_sources(
        lambda source: envelope_fields(read_table(spark, data_dir, source.topic))
    )
    return save_result(fields, target)


def recover_dropped_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deletes missing from the change logs, with the number of stored versions of each deleted row.

    The consumers store only after images, so a deleted subscriber, bill or tower remains in its change log. This
    lists every delete message, including redeliveries, to show how much of the logs is affected.
    """
    deletes = union_sources(
        lambda source: delete_messages(
            read_table(spark, data_dir, source.topic), source
        )
    )
    versions = union_sources(
        lambda source: read_table(spark, data_dir, source.log).selectExpr(
            f"{source.key} AS row_id", "msg_offset"
        )
    )
    return with_stored_version_counts(deletes, versions)


def bill_amount_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode bill amounts from decimal text or base64, including those the billing consumer rejects.

    Returns one row per message that has an amount. The amount is null if the encoding is `invalid` or the
    value overflows.
    """
    return decoded_amounts(read_table(spark, data_dir, "billing_topic"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift on the four topics with daily counts of absent, null and empty values per field.

    The consumers mask missing values with defaults and ignore unknown keys. This profile assumes no schema, so a
    new or renamed field shows up on the day it first arrives.
    """
    calls = with_message(read_table(spark, data_dir, "call_topic"))
    records_by_topic = {
        "call_topic": calls.selectExpr("received_at", "message AS record")
    }
    for source in SOURCE_TABLES:
        envelopes = parse_envelopes(read_table(spark, data_dir, source.topic))
        records_by_topic[source.topic] = envelopes.selectExpr(
            "received_at", "after AS record"
        )
    return field_profile(records_by_topic)


def feed_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily message counts for the four topics by outcome (stored, skipped or rejected) and rejection reason.

    A rise in the share of one reason is the first sign that a producer has changed its format.
    """
    return daily_outcomes(
        {topic: read_table(spark, data_dir, topic) for topic in FEEDS}
    )


def _union_topics(dfs_by_topic: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.withColumn("topic", F.lit(topic)) for topic, df in dfs_by_topic.items()
    )
    return functools.reduce(lambda acc, df: acc.unionByName(df), tagged_dfs)


def _received_date() -> Column:
    return day_of("received_at").alias("received_date")
