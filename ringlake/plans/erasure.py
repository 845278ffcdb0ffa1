"""Propagate account deletions to historical data by redacting subscriber PII while retaining activity records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.functions.json_objects import get_member, value_to_text
from ringlake.functions.parsing import parse_bigint, parse_epoch_millis
from ringlake.messages.changes import DELETE, SUBSCRIBERS, deleted_key, parse_envelopes
from ringlake.messages.fields import add_pushdown_barrier
from ringlake.operators.dimensions import join_dimension
from ringlake.operators.versions import VERSION_ORDER, latest
from ringlake.plans.silver import Dimensions
from ringlake.schemas import MISSING_TEXT
from ringlake.sources.datasets import read_table
from ringlake.sources.lake import Lake
from ringlake.sources.tables import Step
from ringlake.workspace import materialize


def deleted_subscribers(messages: DataFrame, subscriber_log: DataFrame) -> DataFrame:
    """Return `subscriber_id` and `deleted_at` for accounts whose latest change is a delete.

    Every message with a timestamp and a key is considered, even if its other fields are invalid, so a recreated
    account is never treated as deleted. On timestamp ties, a message takes precedence over a log row.
    """
    is_delete = F.col("op").eqNullSafe(DELETE)
    key = F.when(is_delete, deleted_key(SUBSCRIBERS))
    key = key.otherwise(
        parse_bigint(value_to_text(get_member(F.col("after"), SUBSCRIBERS.key)))
    )
    message_changes = add_pushdown_barrier(parse_envelopes(messages)).select(
        key.alias("subscriber_id"),
        parse_epoch_millis(F.col("ts_text")).alias("ts_ms"),
        "msg_offset",
        F.lit(True).alias("is_message"),
        is_delete.alias("is_delete"),
    )
    log_changes = subscriber_log.selectExpr(
        "subscriber_id", *VERSION_ORDER, "false AS is_message", "false AS is_delete"
    )
    changes = (
        add_pushdown_barrier(message_changes)
        .dropna(subset=["subscriber_id", "ts_ms"])
        .unionByName(log_changes)
    )
    latest_changes = latest(
        changes,
        ["subscriber_id"],
        ["ts_ms", "is_delete"],
        order=["ts_ms", "is_message", "msg_offset"],
    )
    return latest_changes.filter("is_delete").selectExpr(
        "subscriber_id", "ts_ms AS deleted_at"
    )


def erase_subscribers(lake: Lake, subscribers: DataFrame) -> None:
    """Replace the names and phone numbers of the given `subscriber_id`s with `NULL` in the log and in silver.

    Only batches and days with unredacted values are rewritten, in place, so neither table retains an earlier
    copy and a rerun is a no-op. The log is redacted first so that a reload cannot restore a name.
    Raw messages in topics and quarantine tables are not modified.
    """
    ids = subscribers.select("subscriber_id").distinct()
    log_redactor = _ColumnRedactor(ids, "subscriber_id", "name", "phone_number")
    lake["subscriber_log"].correct(log_redactor.pending, log_redactor.apply)
    silver = lake["silver"]
    silver_redactor = _ColumnRedactor(ids, "subscribers_id", "subscriber_name")
    if days := silver.partitions_of(silver_redactor.pending(silver.read())):
        silver.replace(silver_redactor.apply(silver.read(days)), days)


def erase_deleted_subscribers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the subscriber log and silver, then redact the names and phone numbers of deleted accounts in both.

    Returns each deleted account with its deletion time and its `log_rows` and `silver_rows` counts.
    No rows are removed.
    """
    lake = Lake(spark, target).import_exports(data_dir, "subscriber_log", "tower_log")
    dimensions = Dimensions.of_lake(lake)
    calls = read_table(spark, data_dir, "hot_calls")
    lake["silver"].replace(
        dimensions.enrich(calls),
        None,
        Step.importing(spark, data_dir),
        dimensions.keeps_order,
    )
    messages = read_table(spark, data_dir, "subscriber_topic")
    deleted = materialize(deleted_subscribers(messages, lake["subscriber_log"].read()))
    erase_subscribers(lake, deleted)

    count_sources = {
        "log_rows": ("subscriber_log", "subscriber_id"),
        "silver_rows": ("silver", "subscribers_id"),
    }
    for count_col, (table, key) in count_sources.items():
        counts = (
            lake[table]
            .read()
            .groupBy(F.col(key).alias("subscriber_id"))
            .agg(F.count("*").alias(count_col))
        )
        deleted = deleted.join(counts, "subscriber_id", "left").fillna(0, [count_col])
    return deleted


class _ColumnRedactor:
    """Redacts `columns` in rows whose `key` is in `ids`."""

    def __init__(self, ids: DataFrame, key: str, *columns: str) -> None:
        self._ids = ids.toDF(key)
        self._key = key
        self._columns = columns

    def pending(self, df: DataFrame) -> DataFrame:
        has_pii = " OR ".join(
            f"{column} != '{MISSING_TEXT}'" for column in self._columns
        )
        return join_dimension(df.filter(has_pii), self._ids, self._key, "left_semi")

    def apply(self, df: DataFrame) -> DataFrame:
        flagged = join_dimension(
            df, self._ids.withColumn("is_erased", F.lit(True)), self._key, "left"
        )
        return flagged.withColumns(
            {column: _redact_column(column) for column in self._columns}
        ).drop("is_erased")


def _redact_column(column: str) -> Column:
    return F.when(F.col("is_erased"), MISSING_TEXT).otherwise(F.col(column))
