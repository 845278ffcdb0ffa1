"""CDC messages: envelopes of `before`, `after`, `op` and `ts_ms` that describe a change to a source table row."""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringlake import schemas
from ringlake.functions import parsing
from ringlake.functions.json_objects import (
    get_member,
    parse_nested_object,
    value_to_text,
)
from ringlake.functions.times import EPOCH
from ringlake.messages.fields import (
    Field,
    MissingPolicy,
    decode_fields,
    add_pushdown_barrier,
    with_message,
    with_rejection_reason,
)
from ringlake.schemas import MISSING_ID, MISSING_TEXT

DELETE = "d"
# Placeholder stored in the change logs when a message has no operation code.
MISSING_OP = "None"


@dataclass(frozen=True)
class SourceTable:
    """A table replicated from the source database.

    `stem` is the prefix of its topic, log and dump names. `fields` lists its columns as they arrive in
    `after`, in validation order, starting with the primary key.
    """

    name: str
    stem: str
    schema: StructType
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def attributes(self) -> list[str]:
        return self.schema.names[1:]

    @property
    def topic(self) -> str:
        return f"{self.stem}_topic"

    @property
    def log(self) -> str:
        return f"{self.stem}_log"

    @property
    def dump(self) -> str:
        return f"{self.stem}_dump"

    def parsing(
        self, field_name: str, parser: Callable[[Column], Column]
    ) -> SourceTable:
        """Return a copy of this table definition that uses `parser` for the given field."""
        return replace(
            self,
            fields=tuple(
                replace(f, parse=parser) if f.name == field_name else f
                for f in self.fields
            ),
        )


SUBSCRIBERS = SourceTable(
    "subscribers",
    "subscriber",
    schemas.SUBSCRIBER,
    (
        Field("subscriber_id", parsing.parse_bigint, MissingPolicy.ABSENT, MISSING_ID),
        Field("name", None, MissingPolicy.ABSENT_NULL_OR_EMPTY, MISSING_TEXT),
        Field("phone_number", None, MissingPolicy.ABSENT_NULL_OR_EMPTY, MISSING_TEXT),
        Field("plan_type", None, MissingPolicy.ABSENT_NULL_OR_EMPTY, MISSING_TEXT),
        Field("region", None, MissingPolicy.ABSENT_NULL_OR_EMPTY, MISSING_TEXT),
        Field(
            "join_date", parsing.parse_epoch_days, MissingPolicy.ABSENT, EPOCH.date()
        ),
        Field("status", None, MissingPolicy.ABSENT_NULL_OR_EMPTY, MISSING_TEXT),
    ),
)

BILLS = SourceTable(
    "billing_events",
    "billing",
    schemas.BILL,
    (
        Field("bill_id", parsing.parse_bigint, MissingPolicy.ABSENT, MISSING_ID),
        Field("subscriber_id", parsing.parse_bigint, MissingPolicy.ABSENT, MISSING_ID),
        Field("amount", parsing.parse_amount, MissingPolicy.ABSENT, 0),
        Field("bill_date", parsing.parse_epoch_micros),
        Field("status", None, MissingPolicy.ABSENT_NULL_OR_EMPTY, "unpaid"),
    ),
)

TOWERS = SourceTable(
    "cell_towers",
    "tower",
    schemas.TOWER,
    (
        Field("tower_id", parsing.parse_bigint, MissingPolicy.ABSENT, MISSING_ID),
        Field("location", None, MissingPolicy.ABSENT, ""),
        Field("capacity", parsing.parse_int, MissingPolicy.ABSENT, 0),
        Field("region", None, MissingPolicy.ABSENT, ""),
    ),
)

SOURCE_TABLES = (SUBSCRIBERS, BILLS, TOWERS)
ALL_ATTRIBUTES = {
    name: source.schema[name].dataType
    for source in SOURCE_TABLES
    for name in source.attributes
}

# Variant for connectors that send binary-encoded decimals, which `BILLS` rejects.
BILLS_WITH_BINARY_AMOUNTS = BILLS.parsing("amount", parsing.parse_any_amount)


def union_sources(build_df: Callable[[SourceTable], DataFrame]) -> DataFrame:
    """Union the results of `build_df` for the three source tables, with a leading `source_table` column."""
    tagged_dfs = (
        build_df(source).select(F.lit(source.name).alias("source_table"), "*")
        for source in SOURCE_TABLES
    )
    return functools.reduce(lambda acc, df: acc.unionByName(df), tagged_dfs)


def with_all_attributes(df: DataFrame, source: SourceTable) -> DataFrame:
    """Rename the primary key to `row_id` and add null columns for attributes found only in other source tables."""
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in ALL_ATTRIBUTES.items()
        if name not in source.attributes
    }
    return df.withColumnRenamed(source.key, "row_id").withColumns(missing_cols)


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Parse each CDC envelope, adding the `before` and `after` objects, `has_after`, `op` and `ts_text` as columns."""
    message = F.col("message")
    envelopes = with_message(messages).withColumns(
        {name: get_member(message, name) for name in ("before", "after", "op")}
    )
    return envelopes.withColumns(
        {
            "has_after": F.col("after").isNotNull(),
            "before": parse_nested_object(F.col("before")),
            "after": parse_nested_object(F.col("after")),
            "op": value_to_text(F.col("op")),
            "ts_text": value_to_text(get_member(message, "ts_ms")),
        }
    )


def deleted_key(source: SourceTable) -> Column:
    """Return the primary key from a parsed envelope's `before` image, or null if it is missing or invalid."""
    return parsing.parse_bigint(value_to_text(get_member(F.col("before"), source.key)))


def decode_row_images(messages: DataFrame, source: SourceTable) -> DataFrame:
    """Decode each batch or streaming message into one change log row with its validation result.

    Change logs store only after images, so a message without one (a delete) is `skipped`. `reason` is null
    unless the message is rejected, in which case it names the first part that fails to parse.
    """
    reason_sql = """
        CASE WHEN message IS NULL THEN 'payload'
             WHEN NOT has_after THEN NULL
             WHEN after IS NULL THEN 'after'
             WHEN ts_ms IS NULL THEN 'ts_ms'
             ELSE bad_field END
    """
    return with_rejection_reason(
        _decode(messages, source),
        reason_sql,
        *source.schema.names,
        f"coalesce(op, '{MISSING_OP}') AS op",
        "ts_ms",
        "message IS NOT NULL AND NOT has_after AS skipped",
    )


def decode_changes(messages: DataFrame, source: SourceTable) -> DataFrame:
    """Like `decode_row_images`, but keep deletes, with `is_deleted` set and the primary key taken from `before`."""
    reason_sql = f"""
        CASE WHEN message IS NULL THEN 'payload'
             WHEN ts_ms IS NULL THEN 'ts_ms'
             WHEN is_deleted THEN if(deleted_key IS NULL, 'before', NULL)
             WHEN after IS NULL THEN 'after'
             ELSE bad_field END
    """
    delete_cols = {
        "is_deleted": F.col("op").eqNullSafe(DELETE),
        "deleted_key": deleted_key(source),
    }
    return with_rejection_reason(
        _decode(messages, source).withColumns(delete_cols),
        reason_sql,
        f"if(is_deleted, deleted_key, {source.key}) AS {source.key}",
        *source.attributes,
        "is_deleted",
        "ts_ms",
    )


def _decode(messages: DataFrame, source: SourceTable) -> DataFrame:
    envelopes = add_pushdown_barrier(parse_envelopes(messages))
    decoded = decode_fields(envelopes, "after", source.fields)
    return decoded.withColumn("ts_ms", parsing.parse_epoch_millis(F.col("ts_text")))
