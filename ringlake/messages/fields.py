"""Message field definitions, decoding into typed columns, and per-message validation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlake.functions.json_objects import (
    has_member,
    get_member,
    parse_document,
    get_root_object,
    value_to_text,
)
from ringlake.operators.partitioning import repartition_scan


class MissingPolicy(Enum):
    """Which kinds of missing value fall back to the field's default. Any other kind rejects the message."""

    NEVER = auto()
    ABSENT = auto()
    ABSENT_OR_NULL = auto()
    ABSENT_NULL_OR_EMPTY = auto()


@dataclass(frozen=True)
class Field:
    """A message field with its parser, missing-value policy and default."""

    name: str
    parse: Callable[[Column], Column] | None = None
    missing: MissingPolicy = MissingPolicy.NEVER
    default: object = None

    def takes_default(self, record: Column, text: Column) -> Column:
        match self.missing:
            case MissingPolicy.ABSENT:
                return text.isNull() & ~has_member(record, self.name)
            case MissingPolicy.ABSENT_OR_NULL:
                return text.isNull()
            case MissingPolicy.ABSENT_NULL_OR_EMPTY:
                return text.isNull() | (text == "")
        return F.lit(False)


def with_message(messages: DataFrame) -> DataFrame:
    """Parse the payload into a `message` column, which is null unless the payload is a JSON object."""
    parsed = repartition_scan(messages, "msg_offset").withColumn(
        "message", parse_document(F.col("payload"))
    )
    return add_pushdown_barrier(
        parsed.withColumn("message", get_root_object(F.col("message")))
    )


def decode_fields(df: DataFrame, record_col: str, fields: Sequence[Field]) -> DataFrame:
    """Decode the JSON object in `record_col` into typed columns, naming the first invalid field in `bad_field`."""
    record = F.col(record_col)
    text_cols = {field: F.col(f"_text_{field.name}") for field in fields}
    uses_default = {
        field: field.takes_default(record, text) for field, text in text_cols.items()
    }
    typed_cols = {
        field.name: F.when(uses_default[field], F.lit(field.default)).otherwise(
            field.parse(text) if field.parse else text
        )
        for field, text in text_cols.items()
    }
    failures = (
        F.when(F.isnull(field.name) & ~uses_default[field], field.name)
        for field in fields
    )
    return (
        df.withColumns(
            {f"_text_{field.name}": get_member(record, field.name) for field in fields}
        )
        .withColumns(
            {
                f"_text_{field.name}": value_to_text(text)
                for field, text in text_cols.items()
            }
        )
        .withColumns(typed_cols)
        .withColumn("bad_field", F.coalesce(*failures))
        .drop(*(f"_text_{field.name}" for field in fields))
    )


def with_rejection_reason(
    decoded: DataFrame, reason_expr: str, *columns: str
) -> DataFrame:
    """Select `columns` along with the message's offset, arrival time and rejection `reason`.

    `reason_expr` and `columns` are SQL expressions. `payload` accounts for most of a row's size, so it is
    retained only for rejected messages.
    """
    validated = decoded.withColumn("reason", F.expr(reason_expr)).selectExpr(
        *columns,
        "msg_offset",
        "received_at",
        "reason",
        "if(reason IS NULL, NULL, payload) AS payload",
    )
    return add_pushdown_barrier(validated)


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op step that blocks predicate pushdown.

    Pushing a filter below a projection inlines the projected expressions, which would re-parse the
    payload for every field reference.
    """
    return df.selectExpr("inline(array(struct(*)))")
