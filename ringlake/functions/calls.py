"""Column expressions for call records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringlake.functions.times import day_of
from ringlake.schemas import MISSING_ID, MISSING_TEXT

CALL_TYPES = ("voice", "sms", "data", "video")
# Call types with their own count column in hourly tables. Data sessions count only towards the total.
COUNTED_TYPES = ("voice", "video", "sms")

_UUID = r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"


def has_uuid() -> Column:
    return F.col("call_id").rlike(_UUID)


def has_start() -> Column:
    return F.col("call_start").isNotNull()


def has_subscriber() -> Column:
    return F.col("subscribers_id") != MISSING_ID


def has_tower() -> Column:
    return F.col("tower_id") != MISSING_ID


def starts_within(first_day: date | None, last_day: date | None) -> Column:
    """Check whether the call starts within the inclusive date range; `None` leaves that end unbounded."""
    in_range = has_start()
    if first_day:
        in_range &= day_of("call_start") >= first_day
    if last_day:
        in_range &= day_of("call_start") <= last_day
    return in_range


def call_dedup_key() -> Column:
    """Return the deduplication key for a call.

    The key is the call ID with ASCII letters lowercased. Calls without an ID are deduplicated by message
    offset; their key keeps the uppercase placeholder as a prefix, so it cannot collide with a real ID.
    """
    call_id = F.col("call_id")
    return (
        F.when(
            call_id == MISSING_TEXT,
            F.concat(call_id, F.col("msg_offset").cast("string")),
        )
        .when(F.length(call_id) == F.octet_length(call_id), F.lower(call_id))
        .otherwise(
            F.translate(
                call_id, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
            )
        )
    )


def count_of_type(call_type: str) -> Column:
    return F.count_if(F.col("call_type") == call_type)
