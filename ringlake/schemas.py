"""Schemas for the input, bronze, silver and gold tables. Timestamps are UTC, stored without a time zone."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)
STRING = StringType()
TIME = TimestampNTZType()

# Sentinel values that the consumers write for a missing string or ID.
MISSING_TEXT = "NULL"
MISSING_ID = 0


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for base in base_schemas for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGE = schema(msg_offset=BIGINT, received_at=TIME, payload=STRING)
REJECTED_MESSAGE = schema(
    msg_offset=BIGINT, received_at=TIME, reason=STRING, payload=STRING
)

SUBSCRIBER = schema(
    subscriber_id=BIGINT,
    name=STRING,
    phone_number=STRING,
    plan_type=STRING,
    region=STRING,
    join_date=DATE,
    status=STRING,
)
BILL = schema(
    bill_id=BIGINT, subscriber_id=BIGINT, amount=MONEY, bill_date=TIME, status=STRING
)
TOWER = schema(tower_id=BIGINT, location=STRING, capacity=INT, region=STRING)

CHANGE = schema(op=STRING, ts_ms=TIME, msg_offset=BIGINT)
SUBSCRIBER_LOG = schema(SUBSCRIBER, CHANGE)
BILLING_LOG = schema(BILL, CHANGE)
TOWER_LOG = schema(TOWER, CHANGE)

CALL = schema(
    call_id=STRING,
    subscribers_id=BIGINT,
    call_start=TIME,
    call_end=TIME,
    duration_sec=INT,
    call_type=STRING,
    tower_id=BIGINT,
)
HOT_CALL = schema(CALL, msg_offset=BIGINT, received_at=TIME)

SILVER = schema(
    call_id=STRING,
    subscribers_id=BIGINT,
    subscriber_name=STRING,
    plan_type=STRING,
    call_start=TIME,
    call_end=TIME,
    duration_sec=INT,
    call_type=STRING,
    tower_id=BIGINT,
    tower_location=STRING,
    tower_region=STRING,
)

GOLD = schema(
    tower_region=STRING,
    tower_id=BIGINT,
    call_hour=TIME,
    total_calls=INT,
    avg_duration=FloatType(),
    max_duration=INT,
    min_duration=INT,
    unique_subscribers=INT,
    voice_calls=INT,
    video_calls=INT,
    sms_calls=INT,
)

INPUT_TABLES = {
    "call_topic": MESSAGE,
    "subscriber_topic": MESSAGE,
    "billing_topic": MESSAGE,
    "tower_topic": MESSAGE,
    "hot_calls": HOT_CALL,
    "subscriber_log": SUBSCRIBER_LOG,
    "billing_log": BILLING_LOG,
    "tower_log": TOWER_LOG,
    "subscriber_dump": schema(SUBSCRIBER, dumped_at=TIME),
    "billing_dump": schema(BILL, dumped_at=TIME),
    "tower_dump": schema(TOWER, dumped_at=TIME),
}
