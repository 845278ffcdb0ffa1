"""Builders for small input tables. All people, numbers and messages are synthetic test data."""

import itertools
import json
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ringlake.schemas import INPUT_TABLES

NOON = datetime(2025, 3, 18, 12)
DEFAULT_CHANGE_TIME = datetime(2024, 10, 1)

_offsets = itertools.count(1)


def call(start=NOON, seconds=60, **columns):
    offset = next(_offsets)
    return {
        "call_id": str(uuid.UUID(int=offset)),
        "subscribers_id": 1,
        "call_start": start,
        "call_end": start and start + timedelta(seconds=seconds),
        "duration_sec": seconds,
        "call_type": "voice",
        "tower_id": 1,
        "msg_offset": offset,
        "received_at": start or NOON,
    } | columns


def subscriber(subscriber_id=1, **columns):
    attributes = {
        "subscriber_id": subscriber_id,
        "name": "Ana O'Test",
        "phone_number": f"+999{subscriber_id}",
        "plan_type": "Prepaid",
        "region": "North",
        "join_date": date(2024, 1, 15),
        "status": "active",
    }
    return attributes | _make_cdc_metadata() | columns


def bill(bill_id=1, amount="100.00", **columns):
    attributes = {
        "bill_id": bill_id,
        "subscriber_id": 1,
        "amount": Decimal(amount),
        "bill_date": NOON,
        "status": "unpaid",
    }
    return attributes | _make_cdc_metadata() | columns


def tower(tower_id=1, **columns):
    return (
        {"tower_id": tower_id, "location": "Hill", "capacity": 10, "region": "North"}
        | _make_cdc_metadata()
        | columns
    )


def message(payload, received_at=NOON):
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {"msg_offset": next(_offsets), "received_at": received_at, "payload": text}


def create_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def create_input_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def write_tables(folder, **tables):
    """Write all input tables to `folder` and return its path. Tables that are not provided are written empty."""
    for table_name in INPUT_TABLES:
        append_export_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_export_file(folder, table_name, rows):
    """Append `rows` to a table's export directory as a new Parquet part file."""
    export_dir = Path(folder) / f"{table_name}.parquet"
    export_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(export_dir.iterdir())):04d}.parquet"
    # Write to a dot-prefixed file, which Spark ignores, then rename it so a running stream never reads a partial file.
    pq.write_table(create_arrow_table(table_name, rows), export_dir / f".{file_name}")
    (export_dir / f".{file_name}").rename(export_dir / file_name)


def _make_cdc_metadata():
    return {"op": "u", "ts_ms": DEFAULT_CHANGE_TIME, "msg_offset": next(_offsets)}
