"""Generate a small edge-case dataset. All of it, including the corrupt messages, is synthetic test data.

Timestamps are coarse-grained, so ties and exact boundary values are common. Keys are skewed: one
subscriber, tower or bill accounts for a third or more of each table. IDs include the int64 minimum
and maximum, and some timestamps precede the Unix epoch.
"""

import json
import random
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.rows import bill, call, message, subscriber, tower

_SUBSCRIBER_IDS = [0, -3, 2**63 - 1, -(2**63), *range(10, 40)]
_TOWER_IDS = [0, -1, 2**63 - 1, *range(1, 9)]
_FREQUENTLY_UPDATED_TOWER_ID = 18
_REGIONS = ["North", "north", "North ", "", "NULL", "Süd", "\U0001f5fc", "～"]
_DAYS = [
    datetime(2025, 3, day) for day in (9, 10, 16, 17, 18, 18, 18, 19, 23, 24, 25, 31)
]
_CHANGE_DAYS = [
    datetime(2024, 11, 30),
    datetime(2024, 12, 31),
    datetime(2025, 2, 1),
    datetime(2025, 2, 2),
    *_DAYS,
]
_SNAPSHOT_TIMES = [
    datetime(2025, 1, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 18),
    datetime(2025, 3, 24, 0, 0, 0, 5),
]
_EDGE_CASE_CALL_IDS = ["NULL", "null", "É1", "é1", " x", ""]
_NON_OBJECT_PAYLOADS = [
    None,
    "",
    "null",
    "404",
    "[]",
    '[{"after":{}}]',
    '"text"',
    '{"after":',
    "{'op':'c'}",
    "{} trailing",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    " 12 ",
    "+12",
    "012",
    "12.0",
    "12x",
    "1e2",
    "\t12",
    "12\n",
    str(2**63),
    2**31,
    -1,
    True,
]


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    change_logs = {
        "subscriber": [_generate_subscriber(rng) for _ in range(900)]
        + _generate_shared_phone_chain(rng),
        "billing": [_generate_bill(rng) for _ in range(1500)],
        "tower": [_generate_tower(rng) for _ in range(30)]
        + [
            _generate_tower(rng) | {"tower_id": _FREQUENTLY_UPDATED_TOWER_ID}
            for _ in range(260)
        ],
    }
    tables = {
        "hot_calls": _add_duplicates(rng, _calls(rng)),
        "call_topic": _topic(rng, _generate_call_payload),
    }
    for entity, generate_row in (
        ("subscriber", _generate_subscriber),
        ("billing", _generate_bill),
        ("tower", _generate_tower),
    ):
        tables[f"{entity}_log"] = _add_duplicates(rng, change_logs[entity])
        tables[f"{entity}_dump"] = _generate_snapshots(rng, change_logs[entity])
        tables[f"{entity}_topic"] = _topic(
            rng,
            lambda rng, generate_row=generate_row: _generate_cdc_payload(
                rng, generate_row(rng)
            ),
        )
    return tables


def _sample_skewed_key(rng, hot_key, other_keys):
    return hot_key if rng.random() < 0.35 else rng.choice(other_keys)


def _generate_timestamp(rng, days=_DAYS):
    hour = rng.choice([0, 0, 1, 2, 2, 3, 6, 9, 12, 23, 23])
    return rng.choice(days) + timedelta(
        hours=hour, minutes=rng.choice([0, 0, 0, 5, 30, 55])
    )


def _calls(rng):
    rows = []
    for _ in range(3000):
        start = _generate_timestamp(rng) + rng.choice(
            [timedelta(0)] * 6 + [timedelta(seconds=1), timedelta(microseconds=-1)]
        )
        lag = timedelta(
            seconds=rng.choice(
                [0, 0, 1, 60, 60.0005, 300, 301, 3600, 7200, 400_000, -0.0005, -9000]
            )
        )
        row = call(
            start,
            rng.choice(
                [0, -5, 1, 29, 30, 299, 300, 300, 1800, 3600, 3601] * 9 + [200_000]
            ),
            call_id=rng.choice(
                [str(uuid.UUID(int=rng.getrandbits(128)))] * 20 + _EDGE_CASE_CALL_IDS
            ),
            subscribers_id=_sample_skewed_key(rng, 7, [*_SUBSCRIBER_IDS[:-6], 999]),
            tower_id=_sample_skewed_key(
                rng, 17, [*_TOWER_IDS[:-1], 999] * 3 + [_FREQUENTLY_UPDATED_TOWER_ID]
            ),
            call_type=rng.choice(
                ["voice", "voice", "sms", "data", "video", "VOICE", "sms ", None]
            ),
            received_at=start + lag,
        )
        if rows and rng.random() < 0.1:
            original = rng.choice(rows)
            call_id = rng.choice(
                [
                    original["call_id"],
                    original["call_id"].upper(),
                    original["call_id"] + "\n",
                ]
            )
            row |= {"call_id": call_id, "call_start": original["call_start"]}
        elif rng.random() < 0.06:
            clock_reset = {
                "call_start": datetime(1969, 12, 31, 23, 59, 59, 500_000),
                "call_end": datetime(1970, 1, 1, 0, 1),
            }
            row |= rng.choice(
                [
                    {"call_start": None},
                    {"call_end": None},
                    {"call_start": datetime(2000, 1, 1)},
                    clock_reset,
                ]
            )
        rows.append(row)
    return rows


def _generate_subscriber(rng):
    subscriber_id = _sample_skewed_key(rng, 7, _SUBSCRIBER_IDS)
    return subscriber(
        subscriber_id,
        name=rng.choice(["Ana O'Test", '{"quoted"}\nname', "NULL"]),
        phone_number=rng.choice([f"+999{subscriber_id // 3}", "NULL", ""]),
        plan_type=rng.choice(["Prepaid", "Prepaid", "Postpaid", "NULL"]),
        region=rng.choice(_REGIONS),
        join_date=rng.choice([date(1970, 1, 1), date(1969, 12, 31), date(2024, 2, 29)]),
        status=rng.choice(
            ["active", "active", "active", "inactive", "suspended", "ACTIVE"]
        ),
        ts_ms=_generate_timestamp(
            rng, _DAYS if subscriber_id % 4 == 0 else _CHANGE_DAYS
        ),
    )


def _generate_shared_phone_chain(rng):
    subscriber_ids = rng.sample(range(100, 140), 40)
    return [
        subscriber(subscriber_id, phone_number=f"chain {position + offset}")
        for position, subscriber_id in enumerate(subscriber_ids)
        for offset in (0, 1)
    ]


def _generate_bill(rng):
    return bill(
        _sample_skewed_key(rng, 5, [2**63 - 1, *range(-1, 400)]),
        rng.choice(
            ["0.00", "-50.00", "10.00", "10.00", "30.00", "30.01", "999.99"] * 30
            + ["9999999999.99"]
        ),
        subscriber_id=_sample_skewed_key(rng, 7, [*_SUBSCRIBER_IDS, 999]),
        bill_date=_generate_timestamp(rng, _CHANGE_DAYS),
        status=rng.choice(
            ["unpaid", "unpaid", "paid", "paid", "PAID", "unpaid ", "disputed"]
        ),
        ts_ms=_generate_timestamp(rng, _CHANGE_DAYS),
    )


def _generate_tower(rng):
    tower_id = rng.choice([17, *_TOWER_IDS])
    return tower(
        tower_id,
        location=rng.choice(["Hill", "", "[Quay]"]),
        capacity=rng.choice([-1, 0, 1, 2, 3, 2**31 - 1]),
        region=rng.choice(_REGIONS),
        ts_ms=_generate_timestamp(
            rng, _DAYS[3:] if tower_id % 4 == 0 else _CHANGE_DAYS
        ),
    )


def _add_duplicates(rng, rows):
    rows_with_duplicates = (
        rows
        + rng.choices(rows, k=len(rows) // 10)
        + [rng.choice(rows)] * (len(rows) // 10)
    )
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_snapshots(rng, change_log):
    rows = []
    for dumped_at in _SNAPSHOT_TIMES:
        visible_changes = sorted(
            (row for row in change_log if row["ts_ms"] <= dumped_at),
            key=lambda row: row["ts_ms"],
        )
        key_column, *attributes = list(change_log[0])[:-3]
        latest_by_key = {row[key_column]: row for row in visible_changes} | {
            5000: change_log[0] | {key_column: 5000}
        }
        for row in latest_by_key.values():
            if rng.random() < 0.9:
                null_override = (
                    {rng.choice(attributes): None} if rng.random() < 0.3 else {}
                )
                rows.append(row | null_override | {"dumped_at": dumped_at})
    return rows


def _topic(rng, generate_payload):
    payloads = (
        (
            rng.choice(_NON_OBJECT_PAYLOADS)
            if rng.random() < 0.08
            else json.dumps(generate_payload(rng))
        )
        for _ in range(500)
    )
    return [
        message(payload, _generate_timestamp(rng, _DAYS[:4])) for payload in payloads
    ]


def _corrupt_record(rng, record):
    if rng.random() < 0.4:
        field = rng.choice(list(record))
        record[field] = rng.choice(
            [
                *_EDGE_CASE_NUMBERS,
                "2025-02-30T10:00:00",
                "2025-03-18 10:00:00.5",
                "/4U=",
                "AQAAAAAA",
            ]
        )
        if rng.random() < 0.25:
            record[field.upper()] = record.pop(field)
    return record | ({"extra": {"nested": [1, 2]}} if rng.random() < 0.02 else {})


def _generate_call_payload(rng):
    start = _generate_timestamp(rng)
    record = {
        "call_id": str(uuid.UUID(int=rng.getrandbits(128))),
        "subscribers_id": _sample_skewed_key(rng, 7, _SUBSCRIBER_IDS),
        "call_start": start.isoformat(),
        "call_end": (start + timedelta(seconds=61.25)).isoformat(),
        "duration_sec": rng.randrange(300),
        "call_type": rng.choice(["voice", "sms", "video"]),
        "tower_id": _sample_skewed_key(rng, 17, _TOWER_IDS),
    }
    return _corrupt_record(rng, record)


def _generate_cdc_payload(rng, row):
    epoch = datetime(1970, 1, 1)
    encoders = {
        datetime: lambda value: (value - epoch) // timedelta(microseconds=1) + 999,
        date: lambda value: (value - epoch.date()).days,
        Decimal: lambda value: f"{value}{rng.choice(['', '5', '49'])}",
    }
    row_image = {
        name: encoders.get(type(value), lambda x: x)(value)
        for name, value in list(row.items())[:-3]
    }
    op = rng.choice(["c", "u", "u", "r", "d", "d"])
    images = {"before": None, "after": None} | {
        "before" if op == "d" else "after": _corrupt_record(rng, row_image)
    }
    envelope = images | {
        "op": op,
        "ts_ms": (row["ts_ms"] - epoch) // timedelta(milliseconds=1),
    }
    return _corrupt_record(rng, envelope) if rng.random() < 0.5 else envelope
