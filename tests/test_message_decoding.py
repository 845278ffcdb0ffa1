"""Test decoding of missing and malformed fields. All messages, including the corrupt ones, are synthetic."""

import base64
from datetime import date, datetime
from decimal import Decimal

import pytest

from ringlake.messages.audits import decoded_amounts
from ringlake.messages.feeds import FEEDS
from tests.support.frames import collect_sorted_tuples
from tests.support.rows import create_input_df, message

ABSENT = object()
REJECTED = object()

_VALID_RECORDS = {
    "call_topic": {},
    "subscriber_topic": {"subscriber_id": 1, "join_date": 1},
    "billing_topic": {"bill_id": 1, "bill_date": 1},
    "tower_topic": {"tower_id": 1},
}

# Test cases per topic: (field name, raw value, expected decoded value).
_CASES = {
    "call_topic": [
        *(("call_id", blank, "NULL") for blank in (ABSENT, None, "")),
        ("call_id", " it's ", " it's "),
        ("call_id", 1.5, "1.5"),
        *(("call_type", blank, None) for blank in (ABSENT, None, "")),
        *(("subscribers_id", blank, 0) for blank in (ABSENT, None)),
        *(
            ("subscribers_id", raw_value, 12)
            for raw_value in (12, "12", " +12 ", "0" * 30 + "12")
        ),
        *(
            ("subscribers_id", invalid, REJECTED)
            for invalid in ("", "1 2", "\t12", 12.0, "1e2", "١٢", True, [12], 2**63)
        ),
        ("tower_id", -(2**63), -(2**63)),
        ("duration_sec", 2**31 - 1, 2**31 - 1),
        ("duration_sec", 2**31, REJECTED),
        *(("call_start", blank, None) for blank in (ABSENT, None, "")),
        (
            "call_start",
            "2025-03-09T02:30:59.999999999",
            datetime(2025, 3, 9, 2, 30, 59),
        ),
        ("call_start", "0001-01-01 00:00:00", datetime.min),
        *(
            ("call_end", invalid, REJECTED)
            for invalid in (
                "2025-02-29T10:00:00",
                "2025-03-01T24:00:00",
                "2025-03-01T10:00:60",
                "2025-03-01",
                " ",
                5,
            )
        ),
        *(
            ("call_end", f"2025-03-01T10:00:00{suffix}", REJECTED)
            for suffix in ("Z", "+02:00", ".", " ", "\n")
        ),
    ],
    "subscriber_topic": [
        *(("name", blank, "NULL") for blank in (ABSENT, None, "")),
        ("name", 'Ana O\'Test "Jr"\n', 'Ana O\'Test "Jr"\n'),
        ("subscriber_id", ABSENT, 0),
        *(("subscriber_id", invalid, REJECTED) for invalid in (None, "", "x")),
        ("join_date", ABSENT, date(1970, 1, 1)),
        ("join_date", "-719162", date.min),
        ("join_date", 2932896, date.max),
        *(
            ("join_date", invalid, REJECTED)
            for invalid in (None, "", "2024-01-01", -719163, 2932897)
        ),
    ],
    "billing_topic": [
        *(("status", blank, "unpaid") for blank in (ABSENT, None, "")),
        ("amount", ABSENT, Decimal(0)),
        ("amount", 12345678.9, Decimal("12345678.90")),
        ("amount", " -1.005 ", Decimal("-1.01")),
        ("amount", "1.00" + "4" + "9" * 60, Decimal("1.00")),
        ("amount", "9999999999.994", Decimal("9999999999.99")),
        *(
            ("amount", invalid, REJECTED)
            for invalid in (None, "", "1.", ".5", "1e2", "/4U=", "9999999999.995")
        ),
        ("bill_date", 1999, datetime(1970, 1, 1, 0, 0, 0, 1000)),
        ("bill_date", -1, datetime(1969, 12, 31, 23, 59, 59, 999000)),
        *(
            ("bill_date", invalid, REJECTED)
            for invalid in (ABSENT, None, "", 2**63 - 1, -(2**63))
        ),
    ],
    "tower_topic": [
        *(("location", blank, "") for blank in (ABSENT, "")),
        ("location", None, REJECTED),
        ("region", None, REJECTED),
        ("capacity", ABSENT, 0),
        *(("capacity", invalid, REJECTED) for invalid in (None, "", 2**31)),
    ],
}


def _decode(spark, topic, payloads):
    decoded_df = FEEDS[topic].decode(
        create_input_df(spark, topic, map(message, payloads))
    )
    return decoded_df.orderBy("msg_offset").toArrow().to_pylist()


@pytest.mark.parametrize("topic", _CASES)
def test_fields_are_cast_defaulted_or_rejected(spark, topic):
    def build_payload(field, raw_value):
        record = {
            key: value
            for key, value in (_VALID_RECORDS[topic] | {field: raw_value}).items()
            if value is not ABSENT
        }
        return (
            record
            if topic == "call_topic"
            else {"after": record, "op": "u", "ts_ms": 0}
        )

    rows = _decode(
        spark,
        topic,
        [build_payload(field, raw_value) for field, raw_value, _ in _CASES[topic]],
    )
    for (field, raw_value, expected), row in zip(_CASES[topic], rows, strict=True):
        if expected is REJECTED:
            assert row["reason"] == field, (field, raw_value)
        else:
            assert (row["reason"], row[field]) == (None, expected), (field, raw_value)


def test_envelope_validation_reports_first_error(spark):
    cases = [
        (None, "payload", False),
        ('{"after": {}', "payload", False),
        ({"op": "d", "before": {"tower_id": 1}, "after": None}, None, True),
        ({"AFTER": {}}, None, True),
        ({"after": "{}"}, "after", False),
        ({"after": {"tower_id": None}}, "ts_ms", False),
        ({"after": {}, "ts_ms": 253402300800000}, "ts_ms", False),
        (
            {"after": {"region": None, "tower_id": None}, "ts_ms": "5"},
            "tower_id",
            False,
        ),
        ({"after": {}, "ts_ms": 5}, None, False),
    ]
    rows = _decode(spark, "tower_topic", [payload for payload, _, _ in cases])
    assert [(row["reason"], row["skipped"]) for row in rows] == [
        (reason, skipped) for _, reason, skipped in cases
    ]
    assert (rows[-1]["op"], rows[-1]["ts_ms"]) == (
        "None",
        datetime(1970, 1, 1, 0, 0, 0, 5000),
    )


def test_binary_amounts_round_trip(spark):
    limit = 10**12
    cases = [
        (cents, num_bytes)
        for cents in (
            0,
            1,
            -1,
            127,
            128,
            -128,
            -129,
            -123,
            limit - 1,
            1 - limit,
            limit,
            -limit,
            2**63,
            -(2**100),
        )
        for num_bytes in (1, 2, 5, 7, 8, 10, 20)
        if -(256**num_bytes) <= 2 * cents < 256**num_bytes
    ]
    encoded_amounts = [
        base64.b64encode(cents.to_bytes(num_bytes, signed=True)).decode()
        for cents, num_bytes in cases
    ]
    messages_df = create_input_df(
        spark,
        "billing_topic",
        [message({"after": {"amount": amount}}) for amount in encoded_amounts],
    )
    expected = [
        ("base64", Decimal(cents) / 100 if abs(cents) < limit else None)
        for cents, _ in cases
    ]
    assert [
        row[1:] for row in collect_sorted_tuples(decoded_amounts(messages_df))
    ] == expected


def test_ambiguous_amount_encoding_defaults_to_plain(spark):
    expected_encodings = {
        "1234": "plain",
        "+123": "plain",
        "1e10": "base64",
        "": "invalid",
        "AA=A": "invalid",
        "/4U= ": "invalid",
    }
    messages_df = create_input_df(
        spark,
        "billing_topic",
        [message({"after": {"amount": amount}}) for amount in expected_encodings],
    )
    assert [
        encoding
        for _, encoding, _ in collect_sorted_tuples(decoded_amounts(messages_df))
    ] == list(expected_encodings.values())
