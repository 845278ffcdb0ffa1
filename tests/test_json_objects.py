"""Test that JSON parsing is as strict as Python's parser. All messages, including corrupt ones, are synthetic."""

import json
import random

import pytest

from ringlake.messages.audits import envelope_fields
from ringlake.messages.calls import decode_calls
from ringlake.messages.changes import SUBSCRIBERS, decode_row_images
from ringlake.messages.fields import with_message
from tests.support.frames import collect_sorted_tuples, values
from tests.support.rows import create_input_df, message

_KEYS = [
    '"a"',
    '"A"',
    '"b"',
    '""',
    '"a.b"',
    r'"\u0061"',
    r'"q\":1.5"',
    '"é"',
    '"after"',
]
_SCALARS = [
    *(
        "null",
        "true",
        "false",
        "0",
        "-0",
        "12",
        "12.0",
        "1.50",
        "1e2",
        "-1E+400",
        "12345678.90",
        str(2**70),
    ),
    *(
        '""',
        '" "',
        '"x"',
        '"12"',
        '"{}"',
        '"[1]"',
        r'"\u007b"',
        r'"\u0001x"',
        r'"a\"b\\"',
        r'"\":1.50"',
        '"😀"',
    ),
]
_CORRUPTION_FRAGMENTS = [
    *"{}[]\",:\\ \n\t\x01/.eE-+01'",
    "NaN",
    "tru",
    "//",
    "}{",
    "},{",
    "}]",
    "",
]


def _generate_json_value(rng, depth):
    random_draw = rng.random()
    if depth and random_draw < 0.15:
        return _generate_json_object(rng, depth - 1)
    if depth and random_draw < 0.25:
        return f"[{','.join(_generate_json_value(rng, depth - 1) for _ in range(rng.randrange(3)))}]"
    return rng.choice(_SCALARS)


def _generate_json_object(rng, depth):
    separators = [":", ":", ": ", " :\n"]
    members = (
        f"{rng.choice(_KEYS)}{rng.choice(separators)}{_generate_json_value(rng, depth)}"
        for _ in range(rng.randrange(5))
    )
    return f"{{{','.join(members)}}}"


def _generate_envelope(rng):
    keys = rng.choices(["before", "after", "after", "other"], k=rng.randrange(4))
    members = (
        f'"{key}":{_generate_json_object(rng, 2) if rng.random() < 0.8 else _generate_json_value(rng, 1)}'
        for key in keys
    )
    text = f"{{{','.join(members)}}}"
    while rng.random() < 0.4:
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(_CORRUPTION_FRAGMENTS)
            + text[position + rng.choice([0, 0, 1, 2, 1000]) :]
        )
    return text


def _parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            text, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _extract_expected_fields(row):
    envelope = _parse_json_object(row["payload"]) or {}
    for side in ("before", "after"):
        if isinstance(envelope.get(side), dict):
            for name, value in envelope[side].items():
                is_nested = isinstance(value, dict | list)
                text = json.dumps(value) if isinstance(value, bool) else value
                yield row["msg_offset"], side, name, (
                    None if is_nested else text
                ), is_nested


def _assert_matches_python_parser(spark, payloads):
    rows = [message(payload) for payload in payloads]
    messages_df = create_input_df(spark, "billing_topic", rows)
    valid_payloads = values(
        with_message(messages_df).filter("message IS NOT NULL"), "payload"
    )
    assert set(valid_payloads) == {
        payload for payload in payloads if _parse_json_object(payload) is not None
    }
    fields = collect_sorted_tuples(
        envelope_fields(messages_df),
        "msg_offset",
        "side",
        "field_name",
        "field_value",
        "is_nested",
    )
    assert fields == sorted(
        field for row in rows for field in _extract_expected_fields(row)
    )


def test_parsing_matches_python_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    _assert_matches_python_parser(
        spark, [_generate_envelope(rng) for _ in range(20_000)]
    )


def test_nested_json_in_string_field_is_preserved(spark):
    nested_json = r'{"first":"Émile","h":1.80,"s":"[1]","c":"\u0001x","q":":\"\u00011\u0001","l":[{"n":-0},"\u0001\u0001"]}'
    changes_df = create_input_df(
        spark,
        "subscriber_topic",
        [message(f'{{"ts_ms":0,"after":{{"name":{nested_json}}}}}')],
    )
    assert values(decode_row_images(changes_df, SUBSCRIBERS), "name") == [nested_json]
    calls_df = create_input_df(
        spark,
        "call_topic",
        [message(f'{{"call_type":{nested_json}}}'.replace("É", r"É"))],
    )
    assert values(decode_calls(calls_df), "call_type") == [nested_json]


@pytest.mark.parametrize(
    "payload",
    [
        pytest.param(
            '{"after":{"a":"' + r"\\ \" " * 50_000 + '","b":1.50}}', id="many escapes"
        ),
        pytest.param(
            '{"after":{' + "".join(f'"k{n}":"v",' for n in range(5_000)) + '"b":1.50}}',
            id="many keys",
        ),
        pytest.param(
            '{"after":{"a":' + "[" * 200 + "1.0" + "]" * 200 + "}}", id="deep nesting"
        ),
        pytest.param('{"after":{"a":"' + ": 1" * 50_000, id="long and cut off"),
        pytest.param(
            '{"after":{"a":1}},{"end of message":null}] ',
            id="object and bracket behind it",
        ),
    ],
)
def test_parsing_matches_python_on_pathological_payloads(spark, payload):
    _assert_matches_python_parser(spark, [payload])
