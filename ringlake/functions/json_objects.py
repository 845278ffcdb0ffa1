"""Strict JSON object parsing that preserves the original text of every value.

`from_json` alone is not enough for validation: it ignores trailing content, turns the number
`12345678.90` into `1.23456789E7`, and returns the same text for a nested object and for a string that
contains one. These ambiguous scalars are therefore rewritten as marked strings before parsing, and a
sentinel element is appended that the parser reaches only if the object has no trailing content.

A parsed object is a struct of `keys` and `values` in reverse member order, so that a duplicate key
resolves to its last value.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized so that a message cannot spoof the sentinel element.
_SENTINEL_KEY = secrets.token_hex(8)

# Valid JSON can contain this character only as an escape sequence, and strings that start with one get marked.
# A marked value has two markers, with either a number between them or a string's content after them.
_SCALAR_MARKER = "\x01"
_SCALAR_MARKER_PATTERN = r"\A\x01([^\x01]*)\x01"
_JSON_MARKER_PATTERN = r'(:\s*)(?:(")\\u0001\\u0001|"\\u0001([^\\]+)\\u0001")'

_STRING_BODY = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_AMBIGUOUS_SCALAR = r'(?:-0|-?[0-9]{1,19}+[0-9.eE]|"(?:[\[{]|\\u00))'
_MAY_CONTAIN_AMBIGUOUS_SCALAR = rf'"\s*:\s*{_AMBIGUOUS_SCALAR}'
_UP_TO_NEXT_AMBIGUOUS_SCALAR = rf'\G((?:"{_STRING_BODY}"|[^":]+|:(?!\s*{_AMBIGUOUS_SCALAR}))*+:\s*)(?:"({_STRING_BODY})"|({_NUMBER}))'


def parse_document(text: Column) -> Column:
    """Parse a JSON message. Select the result as a column, then pass that column to `get_root_object`."""
    marked_json = F.regexp_replace(
        text, _UP_TO_NEXT_AMBIGUOUS_SCALAR, r'$1"\\u0001$3\\u0001$2"'
    )
    lossless_json = F.when(
        text.rlike(_MAY_CONTAIN_AMBIGUOUS_SCALAR), marked_json
    ).otherwise(text)
    json_with_sentinel = F.concat(
        F.lit("["), lossless_json, F.lit(f',{{"{_SENTINEL_KEY}":null}}]')
    )
    return F.from_json(
        json_with_sentinel, "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )


def get_root_object(document: Column) -> Column:
    """Return the root object of a parsed message, or null unless the message was exactly one JSON object."""
    is_fully_parsed = (F.size(document) == 2) & F.map_contains_key(
        F.get(document, 1), _SENTINEL_KEY
    )
    members = F.get(document, 0)
    return F.when(is_fully_parsed & members.isNotNull(), _reverse_members(members))


def parse_nested_object(value: Column) -> Column:
    """Parse a value from `get_member` as a JSON object, or return null if it is not an object."""
    return F.when(
        value.startswith("{"),
        _reverse_members(F.from_json(value, "map<string,string>")),
    )


def get_member_names(json_object: Column) -> Column:
    return F.array_distinct(json_object["keys"])


def has_member(json_object: Column, name: str) -> Column:
    return F.array_contains(json_object["keys"], name)


def get_member(json_object: Column, name: Column | str) -> Column:
    """Return a member's value for `value_to_text`, `is_nested` or `parse_nested_object`; null if absent or JSON null."""
    return F.get(
        json_object["values"],
        F.array_position(json_object["keys"], name).cast("int") - 1,
    )


def is_nested(value: Column) -> Column:
    """Check whether a value from `get_member` is an object or an array."""
    return F.coalesce(F.substring(value, 1, 1).isin("{", "["), F.lit(False))


def value_to_text(value: Column) -> Column:
    """Return a string's content, a number or boolean as written, or the compact JSON of a nested value."""
    return (
        F.when(
            value.startswith(_SCALAR_MARKER),
            F.regexp_replace(value, _SCALAR_MARKER_PATTERN, "$1"),
        )
        .when(is_nested(value), F.regexp_replace(value, _JSON_MARKER_PATTERN, "$1$2$3"))
        .otherwise(value)
    )


def _reverse_members(members: Column) -> Column:
    return F.struct(
        F.reverse(F.map_keys(members)).alias("keys"),
        F.reverse(F.map_values(members)).alias("values"),
    )
