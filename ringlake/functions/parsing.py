"""Parse strings into typed values. Every parser returns null for malformed or out-of-range input."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringlake.functions.times import DAY, EPOCH, MILLISECOND, TICK, time_literal
from ringlake.schemas import BIGINT, INT, MONEY, TIME

# Spark's casts also accept tabs, exponents, time zones and partial dates, so validate the format first.
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?\z"
)
_BASE64 = r"\A(?=.)(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

# Twelve hex digits are enough for any valid amount and cannot overflow a bigint.
_MAX_HEX_DIGITS = 12


def parse_bigint(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast(BIGINT))


def parse_int(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast(INT))


def parse_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` with a `T` or space separator, truncating any fractional seconds."""
    return F.when(text.rlike(_TIME), F.substring_index(text, ".", 1).try_cast(TIME))


def parse_epoch_days(text: Column) -> Column:
    return F.date_from_unix_date(_parse_epoch_units(text, DAY).cast(INT))


def parse_epoch_millis(text: Column) -> Column:
    return F.timestamp_add(
        "MILLISECOND", _parse_epoch_units(text, MILLISECOND), time_literal(EPOCH)
    )


def parse_epoch_micros(text: Column) -> Column:
    """Parse epoch microseconds, flooring to the millisecond precision of the logs."""
    micros = _parse_epoch_units(text, TICK) - F.pmod(text.try_cast(BIGINT), F.lit(1000))
    return F.timestamp_add("MICROSECOND", micros, time_literal(EPOCH))


def is_decimal_text(text: Column) -> Column:
    return text.rlike(_DECIMAL)


def is_base64(text: Column) -> Column:
    return text.rlike(_BASE64)


def parse_amount(text: Column) -> Column:
    """Parse a decimal string, rounding to the nearest cent with ties away from zero."""
    return F.when(is_decimal_text(text), text.try_cast(MONEY))


def parse_binary_amount(text: Column) -> Column:
    """Parse an amount in cents from a base64-encoded, big-endian two's-complement integer of any width."""
    hex_digits = F.when(is_base64(text), F.hex(F.unbase64(text)))
    is_negative = hex_digits >= "8"
    # Inverting the bits of a negative number n gives -n - 1, which can be parsed as unsigned.
    unsigned_hex = F.when(
        is_negative, F.translate(hex_digits, "0123456789ABCDEF", "FEDCBA9876543210")
    ).otherwise(hex_digits)
    significant_digits = F.regexp_extract(
        unsigned_hex, rf"\A0*([0-9A-F]{{1,{_MAX_HEX_DIGITS}}})\z", 1
    )
    magnitude = F.conv(significant_digits, 16, 10).cast(BIGINT)
    cents = F.when(is_negative, -magnitude - 1).otherwise(magnitude)
    return (cents.cast("decimal(20,0)") / 100).try_cast(MONEY)


def parse_any_amount(text: Column) -> Column:
    """Parse a decimal or base64-encoded amount. Ambiguous input, such as `1234`, is treated as decimal."""
    return F.when(is_decimal_text(text), text.try_cast(MONEY)).otherwise(
        parse_binary_amount(text)
    )


def _parse_epoch_units(text: Column, unit: timedelta) -> Column:
    """Parse an integer count of units since the Unix epoch, returning null outside the years 1 to 9999."""
    epoch_units = text.try_cast(BIGINT)
    in_range = epoch_units.between(
        (datetime.min - EPOCH) // unit, (datetime.max - EPOCH) // unit
    )
    return F.when(text.rlike(_INTEGER) & in_range, epoch_units)
