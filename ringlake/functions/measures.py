"""Numeric and comparison expressions shared by several reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringlake.schemas import DOUBLE, MONEY_TOTAL


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null if the denominator is 0."""
    return F.try_divide(F.col(numerator).cast(DOUBLE), F.col(denominator).cast(DOUBLE))


def utilization(load: str, capacity: str = "capacity") -> Column:
    """Return the ratio of load to capacity, or null unless the capacity is positive."""
    return F.when(F.col(capacity) > 0, safe_divide(load, capacity))


def coalesce_to_zero(*columns: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that replaces nulls with 0, preserving each column's type."""
    return {column: F.coalesce(column, F.lit(0)) for column in columns}


def total_amount(status: str | None = None) -> Column:
    """Return the exact sum of `amount`, optionally filtered by status, or 0 if no bills match."""
    amount = (
        F.col("amount")
        if status is None
        else F.when(F.col("status") == status, F.col("amount"))
    )
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def differing_fields(left: Column, right: Column, field_names: Iterable[str]) -> Column:
    """Return the sorted, comma-separated names of fields that differ between two structs, using null-safe equality."""
    return F.concat_ws(
        ",",
        *(
            F.when(~left[name].eqNullSafe(right[name]), name)
            for name in sorted(field_names)
        ),
    )
