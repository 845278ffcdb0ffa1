"""Table storage layouts: schema, partitioning and sort order."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql.types import StructType


class Partitioning(NamedTuple):
    """A partition column and the SQL expression that computes its string value for each row."""

    column: str
    value: str


def by_day(timestamp_col: str) -> Partitioning:
    """Partition by the date of `timestamp_col`. Partition values are `yyyy-MM-dd`, or `undated` for nulls."""
    return Partitioning("day", f"coalesce(string(date({timestamp_col})), 'undated')")


def days_within(
    partitions: Collection[str], first_day: date | None, last_day: date | None = None
) -> set[str]:
    """Return the `by_day` partitions in an inclusive date range. `undated` is included only if no bound is set."""
    if not first_day and not last_day:
        return set(partitions)
    lower_bound = (first_day or date.min).isoformat()
    upper_bound = (last_day or date.max).isoformat()
    return {day for day in partitions if lower_bound <= day <= upper_bound}


@dataclass(frozen=True)
class Layout:
    """A table's schema and partitioning. Rows are sorted by `order` across files, or by `file_order` within each."""

    schema: StructType
    partition: Partitioning | None = None
    order: tuple[str, ...] = ()
    file_order: tuple[str, ...] = ()
