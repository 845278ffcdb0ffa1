"""Select the latest or earliest version of each key in a change log."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Versions are ordered by change timestamp, with the message offset as the tiebreaker.
VERSION_ORDER = ("ts_ms", "msg_offset")


def latest(
    change_log: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *extra_aggs: Column,
    order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return one row per key with `columns` from its latest version, plus any `extra_aggs` over all versions.

    Uses an aggregation rather than a ranking window, so each task shuffles only one row per key.
    """
    return _select_version(F.max_by, change_log, keys, columns, extra_aggs, order)


def earliest(
    change_log: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *extra_aggs: Column,
    order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the earliest version of each key. See `latest` for details."""
    return _select_version(F.min_by, change_log, keys, columns, extra_aggs, order)


def current_subscribers(subscriber_log: DataFrame, *columns: str) -> DataFrame:
    return latest(subscriber_log, ["subscriber_id"], columns)


def current_bills(billing_log: DataFrame, *columns: str) -> DataFrame:
    return latest(billing_log, ["bill_id"], columns)


def current_towers(tower_log: DataFrame) -> DataFrame:
    """Return the latest `tower_region`, `tower_location` and `capacity` for each `tower_id`."""
    towers = latest(tower_log, ["tower_id"], ["region", "location", "capacity"])
    return towers.withColumnsRenamed(
        {"region": "tower_region", "location": "tower_location"}
    )


def _select_version(
    agg_func: Callable[[Column, Column], Column],
    change_log: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    extra_aggs: Sequence[Column],
    order: Sequence[str],
) -> DataFrame:
    selected = change_log.groupBy(*keys).agg(
        agg_func(F.struct(*columns), F.struct(*order)).alias("_version"), *extra_aggs
    )
    return selected.select(
        *("_version.*" if name == "_version" else name for name in selected.columns)
    )
