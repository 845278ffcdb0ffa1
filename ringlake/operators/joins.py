"""Joins against lookup tables and stored state."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlake.operators.partitioning import hide_partitioning

_MAX_BLOCKS = 4096
_MAX_RANGES = 32


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join using Spark's skew join optimization, for facts too expensive to sample with `join_dimension`.

    The optimization applies only if both sides come directly from a shuffle, which Spark would otherwise
    skip for a lookup that was just grouped by the join key.
    """
    return facts.join(hide_partitioning(lookup, keys), list(keys), how)


def matching(stored: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the stored rows whose keys occur in `df`. If `df` has few keys, `stored` is scanned but not shuffled."""
    return join_lookup(stored, df.select(*keys).distinct(), keys, "left_semi")


def build_key_range_filter(df: DataFrame, key: str, block: int = 1024) -> Column:
    """Build a range predicate covering every value of the integer `key` in `df`, for Parquet data skipping.

    Non-empty blocks of values are merged into a few ranges, split at the widest gaps. If the keys span
    thousands of blocks, little data could be skipped, so the predicate is always true.
    """
    blocks = (
        df.groupBy(F.expr(f"{key} DIV {block}"))
        .agg(F.min(key), F.max(key))
        .take(_MAX_BLOCKS + 1)
    )
    if len(blocks) > _MAX_BLOCKS:
        return F.lit(True)
    bounds = sorted((low, high) for _, low, high in blocks if low is not None)
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = sorted({0, *indices_by_gap[: _MAX_RANGES - 1], len(bounds)})
    ranges = (
        F.col(key).between(bounds[start][0], bounds[end - 1][1])
        for start, end in zip(splits, splits[1:])
    )
    return functools.reduce(
        operator.or_,
        ranges,
        F.isnull(key) if len(bounds) < len(blocks) else F.lit(False),
    )


def filter_new_rows(df: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys are not in `stored`, using null-safe equality.

    `stored` is first filtered to the incoming keys, because an anti-join cannot broadcast its left side.
    """
    key_aliases = {key: f"_stored_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    existing_keys = (
        stored.select(*keys)
        .withColumnsRenamed(key_aliases)
        .join(df.select(*keys), join_condition, "left_semi")
    )
    return df.join(existing_keys, join_condition, "left_anti")


def replace_by_key(
    stored: DataFrame, stale_keys: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `stored` with the rows matching `stale_keys` removed and `updates` appended."""
    return stored.join(stale_keys.select(*keys), list(keys), "left_anti").unionByName(
        updates.select(*stored.columns)
    )
