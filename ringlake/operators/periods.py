"""Point-in-time joins of facts to validity periods or change log versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.operators.dimensions import join_dimension
from ringlake.operators.ordered import count_before, lead, with_window_measures
from ringlake.operators.versions import VERSION_ORDER
from ringlake.workspace import materialize

# Maximum number of periods, or blocks of periods, compared with each fact in a single join.
MAX_COMPARED = 64


def as_of_join(
    facts: DataFrame,
    change_log: DataFrame,
    key: str,
    at: str,
    columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Add `columns` from the version of `key` that was valid at each fact's time `at`.

    This is the log row with the greatest `ts_ms` at or before `at`, with ties broken by the greatest offset.
    Unmatched facts are dropped (`inner`) or get nulls (`left`).
    """
    versions = with_window_measures(
        change_log.select(key, *VERSION_ORDER, *columns),
        [key],
        VERSION_ORDER,
        drop_copies=True,
        position=count_before(),
        valid_to=lead("ts_ms"),
    )
    periods = versions.selectExpr(
        key, "position", "ts_ms AS valid_from", "valid_to", *columns
    )
    return period_join(facts, periods, key, at, max_rows_per_key(change_log, key), how)


def max_rows_per_key(rows: DataFrame, key: str) -> int:
    return rows.groupBy(key).count().agg(F.max("count")).first()[0] or 0


def period_join(
    facts: DataFrame,
    periods: DataFrame,
    key: str,
    at: str,
    max_periods: int,
    how: str = "inner",
) -> DataFrame:
    """Add the attributes of the period `[valid_from, valid_to)` that contains each fact's time `at`.

    Each key must have at most `max_periods` contiguous periods, numbered by `position` from 0.
    A null bound is open-ended.

    Comparing each fact with every period of a hot key would be quadratic, so the lookup is hierarchical:
    periods form blocks of 64, which form larger blocks of 64, and so on, searched from the top down. Only
    keys with long histories have more than one block, which keeps the extra joins small.
    """
    if max_periods <= MAX_COMPARED:
        return join_dimension(
            facts, periods.drop("position"), key, how, _period_condition(at)
        ).drop("valid_from", "valid_to")
    periods = materialize(periods)
    facts_with_block = _with_block(facts, periods, key, at, MAX_COMPARED, max_periods)
    return _join_within_block(facts_with_block, periods, key, at, how).drop("position")


def _period_condition(at: str) -> str:
    return f"(valid_from IS NULL OR {at} >= valid_from) AND (valid_to IS NULL OR {at} < valid_to)"


def _with_block(
    facts: DataFrame, periods: DataFrame, key: str, at: str, size: int, max_periods: int
) -> DataFrame:
    """Add `_block`, the index of the block of `size` periods that contains each fact's time."""
    if max_periods <= size:
        return facts.withColumn("_block", F.lit(0).cast("long"))
    later_blocks = (
        periods.filter(F.col("position") >= size)
        .groupBy(key, F.expr(f"position div {size} AS block"))
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "position").alias("valid_to"),
        )
        .withColumnRenamed("block", "position")
    )
    facts_with_parent_block = _with_block(
        facts, periods, key, at, size * MAX_COMPARED, max_periods
    )
    joined = _join_within_block(facts_with_parent_block, later_blocks, key, at, "left")
    return joined.withColumn("_block", F.coalesce("position", F.lit(0))).drop(
        "position"
    )


def _join_within_block(
    facts: DataFrame, periods: DataFrame, key: str, at: str, how: str
) -> DataFrame:
    """Join each fact to the period that contains its time, searching only within its `_block`."""
    facts = facts.withColumn("_place", F.expr(f"concat_ws(' ', {key}, _block)")).drop(
        "_block"
    )
    periods = periods.withColumn(
        "_place", F.expr(f"concat_ws(' ', {key}, position div {MAX_COMPARED})")
    ).drop(key)
    return join_dimension(facts, periods, "_place", how, _period_condition(at)).drop(
        "_place", "valid_from", "valid_to"
    )
