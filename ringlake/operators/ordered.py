"""Skew-resistant window functions that spread a hot key across tasks.

A standard window sorts all rows of a key in one task. This module range-partitions each hot key into
slices, evaluates the window per slice, and uses one summary row per slice to carry values over from
neighbouring slices. Slice boundaries come from a sample and affect only load balancing: results are
exact for any boundaries. Without hot keys, a standard window is used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ringlake.operators.partitioning import estimated_bytes, hide_partitioning
from ringlake.workspace import cached

# Session config: the target average number of rows per slice, subject to the boundary limit.
SLICE_ROWS_CONF = "spark.ringlake.sliceRows"
_DEFAULT_SLICE_ROWS = 5_000

# A key is sliced only if it gets this many boundaries, i.e. only if it would fill half a shuffle partition.
_MIN_BOUNDARIES_PER_KEY = 32
# The boundary limit caps the size of everything this module collects or broadcasts.
_BOUNDARIES_PER_PARTITION = 64
_MAX_BOUNDARIES = 250_000
# Spark adds the partition index to the seed, so keep this far from the first sample's seed.
_DOWNSAMPLING_SEED = 2**40


@dataclass(frozen=True)
class WindowMeasure:
    """A value computed for each row from the other rows with the same key.

    `over` evaluates it in a window that excludes the current row, so the same function works both
    within a slice and across slices. `summarise` aggregates a slice to one value, given the rows'
    sort keys, and `merge` combines the within-slice and cross-slice results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce


def lag(column: str) -> WindowMeasure:
    """Return a measure for the previous row's `column`, or null for the first row. `column` must not contain nulls."""
    return WindowMeasure(
        F.col(column), lambda value, window: F.lag(value).over(window), F.max_by
    )


def lead(column: str) -> WindowMeasure:
    """Return a measure for the next row's `column`, or null for the last row. `column` must not contain nulls."""
    return WindowMeasure(
        F.col(column), lambda value, window: F.lead(value).over(window), F.min_by
    )


def sum_before(column: Column | str) -> WindowMeasure:
    """Return a measure for the sum of `column` over the preceding rows, or 0 for the first row."""
    return WindowMeasure(
        F.col(column) if isinstance(column, str) else column,
        lambda value, window: F.coalesce(
            F.sum(value).over(_preceding_frame(window)), F.lit(0)
        ),
        lambda value, _sort_key: F.sum(value),
        lambda within_slice, carryover: within_slice + F.coalesce(carryover, F.lit(0)),
    )


def count_before() -> WindowMeasure:
    """Return a measure for the number of preceding rows."""
    return sum_before(F.lit(1))


class _SliceBoundaries(NamedTuple):
    """Slice boundaries for hot keys. Held as constant data, so slice assignment is deterministic across task retries."""

    per_key: DataFrame
    most_per_key: int
    has_crowd: bool
    """Whether many rows share a sort key and therefore cannot be split by a boundary."""


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    drop_copies: bool = False,
    like: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each key's rows in ascending `order`.

    `order` must be unique within a key, except for exact duplicates if `drop_copies` is set. These are
    removed using the window's own sort or, if there are very many, by an aggregation before the window.

    If `rows` is expensive to compute, pass a cheaper DataFrame with a similar distribution of `keys` and
    `order` as `like`, and it will be sampled instead.
    """
    boundaries = _sample_boundaries(rows if like is None else like, keys, order)
    if drop_copies and boundaries and boundaries.has_crowd:
        rows, drop_copies = rows.distinct(), False
    window = Window.partitionBy(
        [*keys, "_slice"] if boundaries else list(keys)
    ).orderBy(*order)

    def deduplicate_if_needed(df: DataFrame) -> DataFrame:
        return _drop_duplicates(df, window, order) if drop_copies else df

    measure_cols = {
        name: measure.over(measure.value, window) for name, measure in measures.items()
    }
    if not boundaries:
        return deduplicate_if_needed(rows).withColumns(measure_cols)

    sliced = _assign_slices(hide_partitioning(rows, keys), keys, order, boundaries)
    within_slice = deduplicate_if_needed(sliced).withColumns(measure_cols)
    carryover = _compute_slice_carryover(
        deduplicate_if_needed(sliced.filter("_is_sliced")), keys, order, measures
    )
    merged_cols = (
        measure.merge(F.col(name), F.col(f"_outside_{name}"))
        .cast(within_slice.schema[name].dataType)
        .alias(name)
        for name, measure in measures.items()
    )
    return _left_join_null_safe(within_slice, carryover, [*keys, "_slice"]).select(
        *rows.columns, *merged_cols
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _drop_duplicates(
    rows: DataFrame, window: WindowSpec, order: Sequence[str]
) -> DataFrame:
    sort_key = F.struct(*order)
    flagged = rows.withColumn(
        "_is_copy", sort_key.eqNullSafe(F.lag(sort_key).over(window))
    )
    return flagged.filter("NOT _is_copy").drop("_is_copy")


def _sample_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> _SliceBoundaries | None:
    """Sample slice boundaries for each hot key in at most one pass. Returns None if there are no hot keys."""
    spark = rows.sparkSession
    rows_per_slice = int(spark.conf.get(SLICE_ROWS_CONF, str(_DEFAULT_SLICE_ROWS)))
    # Skip the sampling job if the input has fewer bytes than the minimum row count of a hot key.
    if estimated_bytes(rows) < rows_per_slice * _MIN_BOUNDARIES_PER_KEY:
        return None
    boundary_limit = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")) * _BOUNDARIES_PER_PARTITION,
        _MAX_BOUNDARIES,
    )
    with cached(
        rows.select(*keys, *order).sample(1 / rows_per_slice, seed=0)
    ) as sample:
        if (sample_size := sample.count()) < _MIN_BOUNDARIES_PER_KEY:
            return None
        hot_keys = (
            sample.sample(
                min(1.0, boundary_limit / sample_size), seed=_DOWNSAMPLING_SEED
            )
            .groupBy(*keys)
            .agg(
                F.sort_array(F.collect_set(F.struct(*order))).alias("_cuts"),
                F.count("*").alias("_drawn"),
            )
            .filter(F.col("_drawn") >= _MIN_BOUNDARIES_PER_KEY)
        )
        hot_keys_arrow = hot_keys.toArrow()
    if not hot_keys_arrow.num_rows:
        return None
    counts = [len(boundaries) for boundaries in hot_keys_arrow["_cuts"]]
    has_many_ties = any(
        sampled - count >= _MIN_BOUNDARIES_PER_KEY
        for sampled, count in zip(hot_keys_arrow["_drawn"].to_pylist(), counts)
    )
    return _SliceBoundaries(
        spark.createDataFrame(hot_keys_arrow, hot_keys.schema).drop("_drawn"),
        max(counts),
        has_many_ties,
    )


def _assign_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: _SliceBoundaries,
) -> DataFrame:
    """Add `_slice`, the number of the key's boundaries at or before the row, using binary search."""
    sliced = _left_join_null_safe(rows, boundaries.per_key, keys).withColumns(
        {"_position": F.struct(*order), "_slice": F.lit(0)}
    )
    for bit in reversed(range(boundaries.most_per_key.bit_length())):
        candidate = f"_slice + {2**bit}"
        step_expr = (
            f"if(try_element_at(_cuts, {candidate}) <= _position, {candidate}, _slice)"
        )
        sliced = sliced.withColumn("_slice", F.expr(step_expr))
    return sliced.withColumn("_is_sliced", F.col("_cuts").isNotNull()).drop(
        "_cuts", "_position"
    )


def _compute_slice_carryover(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Return one row per slice with each measure's carryover from the key's other slices."""
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(
            measure.summarise(measure.value, F.struct(*order)).alias(name)
            for name, measure in measures.items()
        )
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    carryover_cols = (
        measure.over(F.col(name), window).alias(f"_outside_{name}")
        for name, measure in measures.items()
    )
    return summaries.select(*keys, "_slice", *carryover_cols)


def _left_join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a broadcast lookup of at most about `_MAX_BOUNDARIES` entries. Null keys match, as in a window."""
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        F.broadcast(lookup.withColumnsRenamed(key_aliases)), join_condition, "left"
    ).drop(*key_aliases.values())
