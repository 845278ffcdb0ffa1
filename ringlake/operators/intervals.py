"""Time-range operators whose cost scales with input and output size, even within a single key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlake.functions.times import second_number
from ringlake.operators.joins import join_lookup
from ringlake.operators.ordered import with_window_measures, sum_before
from ringlake.operators.partitioning import hide_partitioning

# Time cells are 2 ** 8 seconds wide at the finest scale and 2 ** 4 times wider at each coarser scale.
_FINEST_CELL_BITS = 8
_SCALE_BITS = 4


def totals_before(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    id_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add to each probe the running totals of `measures` over strictly earlier events with the same key.

    Both DataFrames must have the `key` column and a time column `at`; `id_cols` distinguish probes with
    the same key and time. A range sum is the difference between the totals at its endpoints, so ranges
    can overlap and no range join against the events is needed.
    """
    event_totals = events.groupBy(key, "at").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    timeline = probes.withColumn("_is_event", F.lit(False)).unionByName(
        event_totals.withColumn("_is_event", F.lit(True)), allowMissingColumns=True
    )
    sample_source = probes.select(key, "at", *id_cols).unionByName(
        events.select(key, "at"), allowMissingColumns=True
    )
    running_totals = with_window_measures(
        hide_partitioning(timeline, [key]),
        [key],
        ["at", "_is_event", *id_cols],
        like=sample_source.withColumn("_is_event", F.lit(False)),
        **{f"_total_{name}": sum_before(name) for name in measures},
    )
    return running_totals.filter("NOT _is_event").select(
        *probes.columns, *(F.col(f"_total_{name}").alias(name) for name in measures)
    )


def find_overlapping_pairs(
    intervals: DataFrame, key: str, side: str, start: str, end: str, id_col: str
) -> DataFrame:
    """Find pairs of overlapping intervals with the same key and different `side` values.

    Returns `key` and the structs `first` and `second`, ordered by start and then `id_col`. Intervals
    are end-exclusive and must have a positive length.

    Two intervals overlap if the second starts inside the first, which allows a binned range join. Each
    interval is exploded into the few time cells it covers, at a scale based on its length, and joined only
    to intervals on other sides that start in those cells. Same-side rows are never paired, even in dense cells.
    """
    duration = second_number(end) - second_number(start) + 1
    scale = F.greatest(
        F.floor((F.log2(duration) - _FINEST_CELL_BITS) / _SCALE_BITS), F.lit(0)
    )
    scaled = intervals.select(
        key,
        F.struct(start, id_col, end, side).alias("row"),
        (scale * _SCALE_BITS + _FINEST_CELL_BITS).cast("int").alias("cell_bits"),
    )
    join_keys = [key, "cell_bits", "cell"]

    covered_cells = scaled.select(
        key,
        "cell_bits",
        F.explode(F.sequence(_time_cell(start), _time_cell(end))).alias("cell"),
        F.col("row").alias("first"),
    )
    start_cells = join_lookup(
        scaled.drop("cell_bits"), scaled.select(key, "cell_bits").distinct(), [key]
    ).select(
        key,
        "cell_bits",
        _time_cell(start).alias("cell"),
        F.col(f"row.{side}").alias("side"),
        F.col("row").alias("second"),
    )
    candidates = join_lookup(
        covered_cells, start_cells.select(*join_keys, "side").distinct(), join_keys
    ).filter(f"first.{side} != side")
    pairs = candidates.join(start_cells, [*join_keys, "side"]).filter(
        f"first < second AND second.{start} < first.{end}"
    )
    return pairs.select(key, "first", "second")


def _time_cell(field: str) -> Column:
    return F.call_function(
        "shiftright", second_number(f"row.{field}"), F.col("cell_bits")
    )
