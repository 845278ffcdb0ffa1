"""Helpers for estimating DataFrame sizes and forcing shuffles that Spark would not otherwise plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIN_TASK_BYTES = 2**16
_MAX_SPLIT_BYTES = 2**27
_MAX_TASKS_PER_SPLIT = 8


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, based on input file sizes. It is very large if statistics are missing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def hide_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide any existing partitioning by `keys` from the planner without changing the data.

    This forces a shuffle for the next join or window on these keys, which even `repartition` does not
    guarantee. It matters in two cases:

    - The rows of a hot key can only be split by a shuffle.
    - Spark 4.1 skips the shuffle after a union of co-partitioned inputs, but may then fail to keep
      their partitions aligned. A window over such a union would see only part of a key's rows.
    """
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def repartition_scan(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a plain scan if it has too few splits to use the available cores.

    Spark sizes splits by compressed bytes, which is too coarse when per-row processing is expensive.
    Inputs that are tiny, large or of unknown size are not shuffled.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    if not 2 * _MIN_TASK_BYTES <= size_bytes <= num_cores * _MAX_SPLIT_BYTES:
        return df
    num_splits = df.rdd.getNumPartitions()
    num_tasks = min(
        num_cores, size_bytes // _MIN_TASK_BYTES, num_splits * _MAX_TASKS_PER_SPLIT
    )
    return df.repartition(num_tasks, *partition_cols) if num_tasks > num_splits else df
