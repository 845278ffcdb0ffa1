"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringlake.workspace import materialize

# Each bucket spans 2 ** 16 consecutive values.
_BUCKET_BITS = 16


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, percent: int, output_col: str
) -> DataFrame:
    """Compute the exact nearest-rank percentile (`percent` out of 100) of the integer `value_col` per group.

    The first pass builds a histogram and finds the bucket containing the target rank. The second pass
    counts individual values within that bucket. Only aggregated counts are sorted, never the input rows.
    """
    df = df.select(
        *keys, value_col, F.shiftright(value_col, _BUCKET_BITS).alias("bucket")
    )
    window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, "bucket")
        .count()
        .withColumns(
            {
                "through": F.sum("count").over(window.orderBy("bucket")),
                "total": F.sum("count").over(window),
            }
        )
    )
    rank_in_bucket = F.expr(f"(total * {percent} + 99) div 100 - (through - count)")
    target_buckets = histogram.withColumn("rank", rank_in_bucket).filter(
        "rank BETWEEN 1 AND count"
    )
    return (
        df.join(
            materialize(target_buckets.select(*keys, "bucket", "rank")),
            [*keys, "bucket"],
        )
        .groupBy(*keys, "rank", value_col)
        .count()
        .withColumn("through", F.sum("count").over(window.orderBy(value_col)))
        .filter("through >= rank")
        .groupBy(*keys)
        .agg(F.min(value_col).alias(output_col))
    )
