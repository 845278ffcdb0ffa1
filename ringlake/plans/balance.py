"""Row count reconciliation: every bronze row must reach silver or quarantine, and gold must count every silver row."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.functions.times import day_of
from ringlake.plans.daily import catch_up
from ringlake.sources.lake import Lake

# Maps each control total to its table, timestamp column and SQL expression for calls per row.
_TOTALS = {
    "bronze_rows": ("bronze", "call_start", "1"),
    "silver_rows": ("silver", "call_start", "1"),
    "quarantined_rows": ("silver_quarantine", "call_start", "1"),
    "gold_calls": ("gold", "call_hour", "total_calls"),
}


def reconcile_layers(lake: Lake) -> DataFrame:
    """Count the calls in each layer by `call_date`, which is null for calls without a start time.

    `is_balanced` is false if a day has received calls since it was loaded, was only partially
    loaded, or has duplicate calls from joining every log version.
    """
    layers = (
        lake[table]
        .read()
        .select(
            day_of(time_col).alias("call_date"), F.expr(count_expr).alias(total_col)
        )
        for total_col, (table, time_col, count_expr) in _TOTALS.items()
    )
    return (
        functools.reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layers
        )
        .groupBy("call_date")
        .agg(
            *(
                F.coalesce(F.sum(total_col), F.lit(0)).alias(total_col)
                for total_col in _TOTALS
            )
        )
        .withColumn(
            "is_balanced",
            F.expr(
                "bronze_rows = silver_rows + quarantined_rows AND silver_rows = gold_calls"
            ),
        )
    )


def warm_layer_balance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load every stored day through bronze, silver and gold, then reconcile counts to detect lost or duplicated calls.

    Returns one row per day, plus one for calls without a start time.
    """
    lake = Lake(spark, target).import_exports(
        data_dir, "hot_calls", "subscriber_log", "tower_log"
    )
    catch_up(lake)
    return reconcile_layers(lake)
