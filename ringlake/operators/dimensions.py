"""Dimension joins for large, skewed fact tables: broadcast if the dimension is known to be small, otherwise salted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.operators.partitioning import estimated_bytes
from ringlake.operators.versions import current_towers

MAX_BROADCAST_BYTES = 128 * 2**20

# Skip measuring the rows of tables below this file size. Spark's default broadcast threshold is slightly higher.
_SMALL_TABLE_BYTES = 8 * 2**20
_ROW_OVERHEAD_BYTES = 32
# Number of most frequent keys to salt. Any other key accounts for less than 1% of the fact rows.
_MAX_SALTED_KEYS = 100
_SAMPLE_FRACTION = 0.01


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    where: str = "true",
    like: DataFrame | None = None,
    is_small: bool | None = None,
) -> DataFrame:
    """Perform a skew-safe inner, left, semi or anti join on `key` and the SQL condition `where`.

    The strategy (broadcast or salted) is chosen up front, because adaptive query execution would only detect
    a small dimension after shuffling the facts. If `facts` is expensive to compute, pass a cheaper table with a
    similar key distribution as `like`. `is_small` accepts a precomputed result of `fits_in_broadcast`.
    """
    dimension = dimension.withColumnRenamed(key, "_key")
    condition = F.expr(f"{key} = _key AND ({where})")
    if fits_in_broadcast(dimension) if is_small is None else is_small:
        return facts.join(F.broadcast(dimension), condition, how).drop("_key")

    hot_keys = _find_hot_keys(facts if like is None else like, key)
    num_salts = 4 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The salt is a deterministic hash of the row, so a retried task sends each row to the same partition.
    salt = F.when(
        F.col(key).isin(hot_keys), F.pmod(F.hash(*facts.columns), num_salts)
    ).otherwise(0)
    all_salts = F.sequence(
        F.lit(0), F.when(F.col("_key").isin(hot_keys), num_salts - 1).otherwise(0)
    )
    return (
        facts.withColumn("_salt", salt)
        .join(
            dimension.withColumn("_for_salt", F.explode(all_salts)),
            condition & F.expr("_salt = _for_salt"),
            how,
        )
        .drop("_key", "_salt", "_for_salt")
    )


def with_current_tower(
    rows: DataFrame, tower_log: DataFrame, how: str = "inner"
) -> DataFrame:
    """Enrich each row with its tower's current region, location and capacity."""
    return join_dimension(rows, current_towers(tower_log), "tower_id", how)


def fits_in_broadcast(dimension: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the dimension fits within `MAX_BROADCAST_BYTES`."""
    if dimension.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-"):
        return False
    if is_small_by_file_size(dimension):
        return True
    row_bytes = (
        F.octet_length(F.struct("*").cast("string"))
        + 8 * len(dimension.columns)
        + _ROW_OVERHEAD_BYTES
    )
    return (dimension.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def is_small_by_file_size(dimension: DataFrame) -> bool:
    """Return whether the source file sizes alone show that the dimension is small enough to broadcast."""
    return estimated_bytes(dimension) <= _SMALL_TABLE_BYTES


def _find_hot_keys(rows: DataFrame, key: str) -> list:
    key_counts = rows.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    return [
        row[key] for row in key_counts.orderBy(F.desc("count")).take(_MAX_SALTED_KEYS)
    ]
