"""Identity resolution for subscriber accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.operators.dimensions import join_dimension
from ringlake.operators.graphs import connected_components
from ringlake.schemas import MISSING_TEXT
from ringlake.sources.datasets import read_table


def find_linked_accounts(subscriber_log: DataFrame) -> DataFrame:
    """Group subscribers into connected components by shared phone numbers, current or historical.

    Each account is linked only to the lowest subscriber ID with the same number. This produces one edge
    per account rather than one per pair, even when many accounts have used the number.
    """
    has_phone_number = ~F.col("phone_number").isin(MISSING_TEXT, "")
    subscriber_phones = subscriber_log.filter(has_phone_number).select(
        "phone_number", "subscriber_id"
    )
    shared_phones = (
        subscriber_phones.groupBy("phone_number")
        .agg(
            F.min("subscriber_id").alias("target"),
            F.max("subscriber_id").alias("highest"),
        )
        .filter("target < highest")
    )
    edges = join_dimension(subscriber_phones, shared_phones, "phone_number").selectExpr(
        "subscriber_id AS source", "target"
    )
    components = connected_components(edges).withColumnRenamed("node", "subscriber_id")
    return (
        subscriber_log.select("subscriber_id")
        .distinct()
        .join(components, "subscriber_id", "left")
        .selectExpr(
            "subscriber_id",
            "coalesce(component, subscriber_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a current or historical phone number.

    Links are transitive. Every subscriber is returned with the lowest ID in its group as `group_id`. An unlinked
    subscriber forms a group of one.
    """
    return find_linked_accounts(read_table(spark, data_dir, "subscriber_log"))
