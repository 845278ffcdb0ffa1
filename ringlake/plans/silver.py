"""Silver layer: calls with a valid ID and start time, enriched with subscriber and tower attributes."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from enum import Enum
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.concurrency import run_concurrently
from ringlake.functions.calls import has_start, has_uuid, starts_within
from ringlake.operators.dimensions import (
    fits_in_broadcast,
    is_small_by_file_size,
    join_dimension,
)
from ringlake.operators.partitioning import repartition_scan
from ringlake.operators.periods import as_of_join
from ringlake.operators.versions import VERSION_ORDER, latest
from ringlake.schemas import CALL, SILVER
from ringlake.sources.datasets import read_table, read_tables, save_result
from ringlake.sources.lake import REJECTION_FLAGS, Lake
from ringlake.workspace import cached, materialize

# Map silver column names to their change log source columns. The first entry is the join key.
_SUBSCRIBER_COLUMNS = {
    "subscribers_id": "subscriber_id",
    "subscriber_name": "name",
    "plan_type": "plan_type",
}
_TOWER_COLUMNS = {
    "tower_id": "tower_id",
    "tower_location": "location",
    "tower_region": "region",
}
_IS_REJECTED = " OR ".join(REJECTION_FLAGS.names)


class VersionPolicy(Enum):
    """Controls which subscriber and tower versions a call is joined with."""

    LATEST = "latest"
    """Join the current versions."""

    AS_OF = "as-of"
    """Join the versions in effect at the call's start time, so reloading a day does not rewrite history."""

    ALL = "all"
    """Join every matching change log row, as a plain join would. This fans out calls into multiple rows."""


@dataclass(frozen=True)
class _Dimension:
    """Change log versions with silver column names, plus the name of the rejection flag for unmatched calls."""

    rows: DataFrame
    key: str
    attributes: list[str]
    flag: str

    @classmethod
    def of(
        cls,
        change_log: DataFrame,
        column_map: dict[str, str],
        flag: str,
        policy: VersionPolicy,
    ) -> _Dimension:
        key, *attributes = column_map
        df = change_log.selectExpr(
            *(f"{source} AS {alias}" for alias, source in column_map.items()),
            *VERSION_ORDER,
        )
        return cls(
            latest(df, [key], attributes) if policy is VersionPolicy.LATEST else df,
            key,
            attributes,
            flag,
        )

    @cached_property
    def is_small(self) -> bool:
        return fits_in_broadcast(self.rows)

    def join(
        self, calls: DataFrame, dimension_df: DataFrame, how: str, like: DataFrame
    ) -> DataFrame:
        """Join `calls` with `dimension_df`, which must be derived from this dimension's rows and be no larger."""
        return join_dimension(
            calls, dimension_df, self.key, how, like=like, is_small=self.is_small
        )


@dataclass(frozen=True)
class Dimensions:
    """The tower and subscriber dimensions used to enrich calls."""

    parts: tuple[_Dimension, ...]
    versions: VersionPolicy

    @classmethod
    def of_logs(
        cls,
        subscriber_log: DataFrame,
        tower_log: DataFrame,
        policy: VersionPolicy = VersionPolicy.LATEST,
    ) -> Dimensions:
        towers = _Dimension.of(tower_log, _TOWER_COLUMNS, "unknown_tower", policy)
        subscribers = _Dimension.of(
            subscriber_log, _SUBSCRIBER_COLUMNS, "unknown_subscriber", policy
        )
        return cls((towers, subscribers), policy)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        policy: VersionPolicy = VersionPolicy.LATEST,
    ) -> Dimensions:
        return cls.of_logs(
            *read_tables(spark, data_dir, "subscriber_log", "tower_log"), policy
        )

    @classmethod
    def of_lake(
        cls, lake: Lake, policy: VersionPolicy = VersionPolicy.LATEST
    ) -> Dimensions:
        """Load the lake's dimensions, materializing them if a pre-join size check would otherwise recompute them."""
        dimensions = cls.of_logs(
            lake["subscriber_log"].read(), lake["tower_log"].read(), policy
        )
        return (
            dimensions
            if all(is_small_by_file_size(dim.rows) for dim in dimensions.parts)
            else dimensions.stored()
        )

    @property
    def keeps_order(self) -> bool:
        """Whether both dimensions are small enough to broadcast, so enriched calls stay clustered by day."""
        return all(dim.is_small for dim in self.parts)

    def stored(self) -> Dimensions:
        """Return materialized dimensions, so a job that joins them repeatedly computes them only once."""
        materialized = run_concurrently(
            *(partial(materialize, dim.rows) for dim in self.parts)
        )
        return Dimensions(
            tuple(replace(dim, rows=df) for dim, df in zip(self.parts, materialized)),
            self.versions,
        )

    def enrich(self, calls: DataFrame) -> DataFrame:
        """Join `calls` with the dimensions to produce silver rows, dropping the calls that `rejected` returns."""
        df = calls.filter(has_start() & has_uuid()).select(*CALL.names)
        for dim in self.parts:
            if self.versions is VersionPolicy.AS_OF:
                df = as_of_join(df, dim.rows, dim.key, "call_start", dim.attributes)
            else:
                df = dim.join(
                    df, dim.rows.select(dim.key, *dim.attributes), "inner", like=calls
                )
        return _to_silver_schema(df)

    def rejected(self, calls: DataFrame) -> DataFrame:
        """Return the calls that fail silver validation, with one flag per rejection reason."""
        return (
            self.judge(calls)
            .filter(_IS_REJECTED)
            .select(*calls.columns, *REJECTION_FLAGS.names)
        )

    def judge(self, calls: DataFrame) -> DataFrame:
        """Add rejection flags, keeping one row per call. The `LATEST` policy also adds the dimension attributes."""
        df = calls.withColumns({"bad_call_id": ~has_uuid(), "no_start": ~has_start()})
        is_unmatched = F.isnull("known")
        if self.versions is VersionPolicy.AS_OF:
            is_unmatched |= has_start() & (F.col("call_start") < F.col("known"))
        for dim in self.parts:
            if self.versions is VersionPolicy.LATEST:
                lookup_df = dim.rows.withColumn("known", F.lit(True))
            else:
                lookup_df = dim.rows.groupBy(dim.key).agg(F.min("ts_ms").alias("known"))
            df = (
                dim.join(df, lookup_df, "left", like=calls)
                .withColumn(dim.flag, is_unmatched)
                .drop("known")
            )
        return df


def load_silver(
    lake: Lake,
    calls: DataFrame,
    dimensions: Dimensions,
    days: Collection[str] | None = None,
) -> None:
    """Overwrite the given day partitions (default: all) of silver and its quarantine table from `calls`.

    Missing tables are created with their declared schemas. Other partitions are unchanged, and reruns are idempotent.

    If joining the latest versions shuffles the calls, the result is cached and shared by both writes. If both
    dimensions are broadcast, each write runs its own scan, which is cheaper than caching every enriched call.
    """

    def write_tables(valid_calls: DataFrame, rejected_calls: DataFrame) -> None:
        run_concurrently(
            lambda: lake["silver"].replace(
                valid_calls, days, clustered=dimensions.keeps_order
            ),
            lambda: lake["silver_quarantine"].replace(rejected_calls, days),
        )

    if dimensions.versions is VersionPolicy.LATEST and not dimensions.keeps_order:
        with cached(dimensions.judge(calls)) as flagged_df:
            write_tables(
                _to_silver_schema(flagged_df.filter(f"NOT ({_IS_REJECTED})")),
                flagged_df.filter(_IS_REJECTED),
            )
    else:
        join_input = (
            repartition_scan(calls, "call_id")
            if dimensions.versions is VersionPolicy.ALL
            else calls
        )
        write_tables(dimensions.enrich(join_input), dimensions.rejected(calls))


def _to_silver_schema(df: DataFrame) -> DataFrame:
    return df.withColumn("call_id", F.lower("call_id")).select(*SILVER.names)


def daily_silver_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2025, 3, 18),
    target: str | None = None,
) -> DataFrame:
    """Load one day of silver by joining its calls with the full change logs, and return the table.

    Each call produces one row per combination of matching subscriber and tower log rows. The day's calls
    without a valid UUID or a dimension match are quarantined.
    """
    lake = Lake(spark, target)
    calls = read_table(spark, data_dir, "hot_calls").filter(
        starts_within(run_date, run_date)
    )
    load_silver(
        lake,
        calls,
        Dimensions.read(spark, data_dir, VersionPolicy.ALL),
        [run_date.isoformat()],
    )
    return lake["silver"].read()


def silver_enrich_latest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild all of silver using the current subscriber and tower attributes.

    Each call either produces one silver row or is quarantined. Silver is partitioned by day, so individual
    days can be overwritten later.
    """
    lake = Lake(spark, target)
    load_silver(
        lake, read_table(spark, data_dir, "hot_calls"), Dimensions.read(spark, data_dir)
    )
    return lake["silver"].read()


def silver_enrich_as_of(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all calls enriched with their subscriber and tower attributes as of the call's start time.

    Later dimension changes never affect these rows, so a backfill does not rewrite history. Calls that predate
    their subscriber's or tower's first version are dropped, as are those without a valid UUID or start time.
    """
    dimensions = Dimensions.read(spark, data_dir, VersionPolicy.AS_OF)
    return save_result(
        dimensions.enrich(read_table(spark, data_dir, "hot_calls")), target
    )


def silver_rejected_calls(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each message whose call fails silver validation, with its rejection reasons.

    The four flags are independent, so a call can have several set. Replayed messages are deduplicated.
    """
    calls = read_table(spark, data_dir, "hot_calls").select(
        "msg_offset", "call_id", "subscribers_id", "tower_id", "call_start"
    )
    return save_result(
        Dimensions.read(spark, data_dir).rejected(calls).distinct(), target
    )
