"""The daily job: hot table to bronze, bronze to silver, silver to gold."""

from __future__ import annotations

import json
from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.operators.joins import matching
from ringlake.operators.versions import current_towers
from ringlake.plans.bronze import move_hot_to_bronze
from ringlake.plans.gold import hourly_gold
from ringlake.plans.silver import Dimensions, VersionPolicy, load_silver
from ringlake.sources.lake import Lake
from ringlake.sources.layouts import days_within
from ringlake.sources.tables import BATCH, Step, Table


def run_daily(
    lake: Lake,
    run_date: date | None = None,
    versions: VersionPolicy = VersionPolicy.LATEST,
) -> None:
    """Move all hot calls to bronze, then rebuild silver and gold for `run_date` (default: today in UTC).

    Each step creates its table with the declared schema if it is missing, and other days are unchanged.
    Every step overwrites its own output, so the job is idempotent and can resume after a failure at any point.
    """
    move_hot_to_bronze(lake)
    day = run_date or datetime.now(UTC).date()
    load_days(lake, [day.isoformat()], Dimensions.of_lake(lake, versions))


def catch_up(lake: Lake, versions: VersionPolicy = VersionPolicy.LATEST) -> set[str]:
    """Move all hot calls to bronze, then rebuild every day whose gold partition became stale since the last catch-up.

    A day is stale if it has new calls, or if new log rows resolve a quarantined call or change a tower. Gold
    therefore always matches a full refresh over the same input. Subscriber names and plans do not appear in
    gold, so changes to those alone reach earlier silver partitions only through a `backfill`.
    Returns the days that were loaded.
    """
    move_hot_to_bronze(lake)
    gold = lake["gold"].create()
    bronze = lake["bronze"]
    step = gold.next_step("catch-up")
    positions = {
        name: lake[name].position()
        for name in ("bronze", "subscriber_log", "tower_log")
    }
    checkpoint = json.loads(gold.memo(step.plus(-1)) or "{}")
    if positions == checkpoint:
        return set()
    new_steps = {
        name: [
            s for s in lake[name].steps() if not s.is_within(checkpoint.get(name, {}))
        ]
        for name in positions
    }
    dimensions = Dimensions.of_lake(lake, versions)
    days = bronze.partitions_of_steps(*new_steps["bronze"])
    if (
        new_steps["subscriber_log"] or new_steps["tower_log"]
    ) and days != bronze.partitions():
        days |= _find_stale_days(
            lake, dimensions, new_steps["subscriber_log"], new_steps["tower_log"]
        )
    if days := _record_pending_days(gold, step, days):
        load_days(lake, days, dimensions)
    gold.mark(step, json.dumps(positions))
    return days


def backfill(
    lake: Lake,
    first_day: date | None = None,
    last_day: date | None = None,
    versions: VersionPolicy = VersionPolicy.LATEST,
) -> set[str]:
    """Rebuild a date range (default: all days) from bronze, e.g. after a log repair. Returns the rebuilt days."""
    days = days_within(lake["bronze"].partitions(), first_day, last_day)
    load_days(lake, days, Dimensions.of_lake(lake, versions))
    return days


def load_days(lake: Lake, days: Collection[str], dimensions: Dimensions) -> None:
    """Overwrite the silver partitions for `days` from stored bronze, then the gold partitions from stored silver."""
    load_silver(lake, lake["bronze"].read(days), dimensions, days)
    lake["gold"].replace(hourly_gold(lake["silver"].read(days)), days)


def _record_pending_days(gold: Table, step: Step, days: set[str]) -> set[str]:
    """Record and return the days a catch-up is about to load, including those from its earlier attempts.

    An attempt that failed between silver and gold has already cleared the quarantined rows that identified them.
    """
    plan_step = gold.next_step("plan")
    planned_step_number, planned_days = json.loads(
        gold.memo(plan_step.plus(-1)) or "[null, []]"
    )
    days = days.union(planned_days) if planned_step_number == step.number else days
    gold.mark(plan_step, json.dumps([step.number, sorted(days)]))
    return days


def _find_stale_days(
    lake: Lake,
    dimensions: Dimensions,
    subscriber_steps: list[Step],
    tower_steps: list[Step],
) -> set[str]:
    """Find the loaded days whose gold data is affected by the new log batches, usually without scanning stored calls."""
    candidates = (
        lake["silver_quarantine"].read().filter("NOT bad_call_id AND NOT no_start")
    )
    days = lake["bronze"].partitions_of(dimensions.enrich(candidates))

    tower_log = lake["tower_log"]
    changed_towers = tower_log.read_steps(*tower_steps)
    if dimensions.versions is VersionPolicy.LATEST:
        previous_log = tower_log.scan().filter(
            ~F.col(BATCH).isin([step.name for step in tower_steps])
        )
        changed_towers = (
            current_towers(tower_log.read())
            .drop("capacity")
            .subtract(current_towers(previous_log).drop("capacity"))
        )
    days |= lake["gold"].partitions_of(
        matching(lake["gold"].read(), changed_towers, ["tower_id"])
    )

    if dimensions.versions is VersionPolicy.ALL:
        changed_subscribers = (
            lake["subscriber_log"]
            .read_steps(*subscriber_steps)
            .selectExpr("subscriber_id AS subscribers_id")
        )
        days |= lake["silver"].partitions_of(
            matching(lake["silver"].read(), changed_subscribers, ["subscribers_id"])
        )
    return days


def daily_warm_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2025, 3, 18),
    target: str | None = None,
) -> DataFrame:
    """Run the daily job on working copies of the stored tables, joining all log versions, and return gold.

    All hot calls move to bronze, but only `run_date` is loaded into silver and gold. The joins fan out, so
    counts are multiplied by the number of versions of a call's subscriber and tower. By default, `run_daily`
    joins only the latest versions.
    """
    lake = Lake(spark, target).import_exports(
        data_dir, "hot_calls", "subscriber_log", "tower_log"
    )
    run_daily(lake, run_date, VersionPolicy.ALL)
    return lake["gold"].read()
