"""Bronze layer: raw calls moved from the hot table and partitioned by day."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.functions.calls import call_dedup_key
from ringlake.functions.times import time_literal
from ringlake.operators.versions import latest
from ringlake.schemas import CALL
from ringlake.sources.datasets import read_table, save_result
from ringlake.sources.lake import MOVE, MOVE_PLAN, Lake
from ringlake.sources.tables import Step


def move_hot_to_bronze(lake: Lake) -> None:
    """Append the hot table's pending rows to bronze, then delete exactly those rows from the hot table.

    Rows that arrive during a move are left for the next one. Each move records its batches before writing, so an
    interrupted move completes with the same rows before the next begins, without data loss or duplicates.
    """
    hot = lake["hot_calls"]
    bronze = lake["bronze"].create()
    pending_steps = hot.steps_after({})
    while True:
        move_step = bronze.next_step(MOVE)
        moved_position = lake.moved_before(move_step)
        if all(step.is_within(moved_position) for step in pending_steps):
            hot.clear(moved_position)
            return
        if not bronze.has_taken(plan_step := Step(MOVE_PLAN, move_step.number)):
            bronze.mark(
                plan_step,
                json.dumps(moved_position | dict(hot.steps_after(moved_position))),
            )
        planned_position = lake.moved_before(move_step.plus(1))
        calls = hot.read_steps(
            *(
                step
                for step in hot.steps_after(moved_position)
                if step.is_within(planned_position)
            )
        )
        # The hot table is stored in arrival order, so each task covers only a few days and no shuffle is needed.
        bronze.append(calls, move_step, clustered=True)


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Keep the highest-offset record per call, so corrections take precedence, and add its record count as `copies`."""
    keyed_calls = calls.withColumn("identity", call_dedup_key())
    record_count = F.count("*").alias("copies")
    return latest(
        keyed_calls,
        ["identity"],
        [*CALL.names, "msg_offset"],
        record_count,
        order=["msg_offset"],
    ).drop("identity")


def split_by_arrival(calls: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split calls into those received before `cutoff` and those received at or after it."""
    is_before_cutoff = F.col("received_at") < time_literal(cutoff)
    return calls.filter(is_before_cutoff), calls.filter(~is_before_cutoff)


def move_hot_to_warm_bronze(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 3, 19),
    target: str | None = None,
) -> DataFrame:
    """Load the stored calls through a hot table into bronze, with one move at `cutoff` and one at the end.

    Bronze is raw: nothing is validated, deduplicated or dropped. Returns its call columns and leaves the hot
    table empty.
    """
    lake = Lake(spark, target)
    for batch_number, calls in enumerate(
        split_by_arrival(read_table(spark, data_dir, "hot_calls"), cutoff)
    ):
        lake["hot_calls"].append(calls, Step.importing(spark, data_dir, batch_number))
        move_hot_to_bronze(lake)
    return lake["bronze"].read().select(*CALL.names)


def dedupe_calls(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write deduplicated bronze data, keeping the latest record for each call.

    Call IDs are compared ignoring ASCII case. Rows without an ID are deduplicated only against replays of
    the same message. `copies` is each call's row count before deduplication.
    """
    return save_result(
        deduplicate_calls(read_table(spark, data_dir, "hot_calls")), target
    )
