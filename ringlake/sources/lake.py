"""Table definitions and storage locations for the call data lake."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ringlake import schemas
from ringlake.concurrency import run_concurrently
from ringlake.schemas import BOOLEAN, schema
from ringlake.sources.files import export_path
from ringlake.sources.layouts import Layout, by_day, days_within
from ringlake.sources.tables import BATCH, BatchTable, Position, Step, Table
from ringlake.workspace import create_scratch_dir

REJECTION_FLAGS = schema(
    bad_call_id=BOOLEAN,
    no_start=BOOLEAN,
    unknown_subscriber=BOOLEAN,
    unknown_tower=BOOLEAN,
)
MESSAGE_QUARANTINE = Layout(schemas.REJECTED_MESSAGE)

_APPEND_LAYOUTS = {
    "hot_calls": Layout(schemas.HOT_CALL),
    "subscriber_log": Layout(schemas.SUBSCRIBER_LOG),
    "billing_log": Layout(schemas.BILLING_LOG),
    "tower_log": Layout(schemas.TOWER_LOG),
    "call_topic_quarantine": MESSAGE_QUARANTINE,
    "subscriber_topic_quarantine": MESSAGE_QUARANTINE,
    "billing_topic_quarantine": MESSAGE_QUARANTINE,
    "tower_topic_quarantine": MESSAGE_QUARANTINE,
    "bronze": Layout(schemas.HOT_CALL, by_day("call_start")),
}
_OVERWRITE_LAYOUTS = {
    "silver": Layout(schemas.SILVER, by_day("call_start")),
    "silver_quarantine": Layout(
        schema(schemas.HOT_CALL, REJECTION_FLAGS), by_day("call_start")
    ),
    "gold": Layout(
        schemas.GOLD,
        by_day("call_hour"),
        order=("tower_region", "tower_id", "call_hour"),
    ),
}
LAYOUTS = _APPEND_LAYOUTS | _OVERWRITE_LAYOUTS

# Writer IDs for bronze batches and for the markers that record each batch's end position in the hot table.
MOVE, MOVE_PLAN = "move", "plan"


class Lake:
    """A catalog of the tables in `LAYOUTS`, accessed by name.

    Tables are stored under `root` unless overridden in `locations`. If `root` is omitted, the lake uses a
    scratch directory that is deleted when the application exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        locations: Mapping[str, str] | None = None,
    ) -> None:
        if unknown_tables := set(locations or ()) - set(LAYOUTS):
            raise ValueError(
                f"The lake has no table called {', '.join(sorted(unknown_tables))}."
            )
        self.spark = spark
        self.root = root or create_scratch_dir(spark, "lake")
        self._locations = dict(locations or {})
        self._tables: dict[str, Table | BatchTable] = {}

    def __getitem__(self, name: str) -> Table | BatchTable:
        if name not in self._tables:
            table_cls = (
                HotTable
                if name == "hot_calls"
                else BatchTable if name in _APPEND_LAYOUTS else Table
            )
            self._tables[name] = table_cls(
                self.spark,
                self._locations.get(name, f"{self.root}/{name}"),
                LAYOUTS[name],
            )
        return self._tables[name]

    def import_exports(self, data_dir: str, *table_names: str) -> Lake:
        """Seed the given tables from their Parquet exports. Each export is imported only once."""

        def import_table(name: str) -> None:
            path = export_path(data_dir, name)
            df = self.spark.read.schema(LAYOUTS[name].schema).parquet(path)
            self[name].append(df, Step.importing(self.spark, path))

        run_concurrently(*(partial(import_table, name) for name in table_names))
        return self

    def moved_before(self, move_step: Step) -> Position:
        """Return the hot table position reached by the moves before `move_step`."""
        return json.loads(
            self["bronze"].memo(Step(MOVE_PLAN, move_step.number - 1)) or "{}"
        )

    def stored_calls(self) -> DataFrame:
        """Return every consumed call exactly once, whether it has been moved to bronze or is still in the hot table."""
        hot, bronze = self["hot_calls"], self["bronze"]
        next_move = bronze.next_step(MOVE)
        return bronze.read(before=next_move).union(
            hot.read_steps(*hot.steps_after(self.moved_before(next_move)))
        )

    def create_views(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> None:
        """Register the current snapshot of each table as a temporary view with the same name.

        Views of day-partitioned tables are limited to the given date range and expose a `day` column for further
        partition pruning. Files in other partitions are never opened.
        """
        for name, layout in LAYOUTS.items():
            table = self[name]
            days = days_within(table.partitions(), first_day, last_day)
            (
                table.scan(days).drop(BATCH) if layout.partition else table.read()
            ).createOrReplaceTempView(name)


class HotTable(BatchTable):
    """Calls pending the next move to bronze. A marker records the position up to which batches have been moved."""

    _CLEARING = "cleared"

    def read(self) -> DataFrame:
        return self.read_steps(*self.steps_after(self._cleared()))

    def steps_after(self, position: Position) -> list[Step]:
        return [
            step
            for step in self.steps()
            if step.writer != self._CLEARING and not step.is_within(position)
        ]

    def clear(self, position: Position) -> None:
        """Remove the batches up to `position` from the table, keeping later ones."""
        if steps_to_clear := [
            step
            for step in self.steps_after(self._cleared())
            if step.is_within(position)
        ]:
            self.mark(self.next_step(self._CLEARING), json.dumps(position))
            self.release(*steps_to_clear)

    def unused_folders(self) -> list[str]:
        """Return the directories of moved batches that remain on disk because another run wrote them."""
        cleared_position = self._cleared()
        stored_batches = self.partitions()
        moved_batches = (
            step.name for step in self.steps() if step.is_within(cleared_position)
        )
        return [
            f"{self.path}/{BATCH}={name}"
            for name in moved_batches
            if name in stored_batches
        ]

    def _cleared(self) -> Position:
        return json.loads(self.memo(self.next_step(self._CLEARING).plus(-1)) or "{}")
