"""Incremental job state, stored by hour or key so a step's cost scales with its changes, not the total state size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringlake.operators.joins import matching, build_key_range_filter
from ringlake.operators.versions import latest
from ringlake.schemas import BIGINT, schema
from ringlake.sources.files import Folder
from ringlake.sources.layouts import Layout, by_day
from ringlake.sources.tables import BatchTable, Step

BATCHES_PER_COMPACTION = 30

_STEP_NUMBER = "step_number"
_SNAPSHOT = Step("snapshot")


def by_hour(columns: StructType, timestamp_col: str) -> Layout:
    """Return a layout partitioned by the day of `timestamp_col`, with files sorted by `hour` (its `hour_number`)."""
    return Layout(columns, by_day(timestamp_col), file_order=("hour",))


def read_matching_hours(table: BatchTable, df: DataFrame, step: Step) -> DataFrame:
    """Read the rows written to a `by_hour` table before `step` for the hours in `df`, skipping other hours."""
    days = table.partitions_of(df)
    state_df = table.read(days, before=step)
    return (
        state_df.filter(build_key_range_filter(df, "hour", block=1))
        if days
        else state_df
    )


class KeyedState:
    """A merge-on-read state store with one row per key. The first column in `keys` must be an integer.

    Each step appends only changed rows. A key's current row is its latest version by `order` (default: step number);
    a version that fails the SQL predicate `exists` acts as a tombstone. Files are sorted by key, so lookups can skip
    row groups and pages outside the requested key ranges. `compact` starts a new generation of batches from a
    snapshot, after which earlier generations are never read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        keys: Sequence[str],
        order: Sequence[str] = (_STEP_NUMBER,),
        exists: str = "true",
    ) -> None:
        self.spark = spark
        self.columns = columns
        self._folder = Folder(spark, path)
        self._layout = Layout(
            schema(columns, **{_STEP_NUMBER: BIGINT}), file_order=tuple(keys)
        )
        self._keys = keys
        self._order = order
        self._exists = exists

    def read(self) -> DataFrame:
        return self._current(self._batches().read()).drop(_STEP_NUMBER)

    def lookup(self, keys_df: DataFrame, step: Step) -> DataFrame:
        """Return the state rows matching `keys_df` on the first key column, as of when `step` first started."""
        batches, key = self._batches(), self._keys[0]
        state_df = batches.read(before=step)
        if batches.partitions() - {step.name}:
            state_df = self._current(
                matching(
                    state_df.filter(build_key_range_filter(keys_df, key)),
                    keys_df,
                    [key],
                )
            )
        return state_df.drop(_STEP_NUMBER)

    def update(self, changes_df: DataFrame, step: Step) -> DataFrame:
        """Append changed rows and read them back. The write is idempotent per `step`."""
        batches = self._batches()
        batches.append(changes_df.withColumn(_STEP_NUMBER, F.lit(step.number)), step)
        return batches.read_steps(step).drop(_STEP_NUMBER)

    def compact(self, before: Step, from_batches: int = BATCHES_PER_COMPACTION) -> None:
        """Compact the batches preceding step `before` into one snapshot, if there are at least `from_batches`."""
        generation = self._generation()
        batches = self._batches(generation)
        if len(batches.partitions() - {before.name}) >= max(2, from_batches):
            snapshot = self._current(batches.read(before=before)).repartitionByRange(
                *self._keys
            )
            self._batches(generation + 1).append(snapshot, _SNAPSHOT)

    def unused_folders(self) -> list[str]:
        """Return the directories of generations superseded by a snapshot."""
        return [
            f"{self._folder.path}/{name}"
            for name in self._folder.children()
            if int(name) < self._generation()
        ]

    def _current(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in self._keys]
        return (
            latest(df, self._keys, value_cols, order=self._order)
            .filter(self._exists)
            .select(*df.columns)
        )

    def _generation(self) -> int:
        generations_desc = map(int, reversed(self._folder.children()))
        return next(
            (
                number
                for number in generations_desc
                if self._batches(number).has_taken(_SNAPSHOT)
            ),
            0,
        )

    def _batches(self, generation: int | None = None) -> BatchTable:
        generation_number = self._generation() if generation is None else generation
        return BatchTable(
            self.spark, f"{self._folder.path}/{generation_number:06d}", self._layout
        )
