"""Plain partitioned Parquet tables with idempotent writes.

Every write is a Spark dynamic partition overwrite: of whole days in a `Table`, and of one step's `batch=` directories
in a `BatchTable`. Retries therefore create no duplicates, and `spark.read.parquet` or any other reader sees exactly
the table's rows. Each completed step writes a small commit marker to `_steps`, so that a restart can skip it.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple, Self

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ringlake.operators.joins import replace_by_key
from ringlake.schemas import STRING, schema
from ringlake.sources.files import Folder
from ringlake.sources.layouts import Layout, Partitioning

BATCH = "batch"

# Parquet's standard schema metadata file. It lets readers open a table that has no rows yet.
_SCHEMA_FILE = "_common_metadata"
_STEPS_DIR = "_steps"
_SINGLE_PARTITION = Partitioning("part", "'all'")
_WRITER_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# A table's write progress: the last committed step number for each writer.
Position = Mapping[str, int]


class Step(NamedTuple):
    """A numbered unit of work for one writer, such as a streaming micro-batch."""

    writer: str
    number: int = 0

    @classmethod
    def single(cls) -> Step:
        """Return a unique step for a one-off write that need not be recognised after a restart."""
        return cls(f"single-{uuid.uuid4().hex[:16]}")

    @classmethod
    def importing(cls, spark: SparkSession, path: str, number: int = 0) -> Step:
        """Return a deterministic step for an import from `path`, derived from its absolute path."""
        digest = hashlib.sha256(
            Folder(spark, path).absolute_path().encode()
        ).hexdigest()
        return cls(f"import-{digest[:16]}", number)

    @property
    def name(self) -> str:
        return f"{self.writer}_{self.number:010d}"

    def plus(self, increment: int) -> Step:
        return Step(self.writer, self.number + increment)

    def is_within(self, position: Position) -> bool:
        return self.number <= position.get(self.writer, -1)


def is_table(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).exists(_SCHEMA_FILE)


class _ParquetFolder:
    """Base class for both table types. A missing table reads as empty and is created on the first write."""

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout, *subpartition_cols: str
    ) -> None:
        self.spark = spark
        self.layout = layout
        self._folder = Folder(spark, path)
        self._folder_columns = [
            *([layout.partition.column] if layout.partition else []),
            *subpartition_cols,
        ]
        self._is_created = False

    @property
    def path(self) -> str:
        return self._folder.path

    def create(self) -> Self:
        """Create the table with its declared schema if it does not exist. Raise `ValueError` on a schema mismatch."""
        if not self._is_created:
            schema_buffer = io.BytesIO()
            pq.write_metadata(to_arrow_schema(self.layout.schema), schema_buffer)
            if not self._folder.exists(_SCHEMA_FILE):
                self._folder.publish(_SCHEMA_FILE, schema_buffer.getvalue())
            stored_schema = pq.read_schema(
                io.BytesIO(self._folder.read_bytes(_SCHEMA_FILE))
            )
            if stored_schema != pq.read_schema(schema_buffer):
                raise ValueError(
                    f"{self.path} holds other columns than {self.layout.schema.simpleString()}"
                )
            self._is_created = True
        return self

    def has_taken(self, step: Step | None) -> bool:
        return step is not None and self._folder.exists(f"{_STEPS_DIR}/{step.name}")

    def mark(self, step: Step | None, memo: str = "") -> None:
        """Write the commit marker for `step`. If two jobs commit the same step, the first `memo` is kept."""
        if step:
            self._folder.publish(f"{_STEPS_DIR}/{step.name}", memo.encode())

    def memo(self, step: Step | None) -> str | None:
        return (
            self._folder.read_text(f"{_STEPS_DIR}/{step.name}")
            if self.has_taken(step)
            else None
        )

    def steps(self) -> list[Step]:
        """Return all committed steps, in order for each writer."""
        marker_parts = (
            name.rpartition("_") for name in self._folder.children(_STEPS_DIR)
        )
        return [Step(writer, int(number)) for writer, _, number in marker_parts]

    def position(self) -> Position:
        return dict(self.steps())

    def next_step(self, writer: str) -> Step:
        return Step(writer, self.position().get(writer, -1) + 1)

    def partitions(self) -> set[str]:
        return {name.partition("=")[2] for name in self._folder.children()}

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the existing partitions that `rows` belong to."""
        if not (existing := self.partitions()):
            return existing
        names_df = rows.select(F.expr(self.layout.partition.value).alias("name")).where(
            F.col("name").isin(existing)
        )
        return {row.name for row in names_df.distinct().collect()}

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), with the partition columns appended."""
        return self._scan(self._folders_of(partitions), is_whole=partitions is None)

    def _folders_of(self, partitions: Collection[str] | None) -> list[str]:
        return [
            name
            for name in self._folder.children()
            if partitions is None or name.partition("=")[2] in partitions
        ]

    def _scan(self, partition_dirs: Sequence[str], is_whole: bool = False) -> DataFrame:
        if self._folder.exists(_SCHEMA_FILE):
            self.create()
        read_schema = schema(
            self.layout.schema, **dict.fromkeys(self._folder_columns, STRING)
        )
        if not partition_dirs:
            nulls = ", ".join(
                f"cast(NULL AS {field.dataType.simpleString()}) {field.name}"
                for field in read_schema
            )
            return self.spark.sql(f"SELECT {nulls} WHERE false")
        paths = (
            [self.path]
            if is_whole
            else [f"{self.path}/{name}" for name in partition_dirs]
        )
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _overwrite(
        self, rows: DataFrame, stale_dirs: Iterable[str], clustered: bool
    ) -> None:
        """Overwrite the partitions that `rows` belong to, and truncate any `stale_dirs` that receive no rows."""
        partition = self.create().layout.partition
        sort_cols = self.layout.order
        if partition:
            rows = rows.withColumn(partition.column, F.expr(partition.value))
        # Both a sort and a rebalance spread a large partition over many tasks.
        if sort_cols:
            rows = rows.orderBy(*self._folder_columns, *sort_cols)
        elif partition not in (None, _SINGLE_PARTITION) and not clustered:
            rows = rows.hint("rebalance", partition.column)
        if self.layout.file_order:
            rows = rows.sortWithinPartitions(
                *self._folder_columns, *self.layout.file_order
            )
        stale_files = [
            (name, file)
            for name in stale_dirs
            for file in self._folder.children(name)[:1]
        ]
        rows.write.mode("overwrite").options(**_WRITER_OPTIONS).partitionBy(
            *self._folder_columns
        ).parquet(self.path)
        for name, file in stale_files:
            if self._folder.exists(f"{name}/{file}"):
                self._scan([]).drop(*self._folder_columns).write.mode(
                    "overwrite"
                ).parquet(f"{self.path}/{name}")


class Table(_ParquetFolder):
    """A table updated by overwriting whole partitions. A write that fails before its commit changes nothing."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout) -> None:
        super().__init__(
            spark,
            path,
            replace(layout, partition=layout.partition or _SINGLE_PARTITION),
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self.scan(partitions).drop(*self._folder_columns)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        step: Step | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the given partitions (all by default) with `rows`, along with any others that `rows` belong to.

        The rows are shuffled by partition first, unless they are already `clustered`.
        """
        if not self.has_taken(step):
            clustered = clustered or len(partitions or ()) == 1
            self._overwrite(
                rows.to(self.layout.schema), self._folders_of(partitions), clustered
            )
            self.mark(step)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        step: Step | None = None,
        scope: DataFrame | None = None,
    ) -> None:
        """Upsert `rows` by `keys`, rewriting only the affected partitions.

        If given, `scope` must include every key in `rows`, and its keys that have no new row are deleted.
        Both DataFrames are evaluated more than once and must not depend on this table.
        """
        if not self.has_taken(step):
            scope_df = rows if scope is None else scope
            partitions = self.partitions_of(scope_df)
            merged_df = (
                replace_by_key(self.read(partitions), scope_df, rows, keys)
                if partitions
                else rows
            )
            self._overwrite(
                merged_df.to(self.layout.schema),
                self._folders_of(partitions),
                clustered=False,
            )
            self.mark(step)


class BatchTable(_ParquetFolder):
    """A table that appends one `batch=` directory per step, nested in each partition if it is partitioned."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout) -> None:
        super().__init__(spark, path, layout, BATCH)
        self._own_steps: set[Step] = set()

    def read(
        self, partitions: Collection[str] | None = None, before: Step | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default). `before` excludes that step and its writer's later steps."""
        rows = self.scan(partitions)
        if before:
            rows = rows.where(
                ~F.col(BATCH).startswith(f"{before.writer}_")
                | (F.col(BATCH) < before.name)
            )
        return rows.drop(*self._folder_columns)

    def read_steps(self, *steps: Step) -> DataFrame:
        return self._scan(self._folders_of_steps(steps)).drop(*self._folder_columns)

    def partitions_of_steps(self, *steps: Step) -> set[str]:
        return {
            name.partition("/")[0].partition("=")[2]
            for name in self._folders_of_steps(steps)
        }

    def append(
        self,
        rows: DataFrame,
        step: Step | None = None,
        clustered: bool = False,
        memo: str = "",
    ) -> None:
        """Append `rows` unless `step` is already committed. See `Table.replace` for `clustered`."""
        step = step or Step.single()
        if not self.has_taken(step):
            rows = rows.to(self.layout.schema).withColumn(BATCH, F.lit(step.name))
            self._overwrite(rows, self._folders_of_steps([step]), clustered)
            self._own_steps.add(step)
            self.mark(step, memo)

    def correct(
        self,
        find_invalid: Callable[[DataFrame], DataFrame],
        repair: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the batch directories where `find_invalid` matches rows, applying `repair` to all their rows.

        Both functions receive rows in the schema returned by `scan` and must preserve its columns.
        """
        dir_expr = F.concat_ws(
            "/", *(F.concat(F.lit(f"{name}="), name) for name in self._folder_columns)
        )
        if affected_dirs := [
            name
            for (name,) in find_invalid(self.scan())
            .select(dir_expr)
            .distinct()
            .collect()
        ]:
            self._overwrite(
                repair(self._scan(affected_dirs)), affected_dirs, clustered=False
            )

    def release(self, *steps: Step) -> None:
        """Delete the data of steps that are no longer needed. Only steps written by this instance are affected."""
        for name in self._folders_of_steps(self._own_steps.intersection(steps)):
            self._folder.remove(name)
        self._own_steps.difference_update(steps)

    def _folders_of_steps(self, steps: Iterable[Step]) -> list[str]:
        partition_glob = (
            f"{self.layout.partition.column}=*/" if self.layout.partition else ""
        )
        return [
            name
            for step in steps
            for name in self._folder.matching(f"{partition_glob}{BATCH}={step.name}")
        ]
