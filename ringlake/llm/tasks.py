"""Helpers for running this package's NumPy code in Spark tasks and materializing intermediate results."""

from __future__ import annotations

import functools
import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import ringlake
from ringlake.llm.worker_memory import begin_task
from ringlake.sources.files import Folder
from ringlake.workspace import materialize, scratch_folder, create_scratch_dir

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHIP_LOCK = threading.Lock()


def map_batches(
    rows: DataFrame, func: Callable[..., Batches], columns: str | StructType, **kwargs
) -> DataFrame:
    """Apply `func(batches, **kwargs)` to the Arrow batches of each partition."""
    _prepare_session(rows.sparkSession)
    return rows.mapInArrow(lambda batches: _run_task(func, batches, kwargs), columns)


def map_groups(
    rows: DataFrame, key: str, func: Callable[..., pa.Table], columns: str, **kwargs
) -> DataFrame:
    """Group by `key` and apply `func(table, **kwargs)` to each group. The caller must bound the group size."""
    _prepare_session(rows.sparkSession)
    return rows.groupBy(key).applyInArrow(
        lambda table: _run_task(func, table, kwargs), columns
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage and let Spark delete the upstream shuffle files immediately.

    Those files are never needed again, so a multi-step job keeps only one step's shuffle data on disk.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` like `store`, but delete the files when the `with` block exits."""
    spark = rows.sparkSession
    with scratch_folder(spark, "stage") as folder:
        with _shuffle_cleanup_enabled(spark):
            rows.write.parquet(f"{folder.path}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")


def run_in_parts(
    rows: DataFrame, num_parts: int, job: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Partition `rows` by `part` (an integer below `num_parts`), run `job` on each in turn and union the results.

    `rows` is computed once, and only one partition has shuffle data on disk at a time. `job` receives all columns
    except `part`. It must return a materialized DataFrame, because its input files are deleted when it returns.
    """
    spark = rows.sparkSession
    empty_df = rows.drop("part").limit(0)
    results = []
    with scratch_folder(spark, "parts") as folder:
        with _shuffle_cleanup_enabled(spark):
            rows.write.partitionBy("part").parquet(f"{folder.path}/rows")
        for part_dir in filter(
            folder.exists, (f"rows/part={part_id}" for part_id in range(num_parts))
        ):
            results.append(
                job(
                    spark.read.schema(empty_df.schema).parquet(
                        f"{folder.path}/{part_dir}"
                    )
                )
            )
            folder.remove(part_dir)
    return functools.reduce(
        lambda left, right: left.unionByName(right), results or [job(empty_df)]
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def _run_task[Rows](func: Callable[..., Rows], rows: Rows, kwargs: dict) -> Rows:
    begin_task(func)
    return func(rows, **kwargs)


def _prepare_session(spark: SparkSession) -> None:
    """Make this library importable on the executors and cap the Arrow batch size unless it is already configured.

    Spark's default batch of 10,000 rows is many megabytes of documents, and both the JVM and Python hold copies.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")
    with _SHIP_LOCK:
        _ship_package_once(spark.sparkContext)


@functools.lru_cache(maxsize=1)
def _ship_package_once(context: SparkContext) -> None:
    package_dir = Path(ringlake.__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive passed to spark-submit, so the executors already have it.
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, create_scratch_dir(spark, "code"))
    folder.write_bytes("ringlake-tasks.zip", archive.getvalue())
    context.addPyFile(f"{folder.absolute_path()}/ringlake-tasks.zip")
