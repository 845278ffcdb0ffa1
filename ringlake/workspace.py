"""Scratch storage for intermediate results, in a shared location that survives executor loss."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ringlake.sources.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    return Folder(spark, _get_shared_root(spark)).make_temporary(
        f"ringlake-{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Make a new folder under `spark.checkpoint.dir` that lasts for the length of a `with` block."""
    root = Folder(spark, _get_shared_root(spark))
    name = f"ringlake-{purpose}-{uuid.uuid4().hex}"
    folder = Folder(spark, root.make_temporary(name))
    try:
        yield folder
    finally:
        root.remove(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so it chooses a broadcast join only if the data really is small.
    """
    path = f"{create_scratch_dir(rows.sparkSession, 'stage')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a `with` block and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    return _get_local_root()


@functools.cache
def _get_local_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='ringlake-')}"
