"""Read input tables from a data directory using their declared schemas.

A data directory contains either exports, named `<table>.parquet`, or lake tables. In a lake, reading
`hot_calls` returns all stored calls, including those already moved to bronze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringlake.schemas import INPUT_TABLES, schema
from ringlake.sources.files import Folder, export_path
from ringlake.sources.lake import Lake
from ringlake.sources.layouts import Layout
from ringlake.sources.tables import Table, is_table
from ringlake.workspace import materialize


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    if is_table(spark, f"{data_dir}/{table_name}"):
        lake = Lake(spark, data_dir)
        return (
            lake.stored_calls()
            if table_name == "hot_calls"
            else lake[table_name].read()
        )
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        export_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table export as a stream that also picks up files added later."""
    return stream_parquet(
        spark,
        export_path(data_dir, table_name),
        INPUT_TABLES[table_name],
        files_per_batch,
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    read_schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory, oldest files first. By default a micro-batch reads all available files."""
    parent, _, basename = path.rstrip("/").rpartition("/")
    if Folder(spark, parent or ".").is_file(basename):
        # The streaming file source only accepts directories and glob patterns.
        path = f"{parent or '.'}/{{{basename}}}"
    reader = spark.readStream.schema(read_schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def save_result(df: DataFrame, target: str | None = None) -> DataFrame:
    """Overwrite the table at `target` (default: a scratch directory) with `df` and read it back."""
    if not target:
        return materialize(df)
    table_schema = schema(**{field.name: field.dataType for field in df.schema})
    table = Table(df.sparkSession, target, Layout(table_schema))
    table.replace(df)
    return table.read()
