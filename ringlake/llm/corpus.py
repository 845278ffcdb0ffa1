"""Helpers for a corpus: any DataFrame with `doc_id` and `text` columns.

These rules apply unless an operator documents otherwise:

- Null text is treated as empty. Texts are never truncated.
- Rows with a null `doc_id` cannot be referenced and are dropped.
- Rows are deduplicated by `doc_id`, keeping the lexicographically greatest text.
- Other columns never affect the result, regardless of their names or values. Filters pass them through.
- An empty corpus produces an empty result with the usual schema.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.operators.partitioning import estimated_bytes
from ringlake.sources.files import export_path

_MIN_TASK_BYTES = 2**19
_MAX_TASK_BYTES = 2**24


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from `data_dir`. If it has only a few small files, repartition it to use the available cores."""
    df = spark.read.parquet(export_path(data_dir, table_name))
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if (
        size_bytes <= num_cores * _MAX_TASK_BYTES
        and len(df.inputFiles()) < num_partitions
    ):
        return df.repartition(num_partitions, df[0])
    return df


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one complete row per `doc_id`. Texts are shuffled only if there are duplicate ids."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.select("doc_id").groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    return (
        docs.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), text_or_empty()).alias("row"))
        .select("row.*")
    )


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and its `text` as UTF-8 bytes."""
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().cast("binary").alias("text"),
    )


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `rejected_df`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    rejected_ids = rejected_df.select(F.col("doc_id").alias("rejected_id"))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["rejected_id"], "left_anti"
    )


def total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
