"""Exact deduplication against a persistent index of digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.llm.corpus import (
    ascii_lower,
    texts_by_id,
    text_or_empty,
    exclude_documents,
)
from ringlake.llm.tasks import store
from ringlake.operators.joins import join_lookup
from ringlake.sources.files import Folder
from ringlake.workspace import create_scratch_dir


class DigestIndex:
    """Maps the SHA-256 digest of every text seen so far to the id of its canonical document.

    The index is a Parquet table at `path`, bucketed and sorted by digest. Each incoming batch is repartitioned to
    match and sort-merge joined with it, so the index itself is never shuffled or rewritten. The number of
    `buckets` defaults to the session's shuffle partitions and is fixed when the index is created. Without a
    `path`, the index lasts until the application ends. Batches must not be added concurrently.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ) -> None:
        index_dir = Folder(spark, path or create_scratch_dir(spark, "digests"))
        requested_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
        self.buckets = int(
            index_dir.remember("_buckets", lambda: str(requested_buckets))
        )
        self._spark = spark
        location = index_dir.absolute_path()
        self._table = (
            f"ringlake_digests_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )

    def entries(self) -> DataFrame:
        """Return the `digest` and `keep_id` of every indexed text."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unknown(self, digests_df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti-join."""
        return digests_df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and return the deduplication result for each document.

        Texts are compared after ASCII lowercasing, with null treated as empty. An indexed text keeps its existing
        canonical document. For a new text, the largest `doc_id` is kept. The operation is idempotent: adding a
        batch again, even after a failure, returns the same results and creates no duplicate entries.

        Returns `doc_id`, `keep_id`, `group_size` (the number of equal texts in this batch), `kept` and `digest`.
        Rows with a null id are dropped, and rows with the same id count once (see `corpus`).
        """
        digest = F.unhex(F.sha2(ascii_lower(text_or_empty()), 256))
        digests_df = store(texts_by_id(docs).select("doc_id", digest.alias("digest")))
        groups_df = digests_df.groupBy("digest").agg(
            F.max("doc_id").alias("largest_id"), F.count("*").alias("group_size")
        )
        groups_df = store(groups_df)
        self.unknown(groups_df).select("digest", "largest_id").write.insertInto(
            self._table
        )
        canonical_df = groups_df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest"
        )
        return join_lookup(digests_df, canonical_df, ["digest"]).selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
        )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Add the documents to `index` (a new one by default) and drop exact duplicates, preserving all columns."""
    results_df = (index or DigestIndex(docs.sparkSession)).add(docs)
    return exclude_documents(
        docs, store(results_df.filter("NOT kept").select("doc_id"))
    )
